import re

import pytest

from holdfast.operators import copies
from tests.support import assert_same_rows

# The hash function ignores nulls, so the keys (None, 7) and (7, None) collide.
RECORDS = [
    (1, 1, "once"),
    (2, 1, "thrice"),
    (None, 7, "left"),
    (7, None, "right"),
    (None, None, None),
]


@pytest.fixture
def resent(strained):
    return strained.createDataFrame(
        [*RECORDS, RECORDS[1], RECORDS[1], RECORDS[4]], "a int, b int, text string"
    )


@pytest.mark.parametrize("most_hashes", [0, 10])
def test_keeps_one_row_per_key_regardless_of_broadcast_threshold(
    resent, monkeypatch, most_hashes
):
    monkeypatch.setattr(copies, "_MOST_HASHES_BROADCAST", most_hashes)
    assert_same_rows(copies.deduplicate_by_key(resent, ["a", "b"]), RECORDS)


def test_rows_with_unique_keys_are_not_sorted_or_shuffled(resent, capsys):
    copies.deduplicate_by_key(resent, ["a", "b"]).explain()
    assert re.search(
        r"Union\s+:- BroadcastHashJoin .*LeftAnti.*\s+:\s+:- Scan",
        capsys.readouterr().out,
    )
