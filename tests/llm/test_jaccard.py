import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jaccard, jaccard_verification
from holdfast.llm.components import find_connected_components, reduce_to_star_edges
from holdfast.llm.jaccard import drop_near_duplicates, find_near_duplicates
from holdfast.llm.queries import near_duplicate_groups
from holdfast.llm.shingles import SegmentScheme, ShingleSets
from holdfast.plans.statements import load_sql_statements
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    lowercase_words,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.support import assert_matches_sql, assert_same_rows, to_tuples


def shingles(text, width):
    tokens = lowercase_words(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_jaccard(rows, width, threshold):
    sets = [shingles(text, width) for _, text in rows]
    labels, link_counts = list(range(len(rows))), Counter()
    for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2):
        if set_a and len(set_a & set_b) >= threshold * len(set_a | set_b):
            link_counts.update([a, b])
            labels = (
                [labels[a] if label == labels[b] else label for label in labels]
                if labels[a] != labels[b]
                else labels
            )
    for position, (doc_id, _) in enumerate(rows):
        member_ids = [
            row[0] for row, label in zip(rows, labels) if label == labels[position]
        ]
        yield doc_id, len(sets[position]), min(
            set(member_ids) - {None}, default=None
        ), len(member_ids), link_counts[position]


@pytest.fixture(scope="module")
def rows():
    """Return near-threshold clusters, chained overlaps, prefixes across size bands, boilerplate and many duplicates."""
    rng = random.Random(0)

    def replace_random_words(text, num_edits):
        tokens = text.split()
        for _ in range(num_edits):
            tokens[rng.randrange(len(tokens))] = f"w{rng.random()}"
        return " ".join(tokens)

    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    texts = [
        replace_random_words(base_text, rng.choice([1, 1, 2, 3, 4, 6]))
        for _ in range(90)
    ]
    texts += [
        " ".join(long_text.split(maxsplit=300)[start : start + 50])
        for start in range(0, 120, 4)
    ]
    texts += [" ".join(passage.split()[:length]) for length in range(1, 61, 2)]
    texts += [f"{passage} {generate_text(rng, length)}" for length in range(2, 60, 3)]
    texts += [
        long_text,
        replace_random_words(long_text, 300),
        replace_random_words(long_text, 2_000),
        *[texts[3].upper()] * 100,
    ]
    texts += [generate_text(rng, 30) for _ in range(20)]
    rng.shuffle(texts)
    return [*with_edge_case_rows(texts), (None, base_text), (999, None), (998, "")]


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_sets_match_reference(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b a b a b",
        "B A",
        "a b",
        "b a b",
    ]
    sets = ShingleSets.of_texts(pa.array(texts), width)
    expected = [shingles(text, width) for text in texts]
    assert sets.overlaps(sets).tolist() == [
        [len(a & b) for b in expected] for a in expected
    ]
    assert ShingleSets.of_texts(pa.array(["", " "]), width).sizes.tolist() == [0, 0]


@settings(deadline=None, max_examples=300)
@given(
    st.sampled_from(["1/2", "4/5", "9/10", "1"]),
    st.integers(1, 400),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
def test_signature_allocation_has_no_false_negatives_at_threshold(
    threshold, num_common, skew, seed
):
    """The number of probes that miss the other set is always below the number a set must allocate."""
    threshold = Fraction(threshold)
    num_different = int(num_common / threshold) - num_common
    universe = np.random.default_rng(seed).integers(
        0, 2**64, num_common + num_different, np.uint64
    )
    split = round(skew * num_different)
    pair = [np.sort(universe[: num_common + split]), np.sort(universe[split:])]
    sets = ShingleSets(np.concatenate(pair), np.cumsum([0, *map(len, pair)]))
    exact_sigs, deletion_sigs = (
        SegmentScheme(threshold).signatures(sets, deletions)
        for deletions in (False, True)
    )

    def is_match_guaranteed(probe_index, is_guest):
        probe_mask, probe_deletion_mask = (
            (sigs.owner == probe_index) & (sigs.guest == is_guest)
            for sigs in (exact_sigs, deletion_sigs)
        )
        other_exact, other_deletions = (
            sigs.signature[sigs.owner != probe_index]
            for sigs in (exact_sigs, deletion_sigs)
        )
        exact_match = np.isin(exact_sigs.signature[probe_mask], other_exact)
        superset_segments = deletion_sigs.segment[
            probe_deletion_mask & np.isin(deletion_sigs.signature, other_exact)
        ]
        near_match = (
            exact_match
            | np.isin(exact_sigs.signature[probe_mask], other_deletions)
            | np.isin(exact_sigs.segment[probe_mask], superset_segments)
        )
        return (
            probe_mask.any()
            and (~exact_match).sum() + (~near_match).sum()
            < exact_sigs.needed[probe_mask][0]
        )

    assert all(
        is_match_guaranteed(probe_index, False)
        or is_match_guaranteed(probe_index, True)
        for probe_index in (0, 1)
    )


def test_groups_match_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(jaccard_verification, "_BLOCK_SHINGLES", 2_000)
    result_df = find_near_duplicates(
        table(spark, rows, "node", "row", "digest", "component_id"), 3, 0.8
    )
    assert_same_rows(
        result_df, [row[:4] for row in brute_force_jaccard(rows, 3, Fraction(4, 5))]
    )


def test_link_counts_match_brute_force(shuffling, rows, monkeypatch):
    monkeypatch.setattr(jaccard_verification, "_BLOCK_SHINGLES", 1_000)
    result_df = find_near_duplicates(table(shuffling, rows), 2, 0.9, count_links=True)
    assert_same_rows(result_df, brute_force_jaccard(rows, 2, Fraction(9, 10)))


def test_finds_near_duplicate_in_templated_rows_with_linear_tile_count(
    spark, monkeypatch
):
    template = generate_text(random.Random(1), 100).split()

    def fill_template(row, last_field):
        fields = {20: f"a{row}", 50: f"b{row}", 80: f"c{last_field}"}
        return " ".join(
            fields.get(position, word) for position, word in enumerate(template)
        )

    tile_counts = []
    original_verify = jaccard.verify_tiles
    monkeypatch.setattr(
        jaccard,
        "verify_tiles",
        lambda *args: tile_counts.append(args[2].count()) or original_verify(*args),
    )
    monkeypatch.setattr(jaccard_verification, "_BLOCK_SHINGLES", 20 * 512)
    docs = table(
        spark,
        [
            *((row, fill_template(row, row)) for row in range(1_000)),
            (1_000, fill_template(7, "other")),
        ],
    )
    duplicates_df = find_near_duplicates(docs, 3, 0.9).where("group_size > 1")
    # The rows span 50 blocks, so comparing all block pairs would take 1,275 tiles.
    assert_same_rows(
        duplicates_df.select("doc_id", "component_id"), [(7, 7), (1_000, 7)]
    )
    assert 0 < tile_counts[0] <= 110


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    base_text = "a b c d e f g h i"
    other_text = "k l m n o p"
    rows = [(5, base_text), (4, base_text[:-2]), (None, base_text), (6, base_text[:-4])]
    rows += [(7, other_text), (7, other_text), (7, "z"), (8, None), (9, None)]
    deduplicated_df = drop_near_duplicates(table(spark, rows, "text_hash", "id", "row"))
    expected = [
        (4, base_text[:-2]),
        (6, base_text[:-4]),
        (7, other_text),
        (7, "z"),
        (8, None),
        (9, None),
    ]
    assert_same_rows(
        deduplicated_df,
        [(*row, None, None, "mine", "mine", "mine") for row in expected],
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert to_tuples(find_near_duplicates(table(spark, []), count_links=True)) == []
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(table(spark, []), 3, 0)


def test_connected_components_of_long_paths(spark):
    nodes = np.random.default_rng(0).permutation(120)
    a = np.delete(nodes[:-1], 59)
    b = np.delete(nodes[1:], 59)
    expected = [
        (node, min(path))
        for path in nodes.reshape(2, 60).tolist()
        for node in path
        if node > min(path)
    ]
    assert_same_rows(
        find_connected_components(
            spark.createDataFrame(pa.table({"a": a, "b": b})).coalesce(1)
        ),
        expected,
    )
    assert sorted(zip(*reduce_to_star_edges(a, b))) == sorted(expected)


def test_near_duplicate_groups_matches_sql(spark, small_tables):
    statement = load_sql_statements()["near_duplicate_groups"]
    assert_matches_sql(
        near_duplicate_groups(spark, small_tables).toArrow(), small_tables, statement
    )
