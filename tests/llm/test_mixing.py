import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import length

from holdfast.llm.mixing import MixturePlan, allocate_capped_targets
from holdfast.llm.queries import source_mix
from tests.llm.corpus import generate_text, table, with_edge_case_rows, words
from tests.support import assert_same_rows, to_tuples


@pytest.fixture(scope="module")
def docs(strained):
    """Return skewed documents with a dominant source, a tiny source, a null source and a source with no words."""
    rng = random.Random(0)
    rows = with_edge_case_rows(
        [generate_text(rng, rng.randint(1, 90)) for _ in range(300)]
    )
    rows_with_source = [
        (*row, None, rng.choice(["Hot", "Hot", "Hot", "b", None])) for row in rows
    ]
    rows_with_source += [(900, "a tiny source", None, "é"), (901, " ", None, "blank")]
    return table(strained, rows_with_source, "key", "size", "row", "epochs").withColumn(
        "n_chars", length("text")
    )


@pytest.fixture(scope="module")
def mix(docs):
    return MixturePlan.plan(docs)


@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 3)), min_size=1, max_size=8)
)
def test_capped_targets_match_iterative_redistribution(sources):
    sizes, weights = (dict(enumerate(column)) for column in zip(*sources))
    total, capped = sum(sizes.values()), {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            s: Fraction((total - sum(capped.values())) * w, sum(uncapped.values()))
            for s, w in uncapped.items()
        }
        if not (
            over_cap := {
                source: 3 * sizes[source]
                for source in uncapped
                if shares[source] > 3 * sizes[source]
            }
        ):
            break
        capped |= over_cap
    assert allocate_capped_targets(sizes, weights, total, 3) == capped | shares


def test_allocates_each_source_budget_in_key_order(mix):
    rows = mix.sizes.orderBy("key").collect()
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
    targets = allocate_capped_targets(
        sizes, {"Hot": 1, "b": 2, "blank": 3, "é": 1, None: 2}, sizes.total(), 3
    )
    budgets = {source: round(target) for source, target in targets.items()}
    allocated = [0] * len(rows)
    for position, row in [*enumerate(rows)] * 3:
        num_words = min(row.size, budgets[row.source])
        allocated[position] += num_words
        budgets[row.source] -= num_words
    assert targets["é"] == 9 and not any(budgets.values())
    expected = [
        (r.doc_id, r.size, sizes[r.source], float(targets[r.source]), n, r.source)
        for r, n in zip(rows, allocated)
    ]
    assert_same_rows(mix.allotments(), expected)


def test_mixture_word_counts_match_allocations(docs, mix):
    mixture_df = mix.mixture(docs)
    actual_counts = Counter()
    allocated_counts = Counter()
    originals = {text for (text,) in to_tuples(docs.select("text")) if text}
    for row in mixture_df.collect():
        actual_counts[row.source, row.doc_id] += len(words(row.text))
        assert (
            row.n_chars == len(row.text)
            and row.key == row.size == row.row == row.epochs == "mine"
        )
        assert row.text in originals or any(
            text.startswith(row.text) for text in originals
        )
    for row in mix.allotments().where("taken > 0").collect():
        allocated_counts[row.source, row.doc_id] += row.taken
    assert actual_counts == allocated_counts and mixture_df.columns == [
        *docs.columns,
        "epoch",
    ]


def test_allocations_depend_on_seed_but_not_partitioning(docs, mix):
    allocations = to_tuples(mix.allotments())
    assert_same_rows(
        MixturePlan.plan(docs.repartition(3, "text")).allotments(), allocations
    )
    assert set(to_tuples(MixturePlan.plan(docs, seed=1).allotments())) != set(
        allocations
    )


def test_truncates_only_last_duplicate_at_cutoff_and_excludes_unweighted_sources(spark):
    docs = table(
        spark,
        [(1, "a b c d e", None, "x")] * 3 + [(2, "f g", None, "y")],
        "copy",
        "place",
    )
    mixture_df = MixturePlan.plan(docs, {"x": 0.5}, total_words=22).mixture(docs)
    assert_same_rows(
        mixture_df.select("text", "epoch"),
        [("a b c d e", 0)] * 3 + [("a b c d e", 1), ("a b", 1)],
    )


def test_source_of_duplicate_rows_meets_target(strained):
    docs = table(strained, [(1, "word", None, None)] * 900).repartition(4)
    allocations_df = MixturePlan.plan(docs, {None: 1}, total_words=600).allotments()
    assert_same_rows(allocations_df.select("taken"), [(1,)] * 600 + [(0,)] * 300)


def test_handles_empty_input_and_rejects_too_many_sources(spark, docs):
    empty_plan = MixturePlan.plan(table(spark, []))
    assert (
        to_tuples(empty_plan.allotments())
        == to_tuples(empty_plan.mixture(table(spark, [])))
        == []
    )
    with pytest.raises(ValueError, match="more than 2 sources"):
        MixturePlan.plan(docs, max_sources=2)


def test_source_mix_meets_targets_within_rounding(spark, tiny_tables):
    rows = source_mix(spark, tiny_tables).toPandas()
    sources = rows.groupby("source").agg({"taken": "sum", "target": "max"})
    assert (sources.taken - sources.target).abs().max() <= 0.5 and (
        rows.taken <= 3 * rows["size"]
    ).all()
    assert sources.target.sum() == pytest.approx(rows["size"].sum())
