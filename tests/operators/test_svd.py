import numpy as np
import pyarrow as pa
import pytest

from holdfast.operators import svd
from holdfast.operators.svd import ShardedMatrix, truncated_svd


def make_sharded_matrix(session, matrix, shard_entries):
    rows, columns = np.nonzero(matrix)
    entries = pa.table({"id": rows, "column": columns, "value": matrix[rows, columns]})
    return ShardedMatrix.of(session.createDataFrame(entries), shard_entries)


def to_dense_array(df, sort_key):
    return np.array(df.toArrow().sort_by(sort_key)["vector"].to_pylist())


def test_top_singular_values_and_vectors_match_numpy(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    monkeypatch.setattr(svd, "_FACTORS_PER_TASK", 2)
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(90, 50)) * (rng.random((90, 50)) < 0.3) * 0.8 ** np.arange(50)
    )
    _, expected_values, expected_vectors = np.linalg.svd(matrix)

    sharded_matrix = make_sharded_matrix(session, matrix, shard_entries=300)
    result = truncated_svd(sharded_matrix, 6)
    assert result.values == pytest.approx(expected_values[:6], rel=1e-10)
    assert np.abs(
        expected_vectors[:6] @ to_dense_array(result.vectors, "column")
    ) == pytest.approx(np.identity(6), abs=1e-8)
    assert to_dense_array(sharded_matrix.times(result.vectors), "id") == pytest.approx(
        matrix @ to_dense_array(result.vectors, "column")
    )


def test_rank_deficient_matrix_returns_fewer_components(spark):
    matrix = np.array([[1, 2, 0, 1], [1, 2, 0, 1], [2, 4, 0, 2], [1, 2, 1e-3, 1]])
    result = truncated_svd(make_sharded_matrix(spark, matrix, 100), 3)
    assert result.values == pytest.approx(np.linalg.svd(matrix)[1][:2], rel=1e-6)
    assert to_dense_array(result.vectors, "column").shape == (4, 2)


def test_column_replication_is_sublinear_in_rows_and_shard_width_is_bounded(
    spark, monkeypatch
):
    def get_shard_columns(num_entries, column_expr):
        entries_df = spark.range(num_entries).selectExpr(
            f"{column_expr} AS column", "id DIV 50 AS row", "1.0 AS value"
        )
        return ShardedMatrix.of(entries_df.withColumnRenamed("row", "id")).uses

    assert (
        get_shard_columns(200_000, "id % 50").count(),
        get_shard_columns(800_000, "id % 50").count(),
    ) == (50, 100)
    monkeypatch.setattr(svd, "_ENTRIES_WORTH_A_SHARD", 500)
    monkeypatch.setattr(svd, "_MOST_VECTORS_PER_SHARD", 2000)
    assert (
        max(
            size
            for _, size in get_shard_columns(20_000, "id")
            .groupBy("shard")
            .count()
            .collect()
        )
        < 2300
    )
