import pyarrow as pa

from holdfast.llm.arrays import SLICE_BYTES
from holdfast.llm.frames import ARROW_BATCH_BYTES_KEY, map_batches


def collect_batch_sizes(session, num_rows, row_bytes):
    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    texts_df = session.range(num_rows, numPartitions=1).selectExpr(
        f"rpad(string(id), {row_bytes}, 'a') AS text"
    )
    return [
        batch.rows for batch in map_batches(texts_df, count_rows, "rows long").collect()
    ]


def test_batches_respect_byte_limit_without_splitting_oversized_rows(spark):
    session = spark.newSession()
    sizes = collect_batch_sizes(session, 1000, 10_000)
    assert sum(sizes) == 1000 and max(sizes) * 10_000 <= SLICE_BYTES
    assert collect_batch_sizes(session, 2, 2 * SLICE_BYTES) == [1, 1]


def test_respects_batch_size_from_session_config(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "64m")
    assert collect_batch_sizes(session, 1000, 10_000) == [1000]
