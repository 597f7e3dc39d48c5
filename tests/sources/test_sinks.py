import pyarrow.parquet as pq
import pytest

from holdfast.sources.sinks import overwrite_partitions, write_parquet


@pytest.mark.parametrize("write", [write_parquet, overwrite_partitions])
def test_partitioned_write_dictionary_encodes_strings_but_not_doubles(
    spark, tmp_path, write
):
    df = spark.range(500, numPartitions=1).selectExpr(
        "1.5D AS amount", "'M' AS mode", "'2022-01' AS month"
    )
    write(df, str(tmp_path), ["month"])
    (parquet_file,) = map(pq.ParquetFile, tmp_path.glob("month=2022-01/*.parquet"))
    assert [
        parquet_file.metadata.row_group(0).column(index).has_dictionary_page
        for index in (0, 1)
    ] == [False, True]
    assert parquet_file.read().to_pylist() == [{"amount": 1.5, "mode": "M"}] * 500
