"""Column expressions and DataFrame transformations shared by the corpus operators."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    regexp_count,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.llm.arrays import SLICE_BYTES, slice_batches

SPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]"
WORD_PATTERN = f"{NON_SPACE_PATTERN}+"

# Session config for the maximum number of fixed-width rows that an operator may broadcast.
MAX_BROADCAST_ROWS_KEY = "spark.holdfast.maxBroadcastRows"
_DEFAULT_MAX_BROADCAST_ROWS = 500_000

# Spark ends a batch after the row that exceeds this limit, so leave headroom for most batches to fit in one slice.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_ARROW_BATCH_BYTES = SLICE_BYTES * 15 // 16

Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inlining it in a lambda would re-evaluate it for every element."""
    return transform(array(value), body)[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing existing columns with the same names.

    Expanding the struct through a generator prevents Spark from inlining the expression into downstream filters.
    """
    fields = inline(array(struct_col))
    field_names = df.select(fields).columns
    other_cols = [
        f"`{name.replace('`', '``')}`" for name in df.drop(*field_names).columns
    ]
    return df.select(*other_cols, fields)


def with_kernel_columns(
    df: DataFrame,
    input_col: Column,
    kernel: Kernel,
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns computed by applying `kernel` to `input_col` in slices of about `slice_bytes`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = list(to_arrow_schema(schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches, slice_bytes):
            columns = [
                pa.array(values).cast(field.type)
                for values, field in zip(kernel(batch), fields)
            ]
            yield pa.StructArray.from_arrays(columns, fields=fields)

    _limit_arrow_batch_size(df.sparkSession)
    return with_struct_fields(df, arrow_udf(apply_kernel, schema)(input_col))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with batches limited to a few megabytes by default."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def sum_over_partitions(
    df: DataFrame,
    get_terms: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum a fixed-shape matrix over a DataFrame. `get_terms` yields `(matrix row, values to add)` pairs for a batch.

    Each task pre-aggregates its partition, so it shuffles at most one matrix and the driver collects only the total.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(shape[1]))
        for batch in slice_batches(batches):
            for row, values in get_terms(batch):
                partial_sums[row] += values
        for row, values in partial_sums.items():
            nonzero = np.flatnonzero(values)
            yield pa.record_batch(
                {"cell": row * shape[1] + nonzero, "value": values[nonzero]}
            )

    cells = (
        map_batches(df, sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    return total


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the configured limit; otherwise joins shuffle the DataFrame.

    The DataFrame should be materialized and have only a few fixed-width columns.
    """
    max_rows = int(
        materialized_df.sparkSession.conf.get(
            MAX_BROADCAST_ROWS_KEY, str(_DEFAULT_MAX_BROADCAST_ROWS)
        )
    )
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already configures it.

    Each task holds several off-heap copies of its batch, which Spark can neither track nor spill.
    """
    if not spark.conf.get(ARROW_BATCH_BYTES_KEY, None):
        spark.conf.set(ARROW_BATCH_BYTES_KEY, _DEFAULT_ARROW_BATCH_BYTES)
