"""Categorical encoders that are fitted once and can then be applied to any DataFrame."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    desc,
    isnotnull,
    lit,
    octet_length,
    raise_error,
    struct,
    when,
)

from holdfast.functions.arithmetic import decode
from holdfast.operators.joins import left_join
from holdfast.operators.ranking import top_k_per_group
from holdfast.operators.reshape import melt
from holdfast.operators.sequences import OrderedGroups
from holdfast.sources.sinks import write_parquet
from holdfast.sources.storage import (
    materialize,
    read_json_document,
    write_json_document,
)

NULL_LABEL, RARE_LABEL = "nan", "Other"

# A column's entries are inlined into the query as literals up to this size (about 300 short values).
MAX_INLINE_BYTES = 16 << 10
_BYTES_PER_ENTRY = 48
_UNSEEN_VALUES_SCHEMA = "struct<column_name: string, value: string>"


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table with the columns `column_name`, `value` and `result`.

    Columns can have any cardinality. Those whose entries fit in `MAX_INLINE_BYTES` are also held in `inline`.
    """

    entries: DataFrame
    inline: Mapping[str, Mapping[str, int]]

    @classmethod
    def of(cls, entries: DataFrame) -> Self:
        """Build a lookup table from materialized entries, collecting the small columns to the driver."""
        non_null_entries = entries.where(isnotnull("value"))
        sizes = non_null_entries.groupBy("column_name").agg(
            F.sum(octet_length("value") + _BYTES_PER_ENTRY)
        )
        inline = {
            column: {} for column, size in sizes.collect() if size <= MAX_INLINE_BYTES
        }
        for entry in non_null_entries.where(
            col("column_name").isin(list(inline))
        ).collect():
            inline[entry.column_name][entry.value] = entry.result
        return cls(entries, inline)

    def look_up(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        suffix: str,
        row_id: Sequence[str],
    ) -> DataFrame:
        """Add `<column><suffix>` with each column's lookup result. Only columns that are not inlined need a join."""
        results = {}
        for column, value in values.items():
            if column in self.inline:
                result = decode(value, self.inline[column])
            else:
                entries = self.entries.where(col("column_name") == column)
                entries = entries.select(
                    col("value").alias("_value"), col("result").alias(column + suffix)
                )
                df = left_join(
                    df.withColumn("_value", value), entries, ["_value"], row_id
                ).drop("_value")
                result = col(column + suffix)
            results[column + suffix] = result.cast(
                self.entries.schema["result"].dataType
            )
        return df.withColumns(results)


@dataclass(frozen=True)
class LabelEncoding:
    """Encodes each value as its zero-based index within its column, in code point order. Null is treated as `nan`."""

    columns: Sequence[str]
    codes: LookupTable

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit the encoding on the distinct values of `columns` in a single pass."""
        values = melt(df, columns, "string").fillna(NULL_LABEL, "value").distinct()
        numbered = (
            OrderedGroups.in_ranges(values, ["column_name"], ["value"])
            .numbered("position")
            .rows
        )
        entries = numbered.selectExpr(
            "column_name", "value", "int(position - 1) AS result"
        )
        return cls(list(columns), LookupTable.of(materialize(entries)))

    def transform(
        self, df: DataFrame, row_id: Sequence[str], unseen: int | None = None
    ) -> DataFrame:
        """Add `<column>_code`. Unseen values get the code `unseen`, or raise an error if it is None."""
        values = {
            name: coalesce(col(name).cast("string"), lit(NULL_LABEL))
            for name in self.columns
        }
        codes = {
            f"{name}_code": coalesce(
                f"{name}_code",
                _raise_unseen_value(name, value) if unseen is None else lit(unseen),
            )
            for name, value in values.items()
        }
        return self.codes.look_up(df, values, "_code", row_id).withColumns(codes)

    def save(self, path: str) -> None:
        """Save the encoding to the directory `path`."""
        spark = write_parquet(self.codes.entries, f"{path}/codes").sparkSession
        write_json_document(spark, f"{path}/columns.json", self.columns)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoding written by `save`."""
        return cls(
            read_json_document(spark, f"{path}/columns.json"),
            LookupTable.of(spark.read.parquet(f"{path}/codes")),
        )


@dataclass(frozen=True)
class TopCategoryEncoding:
    """Encodes the most frequent categories of each column and groups the rest as `Other`.

    A column is high-cardinality if it has more than `keep` distinct non-null values. `kept` holds the most
    frequent values of those columns, and `labels` holds every column's grouped values, ordered by code.
    """

    kept: Mapping[str, Sequence[str]]
    labels: Mapping[str, Sequence[str]]
    frequencies: LookupTable

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], keep: int = 10) -> Self:
        """Fit the encoding on value frequencies in a single pass, breaking ties by ascending string value."""
        melted = melt(df, columns, "string")
        counts = materialize(
            melted.groupBy("column_name", "value").agg(count("*").alias("result"))
        )
        # Null, the top `keep` values and one more are enough to detect a high-cardinality column.
        order = [isnotnull("value"), desc("result"), "value"]
        top_rows = sorted(
            top_k_per_group(counts, ["column_name"], order, keep + 2).collect(),
            key=lambda r: r.rank,
        )
        top_categories, labels = {}, {}
        for name in columns:
            top_values = [row.value for row in top_rows if row.column_name == name]
            non_null_values = [value for value in top_values if value is not None]
            if len(non_null_values) > keep:
                top_categories[name] = non_null_values[:keep]
                labels[name] = sorted({*top_categories[name], RARE_LABEL})
            else:
                labels[name] = sorted(
                    {NULL_LABEL if value is None else value for value in top_values}
                )
        return cls(top_categories, labels, LookupTable.of(counts))

    def transform(self, df: DataFrame, row_id: Sequence[str]) -> DataFrame:
        """Add `<column>_grouped` and `<column>_code`, plus `<column>_frequency` for high-cardinality columns.

        Unseen values map to `Other` in high-cardinality columns and raise an error in all other columns.
        """
        new_columns = {}
        for name, labels in self.labels.items():
            grouped = self._grouped(name)
            code = decode(
                grouped, {label: code for code, label in enumerate(labels)}
            ).cast("int")
            new_columns |= {
                f"{name}_grouped": grouped,
                f"{name}_code": coalesce(code, _raise_unseen_value(name, grouped)),
            }
        high_cardinality_columns = {
            name: col(name).cast("string") for name in self.kept
        }
        return self.frequencies.look_up(
            df, high_cardinality_columns, "_frequency", row_id
        ).withColumns(new_columns)

    def unseen(self) -> Column:
        """Return an array of (`column_name`, `value`) structs for a row's categories that `transform` cannot encode."""
        unseen_values = [
            when(
                ~self._grouped(name).isin(*labels),
                struct(lit(name), self._grouped(name)),
            ).cast(_UNSEEN_VALUES_SCHEMA)
            for name, labels in self.labels.items()
        ]
        return array_compact(
            array(*unseen_values).cast(f"array<{_UNSEEN_VALUES_SCHEMA}>")
        )

    def _grouped(self, name: str) -> Column:
        value = col(name).cast("string")
        if name in self.kept:
            return when(value.isin(*self.kept[name]), value).otherwise(RARE_LABEL)
        return coalesce(value, lit(NULL_LABEL))

    def save(self, path: str) -> None:
        """Save the labels and frequencies to the directory `path`."""
        spark = write_parquet(
            self.frequencies.entries, f"{path}/frequencies"
        ).sparkSession
        write_json_document(
            spark, f"{path}/labels.json", {"kept": self.kept, "labels": self.labels}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoding written by `save`."""
        metadata = read_json_document(spark, f"{path}/labels.json")
        return cls(
            metadata["kept"],
            metadata["labels"],
            LookupTable.of(spark.read.parquet(f"{path}/frequencies")),
        )


def _raise_unseen_value(column: str, value: Column) -> Column:
    return raise_error(
        concat(lit(f"Column {column} has a value that was never seen: "), value)
    )
