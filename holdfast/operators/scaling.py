"""Linear feature scaling that is fitted once and can be applied to any DataFrame."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import chain
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.reshape import batch_columns, with_formulas
from holdfast.session import run_concurrently, tune_for_wide_rows
from holdfast.sources.storage import read_json_document, write_json_document


@dataclass(frozen=True)
class Scaler:
    """Scale each column as `(value - offset) / spread`. Zero-variance columns map to `constant`; nulls stay null."""

    offsets: Mapping[str, float | None]
    spreads: Mapping[str, float | None]
    constant: float | None

    @classmethod
    def standard(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        sample: bool = False,
        constant: float | None = 0.0,
    ) -> Self:
        """Fit a scaler using each column's mean and its population or sample standard deviation."""
        stddev_fn = "stddev_samp" if sample else "stddev_pop"
        return cls._fit(
            df, columns, lambda value: f"avg({value}), {stddev_fn}({value})", constant
        )

    @classmethod
    def min_max(
        cls, df: DataFrame, columns: Sequence[str], constant: float | None = None
    ) -> Self:
        """Fit a scaler using each column's minimum and range."""
        return cls._fit(
            df,
            columns,
            lambda value: f"min({value}), max({value}) - min({value})",
            constant,
        )

    @classmethod
    def _fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        build_stats_sql: Callable[[str], str],
        constant: float | None,
    ) -> Self:
        value_exprs = [f"double(`{name}`)" for name in columns]
        agg_exprs = [
            f"struct({build_stats_sql(value)}, min({value}) < max({value}))"
            for value in value_exprs
        ]
        tune_for_wide_rows(df.sparkSession)
        rows = run_concurrently(
            df.sparkSession,
            [df.selectExpr(*batch).first for batch in batch_columns(agg_exprs)],
        )
        stats = dict(zip(columns, chain.from_iterable(rows)))
        return cls(
            {name: offset for name, (offset, _, _) in stats.items()},
            {
                name: spread if has_variance else None
                for name, (_, spread, has_variance) in stats.items()
            },
            constant,
        )

    def formula(self, name: str, value: str | None = None) -> str:
        """Return SQL that applies column `name`'s scaling to that column, or to the SQL expression `value`."""
        value = value or f"`{name}`"
        if self.spreads[name]:
            return f"({value} - {self.offsets[name]!r}D) / {self.spreads[name]!r}D"
        return (
            "double(NULL)"
            if self.constant is None
            else f"nvl2({value}, {self.constant!r}D, NULL)"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `<column>_scaled` for every fitted column."""
        return with_formulas(
            df, {f"{name}_scaled": self.formula(name) for name in self.offsets}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted parameters to a JSON file."""
        write_json_document(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a scaler written by `save`."""
        return cls(**read_json_document(spark, path))
