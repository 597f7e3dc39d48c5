"""Schema and shape transformations: rename, cast, union and unpivot."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from holdfast.functions.parsing import CONVERSIONS

_COLUMNS_PER_GROUP = 16


def standardize(
    df: DataFrame, renames: Mapping[str, str], types: Mapping[str, str]
) -> DataFrame:
    """Rename columns, then cast them to `types`. Missing columns are skipped and invalid values become null."""
    if unknown_types := set(types.values()) - set(CONVERSIONS):
        raise ValueError(
            f"Unknown column types {sorted(unknown_types)}; use {sorted(CONVERSIONS)}"
        )
    df = df.withColumnsRenamed(dict(renames))
    cast_exprs = {}
    for name, current_type in df.dtypes:
        if name in types:
            spark_type, parse = CONVERSIONS[types[name]]
            cast_exprs[name] = (
                parse(name)
                if current_type == "string"
                else col(name).try_cast(spark_type)
            )
    return df.withColumns(cast_exprs)


def with_formulas(df: DataFrame, formulas: Mapping[str, str]) -> DataFrame:
    """Add new columns from SQL expressions in one projection. An expression may reference earlier ones."""
    return df.selectExpr(
        "*", *[f"{formula} AS `{name}`" for name, formula in formulas.items()]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def melt(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into `column_name` and `value` rows, so that one aggregation covers them all."""
    id_exprs = [f"`{name}`" for name in keep]
    if not columns:
        return df.selectExpr(
            *id_exprs, "'' AS column_name", f"CAST(NULL AS {value_type}) AS value"
        ).where("false")
    value_exprs = [f"CAST(`{name}` AS {value_type}) AS `{name}`" for name in columns]
    return df.selectExpr(*id_exprs, *value_exprs).unpivot(
        list(keep), None, "column_name", "value"
    )


def batch_columns(columns: Sequence[str]) -> list[Sequence[str]]:
    """Split columns into batches small enough that Spark's generated aggregation code is still compiled."""
    return [
        columns[start : start + _COLUMNS_PER_GROUP]
        for start in range(0, len(columns), _COLUMNS_PER_GROUP)
    ]


def present(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the given columns that exist in `df`, without duplicates."""
    return [name for name in dict.fromkeys(columns) if name in df.columns]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in excluded
    ]
