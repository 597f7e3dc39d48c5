"""Consolidate loan sources with different schemas into one typed table with one row per loan."""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from holdfast.functions.arithmetic import decode
from holdfast.operators.profiling import quality_report
from holdfast.operators.ranking import keep_first_per_key
from holdfast.operators.reshape import union_by_name, standardize
from holdfast.plans.loans.config import (
    DEFAULT_CONFIG,
    CollectionsConfig,
    ConsolidationSettings,
    Source,
)
from holdfast.sources.csv_files import read_csv_by_name
from holdfast.sources.database import read_sql
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.sinks import write_csv, write_parquet
from holdfast.sources.storage import fingerprint, materialize, write_json_document
from holdfast.sources.tables import (
    Inputs,
    nan_to_null,
    read_parquet,
    read_table,
    compute_table_fingerprints,
)

log = logging.getLogger(__name__)

OUTPUT_FORMATS = ("parquet", "csv")


def _read(spark: SparkSession, inputs: Inputs, source: Source) -> DataFrame:
    match source.type:
        case "table":
            return read_table(
                spark, inputs, source.path, optional=SCHEMAS[source.path].names
            )
        case "parquet":
            return read_parquet(spark, source.path)
        case "csv":
            schema = StructType.fromDDL(source.schema) if source.schema else None
            return nan_to_null(
                read_csv_by_name(spark, source.path, schema, encoding=source.encoding)
            )
        case "sql":
            df = read_sql(
                spark,
                source.path,
                source.query,
                source.partition_column,
                options=source.options,
            )
            return nan_to_null(df)
    raise ValueError(
        f"Source {source.name} has the unknown type {source.type!r}; use table, parquet, csv or sql"
    )


def source_fingerprint(spark: SparkSession, inputs: Inputs, source: Source) -> list:
    """Return a fingerprint of a source's files for change detection. Changes in database sources aren't detected."""
    if source.type == "table":
        return compute_table_fingerprints(spark, inputs, source.path)
    return [] if source.type == "sql" else fingerprint(spark, source.path)


def load_sources(
    spark: SparkSession, inputs: Inputs, settings: ConsolidationSettings
) -> dict[str, DataFrame]:
    """Load each source with standard column names and types, adding `data_source` and `load_timestamp`."""
    loaded_at = lit(datetime.now(UTC))
    return {
        source.name: standardize(
            _read(spark, inputs, source), source.renames, settings.types
        ).withColumns({"data_source": lit(source.name), "load_timestamp": loaded_at})
        for source in settings.sources
    }


def source_quality(
    sources: Mapping[str, DataFrame], settings: ConsolidationSettings
) -> DataFrame:
    """Build a data quality report per source, excluding the row order column, which would make every row distinct."""
    return union_by_name(
        quality_report(loans.drop(settings.order)).select(
            lit(name).alias("data_source"), "*"
        )
        for name, loans in sources.items()
    )


def consolidate(
    sources: Mapping[str, DataFrame], settings: ConsolidationSettings
) -> DataFrame:
    """Union the sources and deduplicate to one row per loan. Nulls in that row aren't filled from its duplicates."""
    loans = union_by_name(sources.values())
    order_by = [
        decode("data_source", {name: priority for priority, name in enumerate(sources)})
    ]
    if settings.order in loans.columns:
        order_by.append(col(settings.order))
    if any(settings.order not in source.columns for source in sources.values()):
        # A source without the order column has no defined row order, so use a row hash as a deterministic tiebreaker.
        order_by.append(xxhash64(*loans.drop("load_timestamp").columns))
    key_cols = [name for name in settings.key if name in loans.columns]
    return keep_first_per_key(loans, key_cols, order_by) if key_cols else loans


def read_loans(
    spark: SparkSession, inputs: Inputs, config: CollectionsConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Read and consolidate loans directly from the sources."""
    return consolidate(
        load_sources(spark, inputs, config.consolidation), config.consolidation
    )


def write_consolidated(
    spark: SparkSession, inputs: Inputs, settings: ConsolidationSettings, path: str
) -> None:
    """Write the consolidated loans, with a report of each source's data quality and the number of duplicates removed.

    Downstream steps need the column types, so Parquet is always written; the `csv` format adds an export. CSV and
    database sources are materialized once, so the report and the table are built from the same rows.
    """
    if settings.output_format not in OUTPUT_FORMATS:
        raise ValueError(
            f"Unsupported output format {settings.output_format!r}; use one of {OUTPUT_FORMATS}"
        )
    sources = load_sources(spark, inputs, settings)
    for source in settings.sources:
        if source.type in ("csv", "sql"):
            sources[source.name] = materialize(sources[source.name])
    quality_metrics = {
        row.data_source: {
            name: row[name]
            for name in ("total_records", "duplicate_records", "quality_score")
        }
        for row in source_quality(sources, settings).collect()
    }
    log.info("Quality of the sources: %s", quality_metrics)
    loans = write_parquet(consolidate(sources, settings), path)
    if settings.output_format == "csv":
        write_csv(loans, f"{path}_csv")
    duplicate_count = (
        sum(metrics["total_records"] for metrics in quality_metrics.values())
        - loans.count()
    )
    log.info("Removed %d duplicate loans", duplicate_count)
    write_json_document(
        spark,
        f"{path}_report.json",
        {"sources": quality_metrics, "duplicates_removed": duplicate_count},
    )


def loan_source_quality(
    spark: SparkSession, inputs: Inputs, config: CollectionsConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report missing values per column, duplicate records and a quality score for each source before consolidation."""
    return source_quality(
        load_sources(spark, inputs, config.consolidation), config.consolidation
    )
