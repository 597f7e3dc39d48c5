"""Saving and loading fitted model parameters, so that new corpora can be scored without refitting."""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from holdfast.llm import arrays
from holdfast.sources.sinks import write_parquet

# A numeric array of any shape, or an Arrow string array.
Parameter = np.ndarray | pa.Array


def save_parameters(spark: SparkSession, path: str, **parameters: Parameter) -> None:
    """Write arrays of bounded size as a single Parquet row, with a struct column of `values` and `shape` for each."""
    write_parquet(
        spark.createDataFrame(
            pa.table(
                {
                    name: _serialize_parameter(value)
                    for name, value in parameters.items()
                }
            )
        ),
        path,
    )


def load_parameters(spark: SparkSession, path: str) -> dict[str, Parameter]:
    """Load the parameters written by `save_parameters`. The round trip is lossless."""
    table = spark.read.parquet(path).toArrow()
    return {name: _deserialize_parameter(table[name][0]) for name in table.column_names}


def _serialize_parameter(parameter: Parameter) -> pa.StructArray:
    is_numeric = isinstance(parameter, np.ndarray)
    values, shape = (
        (parameter.ravel(), parameter.shape)
        if is_numeric
        else (parameter, [len(parameter)])
    )
    fields = [
        arrays.to_lists(field, np.array([0, len(field)]))
        for field in (values, np.array(shape))
    ]
    return pa.StructArray.from_arrays(fields, ["values", "shape"])


def _deserialize_parameter(serialized: pa.StructScalar) -> Parameter:
    values = serialized["values"].values
    if values.type in (pa.string(), pa.large_string()):
        return values.cast(pa.string())
    return values.to_numpy().reshape(serialized["shape"].as_py())
