"""Field extraction from untrusted JSON strings.

Spark's built-in parsers don't fit this use. `from_json` accepts trailing text and can't distinguish `85` from `"85"`
or a missing key from a null value; the variant parser rejects duplicate keys and normalizes numbers and key order.
Instead, a small Arrow UDF parses each document once, and all remaining logic uses native Spark expressions.
"""

import json
from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from holdfast.functions.arithmetic import ColumnLike

Path = Sequence[str | int]

_FIELD_SCHEMA = (
    StructType()
    .add("kind", StringType())
    .add("text", StringType())
    .add("strings", ArrayType(StringType()))
)
_ARROW_FIELD_TYPE = pa.struct(
    {"kind": pa.string(), "text": pa.string(), "strings": pa.list_(pa.string())}
)
_JSON_TYPE_NAMES = {
    bool: "boolean",
    int: "integer",
    float: "real",
    list: "list",
    dict: "object",
}


def extract_json_fields(document: ColumnLike, paths: Mapping[str, Path]) -> Column:
    """Return a struct with one field per named path, or null unless the input is exactly one JSON object.

    A field is null if its path doesn't exist. Otherwise it has a `kind` (string, integer, real, boolean,
    list, object or null) and a `text`: strings verbatim, other values as compact JSON. For a list, `strings`
    holds its string elements. For duplicate keys, the last value is used.
    """
    field_paths = list(paths.values())
    arrow_type = pa.struct({name: _ARROW_FIELD_TYPE for name in paths})

    @arrow_udf(StructType([StructField(name, _FIELD_SCHEMA) for name in paths]))
    def read_fields(texts: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(parse_constant=_reject_json_constant)
        return pa.array(
            [_read(decoder, text, field_paths) for text in texts.to_pylist()],
            arrow_type,
        )

    # Mark the UDF as nondeterministic so that a filter on the result doesn't make Spark parse each document again.
    return read_fields.asNondeterministic()(document)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _read(
    decoder: json.JSONDecoder, text: str | None, paths: Sequence[Path]
) -> tuple | None:
    try:
        document = decoder.decode(text or "")
        return (
            tuple([_extract_field(document, path) for path in paths])
            if isinstance(document, dict)
            else None
        )
    except (ValueError, RecursionError):
        return None


def _extract_field(value: Any, path: Path) -> tuple | None:
    for segment in path:
        container_type = list if isinstance(segment, int) else dict
        if not isinstance(value, container_type) or segment not in (
            range(len(value)) if container_type is list else value
        ):
            return None
        value = value[segment]
    if isinstance(value, str):
        return "string", _encode_utf8(value), None
    if value is None:
        return "null", None, None
    strings = (
        [_encode_utf8(item) for item in value if isinstance(item, str)]
        if isinstance(value, list)
        else None
    )
    return (
        _JSON_TYPE_NAMES[type(value)],
        _encode_utf8(json.dumps(value, ensure_ascii=False, separators=(",", ":"))),
        strings,
    )


def _encode_utf8(text: str) -> bytes:
    """Encode as UTF-8, replacing lone surrogates with `?`. JSON allows them, but UTF-8 can't represent them."""
    return text.encode(errors="replace")
