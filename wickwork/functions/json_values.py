"""Strict JSON parsing built on Spark's variant type.

``from_json`` cannot distinguish a missing field from a null one, nor ``5`` from ``"5"`` in a string
field. Variants preserve these distinctions, and all processing stays in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    create_map,
    inline,
    lit,
    schema_of_variant,
    struct,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from wickwork.session import configure

DOCUMENT_COLUMN = "_document"

NUMBER_START_CHARS = "-0123456789"
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection,
    which would parse each string several times. A generator acts as a barrier to this pushdown.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def with_parsed_json(df: DataFrame, text_column: str) -> DataFrame:
    """Parse ``text_column`` once, for use by ``is_json`` and ``get``.

    Spark's parser stops after the first value and would accept ``{} junk``. To detect this, the text is
    parsed as ``[text,checksum]``: it is exactly one JSON value if the checksum is the second element.
    """
    configure(df.sparkSession)
    checksum = xxhash64(text_column)
    wrapped_json = concat(
        lit("["), text_column, lit(","), checksum.cast("string"), lit("]")
    )
    parsed_df = evaluate_once(df, _pair=try_parse_json(wrapped_json))
    is_single_value = try_variant_get("_pair", "$[1]", "bigint") == checksum
    return evaluate_once(
        parsed_df, **{DOCUMENT_COLUMN: when(is_single_value, col("_pair"))}
    ).drop("_pair")


def is_json() -> Column:
    return col(DOCUMENT_COLUMN).isNotNull()


def get(path: str, data_type: str) -> Column:
    """Extract ``path`` from the parsed document; null if it is missing or can't be cast to ``data_type``."""
    return try_variant_get(DOCUMENT_COLUMN, "$[0]" + path.removeprefix("$"), data_type)


def members(*field_names: str) -> str:
    """Return a struct type that reads each named field as a variant, or as null if it is missing."""
    return "struct<" + ",".join(f"{name}:variant" for name in field_names) + ">"


def type_name(value: Column) -> Column:
    """Return a variant's JSON type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    type_names = {
        "OBJ": "object",
        "ARR": "array",
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
        "BIG": "number",
        "DEC": "number",
        "DOU": "number",
    }
    return _map_lookup(_type_code(value), type_names)


def type_name_of_text(text: Column) -> Column:
    """Infer the ``type_name`` of valid JSON text from its first character. Assumes no leading whitespace."""
    type_names = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    return _map_lookup(
        text.substr(1, 1), type_names | dict.fromkeys(NUMBER_START_CHARS, "number")
    )


def is_number_text(text: Column) -> Column:
    """Check whether valid JSON text is a number. Assumes no leading whitespace."""
    return text.substr(1, 1).isin(*NUMBER_START_CHARS)


def unquote(text: Column) -> Column:
    """Unquote and unescape a valid JSON string literal."""
    return when(text.contains("\\"), try_parse_json(text).cast("string")).otherwise(
        btrim(text, lit('"'))
    )


def is_number(value: Column) -> Column:
    return _type_code(value).isin("BIG", "DEC", "DOU")


def number(value: Column) -> Column:
    """Return a JSON number as a double; null for anything else, including quoted numbers."""
    return when(is_number(value), try_variant_get(value, "$", "double"))


def string(value: Column) -> Column:
    """Return the unescaped value of a JSON string; null for anything else."""
    return when(_type_code(value) == "STR", try_variant_get(value, "$", "string"))


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double; null unless the entire string is in decimal or scientific notation."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def _type_code(value: Column) -> Column:
    return schema_of_variant(value).substr(1, 3)


def _map_lookup(key: Column, mapping: dict[str, str]) -> Column:
    map_column = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return try_element_at(map_column, key)
