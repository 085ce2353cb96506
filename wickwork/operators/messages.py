"""Encode and decode trade messages: UTF-8 JSON objects with ``price``, ``currency``, ``ts`` and ``volume``.

Decoders preserve all input records and columns. No function in this module causes a shuffle.

Nearly all messages use the standard producer layout. These are detected with a regex and take a
fast path that extracts members as substrings, which is much cheaper than parsing. All other
messages fall back to the JSON parser. Both paths produce the same result.
"""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    from_json,
    lit,
    nullif,
    regexp_replace,
    struct,
    substring_index,
    to_json,
    try_validate_utf8,
    when,
)

from wickwork.functions import json_values as json
from wickwork.functions.times import format_iso_seconds, parse_iso_seconds
from wickwork.functions.validity import finite_or_null
from wickwork.schemas import TRADE_JSON_FIELDS

NUMERIC_MEMBERS = ("price", "volume")

# Values that can be read without a JSON parser: a string without escapes, a number that fits a double, or null.
PLAIN_VALUE_PATTERN = r'(?:"[^"\\\x00-\x1f]*+"|-?(?:0|[1-9]\d{0,30}+)(?:\.\d{1,30}+)?+(?:[eE][-+]?\d\d?+)?+|null)'
PLAIN_MESSAGE_PATTERN = (
    r"^\{"
    + ", ?".join(f'"{name}": ?{PLAIN_VALUE_PATTERN}' for name in TRADE_JSON_FIELDS)
    + r"\}\z"
)


def trade_json() -> Column:
    """Serialize a typed trade to JSON. NaN and infinity become null because JSON cannot represent them."""
    return _json_object(
        finite_or_null("price").alias("price"),
        col("currency"),
        format_iso_seconds("ts").alias("ts"),
        finite_or_null("volume").alias("volume"),
    )


def encode_trades(trades: DataFrame, keyed: bool = True) -> DataFrame:
    """Replace the four trade columns with ``record_key`` (the symbol if ``keyed``, else null) and ``record_value``."""
    return _to_message_records(
        trades, col("currency") if keyed else lit(None), trade_json()
    )


def encode_texts(texts: DataFrame) -> DataFrame:
    """Encode the output of ``decode_texts`` like ``encode_trades``, but with a null key and members as strings."""
    return _to_message_records(
        texts, lit(None), _json_object(*(col(name) for name in TRADE_JSON_FIELDS))
    )


def parse_trusted_message(message: Column, numeric_type: str = "double") -> Column:
    """Parse a message written by this library, skipping validation and leaving ``ts`` as a string."""
    return from_json(
        message.cast("string"),
        f"price {numeric_type}, currency string, ts string, volume {numeric_type}",
    )


def with_text(records: DataFrame) -> DataFrame:
    """Add ``text``: the record value as a string, or null if it is not valid UTF-8."""
    return json.evaluate_once(
        records, text=try_validate_utf8(col("record_value").cast("string"))
    )


def with_members(
    records: DataFrame, members: Sequence[str] = TRADE_JSON_FIELDS
) -> DataFrame:
    """Add ``is_object`` and a raw JSON column per member, as required by the ``member_*`` functions."""
    parsed = json.evaluate_once(
        _parse_records(records), _members=json.get("$", json.members(*members))
    )
    is_plain = col("_is_plain")
    raw_columns = {
        _raw_column_name(name): when(is_plain, _extract_raw_member(name)).otherwise(
            to_json(col("_members")[name])
        )
        for name in members
    }
    return json.evaluate_once(
        parsed, is_object=is_plain | col("_members").isNotNull(), **raw_columns
    )


def member_number(name: str) -> Column:
    """Return the member if it is a JSON number that fits a double, otherwise null. Quoted numbers yield null."""
    raw_json = col(_raw_column_name(name))
    return when(json.is_number_text(raw_json), raw_json.try_cast("double"))


def member_string(name: str) -> Column:
    """Return the unescaped member if it is a JSON string, otherwise null."""
    raw_json = col(_raw_column_name(name))
    return when(raw_json.startswith('"'), json.unquote(raw_json))


def member_text(name: str) -> Column:
    """Return the member as text: unescaped for strings, raw JSON for other types, and null if null or missing."""
    return coalesce(member_string(name), nullif(_raw_column_name(name), lit("null")))


def decode_trades(
    records: DataFrame, members: Sequence[str] = TRADE_JSON_FIELDS, coerce: bool = False
) -> DataFrame:
    """Decode the given members into typed columns and add a ``status`` column.

    A member that is missing, null or of the wrong type decodes to null without affecting the others.
    ``status`` is ``no_value``, ``bad_utf8``, ``malformed`` (not a JSON object), ``bad_field`` (a
    member has the wrong type) or ``ok``. With ``coerce``, quoted numbers are parsed as numbers,
    and a ``coerced`` column flags the affected records.
    """
    decoded = json.evaluate_once(
        with_members(records, members),
        **{name: _typed_member(name, coerce) for name in members},
    )
    status = (
        when(col("record_value").isNull(), "no_value")
        .when(col("text").isNull(), "bad_utf8")
        .when(~col("is_object"), "malformed")
        .when(
            _any_of(
                col(name).isNull() & (col(_raw_column_name(name)) != "null")
                for name in members
            ),
            "bad_field",
        )
        .otherwise("ok")
    )
    new_columns = [status.alias("status"), *members]
    if coerce:
        numeric_members = (name for name in members if name in NUMERIC_MEMBERS)
        was_quoted = _any_of(
            col(name).isNotNull() & member_string(name).isNotNull()
            for name in numeric_members
        )
        new_columns.append(was_quoted.alias("coerced"))
    return decoded.select(*records.columns, *new_columns)


def decode_texts(records: DataFrame) -> DataFrame:
    """Add the four members as strings regardless of JSON type. All are null if the value is not a JSON object."""
    return with_members(records).select(
        *records.columns, *(member_text(name).alias(name) for name in TRADE_JSON_FIELDS)
    )


def decode_any(records: DataFrame) -> DataFrame:
    """Add ``json_type`` and ``json``, the value as single-line JSON. Both are null if it is not valid JSON."""
    # Line breaks are safe to replace because valid JSON only allows them between tokens.
    single_line_json = when(
        json.is_json(), btrim(regexp_replace("text", r"[\r\n\t]", " "))
    )
    decoded = json.evaluate_once(
        _parse_records(records),
        json=when(col("_is_plain"), col("text")).otherwise(single_line_json),
    )
    return decoded.select(
        *records.columns, json.type_name_of_text(col("json")).alias("json_type"), "json"
    )


def _parse_records(records: DataFrame) -> DataFrame:
    is_plain = coalesce(col("text").rlike(PLAIN_MESSAGE_PATTERN), lit(False))
    texts = json.evaluate_once(with_text(records), _is_plain=is_plain)
    return json.with_parsed_json(
        texts.withColumn("_other", when(~col("_is_plain"), col("text"))), "_other"
    )


def _raw_column_name(name: str) -> str:
    """Return the name of the column that holds a member's raw JSON."""
    return f"_{name}_json"


def _extract_raw_member(name: str) -> Column:
    """Extract a member's raw JSON. Strings in a plain message contain no quotes, so each key matches exactly once."""
    remainder = substring_index("text", f'"{name}":', -1)
    next_members = TRADE_JSON_FIELDS[TRADE_JSON_FIELDS.index(name) + 1 :]
    return btrim(
        (
            substring_index(remainder, f'"{next_members[0]}":', 1)
            if next_members
            else remainder
        ),
        lit(" ,}"),
    )


def _typed_member(name: str, coerce: bool) -> Column:
    if name == "ts":
        return parse_iso_seconds(member_string(name))
    if name not in NUMERIC_MEMBERS:
        return member_string(name)
    if not coerce:
        return member_number(name)
    coerced = json.parse_number(member_string(name))
    return coalesce(member_number(name), when(F.abs(coerced) < math.inf, coerced))


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def _json_object(*members: Column) -> Column:
    return to_json(struct(*members), {"ignoreNullFields": "false"})


def _to_message_records(df: DataFrame, key: Column, value: Column) -> DataFrame:
    passthrough_columns = [name for name in df.columns if name not in TRADE_JSON_FIELDS]
    return df.select(
        key.cast("binary").alias("record_key"),
        value.cast("binary").alias("record_value"),
        *passthrough_columns,
    )
