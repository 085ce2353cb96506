"""Parse raw feed frames into trades, recording a rejection reason for invalid input.

A frame is a JSON string such as ``{"data":[{"p":12.5,"s":"ZORVQ","t":1709000000123,"v":3}]}``.
Parsing requires no shuffle, and each frame is parsed once.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    lit,
    nullif,
    posexplode_outer,
    timestamp_seconds,
    to_json,
    transform,
    try_variant_get,
    when,
)

from wickwork.functions import json_values as json
from wickwork.schemas import SOURCE_ORDER_COLUMNS, TRADE_JSON_FIELDS

# JSON fields of a raw trade: price, symbol, epoch milliseconds, volume.
RAW_MEMBERS = ("p", "s", "t", "v")

# Epoch milliseconds at the start of year 1 and of year 10000.
FIRST_MILLIS = -62_135_596_800_000
END_MILLIS = 253_402_300_800_000

WHOLE_FRAME_POS = -1

# Sort keys for trades in the feed: by captured frame ID or by source topic record.
FEED_ORDER = ("frame_id", "pos")
TOPIC_ORDER = (*SOURCE_ORDER_COLUMNS, "pos")


def get_order_columns(frames: DataFrame) -> tuple[str, ...]:
    """Return the columns that order the trades in ``frames`` or any DataFrame derived from it."""
    return FEED_ORDER if "frame_id" in frames.columns else TOPIC_ORDER


def profile(frames: DataFrame) -> DataFrame:
    """Add ``is_json`` and ``elements``, the length of the frame's ``data`` array (null if there is none)."""
    element_count = array_size("elements").alias("elements")
    return _with_elements(frames, "s").select(
        *frames.columns, json.is_json().alias("is_json"), element_count
    )


def sightings(frames: DataFrame) -> DataFrame:
    """Return the frame metadata and ``symbol`` for every element that has a symbol, including invalid trades."""
    elements = _with_elements(frames, "s").select(
        *frames.drop("frame").columns, inline("elements")
    )
    return (
        json.evaluate_once(elements, symbol=json.string(col("s")))
        .drop("s")
        .dropna(subset="symbol")
    )


def classify_elements(frames: DataFrame, strict: bool = False) -> DataFrame:
    """Validate frames, returning one row per array element and one row with ``pos`` -1 per rejected frame.

    ``reason`` is null for accepted trades. An element is invalid if it is not an object or its ``t``
    is not a valid timestamp, and all later elements in the frame are then rejected too. Missing fields
    default to 0, '' or the epoch; with ``strict``, they invalidate the element. Null or wrongly typed
    values become null.
    """
    metadata_columns = frames.drop("frame").columns
    parsed = _with_elements(frames, *RAW_MEMBERS)
    validated = json.evaluate_once(
        parsed,
        faults=transform(
            "elements", lambda element: _element_reject_reason(element, strict)
        ),
    )
    first_invalid = array_position(
        transform("faults", lambda error: error.isNotNull()), True
    )
    validated = json.evaluate_once(
        validated,
        first_bad_pos=nullif(first_invalid - 1, lit(-1)).cast("int"),
        frame_fault=_frame_reject_reason(strict),
    )

    raw_elements = when(
        col("first_bad_pos").isNotNull(), json.get("$.data", "array<variant>")
    ).otherwise(array())
    exploded = validated.select(
        *metadata_columns,
        "first_bad_pos",
        "frame_fault",
        when(col("frame_fault").isNotNull(), col("frame")).alias("frame"),
        posexplode_outer(
            arrays_zip("elements", "faults", raw_elements.alias("originals"))
        ).alias("pos", "item"),
    ).filter(col("pos").isNotNull() | col("frame_fault").isNotNull())

    element = col("item.elements")
    error = col("item.faults")
    reason = when(col("pos") > col("first_bad_pos"), "after_bad_trade").otherwise(error)
    millis = coalesce(try_variant_get(element["t"], "$", "double"), lit(0.0))
    return exploded.select(
        *metadata_columns,
        coalesce("pos", lit(WHOLE_FRAME_POS)).alias("pos"),
        coalesce("frame_fault", reason).alias("reason"),
        coalesce("frame", when(reason.isNotNull(), to_json("item.originals"))).alias(
            "raw"
        ),
        "first_bad_pos",
        (col("pos").isNotNull() & error.isNull()).alias("is_good"),
        when(element["p"].isNull(), 0.0)
        .otherwise(json.number(element["p"]))
        .alias("price"),
        when(element["s"].isNull(), "")
        .otherwise(json.string(element["s"]))
        .alias("currency"),
        when(error.isNull(), timestamp_seconds(floor(millis / 1000))).alias("ts"),
        when(element["v"].isNull(), 0.0)
        .otherwise(json.number(element["v"]))
        .alias("volume"),
    )


def accepted(classified: DataFrame, salvage: bool = False) -> DataFrame:
    """Return accepted trades. With ``salvage``, include valid trades that follow an invalid one in their frame."""
    is_accepted = col("is_good") if salvage else col("reason").isNull()
    return classified.filter(is_accepted).drop(
        "reason", "raw", "first_bad_pos", "is_good"
    )


def rejected(classified: DataFrame, salvage: bool = False) -> DataFrame:
    """Return the rows excluded by ``accepted``, with the rejection reason and original JSON."""
    is_rejected = ~col("is_good") if salvage else col("reason").isNotNull()
    return classified.filter(is_rejected).select(
        *get_order_columns(classified), "reason", "raw"
    )


def salvageable_trades(classified: DataFrame) -> DataFrame:
    """Return valid trades that were rejected only because they follow an invalid one in their frame."""
    salvageable = classified.filter(
        col("is_good") & (col("pos") > col("first_bad_pos"))
    )
    return salvageable.select(
        *get_order_columns(classified), "first_bad_pos", *TRADE_JSON_FIELDS
    )


def normalize_frames(
    frames: DataFrame, strict: bool = False, salvage: bool = False
) -> DataFrame:
    """Parse ``frames`` into trades with frame metadata, ``pos``, ``price``, ``currency``, ``ts`` and ``volume``."""
    return accepted(classify_elements(frames, strict), salvage)


def watched(trades: DataFrame, watchlist: DataFrame | Iterable[str]) -> DataFrame:
    """Filter trades by exact match against a list of symbols or a DataFrame's ``symbol`` column."""
    if isinstance(watchlist, DataFrame):
        return trades.join(
            watchlist.select(col("symbol").alias("currency")), "currency", "left_semi"
        )
    return trades.filter(col("currency").isin(list(watchlist)))


def _with_elements(frames: DataFrame, *fields: str) -> DataFrame:
    """Add ``elements``, the frame's parsed ``data`` array (null if there is none).

    Each element contains the given fields as variants. Non-object elements are null.
    """
    parsed = json.with_parsed_json(frames, "frame")
    return json.evaluate_once(
        parsed, elements=json.get("$.data", f"array<{json.members(*fields)}>")
    )


def _element_reject_reason(element: Column, strict: bool) -> Column:
    reason = when(element.isNull(), "not_object")
    if strict:
        has_missing_field = greatest(
            *(element[field].isNull() for field in RAW_MEMBERS)
        )
        reason = reason.when(has_missing_field, "missing_member")
    else:
        reason = reason.when(element["t"].isNull(), None)
    millis = try_variant_get(element["t"], "$", "double")
    reason = reason.when(~json.is_number(element["t"]), "t_not_number")
    return reason.when(
        (millis < FIRST_MILLIS) | (millis >= END_MILLIS), "t_out_of_range"
    )


def _frame_reject_reason(strict: bool) -> Column:
    reason = when(~json.is_json(), "malformed_frame")
    if strict:
        reason = reason.when(
            col("elements").isNull() & json.get("$.data", "variant").isNotNull(),
            "data_not_array",
        )
    return reason
