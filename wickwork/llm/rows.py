"""Helpers for joining narrow results back to documents and for skew-tolerant duplicate detection."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from wickwork.operators.groups import aggregate_for_skew_join

DOCUMENT_KEY = ["doc_id", "version"]
SHUFFLE_ORDER = ["draw", "content", "serial"]


def version() -> Column:
    """Hash the text to distinguish rows with the same ``doc_id`` but different content."""
    return xxhash64("text").alias("version")


def digest(*columns: Column | str) -> Column:
    """Return a 128-bit hash to shuffle in place of large values."""
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )


def row_struct() -> Column:
    """Pack all input columns into a struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def shuffle_order_columns(df: DataFrame, *keys: str) -> list[Column]:
    """Return the ``SHUFFLE_ORDER`` columns, a pseudorandom order with no ties that can be split within a hot key.

    Rows sort by a hash of ``keys``, then by a hash of all columns except maps and variants, which are unhashable.
    The tiebreaker for identical rows may change on recomputation, so materialize the columns before use.
    """
    hashable_names = [
        name.replace("`", "``")
        for name, dtype in df.dtypes
        if not re.search(r"\b(map<|variant\b)", dtype)
    ]
    sort_keys = (
        xxhash64(*keys),
        xxhash64(*(f"`{name}`" for name in hashable_names)),
        monotonically_increasing_id(),
    )
    return [column.alias(name) for column, name in zip(sort_keys, SHUFFLE_ORDER)]


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Pack each document into a ``row`` struct and join it to ``results`` on ``DOCUMENT_KEY``.

    Results grow with the corpus and expand to many times their on-disk size, so they are never broadcast.
    """
    return docs.select("doc_id", version(), row_struct()).join(
        results.hint("merge"), DOCUMENT_KEY, how
    )


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``columns``, replacing any fields with the same name."""
    field_names = df.schema["row"].dataType.names
    projection = {name.lower(): col("row")[name].alias(name) for name in field_names}
    projection |= {name: column.alias(name) for name, column in columns.items()}
    return df.select(*projection.values())


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return rows whose ``keys`` occur more than once, along with their group's ``aggregates``.

    Unlike a window function, this pre-aggregates hot keys before the shuffle and lets Spark split the skewed join.
    """
    groups = aggregate_for_skew_join(df, keys, _members=count("*"), **aggregates)
    return df.join(
        groups.filter(col("_members") > 1).drop("_members").hint("merge"), list(keys)
    )


def find_later_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose ``keys`` also occur at a smaller ``place``, adding the minimum ``place`` as ``earliest``."""
    return find_duplicate_rows(df, keys, earliest=F.min("place")).filter(
        col("place") != col("earliest")
    )
