"""Format conversations for supervised training with round-trip validation, using only DataFrame functions.

Each turn is rendered, parsed back and compared with its source, and the escape level is raised until they match.
This leaves ordinary text, code and formulas unchanged while preventing content from injecting an end-of-turn
marker or another role. The complete conversation is then validated with a final parse.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    format_string,
    inline,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    raise_error,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from wickwork.functions.times import floor_div
from wickwork.llm.chat_grammar import (
    HEADINGS_TEMPLATE,
    LEVELS,
    VERBATIM,
    ChatTemplate,
    turn,
    bind_once,
)
from wickwork.llm.rows import SHUFFLE_ORDER, shuffle_order_columns
from wickwork.llm.tables import stash
from wickwork.operators.ordered import RowOrder, preceding_sum

# Sort key for null turn numbers, so that they sort first.
MIN_LONG = -(1 << 63)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = HEADINGS_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int | None = None,
    segment_bytes: int | None = None,
) -> DataFrame:
    """Return one row per ``conv_id`` with its ``formatted`` text, ``n_turns``, ``n_escaped`` and ``loss_mask``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The mask has a span
    for the text of each turn in ``loss_roles``: ``start`` and ``end`` in code points, ``start_byte`` and ``end_byte``
    in UTF-8 bytes, with exclusive ends. ``n_escaped`` counts the turns that required escaping.

    Like a document, a conversation must fit in a single row. For larger conversations, set ``segment_turns`` to
    return one row per ``segment`` of that many turn numbers; no turns are dropped. ``segment_bytes`` segments by
    size instead, regardless of turn numbering: each segment contains the turns that start within a byte range of
    that size, so only its last turn can exceed the limit. No task then has to hold a whole conversation, even if
    one accounts for most of the table. Tied turns are assigned to segments by hash and sorted as usual within each.

    Turns are ordered by ``turn`` (nulls first), then by role and text. A null role or text is treated as empty,
    duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one conversation. Invalid UTF-8
    is replaced with U+FFFD. The job fails if a formatted text does not parse back into its turns.
    """
    if segment_turns and segment_bytes:
        raise ValueError("segments go by turns or by bytes, not by both")
    df = turns.select(
        "conv_id", "turn", _sanitize_string("role"), _sanitize_string("text")
    )
    if segment_turns:
        df = df.withColumn(
            "segment", coalesce(floor(col("turn") / segment_turns), lit(0))
        )
    if segment_bytes:
        df = _assign_segments(df, template, segment_bytes)
    keys = _get_key_columns(df)

    source_turn = turn(col("role"), col("text"))
    escaped_turn = col("written")
    df = df.repartition(*keys).select(
        "*", inline(array(_escape_minimally(col("role"), col("text"), template)))
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rendered_df = df.select(
        *keys,
        "level",
        struct(
            count("*").over(window).alias("number"),
            source_turn.alias("source"),
            template.render(escaped_turn).alias("rendered"),
            when(
                col("role").isin(list(loss_roles)),
                _text_span(escaped_turn, template, window),
            ).alias("span"),
        ).alias("part"),
    )
    conversations_df = rendered_df.groupBy(*keys).agg(
        sort_array(collect_list("part")).alias("parts"),
        count_if(col("level") != VERBATIM).alias("n_escaped"),
    )

    def validate_round_trip(formatted: Column) -> Column:
        error = raise_error(
            format_string(
                "conversation %s does not parse back into its turns", "conv_id"
            )
        )
        return when(
            template.parse(formatted) == col("parts.source"), formatted
        ).otherwise(error)

    return conversations_df.select(
        *keys,
        bind_once(array_join("parts.rendered", ""), validate_round_trip).alias(
            "formatted"
        ),
        F.size("parts").cast("long").alias("n_turns"),
        "n_escaped",
        array_compact("parts.span").alias("loss_mask"),
    )


def parse_conversations(
    chats: DataFrame, template: ChatTemplate = HEADINGS_TEMPLATE
) -> DataFrame:
    """Parse each ``formatted`` text into one row per turn, e.g. to migrate stored chats to another template.

    The result has ``conv_id``, ``segment`` if present, the zero-based ``turn`` within that text, ``role``, ``text``
    and ``is_valid``. A malformed turn is marked invalid and has a null role and text. A text that is null or does
    not start with a turn produces one invalid row, and an empty text produces no rows. Rows are parsed
    independently, without a shuffle, and other columns are ignored.
    """
    keys = _get_key_columns(chats)
    invalid_placeholder = array(lit(None))
    parsed = posexplode(
        coalesce(template.parse(col("formatted")), invalid_placeholder)
    ).alias("turn", "parsed")
    return chats.select(*keys, parsed).select(
        *keys, "turn", "parsed.*", col("parsed").isNotNull().alias("is_valid")
    )


def extract_masked_texts(
    formatted: Column, loss_mask: Column, template: ChatTemplate = HEADINGS_TEMPLATE
) -> Column:
    """Return the unescaped text of each loss mask span, i.e. the model's training targets."""

    def extract_spans(data: Column) -> Column:
        spans = transform(
            loss_mask,
            lambda span: substr(
                data, span.start_byte + 1, span.end_byte - span.start_byte
            ),
        )
        return transform(
            spans, lambda escaped: template.unescaped(escaped.cast("string"))
        )

    return bind_once(formatted.cast("binary"), extract_spans)


def _get_key_columns(df: DataFrame) -> list[str]:
    return [name for name in ("conv_id", "segment") if name in df.columns]


def _assign_segments(
    df: DataFrame, template: ChatTemplate, segment_bytes: int
) -> DataFrame:
    """Add ``segment`` from the cumulative size of the rendered turns, computed over balanced ranges of the sort order."""
    escaped = _escape_minimally(col("role"), col("text"), template)
    size = bind_once(
        escaped, lambda result: octet_length(template.render(result["written"]))
    )
    turn_number = coalesce(col("turn").cast("long"), lit(MIN_LONG))
    sized_df = stash(
        df.select(
            "*",
            size.alias("size"),
            turn_number.alias("number"),
            *shuffle_order_columns(df, "role"),
        ),
        "turns",
    )
    offsets_df = RowOrder.fit(sized_df, ["conv_id"], ["number", *SHUFFLE_ORDER]).scan(
        sized_df, start=preceding_sum(col("size"))
    )
    return offsets_df.select(
        *df.columns,
        floor_div(coalesce("start", lit(0)), segment_bytes).alias("segment"),
    )


def _sanitize_string(name: str) -> Column:
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def _escape_minimally(role: Column, text: Column, template: ChatTemplate) -> Column:
    """Return the lowest escape ``level`` that round-trips, with the escaped turn as ``written``.

    The highest level always round-trips, so it is not checked.
    """

    def escape_at(level: int) -> Column:
        return struct(
            lit(level).alias("level"),
            template.escaped(role, text, level).alias("written"),
        )

    def keep_if_valid(candidate: Column) -> Column:
        return when(
            bind_once(template.render(candidate["written"]), template.parse)
            == array(turn(role, text)),
            candidate,
        )

    return coalesce(
        *(bind_once(escape_at(level), keep_if_valid) for level in LEVELS[:-1]),
        escape_at(LEVELS[-1]),
    )


def _text_span(
    escaped_turn: Column, template: ChatTemplate, window: WindowSpec
) -> Column:
    bounds = []
    for length_fn, suffix in ((length, ""), (octet_length, "_byte")):
        end = F.sum(length_fn(template.render(escaped_turn))).over(window) - length_fn(
            lit(template.closing + template.trailer)
        )
        bounds += [
            (end - length_fn(escaped_turn["text"])).alias(f"start{suffix}"),
            end.alias(f"end{suffix}"),
        ]
    return struct(*bounds)
