"""Streaming ingestion of feed frames as trade messages. Invalid input goes to ``rejects`` without failing the query.

Frames come from either a ``stream_frames`` stream, ordered by ``frame_id``, or a topic. A topic is read from its
earliest offset, deduplicated, and ordered by ``source_partition`` and ``source_offset``.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from wickwork.operators import feed
from wickwork.operators.messages import encode_trades, trade_json
from wickwork.session import cached
from wickwork.sources.frames import records_to_frames
from wickwork.sources.topics import Topic
from wickwork.streaming.copies import make_batch_deduplicator
from wickwork.streaming.publisher import Publisher
from wickwork.workspace import Running, Workspace

FrameSource = DataFrame | Topic


def get_feed_order_columns(frames: FrameSource) -> tuple[str, ...]:
    return (
        feed.get_order_columns(frames)
        if isinstance(frames, DataFrame)
        else feed.TOPIC_ORDER
    )


def start_ingest(
    frames: FrameSource,
    destination: Topic,
    work: Workspace,
    watchlist: DataFrame | Iterable[str] | None = None,
    salvage: bool = False,
    also: Callable[[DataFrame, int], None] | None = None,
) -> Running:
    """Publish each trade as a JSON message keyed by its symbol, in feed order. The output is the delivery report.

    The ``also`` callback receives each batch's trades and batch ID, so it can reuse them without reparsing the frames.
    """
    if not isinstance(frames, DataFrame) and frames.identity(
        work.spark
    ) == destination.identity(work.spark):
        raise ValueError(
            "trades can't be published to the topic that their frames come from"
        )
    publisher = Publisher(destination, get_feed_order_columns(frames), work)
    publisher.require_own_topic("ingest")
    if watchlist is not None and not isinstance(watchlist, DataFrame):
        watchlist = list(watchlist)

    def publish_batch(trades: DataFrame, batch_id: int) -> None:
        if watchlist is not None:
            trades = feed.watched(trades, watchlist)
        publisher.send(encode_trades(trades), batch_id)
        if also:
            also(trades, batch_id)

    return _start_foreach_trade_batch(
        frames, work, "ingest", publish_batch, salvage=salvage
    ).reading(publisher.deliveries)


def start_json_lines(
    frames: FrameSource, work: Workspace, strict: bool = True, prefix: str = ""
) -> Running:
    """Write each trade as one line of JSON, with ``prefix`` prepended, to the text files in ``lines``."""
    lines = work.table("lines", "text")

    def write_batch(trades: DataFrame, batch_id: int) -> None:
        lines.append(
            trades.select(concat(lit(prefix), trade_json()).alias("value")), batch_id
        )

    return _start_foreach_trade_batch(
        frames, work, "lines", write_batch, strict
    ).reading(lambda: lines.read("value string"))


def _start_foreach_trade_batch(
    frames: FrameSource,
    work: Workspace,
    query_name: str,
    handler: Callable[[DataFrame, int], None],
    strict: bool = False,
    salvage: bool = False,
) -> Running:
    """Parse each batch once, write invalid input to ``rejects``, and pass the accepted trades to ``handler``."""
    rejects = work.table("rejects")
    frame_order_columns = get_feed_order_columns(frames)[:-1]

    def parse_frames(raw_frames: DataFrame) -> DataFrame:
        return feed.classify_elements(
            raw_frames.select(
                *frame_order_columns, col("received_at").alias("record_ts"), "frame"
            ),
            strict,
        )

    def route_batch(classified: DataFrame, batch_id: int) -> None:
        with cached(classified):
            rejects.append(feed.rejected(classified, salvage), batch_id)
            handler(feed.accepted(classified, salvage), batch_id)

    if isinstance(frames, DataFrame):
        return work.each_batch(parse_frames(frames), query_name, route_batch)
    deduplicate = make_batch_deduplicator(frames, work)

    def process_topic_batch(records: DataFrame, batch_id: int) -> None:
        route_batch(
            parse_frames(records_to_frames(deduplicate(records, batch_id))), batch_id
        )

    return work.each_batch(frames.stream(work.spark), query_name, process_topic_batch)
