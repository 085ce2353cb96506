"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from wickwork.functions.times import MINUTE
from wickwork.operators import candle_views, feed, indicators, messages
from wickwork.operators.candles import PRICE_COLUMNS, symbol_candles
from wickwork.operators.groups import aggregate_for_skew_join
from wickwork.plans import audits, market, quality
from wickwork.plans.feed import PARSE_TASKS_KEY, normalize_lenient
from wickwork.sources.tables import read_table, table_path
from wickwork.sources.topics import ArchiveTopic


def explain_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def steps(df, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", explain_plan(df), re.MULTILINE))


def test_ingest_parses_each_frame_once_without_shuffle_or_python_udf(spark, sample_dir):
    trades = feed.normalize_frames(read_table(spark, sample_dir, "feed_frames")).filter(
        "price > 1 AND currency = 'A'"
    )
    published = messages.encode_trades(trades)
    assert explain_plan(published).count("parseJson") == 1
    assert steps(published, "Exchange") == 0 and "Python" not in explain_plan(published)


def test_single_frame_file_is_repartitioned_for_parsing_unless_disabled(
    spark, sample_dir
):
    session = spark.newSession()
    assert (
        normalize_lenient(session, sample_dir)
        .select(spark_partition_id())
        .distinct()
        .count()
        == 4
    )
    session.conf.set(PARSE_TASKS_KEY, 0)
    assert steps(normalize_lenient(session, sample_dir), "Exchange") == 0


def test_filters_on_decoded_fields_do_not_repeat_parsing(spark, sample_dir):
    decoded = messages.decode_trades(
        read_table(spark, sample_dir, "topic_records"), ["price"]
    )
    plan = explain_plan(
        decoded.filter((col("price") > 1) & (col("status") == "ok")).select("price")
    )
    assert plan.count("parseJson") == plan.count("RLIKE") == 1


def test_archive_topic_filter_is_pushed_down_to_scan(spark, sample_dir):
    records = (
        ArchiveTopic(table_path(sample_dir, "topic_records"), "input")
        .read(spark)
        .select("record_offset")
    )
    assert re.search(r"PushedFilters: .*EqualTo\(topic,input\)", explain_plan(records))
    assert "record_value" not in explain_plan(records)


def test_candles_use_hash_aggregation_with_column_pruning_and_filter_pushdown(
    spark, sample_dir
):
    candles = symbol_candles(read_table(spark, sample_dir, "trades"), MINUTE).select(
        *PRICE_COLUMNS
    )
    assert (
        steps(candles, "HashAggregate"),
        steps(candles, "Sort"),
        steps(candles, "SortAggregate"),
    ) == (4, 0, 0)
    assert "GreaterThan(price,0.0)" in explain_plan(candles)
    assert (
        "ReadSchema: struct<trade_id:bigint,ts:timestamp,price:double,currency:string>"
        in explain_plan(candles)
    )


def test_top_movers_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert (
        steps(
            candle_views.top_movers(read_table(spark, sample_dir, "trades")),
            "WindowGroupLimit",
        )
        == 2
    )


def test_smoothing_reuses_upstream_window_partitioning(spark, sample_dir):
    candles = symbol_candles(read_table(spark, sample_dir, "trades"), MINUTE)
    result = indicators.rsi_atr(candles)
    assert steps(result, "Exchange") == steps(candles, "Exchange") + 1
    assert re.findall(r"hashpartitioning\((\w+)#\d+, \d+\)", explain_plan(result)) == [
        "currency"
    ]


@pytest.mark.parametrize(
    "job",
    [
        market.max_drawdown,
        market.order_flow_by_tick,
        market.price_spike_trades,
        quality.late_trades_audit,
        audits.topic_offset_gaps,
    ],
)
def test_row_level_windows_are_partitioned_by_slice(spark, sample_dir, job):
    plan = explain_plan(job(spark, sample_dir))
    assert re.search(r"Arguments: .*direct_shuffle_partition_id\(_slice", plan)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_joining_hot_key_to_its_aggregate_uses_skew_join(spark):
    session = spark.newSession()
    for key, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "16k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    df = session.range(0, 60_000, 1, 8).withColumn(
        "key", when(col("id") % 3 > 0, 0).otherwise(col("id"))
    )
    joined = df.join(aggregate_for_skew_join(df, ["key"], lowest=F.min("id")), "key")
    assert (
        len(joined.collect()) == 60_000
        and "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    )
