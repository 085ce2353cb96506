"""Row numbering must spread a hot key (a third of the rows) across tasks and be independent of input order."""

import pytest
from pyspark.sql.functions import col, create_map, desc, lit, spark_partition_id, when

from wickwork.llm.packing import pack
from wickwork.llm.sharding import assign_shards

ROWS = 3_000
NUMBERING_CASES = {
    "shards": (lambda df: assign_shards(df, 4), ["shard", "slot"]),
    "sequences": (lambda df: pack(df, 64), ["sequence_id", "offset"]),
}


def pieces(spark, hot_value):
    """Create a skewed DataFrame in which every third row has a null id and holds ``hot_value``.

    The map column covers the case of unhashable column types.
    """
    is_hot = col("id") % 3 == 0
    return spark.range(ROWS).select(
        when(~is_hot, col("id")).alias("doc_id"),
        lit(0).alias("start"),
        lit(8).alias("length"),
        when(is_hot, hot_value).alias("value"),
        create_map(lit("a"), lit(1)).alias("more.content"),
    )


@pytest.mark.parametrize("number, place", NUMBERING_CASES.values(), ids=NUMBERING_CASES)
def test_duplicate_rows_are_spread_across_partitions(spark, number, place):
    result_pdf = (
        number(pieces(spark, lit(0)))
        .select(*place, spark_partition_id().alias("task"))
        .toPandas()
    )
    assert len(result_pdf.drop_duplicates(place)) == len(result_pdf) == ROWS
    assert result_pdf["task"].value_counts().max() < ROWS / 8


@pytest.mark.parametrize("number, place", NUMBERING_CASES.values(), ids=NUMBERING_CASES)
def test_hot_key_positions_are_independent_of_input_order(spark, number, place):
    df = pieces(spark, col("id"))
    original_result, reordered_result = (
        set(number(input_df).select("doc_id", "value", *place).collect())
        for input_df in (df, df.orderBy(desc("value")))
    )
    assert len(original_result) == ROWS and original_result == reordered_result
