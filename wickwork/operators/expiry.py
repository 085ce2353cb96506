"""Key retention for compacted tables, which would otherwise store every key indefinitely."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, lit, try_element_at, when

from wickwork.operators.topic_log import is_expired


@dataclass(frozen=True)
class ExpiryPolicy:
    """Expire keys whose latest record is older than the topic's ``retention_ms``, as measured by ``clock``.

    Expired and deleted keys leave a tombstone so that a late-arriving older record cannot restore them.
    ``remember`` is the tombstone retention period, measured from the record timestamp; None keeps them indefinitely.
    Both public methods expect the latest record for each key.
    """

    retention_ms: Mapping[str, int] = field(default_factory=dict)
    remember: timedelta | None = None
    clock: Callable[[], datetime] = lambda: datetime.now(timezone.utc)

    def live(self, latest: DataFrame) -> DataFrame:
        """Return records that are neither expired nor deleted, whether or not the table has been purged."""
        return self._emptied(latest).dropna(subset="record_value")

    def purged(self, latest: DataFrame) -> DataFrame:
        """Return the records to retain: ``live`` records and tombstones within the ``remember`` period."""
        if self.remember is None:
            return self._emptied(latest)
        is_recent = col("record_ts") >= lit(self.clock() - self.remember)
        return self._emptied(latest).filter(col("record_value").isNotNull() | is_recent)

    def _emptied(self, latest: DataFrame) -> DataFrame:
        retention_map = from_json(
            lit(json.dumps(dict(self.retention_ms))), "map<string, bigint>"
        )
        value = when(is_expired("record_ts", self.clock()), None).otherwise(
            col("record_value")
        )
        with_retention = latest.withColumn(
            "retention_ms", try_element_at(retention_map, col("topic"))
        )
        return with_retention.withColumn("record_value", value).select(*latest.columns)


def retention_by_topic(settings: DataFrame) -> dict[str, int]:
    """Return ``retention_ms`` for each topic with a retention limit. ``settings`` has one row per topic."""
    return dict(
        settings.filter(col("retention_ms") > 0)
        .select("topic", "retention_ms")
        .collect()
    )
