"""Order stream jobs over the landed order events, evaluated as replays of the streaming rules.

Each job writes its emitted rows as Parquet partitioned by event date, as the streaming sink
does, and returns them. ``dataloom.streaming.orders`` holds the live Structured Streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dataloom.plans.common import table
from dataloom.session import run_dir
from dataloom.streaming import orders


def _publish(spark: SparkSession, job: str, rows: DataFrame) -> DataFrame:
    path = f"{run_dir(spark, job)}/output"
    rows.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(path)
    return spark.read.schema(orders.OUTPUT_SCHEMA).parquet(path).select(*orders.OUTPUT_COLUMNS)


def order_stream_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Order events without repeated ids or late rows (ids remembered for ever)."""
    return _publish(spark, "order_stream_dedup", orders.replay_dedup(table(spark, base, "order_events")))


def order_stream_hourly_totals(spark: SparkSession, base: str) -> DataFrame:
    """Hourly count and total of first, on-time deliveries."""
    return orders.replay_hourly_totals(table(spark, base, "order_events"))


_BATCHES_SQL = """
WITH e AS (SELECT *, epoch_us(arrived_at) // 86400000000 AS b FROM order_events),
 bm AS (SELECT b, max(event_time) AS m FROM e GROUP BY b),
 wm AS (SELECT b, max(m) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS w FROM bm)
"""

ORDER_STREAM_DEDUP_SQL = _BATCHES_SQL + """,
 ok AS (SELECT e.* FROM e JOIN wm USING (b) WHERE w IS NULL OR e.event_time > w),
 pick AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY b, event_time, arrived_at, user_id,
                                       amount ASC NULLS FIRST) AS rn FROM ok)
SELECT order_id, user_id, amount, event_time,
       CAST(DATE '1970-01-01' + CAST(epoch_us(event_time) // 86400000000 AS INTEGER) AS DATE) AS event_date
FROM pick WHERE rn = 1
"""

ORDER_STREAM_HOURLY_TOTALS_SQL = _BATCHES_SQL + """,
 f AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, event_time, amount ASC NULLS FIRST, b) AS rn
       FROM e),
 ok AS (SELECT f.* FROM f JOIN wm USING (b) WHERE rn = 1 AND (w IS NULL OR f.event_time > w))
SELECT make_timestamptz(epoch_us(event_time) // 3600000000 * 3600000000) AS window_start,
       CAST(count(*) AS BIGINT) AS orders, sum(amount) AS amount_total
FROM ok GROUP BY 1
"""
