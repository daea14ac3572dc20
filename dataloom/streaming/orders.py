"""Order event streams: deduplication under an event-time watermark, and hourly totals.

Two ways to run the same rules:

* Structured Streaming jobs (``read_order_stream``, ``dedup_orders``, ``hourly_totals_stream``,
  ``start_parquet_sink``) that read newly landed JSON files, keep state per order id, append
  to date-partitioned Parquet and resume from a checkpoint.
* Replays (``replay_dedup``, ``replay_hourly_totals``) that evaluate those rules over a landed
  history in one batch job, treating each arrival day as one micro-batch. A replay rebuilds or
  audits the stream's output without running one trigger per day.

Watermark of a micro-batch: the latest event time seen in all earlier batches minus the delay.
Rows at or before it are late and dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dataloom.functions.dates import utc_date

ORDER_EVENT_SCHEMA = "order_id string, user_id string, amount double, event_time timestamp, arrived_at timestamp"
DELAY_MINUTES = 10
OUTPUT_SCHEMA = "order_id string, user_id string, amount double, event_time timestamp, event_date date"
OUTPUT_COLUMNS = ["order_id", "user_id", "amount", "event_time", "event_date"]
# Groups in which the stream of corrections remembers orders. A checkpoint goes with the number it was started with.
ORDER_GROUPS = 256
# Sorts remembered amounts before every delivery.
BEFORE_ALL = -(1 << 63)


# ---------------------------------------------------------------- Structured Streaming

def stream_files(spark: SparkSession, path: str, schema: str, fmt: str = "json",
                 max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """New files in a folder as an unbounded table under a declared schema, in order of their modification times."""
    reader = spark.readStream.schema(schema).format(fmt).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def stream_watermark(events: DataFrame, ts: str, delay: str = f"{DELAY_MINUTES} minutes") -> DataFrame:
    """Declare the event-time bound; the stateful step that follows drops rows behind it."""
    return events.withWatermark(ts, delay)


def stream_dedup(events: DataFrame, keys: list[str], bounded: bool = True) -> DataFrame:
    """First row per key of a watermarked stream; ``bounded`` frees a key's state once the
    watermark passes it, at the price of letting an expired key through again."""
    return events.dropDuplicatesWithinWatermark(keys) if bounded else events.dropDuplicates(keys)


def read_order_stream(spark: SparkSession, path: str, schema: str = ORDER_EVENT_SCHEMA,
                      max_files_per_trigger: int | None = 1) -> DataFrame:
    """Newly landed JSON order files under ``path`` as an unbounded table (declared schema)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(path)


def dedup_orders(events: DataFrame, bounded: bool = False, delay_minutes: int = DELAY_MINUTES) -> DataFrame:
    """First row per order id with late rows dropped.

    ``bounded=False`` remembers every id for ever; ``bounded=True`` forgets an id once the
    watermark passes its event time plus the delay, so its state is freed.
    """
    watermarked = events.withWatermark("event_time", f"{delay_minutes} minutes")
    if bounded:
        deduped = watermarked.dropDuplicatesWithinWatermark(["order_id"])
    else:
        deduped = watermarked.dropDuplicates(["order_id"])
    return deduped.select("order_id", "user_id", "amount", "event_time", utc_date(F.col("event_time")).alias("event_date"))


def hourly_totals_stream(events: DataFrame, delay_minutes: int = DELAY_MINUTES) -> DataFrame:
    """Per UTC hour of event time: count and total amount of first deliveries of on-time orders.

    Each window is emitted once the watermark passes its end (append mode).
    """
    firsts = events.withWatermark("event_time", f"{delay_minutes} minutes").dropDuplicates(["order_id"])
    return (firsts.groupBy(F.window("event_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount_total"))
            .select(F.col("w.start").alias("window_start"), "orders", "amount_total"))


def start_parquet_sink(result: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = ("event_date",),
                       trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Append a streaming result to Parquet; the checkpoint lets a restart neither repeat nor lose rows.

    Rows are brought together by partition first, so a trigger writes few files. ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example ``{"processingTime": "30 seconds"}``
    or ``{"availableNow": True}``).
    """
    if partition_by:
        result = result.repartition(*partition_by)
    writer = (result.writeStream.format("parquet").outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"processingTime": "30 seconds"}))
    return writer.start()


def _follow(result: DataFrame, path: str, checkpoint: str, trigger: dict | None, state_partitions: int, partition_by: tuple[str, ...]) -> StreamingQuery:
    settings = {"spark.sql.shuffle.partitions": str(state_partitions),
                # with room for a second stateful step, Spark would judge late rows by the watermark of the batch before
                "spark.sql.streaming.statefulOperator.allowMultiple": "false"}
    conf = result.sparkSession.conf
    before = {name: conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        return start_parquet_sink(result, path, checkpoint, partition_by, trigger)
    finally:
        for name, value in before.items():
            conf.set(name, value)


def follow_orders(events: DataFrame, folder: str, trigger: dict | None = None, state_partitions: int = 8) -> StreamingQuery:
    """Start the deduplicating stream, with its sink in ``folder/orders`` and its checkpoint beside it.

    A start after a stop or crash goes on where the last one ended. ``state_partitions`` spreads the remembered ids over
    tasks; the first start fixes it.
    """
    return _follow(dedup_orders(events), f"{folder}/orders", f"{folder}/checkpoint", trigger, state_partitions, ("event_date",))


def serve_orders(events: DataFrame, folder: str, state_partitions: int = 8) -> DataFrame:
    """Run the deduplicating stream over all files that have landed, and return the orders of its sink; see ``follow_orders``."""
    follow_orders(events, folder, {"availableNow": True}, state_partitions).awaitTermination()
    return events.sparkSession.read.schema(OUTPUT_SCHEMA).parquet(f"{folder}/orders").select(*OUTPUT_COLUMNS)


def _amount_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The changes that new deliveries make to the amounts in ``state``, for all orders of one group."""
    rows = pd.concat(batches)
    if state.exists:
        ids, amounts = state.get
        known = pd.DataFrame({"order_id": ids, "arrived": BEFORE_ALL, "event": BEFORE_ALL, "amount": amounts})
        rows = pd.concat([known[["order_id", "arrived", "event", "amount"]], rows[["order_id", "arrived", "event", "amount"]]])
    rows["order"] = pd.factorize(rows["order_id"], use_na_sentinel=False)[0]
    rows = rows.sort_values(["order", "arrived", "amount", "event"]).drop_duplicates(["order", "arrived"], keep="last")
    last = rows.drop_duplicates("order", keep="last")
    state.update((last["order_id"].tolist(), last["amount"].tolist()))
    rows["old_amount"] = rows["amount"].shift()
    rows = rows[(rows["order"] == rows["order"].shift()) & (rows["old_amount"] != rows["amount"])]
    if len(rows):
        yield rows[["order_id", "arrived", "event", "old_amount", "amount"]].rename(columns={"amount": "new_amount"})


def amount_corrections(events: DataFrame) -> DataFrame:
    """A row for each delivery that changes the amount of its order, with the amounts before and after.

    Every delivery counts, however late, unless its amount is null or not a number; the first sets the amount. So an
    order's last amount is remembered for ever. Of deliveries that arrive at the same time, the largest amount counts.
    Triggers must follow the order of arrival, and deliveries of one moment come in one trigger.

    Orders are remembered in groups, as a call of Python for each order would take most of the time.
    """
    counted = events.where(F.col("amount").isNotNull() & ~F.isnan("amount")).select(
        "order_id", F.unix_micros("arrived_at").alias("arrived"), F.unix_micros("event_time").alias("event"), "amount",
        F.pmod(F.xxhash64("order_id"), F.lit(ORDER_GROUPS)).alias("order_group"))
    changes = counted.groupBy("order_group").applyInPandasWithState(
        _amount_changes, "order_id string, arrived bigint, event bigint, old_amount double, new_amount double",
        "order_ids array<string>, amounts array<double>", "append", GroupStateTimeout.NoTimeout)
    return changes.select("order_id", F.timestamp_micros("arrived").alias("corrected_at"), utc_date(F.timestamp_micros("event")).alias("event_date"),
                          "old_amount", "new_amount", (F.col("new_amount") - F.col("old_amount")).alias("change"))


def serve_corrections(events: DataFrame, folder: str, state_partitions: int = 8) -> DataFrame:
    """Run the stream of corrections over all files that have landed, and return the rows of its sink.

    The sink is ``folder/corrections`` with a checkpoint beside it, so another call goes on where the last one ended.
    """
    result = amount_corrections(events)
    _follow(result, f"{folder}/corrections", f"{folder}/corrections_checkpoint", {"availableNow": True}, state_partitions, ()).awaitTermination()
    return events.sparkSession.read.schema(result.schema).parquet(f"{folder}/corrections")


# ---------------------------------------------------------------- replays over a landed history

def _with_batch(events: DataFrame, arrival: str) -> DataFrame:
    return events.withColumn("_batch", F.unix_date(utc_date(F.col(arrival))))


def batch_watermarks(batched: DataFrame, delay_minutes: int = DELAY_MINUTES) -> DataFrame:
    """Watermark per micro-batch: latest event time of all earlier batches minus the delay.

    One row per batch, so the running maximum runs over a table as small as the number of
    arrival days.
    """
    per_batch = batched.groupBy("_batch").agg(F.max("event_time").alias("_bmax"))
    earlier = Window.orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select("_batch", (F.max("_bmax").over(earlier)
                                       - F.expr(f"INTERVAL {delay_minutes} MINUTES")).alias("_wm"))


def _on_time(events: DataFrame, arrival: str, delay_minutes: int) -> DataFrame:
    batched = _with_batch(events, arrival)
    marks = batch_watermarks(batched, delay_minutes)
    joined = batched.join(marks, "_batch", "inner")
    return joined.where(F.col("_wm").isNull() | (F.col("event_time") > F.col("_wm")))


def _row_struct() -> Column:
    return F.struct("_batch", "event_time", "arrived_at", "user_id", "amount")


def replay_dedup(events: DataFrame, arrival: str = "arrived_at", delay_minutes: int = DELAY_MINUTES) -> DataFrame:
    """The rows the unbounded deduplicating stream emits: per order id, one on-time row of the
    first batch holding one. An aggregate per id, combined before the shuffle."""
    on_time = _on_time(events, arrival, delay_minutes)
    first = on_time.groupBy("order_id").agg(F.min(_row_struct()).alias("_r"))
    return first.select("order_id", "_r.user_id", "_r.amount", "_r.event_time",
                        utc_date(F.col("_r.event_time")).alias("event_date"))


def replay_hourly_totals(events: DataFrame, arrival: str = "arrived_at", delay_minutes: int = DELAY_MINUTES) -> DataFrame:
    """Final hourly totals of the stream: first delivery of each order id (earliest arrival),
    counted when on time, summed per UTC hour of event time."""
    batched = _with_batch(events, arrival)
    marks = batch_watermarks(batched, delay_minutes)
    first = batched.groupBy("order_id").agg(F.min(F.struct(arrival, "event_time", "amount", "_batch")).alias("_r"))
    rows = first.select(F.col("_r.event_time").alias("event_time"), F.col("_r.amount").alias("amount"),
                        F.col("_r._batch").alias("_batch"))
    on_time = rows.join(marks, "_batch", "inner").where(F.col("_wm").isNull() | (F.col("event_time") > F.col("_wm")))
    return (on_time.groupBy(F.window("event_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount_total"))
            .select(F.col("w.start").alias("window_start"), "orders", "amount_total"))
