"""Order streams: duplicates, late rows and restarts, for the live stream and its replay."""

from __future__ import annotations

import json
import os
import random
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from dataloom.streaming import orders

# Invented order events: five landed files, one per micro-batch, in arrival order. The last
# file repeats order "a" and holds a row that is hours late.
BATCHES = [
    [("a", "2024-01-01T10:00:00Z")],
    [("b", "2024-01-01T12:00:00Z")],
    [("c", "2024-01-01T13:00:00Z")],
    [("d", "2024-01-01T14:00:00Z")],
    [("a", "2024-01-01T14:01:00Z"), ("late", "2024-01-01T09:00:00Z")],
]


def _land(folder: str, batches, first_index: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 10_000
    for i, rows in enumerate(batches, start=first_index):
        path = os.path.join(folder, f"orders_{i:03d}.json")
        with open(path, "w") as fh:
            for order_id, ts in rows:
                fh.write(json.dumps({"order_id": order_id, "user_id": "u1", "amount": 1.0, "event_time": ts,
                                     "arrived_at": f"2024-02-{i + 1:02d}T00:00:00Z"}) + "\n")
        os.utime(path, (base + i * 10, base + i * 10))


def _run(spark, source: str, out: str, checkpoint: str, bounded: bool) -> None:
    stream = orders.read_order_stream(spark, source, max_files_per_trigger=1)
    query = orders.start_parquet_sink(orders.dedup_orders(stream, bounded=bounded), out, checkpoint,
                                      trigger={"availableNow": True})
    assert query.awaitTermination(180)


@pytest.mark.parametrize("bounded,expected", [(False, ["a", "b", "c", "d"]), (True, ["a", "a", "b", "c", "d"])])
def test_stream_drops_repeats_and_late_rows(spark, bounded, expected):
    root = tempfile.mkdtemp(prefix="dataloom-stream-")
    _land(f"{root}/in", BATCHES)
    _run(spark, f"{root}/in", f"{root}/out", f"{root}/cp", bounded)
    got = sorted(r["order_id"] for r in spark.read.parquet(f"{root}/out").collect())
    assert got == expected


def test_stream_restart_neither_repeats_nor_loses(spark):
    root = tempfile.mkdtemp(prefix="dataloom-restart-")
    _land(f"{root}/in", BATCHES[:3])
    _run(spark, f"{root}/in", f"{root}/out", f"{root}/cp", bounded=False)
    _land(f"{root}/in", BATCHES[3:], first_index=3)
    _run(spark, f"{root}/in", f"{root}/out", f"{root}/cp", bounded=False)
    out = spark.read.parquet(f"{root}/out")
    assert sorted(r["order_id"] for r in out.collect()) == ["a", "b", "c", "d"]
    assert out.where(F.col("event_date") == F.to_date(F.lit("2024-01-01"))).count() == 4


def _events(spark):
    rows = []
    for i, batch in enumerate(BATCHES):
        for order_id, ts in batch:
            rows.append((order_id, "u1", 1.0, ts.replace("T", " ").rstrip("Z"), f"2024-02-{i + 1:02d} 00:00:00"))
    df = spark.createDataFrame(rows, "order_id string, user_id string, amount double, event_time string, arrived_at string")
    return df.select("order_id", "user_id", "amount", F.to_timestamp("event_time").alias("event_time"),
                     F.to_timestamp("arrived_at").alias("arrived_at"))


def test_replays_match_the_stream_rules(spark):
    events = _events(spark)
    assert sorted(r["order_id"] for r in orders.replay_dedup(events).collect()) == ["a", "b", "c", "d"]
    totals = {r["window_start"].hour: r["orders"] for r in orders.replay_hourly_totals(events).collect()}
    assert totals == {10: 1, 12: 1, 13: 1, 14: 1}


def _landed_orders(rnd, batches):
    """Made-up deliveries by batch, with repeats, late rows and ids that first come too late."""
    return [[(f"o{rnd.randrange(90)}", 1_700_000_000 + batch * 3600 + rnd.randrange(-5000, 3600), float(rnd.randrange(9))) for _ in range(30)]
            for batch in range(batches)]


def test_stopped_stream_goes_on_without_loss_or_repeats(spark, tmp_path):
    batches = _landed_orders(random.Random(11), 10)
    (tmp_path / "in").mkdir()
    for i, rows in enumerate(batches):
        frame = spark.createDataFrame(rows, "order_id string, t long, amount double").selectExpr(
            "order_id", "'u' AS user_id", "amount", "timestamp_seconds(t) AS event_time", f"timestamp_seconds({i}) AS arrived_at")
        frame.coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
        for name in os.listdir(tmp_path / "in" / str(i)):
            os.utime(tmp_path / "in" / str(i) / name, (1_700_000_000 + i, 1_700_000_000 + i))

    def events():
        return orders.stream_files(spark, f"{tmp_path}/in", orders.ORDER_EVENT_SCHEMA, "parquet", 1, recursiveFileLookup=True)

    query = orders.follow_orders(events(), f"{tmp_path}/out", {"processingTime": "0 seconds"}, state_partitions=3)
    for _ in range(600):
        if sum(p.numInputRows > 0 for p in query.recentProgress) >= 3:
            break
        time.sleep(0.1)
    query.stop()
    found = orders.serve_orders(events(), f"{tmp_path}/out", state_partitions=3).collect()
    emitted, latest = {}, None
    for rows in batches:
        passing = {}
        for order_id, t, amount in rows:
            if (latest is None or t > latest - 600) and order_id not in emitted:
                passing.setdefault(order_id, set()).add((t, amount))
        emitted |= passing
        latest = max([t for _, t, _ in rows] + ([latest] if latest else []))
    assert sorted(r["order_id"] for r in found) == sorted(emitted)
    assert all((int(r["event_time"].timestamp()), r["amount"]) in emitted[r["order_id"]] for r in found)
    assert orders.serve_orders(events(), f"{tmp_path}/out", state_partitions=3).count() == len(found)


def test_corrections_go_on_after_a_stop(spark, tmp_path):
    """Made-up deliveries (order, arrival, amount) in two arrivals; the second start knows the amounts of the first."""
    def land(name, rows):
        spark.createDataFrame(rows, "order_id string, a long, amount double").selectExpr(
            "order_id", "'u' AS user_id", "amount", "timestamp_seconds(a - 90000) AS event_time", "timestamp_seconds(a) AS arrived_at",
        ).coalesce(1).write.parquet(f"{tmp_path}/in/{name}")

    def serve():
        events = orders.stream_files(spark, f"{tmp_path}/in", orders.ORDER_EVENT_SCHEMA, "parquet", 1, recursiveFileLookup=True)
        found = orders.serve_corrections(events, str(tmp_path), state_partitions=2)
        return sorted((r["order_id"], int(r["corrected_at"].timestamp()), r["old_amount"], r["new_amount"], r["change"]) for r in found.collect())

    land("1", [("a", 100000, 5.0), ("a", 100001, 7.0), ("a", 100002, 7.0), ("b", 100000, None), ("b", 100003, 2.0), ("c", 100000, 1.0),
               ("c", 100004, 3.0), ("c", 100004, 4.0), ("A", 100005, 9.0)])
    first = [("a", 100001, 5.0, 7.0, 2.0), ("c", 100004, 1.0, 4.0, 3.0)]
    assert serve() == first
    assert serve() == first  # nothing new has landed
    land("2", [("a", 200000, 5.0), ("b", 200000, float("nan")), ("b", 200001, 2.0), ("c", 200000, 4.0), ("c", 200001, None), ("A", 200000, 1.0)])
    assert serve() == sorted([*first, ("a", 200000, 7.0, 5.0, -2.0), ("A", 200000, 9.0, 1.0, -8.0)])


def test_corrections_remember_orders_in_groups(spark, tmp_path):
    """2,000 made-up orders, each delivered twice with another amount, take no more than a row of state for each group."""
    spark.range(4000).selectExpr(
        "concat('o', id % 2000) AS order_id", "'u' AS user_id", "double(id) AS amount", "timestamp_seconds(id) AS event_time",
        "timestamp_seconds(id) AS arrived_at").coalesce(1).write.parquet(f"{tmp_path}/in")
    changes = orders.amount_corrections(orders.stream_files(spark, f"{tmp_path}/in", orders.ORDER_EVENT_SCHEMA, "parquet"))
    query = orders.start_parquet_sink(changes, f"{tmp_path}/out", f"{tmp_path}/checkpoint", (), {"availableNow": True})
    query.awaitTermination()
    assert max(p.stateOperators[0].numRowsTotal for p in query.recentProgress) <= orders.ORDER_GROUPS
    found = spark.read.parquet(f"{tmp_path}/out")
    assert found.count() == found.select("order_id").distinct().count() == found.where("change = 2000").count() == 2000
