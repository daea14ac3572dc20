"""Factory sensor jobs: tidying the raw measurement log and exposing what tidying loses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.operators.cleanse import blank_to_null, drop_repeated_columns, lift_marker
from dataloom.operators.quality import find_non_numeric, to_number
from dataloom.operators.windows import trailing_stats
from dataloom.plans.common import table
from dataloom.session import run_dir
from dataloom.sinks import files as file_sinks

SENSOR_COLUMNS = ["ts", "prod_id", "station_id", "sensor", "value", "station_id_b", "prod_id_b", "part_id"]
# The source repeats two columns; each copy maps to its original.
REPEATED_COLUMNS = {"station_id_b": "station_id", "prod_id_b": "prod_id"}
STATUS_SENSOR = "STATUS"
FINITE = "abs(value) < double('infinity')"
# A reading is unusual if it is further than this many standard deviations from the mean of the last day.
LIMIT_DEVIATIONS, LIMIT_SECONDS, LIMIT_READINGS = 3, 24 * 3600, 10
TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
TS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def tidy(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed readings and the rows whose repeated columns disagree with their originals.

    Blanks become null; rows without a part or with an unreadable time are dropped; status rows
    move their value into ``status``; other values are read as numbers. One projection and one
    filter: no shuffle.
    """
    nulled = blank_to_null(raw)
    kept, conflicts = drop_repeated_columns(nulled, REPEATED_COLUMNS)
    ts = F.when(F.col("ts").rlike(TS_SHAPE), F.try_to_timestamp(F.col("ts"), F.lit(TS_FORMAT)))
    valid = kept.where(F.col("part_id").isNotNull()).withColumn("ts", ts).where(F.col("ts").isNotNull())
    lifted = lift_marker(valid, "sensor", "value", STATUS_SENSOR, "status")
    readings = lifted.select("ts", "prod_id", "station_id", "sensor", to_number(F.col("value")).alias("value"),
                             "status", "part_id")
    return readings, conflicts


def sensor_tidy(spark: SparkSession, base: str) -> DataFrame:
    """Tidy sensor readings; rows with disagreeing repeated columns are reported to a file."""
    readings, conflicts = tidy(table(spark, base, "sensor_readings"))
    file_sinks.write_parquet(conflicts, f"{run_dir(spark, 'sensor_tidy')}/repeated_column_conflicts")
    return readings


_NUMBER_SQL = r"regexp_full_match(value, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')"

_TIDY_SQL = f"""
WITH n AS (SELECT nullif(ts, '') AS ts, nullif(prod_id, '') AS prod_id, nullif(station_id, '') AS station_id,
                  nullif(sensor, '') AS sensor, nullif(value, '') AS value, nullif(part_id, '') AS part_id
           FROM sensor_readings),
 v AS (SELECT *, CASE WHEN regexp_full_match(ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                      THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END AS t FROM n),
 tidy AS (SELECT t AS ts, prod_id, station_id, CASE WHEN sensor = 'STATUS' THEN NULL ELSE sensor END AS sensor,
                 CASE WHEN sensor = 'STATUS' THEN NULL WHEN {_NUMBER_SQL} THEN CAST(trim(value) AS DOUBLE) END AS value,
                 CASE WHEN sensor = 'STATUS' THEN value END AS status, part_id
          FROM v WHERE part_id IS NOT NULL AND t IS NOT NULL)
"""

SENSOR_TIDY_SQL = _TIDY_SQL + "SELECT * FROM tidy"


def sensor_non_numeric_values(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows whose value is present but not a number (status words included)."""
    return find_non_numeric(table(spark, base, "sensor_readings"), "value")


SENSOR_NON_NUMERIC_VALUES_SQL = f"""
SELECT * FROM sensor_readings WHERE value IS NOT NULL AND value <> '' AND NOT coalesce({_NUMBER_SQL}, false)
"""


def sensor_lost_values(spark: SparkSession, base: str) -> DataFrame:
    """Distinct product ids of the raw log absent from the tidy readings (misaligned rows)."""
    raw = table(spark, base, "sensor_readings")
    readings, _ = tidy(raw)
    present = raw.where(F.col("prod_id").isNotNull() & (F.col("prod_id") != "")).select("prod_id").distinct()
    return present.join(readings.select("prod_id").distinct(), "prod_id", "left_anti")


SENSOR_LOST_VALUES_SQL = _TIDY_SQL + """
SELECT DISTINCT prod_id FROM sensor_readings r WHERE prod_id IS NOT NULL AND prod_id <> ''
  AND NOT EXISTS (SELECT 1 FROM tidy WHERE tidy.prod_id = r.prod_id)
"""


def sensor_repeated_column_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows (blanks as null) whose repeated station or product column differs from its original."""
    return tidy(table(spark, base, "sensor_readings"))[1]


SENSOR_REPEATED_COLUMN_CONFLICTS_SQL = """
SELECT * FROM (SELECT nullif(ts, '') AS ts, nullif(prod_id, '') AS prod_id, nullif(station_id, '') AS station_id,
                      nullif(sensor, '') AS sensor, nullif(value, '') AS value, nullif(station_id_b, '') AS station_id_b,
                      nullif(prod_id_b, '') AS prod_id_b, nullif(part_id, '') AS part_id FROM sensor_readings) n
WHERE station_id_b IS DISTINCT FROM station_id OR prod_id_b IS DISTINCT FROM prod_id
"""


def sensor_pipeline(raw: DataFrame) -> dict[str, DataFrame]:
    """Tidy readings, repeated-column conflicts, non-numeric values and product ids lost by tidying."""
    readings, conflicts = tidy(raw)
    present = raw.where(F.col("prod_id").isNotNull() & (F.col("prod_id") != "")).select("prod_id").distinct()
    return {"readings": readings, "conflicts": conflicts, "non_numeric": find_non_numeric(raw, "value"),
            "lost": present.join(readings.select("prod_id").distinct(), "prod_id", "left_anti")}


def failure_profile(readings: DataFrame) -> DataFrame:
    """Readings of good and failed parts compared per station and sensor.

    A part failed if any of its status rows says NOK, and is good if one says OK. Readings are summed up per part before
    they meet its status, so a part with very many readings costs no more than others.
    """
    status = readings.groupBy("part_id").agg(F.max(F.col("status") == "NOK").alias("_failed"), F.max(F.col("status") == "OK").alias("_good")).select(
        "part_id", F.when(F.col("_failed"), "NOK").when(F.col("_good"), "OK").alias("part_status"))
    per_part = readings.where(FINITE).groupBy("station_id", "sensor", "part_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"), F.min("value").alias("low"), F.max("value").alias("high"))
    return per_part.join(status, "part_id").groupBy("station_id", "sensor", "part_status").agg(
        F.count(F.lit(1)).alias("parts"), F.sum("n").alias("readings"), (F.sum("total") / F.sum("n")).alias("avg_value"),
        F.min("low").alias("min_value"), F.max("high").alias("max_value"))


def sensor_failure_profile(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean and range of the readings of good and failed parts per station and sensor."""
    return failure_profile(tidy(table(spark, base, "sensor_readings"))[0])


SENSOR_FAILURE_PROFILE_SQL = _TIDY_SQL + """,
 st AS (SELECT part_id, CASE WHEN bool_or(status = 'NOK') THEN 'NOK' WHEN bool_or(status = 'OK') THEN 'OK' END AS part_status
        FROM tidy GROUP BY part_id)
SELECT station_id, sensor, part_status, CAST(count(DISTINCT part_id) AS BIGINT) AS parts, CAST(count(*) AS BIGINT) AS readings,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM tidy JOIN st USING (part_id) WHERE value IS NOT NULL AND isfinite(value) GROUP BY station_id, sensor, part_status
"""


def drift_alerts(readings: DataFrame) -> DataFrame:
    """Readings outside the control limits of the 24 hours before them at their station and sensor.

    A reading needs at least ten earlier ones to be judged. Repeated rows count, and are reported, each time.
    """
    judged = trailing_stats(readings.where(FINITE), ["station_id", "sensor"], "ts", "value", LIMIT_SECONDS).where(F.col("n") >= LIMIT_READINGS)
    margin = LIMIT_DEVIATIONS * F.col("stddev")
    return judged.where(F.abs(F.col("value") - F.col("mean")) > margin).select(
        "ts", "station_id", "sensor", "part_id", "value", F.col("mean").alias("avg_value"),
        (F.col("mean") - margin).alias("lower_limit"), (F.col("mean") + margin).alias("upper_limit"))


def sensor_drift_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Sensor readings that left the usual range of their station, to catch drifting machines early."""
    return drift_alerts(tidy(table(spark, base, "sensor_readings"))[0])


SENSOR_DRIFT_ALERTS_SQL = _TIDY_SQL + """,
 h AS (SELECT *, count(*) OVER w AS n, avg(value) OVER w AS avg_value, stddev_samp(value) OVER w AS dev
       FROM tidy WHERE value IS NOT NULL AND isfinite(value)
       WINDOW w AS (PARTITION BY station_id, sensor ORDER BY ts RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING))
SELECT ts, station_id, sensor, part_id, value, avg_value, avg_value - 3 * dev AS lower_limit, avg_value + 3 * dev AS upper_limit
FROM h WHERE n >= 10 AND abs(value - avg_value) > 3 * dev
"""
