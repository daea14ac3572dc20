"""Video catalogue jobs: field matching and the music / long-video export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.functions.masking import digest
from dataloom.plans.common import table
from dataloom.session import run_dir, shared_root

VIDEO_COLUMNS = ["id", "duration", "bitrate", "bitrate_video", "height", "width", "frame_rate",
                 "frame_rate_est", "codec", "category", "url"]
# Videos of this category are always selected; others when longer than the threshold.
MUSIC_CATEGORY = "Music"
LONG_VIDEO_SECONDS = 100


def video_field_match(spark: SparkSession, base: str, value: str = "none") -> DataFrame:
    """Video rows in which any of the fields equals ``value`` exactly."""
    videos = table(spark, base, "video_log")
    hit = F.exists(F.array(*[F.col(c) for c in VIDEO_COLUMNS]), lambda v: v == F.lit(value))
    return videos.where(hit).select("id", "duration", "codec", "category", "url")


VIDEO_FIELD_MATCH_SQL = """
SELECT id, duration, codec, category, url FROM video_log
WHERE 'none' IN (id, duration, bitrate, bitrate_video, height, width, frame_rate, frame_rate_est, codec, category, url)
"""


def duration_seconds(c):
    """The duration as whole seconds; null unless the text is all digits."""
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint"))


def selected_videos(videos: DataFrame) -> DataFrame:
    """Distinct videos that are music or run longer than the threshold."""
    secs = duration_seconds(F.col("duration"))
    return videos.where((F.col("category") == MUSIC_CATEGORY) | (secs > LONG_VIDEO_SECONDS)).distinct()


def media_pipeline(videos: DataFrame, out_dir: str) -> DataFrame:
    """Duration statistics per category and codec of the selected videos, and the export.

    The export is one text file of ``id|duration|height|md5(category)|width`` sorted by the
    duration as a number (unknown durations last).
    """
    chosen = selected_videos(videos).withColumn("_secs", duration_seconds(F.col("duration")))
    stats = chosen.groupBy("category", "codec").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("_secs").alias("total_duration"),
        F.min("_secs").alias("min_duration"), F.max("_secs").alias("max_duration"))
    lines = (chosen.orderBy(F.col("_secs").asc_nulls_last(), F.asc("id"), F.asc("duration"))
             .select(F.concat_ws("|", *[F.coalesce(c, F.lit("")) for c in [
                 F.col("id"), F.col("duration"), F.col("height"), digest(F.col("category")), F.col("width")]])
                     .alias("value")))
    # The sort runs in parallel over range partitions and is checkpointed in partition order;
    # only the final single-file write is one task, reading the sorted partitions in turn.
    shared_root(videos.sparkSession)
    lines.checkpoint().coalesce(1).write.text(f"{out_dir}/videos_export")
    return stats


def video_catalog_export(spark: SparkSession, base: str) -> DataFrame:
    """Music or long videos: statistics per category and codec, plus the sorted masked export."""
    return media_pipeline(table(spark, base, "video_log"), run_dir(spark, "video_catalog_export"))


VIDEO_CATALOG_EXPORT_SQL = """
WITH s AS (SELECT DISTINCT * FROM video_log
           WHERE category = 'Music' OR (regexp_full_match(duration, '[0-9]+') AND TRY_CAST(duration AS BIGINT) > 100))
SELECT category, codec, CAST(count(*) AS BIGINT) AS videos,
       CAST(sum(CASE WHEN regexp_full_match(duration, '[0-9]+') THEN TRY_CAST(duration AS BIGINT) END) AS BIGINT) AS total_duration,
       min(CASE WHEN regexp_full_match(duration, '[0-9]+') THEN TRY_CAST(duration AS BIGINT) END) AS min_duration,
       max(CASE WHEN regexp_full_match(duration, '[0-9]+') THEN TRY_CAST(duration AS BIGINT) END) AS max_duration
FROM s GROUP BY category, codec
"""
