"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.session import run_dir, unique_name, written


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, as lowercase hex; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


class DigestIndex:
    """Digests of all texts accepted so far, in a table bucketed and sorted by digest.

    One row per digest: ``digest``, ``keep_id`` (the document that stands for the text) and
    ``copies`` (rows with that text in the batch that brought it). New batches meet the index in
    a sort-merge anti-join that reads the index in bucket order, without shuffling it.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, id_type: str = "bigint", buckets: int | None = None):
        """Open the index at ``path``, or start one there (by default in a new shared folder).

        ``buckets`` is fixed when an index starts and must be the same whenever it is opened;
        the default is the session's number of shuffle partitions.
        """
        self.spark, self.path = spark, path or run_dir(spark, "digest_index")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.schema = f"digest string, keep_id {id_type}, copies bigint"
        self.table = unique_name("digest_index")
        spark.sql(f"CREATE TABLE {self.table} ({self.schema}) USING parquet CLUSTERED BY (digest) SORTED BY (digest) "
                  f"INTO {self.buckets} BUCKETS LOCATION '{self.path}'")

    def entries(self) -> DataFrame:
        """All entries, read as plain files."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def add(self, texts: DataFrame) -> None:
        """Append the digests of ``texts`` (``digest, keep_id, copies``) that the index lacks.

        Adding a batch again changes nothing, so a run that failed can be repeated.
        """
        known = self.spark.table(self.table).hint("merge")
        fresh = texts.join(known, "digest", "left_anti").select("digest", "keep_id", "copies")
        # the anti-join reads the files that the append extends, so the batch is settled first
        written(fresh, "fresh_digests").repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def _batch(docs: DataFrame, index: DigestIndex, id_col: str, text_col: str) -> DataFrame:
    """Add a batch to the index; returns its distinct ``digest, id`` with the number ``n`` of such rows."""
    rows = docs.select(text_digest(F.col(text_col)).alias("digest"), F.col(id_col).alias("id"))
    rows = written(rows.groupBy("digest", "id").agg(F.count(F.lit(1)).alias("n")), "digests")
    index.add(rows.groupBy("digest").agg(F.max("id").alias("keep_id"), F.sum("n").alias("copies")))
    return rows


def exact_duplicates(docs: DataFrame, index: DigestIndex | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Which document of each text stays: ``id, keep_id, group_size, kept, digest``, a row per row of ``docs``.

    Texts are equal when they are identical; a null text counts as empty. The largest id of the
    batch that brought a text stays, so a text that ``index`` already holds drops all its new
    copies. Rows that repeat an id and its text count in ``group_size``, and one of them stays. Null
    ids lose against any other; among null ids alone one row stays. An empty table gives no rows.
    Other columns of ``docs`` are not read, whatever their names.
    """
    index = index or DigestIndex(docs.sparkSession, id_type=docs.schema[id_col].dataType.simpleString())
    rows = _batch(docs, index, id_col, text_col)
    marked = rows.join(index.entries(), "digest", "inner")
    copy = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n"))).alias("copy")
    return marked.select("*", copy).select(
        "id", "keep_id", F.col("copies").alias("group_size"),
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "digest")


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex | None = None, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns."""
    index = index or DigestIndex(docs.sparkSession, id_type=docs.schema[id_col].dataType.simpleString())
    _batch(docs, index, id_col, text_col)
    rows = docs.select(text_digest(F.col(text_col)).alias("digest"), F.col(id_col).alias("id"), F.struct("*").alias("row"))
    keep = index.entries().select(F.col("digest").alias("kept_digest"), "keep_id")
    kept = rows.join(keep, (F.col("digest") == F.col("kept_digest")) & F.col("id").eqNullSafe(F.col("keep_id")), "left_semi")
    # only rows that repeat both id and text are left to merge
    return kept.groupBy("digest", "id").agg(F.first("row").alias("row")).select("row.*")
