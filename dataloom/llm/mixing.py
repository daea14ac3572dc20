"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dataloom.session import written

# Runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Slices of a source, by hash, between which a fractional repetition can end.
SLICES = 1024


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Adds ``target`` to ``sources`` (``source, words, weight``): the words each source gives to the mix.

    The targets share the total of all words by weight. A source whose share exceeds ``max_epochs``
    times its words is clamped there, and the others share the rest by weight, until none is above.
    Every round reads one row of sums; a round clamps at least one more source, or it is the last.
    When all sources are clamped the mix stays below the total. Null or negative weights count as 0.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.col("words") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        above = cap < weight * F.lit(level)
        sums = sources.agg(F.sum("words").alias("total"), F.sum(F.when(above, cap)).alias("given"),
                           F.sum(F.when(~above, weight)).alias("weight"), F.count_if(above).alias("clamped")).first()
        if sums["clamped"] == clamped or not sums["weight"]:
            break
        clamped = sums["clamped"]
        level = (sums["total"] - (sums["given"] or 0.0)) / sums["weight"]
    everything = F.lit(not sums["weight"]) & (weight > 0)
    return sources.withColumn("target", F.when(everything, cap).otherwise(F.least(cap, weight * F.lit(level))))


def plan_mix(docs: DataFrame, weights, max_epochs: float = 3.0, seed: int = 0, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """How often each document enters a mix of sources by weight.

    ``weights`` takes the table of sources (``source, words``) and returns it with a ``weight``.
    Returns two tables. The first has a row per row of ``docs``: ``id, source, size`` (words) and
    ``draw`` (its slice of the source). The second has a row per source: ``source, words, target,
    epochs`` (whole repetitions of every document), ``cut`` and ``extra``: documents whose draw is
    below the cut or equals the extra are taken once more. The cut is the last slice that fits below
    the target, the extra is the later slice that best fills what is left, if any comes closer.

    A null source is a source of its own; null and empty texts have size 0. Draws depend only on id,
    text and seed: reruns agree, and rows that repeat both are taken alike. An empty table gives
    two empty tables.
    """
    draw = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed)), F.lit(SLICES)).cast("int")
    rows = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size"), draw.alias("draw")), "sizes")
    slices = written(rows.groupBy("source", "draw").agg(F.sum("size").alias("size")), "slices")
    sources = written(weights(slices.groupBy("source").agg(F.sum("size").alias("words"))), "sources")
    plan = water_fill(sources, max_epochs).select(
        "source", "words", "target",
        F.when(F.col("words") > 0, F.floor(F.col("target") / F.col("words"))).otherwise(0).cast("int").alias("epochs"))
    plan = plan.withColumn("rest", F.col("target") - F.col("epochs") * F.col("words"))
    # running size of at most SLICES slices per source
    source = Window.partitionBy("source")
    within = F.col("upto") <= F.col("rest")
    gap = F.col("rest") - F.coalesce(F.max(F.when(within, F.col("upto"))).over(source), F.lit(0))
    sums = (slices.withColumn("upto", F.sum("size").over(source.orderBy("draw")))
            .join(plan.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")), "inner")
            .withColumn("gap", gap).withColumn("miss", F.abs(F.col("size") - F.col("gap"))))
    cuts = sums.groupBy("s").agg(
        F.max(F.when(within, F.col("draw") + 1)).alias("cut"),
        F.min(F.when(~within & (F.col("miss") < F.col("gap")), F.struct("miss", "draw")))["draw"].alias("extra"))
    plan = plan.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "words", "target", "epochs", F.coalesce("cut", F.lit(0)).alias("cut"), F.coalesce("extra", F.lit(-1)).alias("extra"))
    return rows, written(plan, "mix")


def _times(draw: Column) -> Column:
    return F.col("epochs") + F.when((draw < F.col("cut")) | (draw == F.col("extra")), 1).otherwise(0)


def mix_report(docs: DataFrame, weights, **options) -> DataFrame:
    """``id, size, source_size, target, taken`` for every row of ``docs``; options as in ``plan_mix``.

    ``taken`` is the size times the repetitions, at most ``max_epochs`` times the size.
    """
    rows, plan = plan_mix(docs, weights, **options)
    plan = plan.withColumnRenamed("source", "s")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("s")), "inner").select(
        "id", "size", F.col("words").alias("source_size"), "target", (F.col("size") * _times(F.col("draw"))).alias("taken"))


def mix(docs: DataFrame, weights, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", **options) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as its source's plan says, with its own columns."""
    _, plan = plan_mix(docs, weights, seed=seed, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    draw = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed)), F.lit(SLICES)).cast("int")
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("mix_source"), draw.alias("draw"))
    taken = rows.join(plan, F.col("mix_source").eqNullSafe(F.col("source")), "inner").withColumn("times", _times(F.col("draw")))
    return taken.where("times > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
