"""Window analytics: numbering, ranking, top-n, neighbours and trends.

Orderings always end in a unique tie-breaker so results are deterministic. Two operators are
built to survive a key that holds a large share of the rows:

* ``sequence_number`` numbers a whole table 1..n without an unpartitioned window: rows are
  sorted in parallel, numbered inside each partition, and shifted by the counts of the earlier
  partitions.
* ``neighbours`` finds the previous and next row of each row within a key by working inside
  small ordered segments of the key and stitching segment edges, so no single task has to
  sort all rows of a hot key. ``busy_keys`` tells which keys need segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dataloom.session import shared_root


# Rows of a key that one task can sort.
SORTED_AT_ONCE = 10_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sorted_parts(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """``df`` range-sorted in parallel, with each row's partition ``_part`` and position in it ``_pos``, from 0.

    The checkpoint fixes the partitions. Their number follows the size of the data and the session's settings.
    """
    shared_root(df.sparkSession)  # makes sure a checkpoint folder is set
    row_id = F.monotonically_increasing_id()
    # the id holds the partition in its upper bits and the position in its lower 33 bits
    return df.orderBy(*order).checkpoint().withColumns({
        "_part": F.shiftright(row_id, 33), "_pos": row_id.bitwiseAND(F.lit((1 << 33) - 1))})


def sequence_number(df: DataFrame, order: Sequence[Column | str], out: str = "sno") -> DataFrame:
    """Gap-free running number 1..n over the whole table in ``order``.

    ``order`` is ascending with nulls last unless given as sort-order columns; rows that tie on
    it are numbered in any order. The rows are range-sorted in parallel and checkpointed, which
    fixes their partitions. A row's number is then its position in its partition plus the rows of
    the earlier partitions (one count per partition, broadcast), so no value has to fit a
    numeric key and no task sees more than its range.
    """
    order_cols = [F.col(o).asc_nulls_last() if isinstance(o, str) else o for o in order]
    placed = sorted_parts(df, order_cols)
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_part", "inner")
            .withColumn(out, (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
            .drop("_part", "_pos", "_offset"))


def surrogate_key(df: DataFrame, out: str = "sk") -> DataFrame:
    """Unique bigint ids without a shuffle; values have gaps and depend on partitioning."""
    return df.withColumn(out, F.monotonically_increasing_id())


def sequence_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                     out: str = "seq") -> DataFrame:
    """Position of each row within its key, 1-based."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int,
                    out: str = "pos") -> DataFrame:
    """The first ``n`` rows of each group under ``order``.

    The filter sits directly on ``row_number`` so Spark plans a partial group limit before
    the shuffle: each task sends at most ``n`` rows per group.
    """
    ranked = df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col(out) <= n)


def nth_event(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1,
              out: str = "pos") -> DataFrame:
    """The nth row of each group (``order`` descending gives the nth from the end)."""
    return top_n_per_group(df, keys, order, n, out).where(F.col(out) == n)


def rank_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], tie_breaker: Sequence[Column]) -> DataFrame:
    """Row number (ties broken by ``tie_breaker``), rank and dense rank within each group."""
    w = Window.partitionBy(*keys)
    return df.withColumns({
        "rn": F.row_number().over(w.orderBy(*order, *tie_breaker)),
        "rnk": F.rank().over(w.orderBy(*order)),
        "dense_rnk": F.dense_rank().over(w.orderBy(*order)),
    })


def nth_highest(df: DataFrame, keys: Sequence[str], value: str, n: int) -> DataFrame:
    """Every row holding the nth largest distinct ``value`` of its group.

    Distinct values per group are found by aggregation first; the dense rank then runs over
    one row per (group, value), and the wanted values are joined back.
    """
    values = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.lit(1).alias("_one")).drop("_one")
    ranked = values.withColumn("_dr", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(value))))
    wanted = ranked.where(F.col("_dr") <= n).where(F.col("_dr") == n).select(
        *[F.col(k).alias(f"_w{i}") for i, k in enumerate(keys)], F.col(value).alias("_wv"))
    cond = [F.col(k).eqNullSafe(F.col(f"_w{i}")) for i, k in enumerate(keys)] + [F.col(value) == F.col("_wv")]
    return df.join(wanted, cond, "left_semi")


def busy_keys(df: DataFrame, key: str) -> list:
    """The values of ``key`` with more rows than one task should sort, at most the 1,000 busiest.

    A sketch of fixed size estimates the counts, so use the result only to spread rows. In very large tables a
    key that is left out holds less than a thousandth of all rows.
    """
    top = df.where(F.col(key).isNotNull()).select(F.col(key).alias("key")).agg(F.expr("approx_top_k(key, 1000, 5000)")).first()[0]
    return [r["item"] for r in top if r["count"] > SORTED_AT_ONCE]


def neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
               segment: Sequence[Column] | str, prev_out: str = "prev_value", next_out: str = "next_value") -> DataFrame:
    """Previous and next ``value`` of each row within its key, in ascending ``order``.

    ``segment`` columns must never decrease along ``order`` (for example the date and a
    coarse id range); rows of a key are ordered inside each (key, segment) group, and each
    segment's first and last rows are stitched to the neighbouring segments by a window over
    one summary row per segment. ``segment`` may also name a column that holds such columns as a
    struct, or null in all rows of a key that is not cut; those rows need no stitching. Adds
    ``prev_out`` and ``next_out`` (null where absent or null) and the flags ``has_prev`` and
    ``has_next``. Rows with a null key are dropped.
    """
    seg = F.col(segment) if isinstance(segment, str) else F.struct(*[s.alias(f"_s{i}") for i, s in enumerate(segment)])
    base = df.withColumn("_seg", seg)
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    w_in = Window.partitionBy(*keys, "_seg").orderBy(*order)
    there = F.lit(True)
    local = base.withColumns({"_pv": F.lag(value).over(w_in), "_nv": F.lead(value).over(w_in),
                              "_lp": F.lag(there).over(w_in), "_ln": F.lead(there).over(w_in)})
    edge = F.struct(*[F.col(o) for o in order], F.col(value).alias("v"))
    summary = base.where(F.col("_seg").isNotNull()).groupBy(*keys, "_seg").agg(F.min(edge).alias("_first"), F.max(edge).alias("_last"))
    w_seg = Window.partitionBy(*keys).orderBy("_seg")
    stitched = summary.select(
        *keys, "_seg",
        F.lag(F.struct(F.col("_last.v").alias("v"))).over(w_seg).alias("_sp"),
        F.lead(F.struct(F.col("_first.v").alias("v"))).over(w_seg).alias("_sn"))
    joined = local.join(stitched, [*keys, "_seg"], "left")
    return joined.select(
        *df.columns,
        F.when(F.col("_lp"), F.col("_pv")).otherwise(F.col("_sp.v")).alias(prev_out),
        F.when(F.col("_ln"), F.col("_nv")).otherwise(F.col("_sn.v")).alias(next_out),
        F.coalesce("_lp", F.col("_sp").isNotNull()).alias("has_prev"), F.coalesce("_ln", F.col("_sn").isNotNull()).alias("has_next"))


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                   segment: Sequence[Column], default=None, out: str = "prev_value") -> DataFrame:
    """Value of the previous row in the key (``default`` for the first row)."""
    n = neighbours(df, keys, order, value, segment, prev_out=out, next_out="_next")
    if default is not None:
        n = n.withColumn(out, F.when(F.col("has_prev"), F.col(out)).otherwise(F.lit(default)))
    return n.drop("_next", "has_prev", "has_next")


def next_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
               segment: Sequence[Column], default=None, out: str = "next_value") -> DataFrame:
    """Value of the following row in the key (``default`` for the last row)."""
    n = neighbours(df, keys, order, value, segment, prev_out="_prev", next_out=out)
    if default is not None:
        n = n.withColumn(out, F.when(F.col("has_next"), F.col(out)).otherwise(F.lit(default)))
    return n.drop("_prev", "has_prev", "has_next")


def trailing_stats(df: DataFrame, keys: Sequence[str], ts: str, value: str, seconds: int) -> DataFrame:
    """Each row with ``n``, ``mean`` and ``stddev`` (of a sample) of ``value`` over the ``seconds`` before it.

    Only rows of the same keys that are strictly earlier count; rows without a time are dropped. Time is cut into blocks
    as long as the span, so what precedes a row is the beginning of its own block and the end of the one before. A task
    holds two blocks of a key, however long its history is, and nothing is subtracted from running sums.
    """
    span = seconds * 1_000_000
    copies = df.where(F.col(ts).isNotNull()).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("_old"))
    t = F.unix_micros(ts) + F.when(F.col("_old"), F.lit(span)).otherwise(0)  # older rows move to the next block
    placed = copies.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_old", t.alias("_t"), (t - F.pmod(t, F.lit(span))).alias("_block"),
                           F.col(value).alias("_v"), F.when(~F.col("_old"), F.struct(*df.columns)).alias("_row"))
    block = Window.partitionBy(*[f"_k{i}" for i in range(len(keys))], "_block")
    begin = block.orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    end = block.orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    stats = {}
    for name, old, w in (("a", False, begin), ("b", True, end)):
        v = F.when(F.col("_old") == old, F.col("_v"))
        stats |= {f"_n{name}": F.count(v).over(w), f"_m{name}": F.coalesce(F.avg(v).over(w), F.lit(0.0)),
                  f"_s{name}": F.coalesce(F.var_pop(v).over(w), F.lit(0.0))}
    n = F.col("_na") + F.col("_nb")
    squares = (F.col("_na") * F.col("_sa") + F.col("_nb") * F.col("_sb")
               + (F.col("_ma") - F.col("_mb")) ** 2 * F.col("_na") * F.col("_nb") / n)
    return placed.withColumns(stats).where(~F.col("_old")).select(
        "_row.*", n.alias("n"), F.when(n > 0, (F.col("_na") * F.col("_ma") + F.col("_nb") * F.col("_mb")) / n).alias("mean"),
        F.when(n > 1, F.sqrt(squares / (n - 1))).alias("stddev"))


# Trend labels of a purchase against the customer's previous purchase.
TREND_FIRST = "very first trans"
TREND_UP = "purchase increased"
TREND_DOWN = "purchase decreased"
TREND_SAME = "no change"


def trend_label(amount: Column, previous: Column, has_previous: Column) -> Column:
    """First, increased, decreased or unchanged; null when either amount is null."""
    return (F.when(~has_previous, F.lit(TREND_FIRST))
            .when(amount.isNull() | previous.isNull(), F.lit(None))
            .when(amount > previous, F.lit(TREND_UP))
            .when(amount < previous, F.lit(TREND_DOWN))
            .otherwise(F.lit(TREND_SAME)))


def purchase_trend(df: DataFrame, keys: Sequence[str], order: Sequence[str], amount: str,
                   segment: Sequence[Column], out: str = "trend") -> DataFrame:
    """Label each row against the previous row of its key."""
    n = neighbours(df, keys, order, amount, segment, prev_out="_prev", next_out="_next")
    return n.withColumn(out, trend_label(F.col(amount), F.col("_prev"), F.col("has_prev"))) \
        .drop("_prev", "_next", "has_prev", "has_next")


def trend_summary(trended: DataFrame, keys: Sequence[str], amount: str, trend: str = "trend") -> DataFrame:
    """Count and total amount per key and trend label."""
    return trended.groupBy(*keys, trend).agg(F.count(F.lit(1)).alias("txns"), F.sum(amount).alias("total_amt"))


def top_groups(df: DataFrame, keys: Sequence[str], measure: str, out: str = "total") -> DataFrame:
    """Groups whose total of ``measure`` equals the largest total, ties kept."""
    totals = df.groupBy(*keys).agg(F.sum(measure).alias(out))
    best = totals.agg(F.max(out).alias("_best"))
    return totals.join(best, totals[out] == best["_best"], "left_semi")


def nth_group(counts: DataFrame, within: Sequence[str], order: Sequence[Column], n: int,
              out: str = "seqno") -> DataFrame:
    """The nth group of each ``within`` partition of an aggregated table, by ``order``."""
    ranked = counts.withColumn(out, F.row_number().over(Window.partitionBy(*within).orderBy(*order)))
    return ranked.where(F.col(out) == n)


def parallel_ranks(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[Column]) -> DataFrame:
    """``rn``, ``rnk`` and ``dense_rnk`` within each key group, without sorting a whole group in one task.

    ``order`` starts with the order of ``value``, on which the ranks depend, and ends with a unique tie-breaker. All rows
    are sorted in parallel and ranked inside their partition; one summary row per group and partition adds what comes
    before. A value that fills several partitions has the rank of its first row in all of them.
    """
    local = sorted_parts(df, [*keys, *order])
    within = Window.partitionBy(*keys, "_part").orderBy(order[0])
    local = local.withColumns({"_rk": F.rank().over(within), "_dr": F.dense_rank().over(within)})
    group = [f"_g{i}" for i in range(len(keys))]
    boxed = F.struct(value)  # a null value is a value, too
    parts = local.groupBy(*[F.col(k).alias(g) for k, g in zip(keys, group)], F.col("_part").alias("_p")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_start"), F.max("_rk").alias("_last_rk"), F.max("_dr").alias("_nd"),
        F.min_by(boxed, "_pos").alias("_first"), F.max_by(boxed, "_pos").alias("_last"))
    in_order = Window.partitionBy(*group).orderBy("_p")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumns({"_goes_on": F.lag("_last").over(in_order).eqNullSafe(F.col("_first")),
                               "_before": F.coalesce(F.sum("_n").over(earlier), F.lit(0))})
    starts_here = ~(F.col("_goes_on") & (F.col("_last_rk") == 1))
    parts = parts.withColumn("_last_start", F.when(starts_here, F.col("_before") + F.col("_last_rk")))
    parts = parts.select(
        *group, "_p", "_start", "_before", F.when(F.col("_goes_on"), F.last("_last_start", ignorenulls=True).over(earlier)).alias("_first_rank"),
        (F.coalesce(F.sum(F.col("_nd") - F.col("_goes_on").cast("int")).over(earlier), F.lit(0)) - F.col("_goes_on").cast("int")).alias("_values"))
    joined = local.join(parts, [F.col(k).eqNullSafe(F.col(g)) for k, g in zip(keys, group)] + [F.col("_part") == F.col("_p")], "inner")
    rank = F.when((F.col("_rk") == 1) & F.col("_first_rank").isNotNull(), F.col("_first_rank")).otherwise(F.col("_before") + F.col("_rk"))
    return joined.select(*df.columns, (F.col("_before") + F.col("_pos") - F.col("_start") + 1).cast("int").alias("rn"),
                         rank.cast("int").alias("rnk"), (F.col("_values") + F.col("_dr")).cast("int").alias("dense_rnk"))
