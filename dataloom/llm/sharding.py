"""Placing documents in shards by descending a weighted hash tree."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataloom.session import written
from dataloom.operators.windows import sequence_number

# A place in the tree: region, rack, shard.
Place = tuple[int, int, int]
# Shards in a rack and racks in a region of the standard layout.
SHARDS_PER_RACK, RACKS_PER_REGION = 4, 2


def layout(shards: int, first: int = 16) -> dict[Place, float]:
    """``shards`` shards of weight 1: full racks and regions up to ``first``, then a region for each further shard.

    A shard that opens a region of its own changes no other subtree, so it takes rows from all
    others and no row moves between those.
    """
    per_region = SHARDS_PER_RACK * RACKS_PER_REGION
    regions = -(-first // per_region)
    return {(k // per_region, k // SHARDS_PER_RACK, k) if k < first else (regions + k - first, k, k): 1.0
            for k in range(shards)}


def _lightest(key: Column, level: str, weights: Mapping[int, float]) -> Column:
    """The child with the smallest exponential draw; each wins in proportion to its weight."""
    def draw(child: int) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(child)), 11).cast("double")
        return -F.ln((bits + 0.5) / float(1 << 53)) / F.lit(float(weights[child]))
    if len(weights) == 1:
        return F.lit(next(iter(weights)))
    return F.array_min(F.array(*[F.struct(draw(c).alias("draw"), F.lit(c).alias("child")) for c in sorted(weights)]))["child"]


def _descend(node: Column, below: Mapping[int, Column]) -> Column:
    return reduce(lambda rest, c: F.when(node == c, below[c]).otherwise(rest), list(below)[1:], next(iter(below.values())))


def place(docs: DataFrame, key: Column, tree: Mapping[Place, float], out: str = "shard") -> DataFrame:
    """Adds the shard of ``key``: a weighted draw among the regions, then its racks, then their shards.

    A node weighs as much as the shards below it. Changing a weight moves rows only into or out of
    the subtrees that changed. Shards without weight get nothing. A null key is a key like any other.
    The tree is a setting of a few thousand shards at most; it becomes part of the expression.
    """
    live = {p: w for p, w in tree.items() if w > 0}
    if not live:
        raise ValueError("no shard has a weight above 0")

    def sums(level: int, parent: int | None = None) -> dict[int, float]:
        found: dict[int, float] = {}
        for p, w in live.items():
            if parent is None or p[level - 1] == parent:
                found[p[level]] = found.get(p[level], 0.0) + w
        return found

    regions = sums(0)
    steps = docs.withColumn("_region", _lightest(key, "region", regions))
    steps = steps.withColumn("_rack", _descend(F.col("_region"), {r: _lightest(key, "rack", sums(1, r)) for r in regions}))
    racks = sums(1)
    return steps.withColumn(out, _descend(F.col("_rack"), {r: _lightest(key, "shard", sums(2, r)) for r in racks})) \
        .drop("_region", "_rack")


def shard_documents(docs: DataFrame, tree: Mapping[Place, float], grown: Mapping[Place, float] | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard of every document and its slot there: ``id, size, text_crc32, shard, slot, grown_shard``.

    The id alone decides the shard. ``size`` is the text's length in UTF-8 bytes plus 1, so null and
    empty texts have size 1 and checksum 0. Slots run from 0 without gaps in order of id, then
    checksum; rows that repeat both get slots of their own. ``grown_shard`` is the shard under ``grown``
    (null without it). An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = place(rows, F.col("id"), tree)
    rows = place(rows, F.col("id"), grown, "grown_shard") if grown else rows.withColumn("grown_shard", F.lit(None).cast("int"))
    numbered = sequence_number(written(rows, "placed"), ["shard", "id", "text_crc32"], out="slot")
    # a row per shard of the tree
    first = numbered.groupBy(F.col("shard").alias("s")).agg(F.min("slot").alias("first"))
    return numbered.join(F.broadcast(first), F.col("shard") == F.col("s"), "inner").select(
        "id", "size", "text_crc32", "shard", (F.col("slot") - F.col("first")).alias("slot"), "grown_shard")
