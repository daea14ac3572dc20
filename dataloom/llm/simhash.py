"""Near-duplicate texts by SimHash fingerprints, matched by meet-in-the-middle ball hashing.

Two fingerprints that differ in up to three bits meet half-way. Every fingerprint emits, for each
of four 16-bit blocks, itself and all variants with one bit flipped outside that block. Fingerprints
that share a variant outside the block differ there in at most two bits, and at least one block leaves
room for the third: the differing bits either leave one block with exactly one or none of them, or all
lie in one block. So the links inside the groups of a variant are complete, without comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dataloom.operators.graphs import connected_components
from dataloom.session import written

SEED = 42
BLOCKS, BLOCK_BITS = 4, 16
# Fingerprints are summed up over this many shingles at a time.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text in UTF-8: bits that are set in over half the hashes of its word shingles.

    Letters A-Z count as lower case and words end at ASCII white space. A text with fewer words than a
    shingle is one shingle; null and blank texts have fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    count = max(1, len(words) - shingle + 1)
    starts = [0, *(ends[: count - 1] + 1).tolist()]
    stops = ends[-count:].tolist()
    bits = np.zeros(64, np.int64)
    for i in range(0, count, CHUNK):
        hashes = [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts[i:i + CHUNK], stops[i:i + CHUNK])]
        rows = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text", *keep: Column) -> DataFrame:
    """``id``, the columns ``keep`` and ``fingerprint`` for every row; the 64 bits are held in a signed bigint."""
    rows = docs.select(F.col(id_col).alias("id"), *keep, F.col(text_col).cast("binary").alias("__text"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("__text")], np.uint64)
            kept = batch.drop_columns(["__text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found.view(np.int64))], [*kept.schema.names, "fingerprint"])

    return rows.mapInArrow(convert, T.StructType([*rows.drop("__text").schema, T.StructField("fingerprint", T.LongType())]))


def _flips(bits: int, width: int) -> np.ndarray:
    return np.array([sum(1 << b for b in c) for c in combinations(range(width), bits)], np.int64)


def _pairs(groups: np.ndarray, parts: np.ndarray, flips: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose parts in the same group differ by one of ``flips``; rows are sorted and distinct."""
    keys = (groups << BLOCK_BITS) | parts
    left, right = [], []
    for flip in flips.tolist():
        at = np.searchsorted(keys, keys ^ flip)
        hit = np.flatnonzero((at < len(keys)) & (keys[np.minimum(at, len(keys) - 1)] == (keys ^ flip)))
        left.append(hit)
        right.append(at[hit])
    return np.concatenate(left), np.concatenate(right)


def _links(block: np.ndarray, point: np.ndarray, value: np.ndarray, distance: int) -> np.ndarray:
    """Links among the fingerprints of whole variant groups, given in order of block and point."""
    new = np.flatnonzero(np.r_[True, (np.diff(block) != 0) | (np.diff(point) != 0)])
    sizes = np.diff(np.r_[new, len(block)])
    group = np.repeat(np.arange(len(new)), sizes)
    shared = np.repeat(sizes > 1, sizes)
    group, block, point, value = group[shared], block[shared], point[shared], value[shared]
    part = (value >> (BLOCK_BITS * block)) & ((1 << BLOCK_BITS) - 1)
    order = np.lexsort((part, group))
    group, part, block, point, value = (x[order] for x in (group, part, block, point, value))
    head = np.r_[True, (np.diff(group) != 0) | (np.diff(part) != 0)][: len(group)]
    hubs = np.flatnonzero(head)
    found = [np.stack([value, value[hubs][np.cumsum(head) - 1]])]  # same part: at most two bits outside
    if distance > 2 and len(hubs):
        a, b = _pairs(group[hubs], part[hubs], _flips(1, BLOCK_BITS))
        found.append(np.stack([value[hubs][a], value[hubs][b]]))
    own = np.flatnonzero((value & ~(((1 << BLOCK_BITS) - 1) << (BLOCK_BITS * block))) == point)
    counts = np.bincount(group[own], minlength=1)
    own = own[counts[group[own]] > 1]
    if distance > 2 and len(own):  # all differing bits lie in the block
        a, b = _pairs(group[own], part[own], np.r_[_flips(2, BLOCK_BITS), _flips(3, BLOCK_BITS)])
        found.append(np.stack([value[own][a], value[own][b]]))
    links = np.concatenate(found, axis=1)
    links = np.sort(links[:, links[0] != links[1]], axis=0)
    return np.unique(links, axis=1)


def near_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``distance`` (2 or 3) bits of each other.

    ``prints`` holds distinct fingerprints in one column. Every link joins two fingerprints within the
    distance. Not every such pair gets a link of its own, but it is always connected by links.
    """
    if distance not in (2, 3):
        raise ValueError("distance must be 2 or 3")
    value = prints.columns[0]
    outside = 64 - BLOCK_BITS
    steps = prints.select(F.col(value).alias("value"), F.explode(F.sequence(F.lit(0), F.lit(BLOCKS * (outside + 1) - 1))).alias("i"))
    variants = steps.selectExpr(
        "value", f"cast(i div {outside + 1} as int) as block", f"i % {outside + 1} as bit").selectExpr(
        "value", "block",
        f"(value ^ case when bit = {outside} then 0L else shiftleft(1L, cast(bit + if(bit >= {BLOCK_BITS} * block, {BLOCK_BITS}, 0) as int)) end)"
        f" & ~shiftleft({(1 << BLOCK_BITS) - 1}L, {BLOCK_BITS} * block) as point")
    grouped = variants.repartition("block", "point").sortWithinPartitions("block", "point")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 3

        def out(rows: list[np.ndarray]) -> pa.RecordBatch:
            pair = _links(*rows, distance)
            return pa.RecordBatch.from_arrays([pa.array(pair[0]), pa.array(pair[1])], ["a", "b"])

        for batch in batches:
            rows = [np.r_[old, batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64)]
                    for old, n in zip(rest, ("block", "point", "value"))]
            # the last group may go on in the next batch
            last = len(rows[0]) and int(np.flatnonzero((rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1]))[0])
            rest = [x[last:] for x in rows]
            if last:
                yield out([x[:last] for x in rows])
        if len(rest[0]):
            yield out(rest)

    pairs = grouped.mapInArrow(link, "a bigint, b bigint").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Groups of near-duplicate texts: ``id, fingerprint, component_id`` for every row of ``docs``.

    Fingerprints link at ``distance`` or fewer differing bits, and a group is everything reachable by
    links; ``component_id`` is its smallest id, null only if all its ids are null. Null and blank texts
    share fingerprint 0 and are linked like any other. Texts with equal fingerprints are matched once,
    through that fingerprint. Rows that repeat an id each get a row; an empty table gives none. Other
    columns of ``docs`` are not read, whatever their names.
    """
    rows = written(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    prints = written(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct_fingerprints")
    groups = connected_components(near_fingerprints(prints.select("fingerprint"), distance))
    members = prints.join(groups, prints["fingerprint"] == groups["node"], "left").select(
        F.col("fingerprint").alias("print"), "first_id", F.coalesce("component", "fingerprint").alias("component"))
    members = written(members, "members")
    smallest = members.groupBy(F.col("component").alias("c")).agg(F.min("first_id").alias("component_id"))
    named = written(members.join(smallest.hint("rebalance"), F.col("component") == F.col("c"), "inner")
                    .select("print", "component_id"), "components")
    return rows.join(named, F.col("fingerprint") == F.col("print"), "inner").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The document with the smallest id of every group of near-duplicates, with all its columns.

    Rows that repeat this id all stay, as do rows without an id. Different texts may share an id: each is
    judged by its own group.
    """
    found = near_duplicates(docs, shingle, distance, id_col, text_col)
    dropped = found.where("id <> component_id").select(F.col("id").alias("dropped_id"), F.col("fingerprint").alias("dropped_print")).distinct()
    rows = fingerprints(docs, shingle, id_col, text_col, F.struct("*").alias("row"))
    copies = (F.col("id") == F.col("dropped_id")) & (F.col("fingerprint") == F.col("dropped_print"))
    return rows.join(dropped, copies, "left_anti").select("row.*")
