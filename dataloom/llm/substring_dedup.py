"""Removing passages that repeat across documents, by partitioned tables of word windows.

Only windows that can be a repeat enter a table. Every window of words has an anchor, the short prefix of one
of its suffixes with the smallest hash, and equal windows have equal anchors. Anchors that occur in one
document only are dropped. The others split the windows into groups, one table for each anchor. It remembers the
smallest id that has each window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Word codes remembered per task.
REMEMBERED = 1_000_000
MIX = np.random.default_rng(0).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


class _Codes(dict):
    """64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code

    def of(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _anchors(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a document: their hashes, and the first and last window that each stands for."""
    size = max(1, window // 2 - 1)  # short enough for few anchors, long enough that few occur by chance
    if len(codes) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    count = len(codes) - size + 1
    grams = sum(codes[i:i + count] * MIX[i % len(MIX)] for i in range(size))
    grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    at = np.lib.stride_tricks.sliding_window_view(grams, window - size + 1).argmin(1) + np.arange(len(codes) - window + 1)
    first = np.flatnonzero(np.r_[True, np.diff(at) != 0])
    return grams[at[first]].view(np.int64), first, np.r_[first[1:], len(at)] - 1


def _map_texts(rows: DataFrame, schema: str | T.StructType, convert) -> DataFrame:
    """Apply ``convert(columns, codes)`` to small slices of rows; it returns the arrays of the result."""
    names = (T._parse_datatype_string(schema) if isinstance(schema, str) else schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _Codes()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                yield pa.RecordBatch.from_arrays(convert(part, codes), names)
    return rows.mapInArrow(run, schema)


def _joined(parts: list[np.ndarray], dtype: type = np.int64) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *parts])


def _shared_anchors(rows: DataFrame, window: int) -> DataFrame:
    """``of, anchors``: the anchors of each row that other rows have, too."""
    def convert(part: pa.RecordBatch, codes: _Codes) -> list[pa.Array]:
        found = [np.unique(_anchors(codes.of(t), window)[0]) for t in part.column("text").to_pylist()]
        return [pa.array(_joined(found)), pa.array(np.repeat(part.column("row").to_numpy(), list(map(len, found))))]

    anchors = _map_texts(rows.select("row", "text"), "anchor bigint, row bigint", convert)
    group = Window.partitionBy("anchor")
    shared = anchors.withColumns({"low": F.min("row").over(group), "high": F.max("row").over(group)}).where("low < high")
    return shared.groupBy(F.col("row").alias("of")).agg(F.collect_set("anchor").alias("anchors"))


def _segments(rows: DataFrame, window: int) -> DataFrame:
    """The codes of the windows of every shared anchor.

    Codes have 64 bits. Windows that differ in one word never share a code, unless the words do.
    """
    def convert(part: pa.RecordBatch, codes: _Codes) -> list[pa.Array]:
        anchor, start, windows, of = [], [], [], []
        for i, (text, shared) in enumerate(zip(part.column("text").to_pylist(), part.column("anchors"))):
            own = codes.of(text)
            hashes, first, last = _anchors(own, window)
            keep = np.isin(hashes, shared.values.to_numpy())
            anchor.append(hashes[keep])
            start.append(first[keep])
            of += [i] * int(keep.sum())
            count = max(len(own) - window + 1, 0)
            codes_of = sum((own[i:i + count] * MIX[i % len(MIX)] for i in range(window)), np.zeros(count, np.uint64)).view(np.int64)
            windows += [codes_of[a:b + 1].tobytes() for a, b in zip(first[keep].tolist(), last[keep].tolist())]
        of = pa.array(of, pa.int64())
        return [pa.array(_joined(anchor)), part.column("id").take(of), part.column("row").take(of),
                pa.array(_joined(start).astype(np.int32)), pa.array(windows, pa.binary())]

    schema = T.StructType([T.StructField("anchor", T.LongType()), rows.schema["id"], T.StructField("row", T.LongType()),
                           T.StructField("start", T.IntegerType()), T.StructField("windows", T.BinaryType())])
    return _map_texts(rows.select("id", "row", "text", "anchors"), schema, convert)


def _repeats(segments: DataFrame, window: int) -> DataFrame:
    """``row, start, stop``: words covered by windows that also start in a document with a smaller id.

    The segments of an anchor arrive by id, so the first one with a window has the smallest. A table holds each
    different passage once, however many documents repeat it.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, current = {}, None
        for batch in batches:
            found = []
            for anchor, doc, row, start, windows in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != current:
                    table, current = {}, anchor
                begin = None
                for i, code in enumerate(np.frombuffer(windows, np.int64).tolist()):
                    if table.setdefault(code, doc) < doc:
                        if begin is None:
                            begin = i
                        end = i + window
                    elif begin is not None:
                        found.append((row, start + begin, start + end))
                        begin = None
                if begin is not None:
                    found.append((row, start + begin, start + end))
            columns = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))],
                                             ["row", "start", "stop"])

    ordered = segments.repartition("anchor").sortWithinPartitions("anchor", "id")
    return ordered.mapInArrow(find, "row bigint, start int, stop int")


def drop_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without passages that an earlier one has: ``id, n_words, n_removed, kept``, a row per row of ``docs``.

    Words end at ASCII white space and are compared unchanged. A word goes if a run of ``window`` words of its
    document covers it that also starts in a document with a smaller id; runs are judged on the input, not on
    what is left. ``kept`` holds the other words, joined by single blanks.

    Null texts have no words, and texts shorter than a window stay whole. Rows without an id stay whole and take
    nothing from others; rows with the same id take nothing from each other. An empty table gives no rows.
    Other columns of ``docs`` are not read, whatever their names.
    """
    def row_key(doc: Column, text: Column) -> Column:
        return F.xxhash64(doc, text)

    rows = docs.select(F.col(id_col).alias("id"), row_key(F.col(id_col), F.col(text_col)).alias("row"),
                       F.col(text_col).cast("binary").alias("text"))
    shared = _shared_anchors(rows.where(F.col("id").isNotNull()), window)
    # this join and the last one shuffle the texts alike, so Spark shuffles them once
    repeats = _repeats(_segments(rows.join(shared, F.col("row") == F.col("of"), "inner"), window), window)
    removed = repeats.groupBy(F.col("row").alias("of")).agg(F.collect_set(F.struct("start", "stop")).alias("removed"))

    def convert(part: pa.RecordBatch, codes: _Codes) -> list[pa.Array]:
        total, gone, kept = [], [], []
        for text, spans in zip(part.column("text").to_pylist(), part.column("removed")):
            words = (text or b"").split()
            edges = np.zeros(len(words) + 1, np.int64)
            if spans.is_valid:
                np.add.at(edges, spans.values.field("start").to_numpy(), 1)
                np.add.at(edges, spans.values.field("stop").to_numpy(), -1)
            stay = np.flatnonzero(np.cumsum(edges)[:-1] == 0)
            total.append(len(words))
            gone.append(len(words) - len(stay))
            kept.append(b" ".join([words[i] for i in stay.tolist()] if gone[-1] else words).decode())
        return [part.column("id"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())]

    schema = T.StructType([rows.schema["id"], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("kept", T.StringType())])
    return _map_texts(rows.join(removed, F.col("row") == F.col("of"), "left").select("id", "text", "removed"), schema, convert)
