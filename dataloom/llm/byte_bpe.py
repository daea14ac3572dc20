"""Byte-level BPE encoding and decoding with a published rank file."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataloom.llm.merge_queue import MergeQueue

# How texts are split before merging: contractions, words, numbers, other signs, white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Pre-tokens that a worker remembers, the longest that is worth remembering, and new ones merged at once.
REMEMBERED, LONGEST, AT_ONCE = 1_000_000, 64, 1_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and ids, one pair per line.

    The Spark driver reads the file; tasks get the table from it.
    """
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class ByteBPE:
    """Encodes and decodes texts by a table of ranks that holds every single byte.

    Every new pre-token is merged once, together with others, by a queue over merge ranks, and then remembered.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.queue = MergeQueue(ranks)
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The token ids of every text."""
        rank_of = self.ranks.__getitem__

        def merged(pre_tokens: Sequence[str]) -> list[tuple[int, ...]]:
            return [tuple(map(rank_of, parts)) for parts in self.queue.merge([p.encode() for p in pre_tokens])]

        return look_up([SPLIT.findall(text) for text in texts], self.known, merged)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def look_up(texts: list[list[str]], known: dict[str, tuple[int, ...]],
            segment: Callable[[Sequence[str]], list[tuple[int, ...]]]) -> list[list[int]]:
    """The ids of all words of every text, in order.

    ``known`` is the table of words and their ids. ``segment`` finds the ids of those that it lacks, each once. The
    table then keeps them for later texts, except for very long ones. A full table drops its older half.
    """
    if len(known) > REMEMBERED:
        newer = list(islice(known.items(), len(known) // 2, None))
        known.clear()
        known.update(newer)
    new = list(set().union(*texts).difference(known))
    for start in range(0, len(new), AT_ONCE):
        some = new[start:start + AT_ONCE]
        known.update(zip(some, segment(some)))
    found = [list(chain.from_iterable(map(known.__getitem__, words))) for words in texts]
    for word in new:
        if len(word) > LONGEST:
            del known[word]
    return found


def text_slices(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most`` bytes of their column ``text``, or of one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            read = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, read + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def id_lists(found: list[list[int]]) -> pa.ListArray:
    """Lists of token ids as an Arrow column."""
    offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.fromiter(chain.from_iterable(found), np.int32, offsets[-1])))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids, decoded`` for every row: the token ids of the whole text and the bytes they decode to.

    Special tokens are not recognised: their strings are ordinary text. Null and empty texts have no ids and
    decode to nothing. Rows that repeat an id each get a row; an empty table gives none. Other columns of
    ``docs`` are not read, whatever their names. A very long text is encoded whole; a task needs memory for
    about a megabyte of text at a time, or for its longest text.
    """
    # bounded by the vocabulary; a Python worker keeps it, with the pre-tokens it remembers, from task to task
    shared = docs.sparkSession.sparkContext.broadcast(ByteBPE(ranks))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in text_slices(batches):
            found = model.encode([text or "" for text in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("id"), id_lists(found), pa.array(map(model.decode, found), pa.binary())],
                                             ["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {docs.schema[id_col].dataType.simpleString()}, ids array<int>, decoded binary")
