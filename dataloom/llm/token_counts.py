"""Counting the tokens of texts under a unigram model, once per shared prefix."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataloom.llm.byte_bpe import SPLIT

# Nodes that a trie holds before it starts anew, which bounds a task's memory.
MAX_NODES = 2_000_000


class UnigramTrie:
    """A trie of pre-tokens whose nodes hold the best segmentation of their prefix.

    The forward pass runs along the trie: a node's best score comes from the nodes above it, so pre-tokens
    that share a prefix share its scores, and a pre-token that is there already costs one walk.
    """

    def __init__(self, ranks: dict[bytes, int]):
        """Scores follow Zipf's law: a piece of rank r has a probability in proportion to 1 / (r + 1)."""
        total = sum(1 / (r + 1) for r in ranks.values())
        self.pieces = {piece: -math.log((r + 1) * total) for piece, r in ranks.items()}
        # how pieces may end: lengths by last byte
        lengths: dict[int, set[int]] = {}
        for piece in ranks:
            lengths.setdefault(piece[-1], set()).add(len(piece))
        self.lengths = {last: sorted(found) for last, found in lengths.items()}
        self.clear()

    def clear(self) -> None:
        self.children: dict[int, int] = {}
        self.best, self.tokens = [0.0], [0]

    def count(self, pre_token: bytes) -> int:
        """Tokens of the most likely segmentation; of equally likely ones, that with the longest last piece."""
        children, best, tokens, pieces = self.children, self.best, self.tokens, self.pieces
        node, path = 0, [0]
        for end, byte in enumerate(pre_token, start=1):
            key = node << 8 | byte
            node = children.get(key, 0)
            if not node:
                score, count = -math.inf, 0
                for length in self.lengths[byte]:
                    if length > end:
                        break
                    piece = pieces.get(pre_token[end - length:end])
                    if piece is not None and best[path[end - length]] + piece >= score:
                        score, count = best[path[end - length]] + piece, tokens[path[end - length]] + 1
                node = children[key] = len(best)
                best.append(score)
                tokens.append(count)
            path.append(node)
        return tokens[node]


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_pre_tokens, n_tokens`` for every row, over the whole text.

    Texts are split into words, numbers, signs and white space first, and pieces never cross these. Null and
    empty texts count 0; rows that repeat an id each get a row; an empty table gives none. Other columns of
    ``docs`` are not read, whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # bounded by the vocabulary

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known = UnigramTrie(shared.value), {}
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                words = Counter(SPLIT.findall(text or ""))
                for word in words:
                    if word not in known:
                        known[word] = trie.count(word.encode())
                found.append((sum(words.values()), sum(known[w] * n for w, n in words.items())))
                if len(trie.best) > MAX_NODES:
                    trie.clear()
                    known.clear()
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([f[0] for f in found], pa.int64()),
                                              pa.array([f[1] for f in found], pa.int64())], ["id", "n_pre_tokens", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(convert, f"id {docs.schema[id_col].dataType.simpleString()}, n_pre_tokens bigint, n_tokens bigint")
