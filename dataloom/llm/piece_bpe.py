"""Encoding and decoding with a published SentencePiece model of the BPE kind."""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dataloom.llm.byte_bpe import id_lists, look_up, text_slices
from dataloom.llm.merge_queue import MergeQueue

# Stands for a space in pieces.
MARKER = "▁"
# A word with the markers before it, or markers at the end of a text.
MARKED_WORD = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")
# The same, but with Latin letters apart from the digits and signs that touch them.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
BARE_WORD = re.compile(f"{MARKER}*(?:[{LATIN}]+|[^{MARKER}{LATIN}]+)|{MARKER}+")
# Signs that normalising models change.
PROBE = "  ﬁ Ａ\t½ é  \n x  "


def _one_by_one(error: UnicodeError) -> tuple[str, int]:
    """Puts a replacement sign for every byte that belongs to no character."""
    return "�", error.start + 1


class PieceBPE:
    """Encodes and decodes texts with the pieces of a model.

    No piece crosses from a word to the marker of the next one, so texts fall into marked words that are
    segmented on their own. A table holds every distinct marked word with its ids; texts take them from there by
    position. If no piece joins Latin letters with other signs either, as is usual, these are told apart, which
    leaves far fewer distinct words. Characters without a piece are spelled in bytes.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: Sequence[int], specials: dict[int, str], end_id: int):
        """``pieces`` gives the id and score of each piece; the pair that makes the best one merges first.

        ``byte_ids`` are the ids of the 256 bytes, ``specials`` the texts of the ids that stand for no text of their own.
        """
        crossing = [piece for piece in pieces if re.search(f"[^{MARKER}]{MARKER}", piece)]
        if crossing:
            raise ValueError(f"pieces that cross into the next word are not supported: {crossing[:3]}")
        joined = re.compile(f"[{LATIN}][^{MARKER}{LATIN}]|[^{MARKER}{LATIN}][{LATIN}]")
        self.split = (MARKED_WORD if any(map(joined.search, pieces)) else BARE_WORD).findall
        rank = {score: i for i, score in enumerate(sorted({score for _, score in pieces.values()}, reverse=True))}
        self.ids = {piece: i for piece, (i, _) in pieces.items()}
        self.queue = MergeQueue({piece: rank[score] for piece, (_, score) in pieces.items()})
        self.byte_ids, self.end_id = list(byte_ids), end_id
        self.tokens = {i: piece.replace(MARKER, " ").encode() for piece, i in self.ids.items()}
        self.tokens |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)} | {i: text.encode() for i, text in specials.items()}
        self.plain = set(self.ids.values())
        self.silent = {i for i, text in specials.items() if not text}
        self.words: dict[str, tuple[int, ...]] = {}

    def segment(self, words: Sequence[str]) -> list[tuple[int, ...]]:
        """The ids of every marked word."""
        found = []
        for parts in self.queue.merge(words):
            ids: list[int] = []
            for part in parts:
                if part in self.ids:
                    ids.append(self.ids[part])
                else:  # a character without a piece
                    ids += [self.byte_ids[byte] for byte in part.encode()]
            found.append(tuple(ids))
        return found

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of every text, with the end id last."""
        marked = [self.split(MARKER + text.replace(" ", MARKER)) if text else [] for text in texts]
        found = look_up(marked, self.words, self.segment)
        for ids in found:
            ids.append(self.end_id)
        return found

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, without the space that encoding puts first. Begin and end ids give no text; they
        may stand first and last."""
        text = b"".join(map(self.tokens.__getitem__, ids))
        if text[:1] == b" " and next(i for i in ids if i not in self.silent) in self.plain:
            text = text[1:]
        try:
            return text.decode()
        except UnicodeDecodeError:
            codecs.register_error("one-by-one", _one_by_one)
            return text.decode(errors="one-by-one")


def load_model(path: str) -> PieceBPE:
    """The pieces of a SentencePiece model file, read by the Spark driver.

    The model must be of the BPE kind, spell unknown characters in bytes, put a space before each text and leave
    texts as they are otherwise. Others raise a ``ValueError``.
    """
    model = SentencePieceProcessor(model_file=path)
    size = range(model.get_piece_size())
    byte_ids = [i for i in size if model.is_byte(i)]
    if model.normalize(PROBE) != MARKER + PROBE.replace(" ", MARKER) or len(byte_ids) != 256:
        raise ValueError(f"{path} normalises texts or has no pieces for bytes")
    specials = {i: model.decode([i]) for i in size if model.is_control(i) or model.is_unknown(i)}
    plain = [i for i in size if i not in specials and not model.is_byte(i)]
    return PieceBPE({model.id_to_piece(i): (i, model.get_score(i)) for i in plain}, byte_ids, specials, model.eos_id())


def encode_documents(docs: DataFrame, model: PieceBPE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids, decoded`` for every row: the token ids of the whole text with an end id, and the text they decode to.

    Null and empty texts have the end id alone and decode to an empty text. Rows that repeat an id each get a row;
    an empty table gives none. Other columns of ``docs`` are not read, whatever their names. A very long text is
    encoded whole; a task needs memory for about a megabyte of text at a time, or for its longest text.

    Every Python worker has a word table of its own, which it keeps from task to task. No text or word is
    shuffled: sending each word's ids to its places would move several times the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        for part in text_slices(batches):
            found = pieces.encode([text or "" for text in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("id"), id_lists(found), pa.array(map(pieces.decode, found), pa.string())],
                                             ["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {docs.schema[id_col].dataType.simpleString()}, ids array<int>, decoded string")
