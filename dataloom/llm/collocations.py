"""Phrases whose words occur together more often than their parts suggest.

Counts come as stripes: each prefix of a phrase keys a counter of the words that follow it. Tasks fill stripes for the
texts that they read, and merging adds them up word by word. A stripe's words travel as one text with spaces between
them, as an array of short strings takes about twice the room. Prefixes grow by a word at a time, and a phrase is only
counted where both phrases of one word less in it are frequent, as it can't be more frequent than they are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dataloom.session import written

# Signs that end a piece, and the one that stands for them.
BREAKS, BREAK = b".,;:!?\n\x0b\x0c\r", b"."
TO_BREAK = bytes.maketrans(BREAKS, BREAK * len(BREAKS))
MAX_WORDS = 4
# Words that a task gathers before it sends their stripes on, and bytes of text that it splits at once.
GATHERED, AT_ONCE = 4_000_000, 4 << 20
# Marks of frequent phrases. More phrases than marks only mean that more rare ones are counted.
MARKS = 1 << 26
# Parts of the stripes of busy prefixes: those that hold more than one in BUSY of all words.
PARTS, BUSY = 512, 1000
UNKNOWN_LANGUAGE = "und"


class Vocabulary(dict):
    """Numbers words from 1 as they come. 0 is the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _words(text: bytes, vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """The numbers of the words of a text and of the ends of its pieces."""
    start = 0
    while start < len(text):
        stop = text.find(b" ", start + AT_ONCE)  # a word stays whole
        stop = len(text) if stop < 0 else stop
        words = text[start:stop].lower().translate(TO_BREAK).replace(BREAK, b" . ").split()
        yield np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words))
        start = stop
    yield np.zeros(1, np.int32)


def _hashes(lang: str, words: list[bytes]) -> np.ndarray:
    start = zlib.crc32(lang.encode() + b" ")
    return np.array([zlib.crc32(word, start) for word in words], np.int64)


def _stripes(lang: str, vocabulary: Vocabulary, words: np.ndarray, length: int, marks: np.ndarray | None, busy: list[str]) -> Iterator[pa.RecordBatch]:
    """The stripes of all prefixes of ``length`` words in ``words``, as far as ``marks`` allows frequent phrases there."""
    last = words[length:]
    ends = last > 0  # where a phrase of length + 1 words of one piece begins
    for i in range(length):
        ends &= words[i:len(last) + i] > 0
    names, hashes = pa.array(vocabulary, pa.binary()).cast(pa.string()), _hashes(lang, list(vocabulary))
    if length:
        phrases = np.zeros(len(last) + 1, np.int64)
        for i in range(length):
            phrases = phrases * 31 + hashes[words[i:len(last) + 1 + i]]
        frequent = (marks[phrases % MARKS >> 3] >> (phrases & 7).astype(np.uint8) & 1).astype(bool)
        ends &= frequent[:-1] & frequent[1:]
    at = np.flatnonzero(ends)
    if not len(at):
        return
    # number the prefixes, then count their following words
    prefix, example = np.zeros(len(at), np.int64), at[:1]
    for i in range(length):
        _, first, prefix = np.unique(prefix * len(names) + words[at + i], return_index=True, return_inverse=True)
        example = at[first]
    text = [names.take(pa.array(words[example + i])) for i in range(length)]
    text = pc.binary_join_element_wise(*text, " ") if length else pa.array([""])
    split = pc.is_in(text, value_set=pa.array(busy, pa.string())).to_numpy(zero_copy_only=False)
    part = np.where(split[prefix], hashes[last[at]] % PARTS, 0)
    pairs, n = np.unique((prefix * PARTS + part) * len(names) + last[at], return_counts=True)
    stripe, following = pairs // len(names), pairs % len(names)
    starts = np.flatnonzero(np.diff(stripe, prepend=-1))
    stripe = stripe[starts]
    offsets = pa.array(np.append(starts, len(pairs)), pa.int32())
    words_of = pc.binary_join(pa.ListArray.from_arrays(offsets, names.take(pa.array(following))), " ")
    yield pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(stripe)), text.take(pa.array(stripe // PARTS)), pa.array(stripe % PARTS, pa.int32()),
         words_of, pa.ListArray.from_arrays(offsets, pa.array(n, pa.int32()))],
        ["lang", "prefix", "part", "words", "counts"])


def _merged(docs: DataFrame, length: int, marks: np.ndarray | None, busy: dict[str, list[str]], least: int) -> DataFrame:
    """``lang, prefix, word, n``: the merged stripes of all texts for prefixes of ``length`` words.

    Entries below ``least`` are summed up under a null word. The stripes of ``busy`` prefixes lie in parts by following
    word, so that no task has to hold one whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast((marks, busy))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[Vocabulary, list[np.ndarray]]] = {}
        gathered = 0

        def stripes() -> Iterator[pa.RecordBatch]:
            marks, busy = shared.value
            for lang, (vocabulary, words) in found.items():
                yield from _stripes(lang, vocabulary, np.concatenate(words), length, marks, busy.get(lang, []) if length else [""])
            found.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                if lang not in found:
                    found[lang] = Vocabulary({BREAK: 0}), []
                vocabulary, words = found[lang]
                for some in _words(text.as_py() or b"", vocabulary):
                    words.append(some)
                    gathered += len(some)
                if gathered >= GATHERED:
                    yield from stripes()
                    gathered = 0
        yield from stripes()

    stripes = docs.mapInArrow(count, "lang string, prefix string, part int, words string, counts array<int>")
    keys = ["lang", "prefix", "part"]
    together = stripes.repartition(*keys).select(*keys, F.split("words", " ").alias("words"), "counts")
    entries = together.select(*keys, F.explode(F.arrays_zip("words", "counts")).alias("entry"))
    # both sums find their rows together already
    sums = entries.groupBy(*keys, F.col("entry.words").alias("word")).agg(F.sum("entry.counts").alias("n"))
    kept = F.when(F.col("n") >= least, F.col("word")).alias("word")
    return written(sums.groupBy(*keys, kept).agg(F.sum("n").alias("n")).drop("part"), "phrase_counts")


def _marks(phrases: DataFrame) -> np.ndarray:
    """Bits for the hashes of phrases. The Spark driver gets 32 bits in a row, so its rows have a bound, whatever the input."""
    # the same hashes as in the tasks that read texts
    code = F.expr("aggregate(split(phrase, ' '), 0L, (hash, word) -> hash * 31 + crc32(cast(concat_ws(' ', lang, word) AS binary)))")
    at = phrases.select(F.pmod(code, F.lit(MARKS)).alias("at"))
    found = at.groupBy(F.expr("at DIV 32").alias("row")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 32 AS int))")).alias("bits")).toArrow()
    marks = np.zeros(MARKS >> 5, "<u4")
    marks[found["row"].to_numpy()] = found["bits"].to_numpy()
    return marks.view(np.uint8)


def phrase_counts(docs: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """``lang, words, phrase, n`` of every phrase of 1 to 4 words that occurs ``least`` times, and ``lang, n`` of all words."""
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    stripes = _merged(texts, 0, None, {}, least)
    sizes = stripes.groupBy("lang").agg(F.sum("n").alias("n"))
    all_words = sizes.agg(F.sum("n")).first()[0] or 0
    phrase = F.when(F.col("prefix") == "", F.col("word")).otherwise(F.concat_ws(" ", "prefix", "word"))
    found = None
    for length in range(1, MAX_WORDS + 1):
        counts = stripes.where("word IS NOT NULL").select("lang", F.lit(length).alias("words"), phrase.alias("phrase"), "n")
        found = counts if found is None else found.union(counts)
        if length < MAX_WORDS:
            busy: dict[str, list[str]] = {}
            for r in counts.where(F.col("n") > all_words / BUSY).collect():  # fewer than BUSY
                busy.setdefault(r["lang"], []).append(r["phrase"])
            stripes = _merged(texts, length, _marks(counts), busy, least)
    return found, sizes


def collocations(docs: DataFrame, top: int = 2000, least: int = 30, covered: int = 80, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of 2 to 4 words of every language.

    Words are parted by spaces and tabs, and A to Z count as small letters. Phrases don't cross ``.,;:!?`` or line ends.
    ``a`` counts a phrase, which must occur ``least`` times, and ``n`` all words of the language. Cutting the phrase in
    two gives parts that occur ``l`` and ``r`` times and a score of 2,000,000 a / (l + r), rounded down; the lowest
    counts, and of equal ones that with the shorter first part. A phrase goes if a longer one that holds it occurs
    at least ``covered`` percent as often. Equal scores rank by ``a``, then by phrase.

    A null language counts as ``und``. Null and empty texts have no words, repeated rows count each time, and an
    empty table gives no rows. Other columns are not read, whatever their names. A very long text is split in
    steps; a task needs memory for its word numbers.
    """
    phrases, sizes = phrase_counts(docs, least, text_col, lang_col)
    candidates = phrases.where("words > 1")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = candidates.select("lang", "phrase", "words", F.col("n").alias("a"), cut).select(
        "*", F.expr("substring_index(phrase, ' ', cut)").alias("first"), F.expr("substring_index(phrase, ' ', cut - words)").alias("rest"))

    def count_of(part: str, name: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))

    score = F.expr("CAST(a AS decimal(20, 0)) * 2000000 DIV CAST(l + r AS decimal(20, 0))")
    scored = (cuts.join(count_of("first", "l"), ["lang", "first"]).join(count_of("rest", "r"), ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")))
    # one word more is enough: a phrase with more words holds one that is at least as frequent
    longer = candidates.where("words > 2")
    inner = longer.select("lang", F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)")))
                          .alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = scored.join(inner, ["lang", "phrase"], "left").where(
        F.expr(f"longer IS NULL OR CAST(longer AS decimal(20, 0)) * 100 < CAST(a AS decimal(20, 0)) * {int(covered)}"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
