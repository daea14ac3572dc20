"""Language identification by filters that map an n-gram to a bitmask of the languages that use it."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from unicodedata import east_asian_width

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters per n-gram; runs of anything but letters count as one blank.
GRAM = 4
# Marks the letters of scripts with thousands of signs (Han, Kana, Hangul), each of which is an n-gram of its own:
# hardly any four of them in a row are frequent.
WIDE = 1 << 31
# An n-gram belongs to a language if it makes up this share of its n-grams, so a language has 20,000 at most.
MIN_SHARE = 5e-5
# Slots and hash functions of the filter, and the languages that one word of its bitmasks holds.
SLOT_BITS, MULTIPLIERS, WORD = 18, (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F), 64
# Texts are read in pieces of this many characters.
PIECE = 1 << 20
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, marked if it is wide, or 0 if it is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for c in range(sys.maxunicode + 1):
        ch = chr(c)
        if ch.isalpha():
            table[c] = ord(ch.lower()[0]) | (WIDE if east_asian_width(ch) == "W" else 0)
    return table


def grams(text: str) -> Iterator[np.ndarray]:
    """Codes of all n-grams of a text, piece by piece; nothing for a text without letters.

    The text is lower-cased, everything but letters becomes one blank, and a blank is put at both ends.
    Wide letters come one by one and are blanks to the others.
    """
    points, rest = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), np.zeros(1, np.uint64)
    found = False
    for start in range(0, len(points), PIECE):
        letters = _letters()[points[start:start + PIECE]]
        wide = letters >= WIDE
        if wide.any():
            found = True
            yield letters[wide].astype(np.uint64)
            letters[wide] = 0
        letters = np.r_[rest, letters].astype(np.uint64)
        if start + PIECE >= len(points):
            letters = np.r_[letters, np.zeros(1, np.uint64)]
        letters = letters[np.r_[True, (letters[1:] != 0) | (letters[:-1] != 0)]]
        count = len(letters) - GRAM + 1
        if count > 0:
            found = True
            yield sum(letters[i:i + count] << np.uint64(16 * i) for i in range(GRAM))
        elif start + PIECE >= len(points) and len(letters) > 2 and not found:  # a word shorter than an n-gram
            yield np.array([sum(int(x) << 16 * i for i, x in enumerate(letters))], np.uint64) & np.uint64((1 << 64) - 1)
        rest = letters[-(GRAM - 1):]


def _slots(codes: np.ndarray) -> list[np.ndarray]:
    return [(codes * np.uint64(m)) >> np.uint64(64 - SLOT_BITS) for m in MULTIPLIERS]


class LanguageFilter:
    """A Bloom filter whose slots are bitmasks: one lookup tells all languages that may have an n-gram."""

    def __init__(self, profiles: dict[str, np.ndarray], usual: dict[str, float]):
        """``profiles``: the n-gram codes of each language. Every 64 languages add a word to the bitmasks.

        ``usual`` is the share of its own texts' n-grams that a language's profile covers.
        """
        self.languages, self.usual = sorted(profiles), usual
        self.masks = np.zeros((-(-len(profiles) // WORD), 1 << SLOT_BITS), np.uint64)
        # word and bit of each language
        self.places = [(i // WORD, np.uint64(1 << i % WORD)) for i in range(len(self.languages))]
        for (word, bit), language in zip(self.places, self.languages):
            for slots in _slots(profiles[language]):
                self.masks[word, slots] |= bit
        # chance that an n-gram of none of a language's own passes for one
        self.false_rate = np.array([(self.masks[word] & bit != 0).mean() ** len(MULTIPLIERS) for word, bit in self.places])

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the most n-grams, after the expected false positives are taken off, and its
        share of all n-grams. Ties go to the first by name; a null text or one without letters is ``und``."""
        hits, total = np.zeros(len(self.languages)), 0
        for codes in grams(text or ""):
            first, second = _slots(codes)
            found = [mask[first] & mask[second] for mask in self.masks]
            hits += [np.count_nonzero(found[word] & bit) for word, bit in self.places]
            total += len(codes)
        if not total or not self.languages:
            return UNDETERMINED, 0.0
        shares = np.clip((hits / total - self.false_rate) / (1 - self.false_rate), 0, 1)
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


def learn(docs: DataFrame, sample: int = 1000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageFilter:
    """Fit a filter on up to ``sample`` labelled documents per language, chosen by a hash of their ids.

    Rows without a label, an id or a text are left out. Documents with the same id enter together.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample).select("id").distinct())
    texts = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    texts = texts.join(F.broadcast(chosen), "id", "left_semi").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[np.ndarray]] = {}
            for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                by_language.setdefault(language, []).extend(grams(text))
            for language, found in by_language.items():
                if found:
                    codes, n = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([language] * len(codes)), pa.array(codes.view(np.int64)),
                                                      pa.array(n)], ["lang", "gram", "n"])

    counts = texts.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    common = counts.withColumn("share", share).where(F.col("share") >= MIN_SHARE).select("lang", "gram", "share").toPandas()
    return LanguageFilter({lang: codes.to_numpy().view(np.uint64) for lang, codes in common.groupby("lang")["gram"]},
                          common.groupby("lang")["share"].sum().to_dict())


def predict(docs: DataFrame, model: LanguageFilter, *keep: Column, text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score`` (0 to 1), for every row of ``docs``.

    Only the text is an input of the prediction. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2 MB for every 64 languages
    rows = docs.select(*keep, F.col(text_col).alias("__text"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch.column("__text").to_pylist()]
            kept = batch.drop_columns(["__text"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*kept.schema.names, "lang_pred", "score"])

    schema = T.StructType([*rows.drop("__text").schema, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(convert, schema)


def drop_unidentified(docs: DataFrame, model: LanguageFilter, min_score: float = 0.1, min_chars: int = 200,
                      text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in a known language, with all their columns.

    Null texts and texts without letters go, and so do texts of ``min_chars`` or more that score below the
    share ``min_score`` of what is usual in their language; shorter ones have too few n-grams to tell. What is
    usual differs, as some languages have few frequent n-grams. A filter without languages drops nothing.
    """
    if not model.languages:
        return docs
    found = predict(docs, model, F.struct("*").alias("row"), F.length(text_col).alias("chars"), text_col=text_col)
    least = F.create_map(*[F.lit(x) for lang, usual in model.usual.items() for x in (lang, min_score * usual)])
    strange = (F.col("lang_pred") == UNDETERMINED) | ((F.col("score") < least[F.col("lang_pred")]) & (F.col("chars") >= min_chars))
    return found.where(~strange).select("row.*")
