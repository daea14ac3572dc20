"""Finding credentials in texts: fixed patterns, extended by a linear-chain conditional random field."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Start, kind and end of a found secret, in code points; the end is exclusive.
Span = tuple[int, str, int]

VALUE = r"[A-Za-z0-9+/_.=-]+"
PATTERNS = {
    "assign": (re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?(" + VALUE + ")", re.ASCII), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
KINDS = [*PATTERNS, "model"]

# What secrets of other kinds are made of, and words that announce them.
ALPHABETS = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_lowercase + string.digits,
             string.ascii_uppercase + string.digits, string.hexdigits]
ANNOUNCED = ["bearer", "authorization", "private_key", "access_key", "credential", "auth", "pwd", "key", "signature", "pin"]

OUT, BEGIN, INSIDE = range(3)
# Bits of a character inside a token, and of one between tokens.
LOWER, HEX, UPPER, DIGIT, JOINER, EDGE = 1, 2, 4, 8, 16, 32
EQUALS, COLON, QUOTE, LINE, OTHER = 1, 2, 4, 8, 16
LENGTHS = np.array([2, 4, 8, 12, 16, 20, 32])
WORD_BITS = 14
# Sizes of the feature groups: own, previous and next shape, signs before and after, previous word,
# and of the file its length and its share of tokens with digits.
GROUPS = np.array([512, 512, 512, 32, 32, 1 << WORD_BITS, 24, 11])
OFFSETS = np.r_[0, np.cumsum(GROUPS)[:-1]]


def pattern_spans(text: str) -> list[tuple[Span, int]]:
    """Matches of the fixed patterns in order, each with the start of its secret value."""
    found = []
    for kind, (pattern, least) in PATTERNS.items():
        found += [((m.start(), kind, m.end()), m.start(1)) for m in pattern.finditer(text) if m.end(1) - m.start(1) >= least]
    return sorted(found, key=lambda s: (s[0][0], KINDS.index(s[0][1])))


def _tables() -> tuple[np.ndarray, np.ndarray]:
    inside, between = np.zeros(129, np.uint8), np.full(129, OTHER, np.uint8)
    for c in map(chr, range(128)):
        inside[ord(c)] = (HEX if c in "abcdef" else LOWER if c.islower() else UPPER if c.isupper() else
                          DIGIT if c.isdigit() else JOINER if c == "_" else EDGE if c == "\0" else 0)
        between[ord(c)] = {"=": EQUALS, ":": COLON, '"': QUOTE, "'": QUOTE, "\n": LINE, " ": 0}.get(c, OTHER)
    inside[128] = LOWER  # everything beyond ASCII
    between[inside > 0] = 0
    return inside, between


INSIDE_BITS, BETWEEN_BITS = _tables()
PLACE = np.random.default_rng(0).integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)


class Tokens:
    """The tokens of many texts at once: runs of letters, digits and underscores, with their features."""

    def __init__(self, texts: Sequence[str]):
        # a zero character between texts makes a token of its own that keeps neighbours apart
        points = np.frombuffer(("\0" + "\0".join(texts) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
        points = np.minimum(points, 128)
        bits = INSIDE_BITS[points]
        token, edge = bits > 0, bits == EDGE
        first = token & (np.r_[True, ~token[:-1]] | edge | np.r_[False, edge[:-1]])
        self.start = np.flatnonzero(first)
        shape = np.bitwise_or.reduceat(bits, self.start)
        size = np.add.reduceat(token, self.start, dtype=np.int64)
        self.end = self.start + size
        self.edge = shape == EDGE
        after = np.bitwise_or.reduceat(BETWEEN_BITS[points], self.start)
        # words by a hash of their lower-case letters
        place = np.arange(len(points)) - np.repeat(self.start, np.diff(np.r_[self.start, len(points)]))
        letters = np.where(token, points | 32, 0).astype(np.uint64) * PLACE[place & 63]
        word = np.add.reduceat(letters, self.start) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - WORD_BITS)
        shape = np.where(self.edge, 511, np.searchsorted(LENGTHS, size) * 32 + (shape & 31))
        lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        self.offset = np.r_[1, 1 + np.cumsum(lengths)]
        self.text = np.clip(np.searchsorted(self.offset, self.start, "right") - 1, 0, len(texts) - 1)
        digits = np.bincount(self.text, (shape & DIGIT > 0) & ~self.edge, len(texts))
        counts = np.bincount(self.text, minlength=len(texts))
        size_class = np.minimum(np.log2(lengths).astype(np.int64), 23)
        digit_class = (10 * digits / np.maximum(counts, 1)).astype(np.int64)
        previous = np.maximum(np.arange(len(shape)) - 1, 0)
        self.features = np.stack([shape, shape[previous], np.r_[shape[1:], shape[-1:]], after[previous], after,
                                  word[previous].astype(np.int64), size_class[self.text], digit_class[self.text]]) + OFFSETS[:, None]


class SecretTagger:
    """A linear-chain conditional random field over the tags outside, begin and inside."""

    def __init__(self, weights: np.ndarray, steps: np.ndarray):
        self.weights, self.steps = weights, steps
        # the most that the two transitions at a token can speak for another tag than outside
        self.sway = max(steps[a, s] + steps[s, b] - steps[a, OUT] - steps[OUT, b]
                        for a in range(3) for b in range(3) for s in (BEGIN, INSIDE))

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights[f] for f in features)

    def tag(self, tokens: Tokens) -> np.ndarray:
        """The best tags by Viterbi.

        A token that speaks for outside by more than any transitions can outweigh is outside on the best
        path. Such tokens cut the sequence, and only the stretches between them need decoding.
        """
        scores = self.scores(tokens.features)
        unsure = (scores[:, OUT] - scores[:, 1:].max(axis=1) <= max(self.sway, 0)) & ~tokens.edge
        tags = np.zeros(len(scores), np.int8)
        at = np.flatnonzero(unsure)
        for run in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1) if len(at) else []:
            best, back = self.steps[OUT] + scores[run[0]], []
            for i in run[1:]:
                ways = best[:, None] + self.steps
                back.append(ways.argmax(axis=0))
                best = ways.max(axis=0) + scores[i]
            tag = int((best + self.steps[:, OUT]).argmax())
            tags[run[-1]] = tag
            for i, way in zip(run[-2::-1], reversed(back)):
                tag = int(way[tag])
                tags[i] = tag
        return tags

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """All secrets of each text: the pattern matches, and tagged stretches that touch none of them."""
        tokens = Tokens(texts)
        tags = self.tag(tokens)
        found = [[span for span, _ in pattern_spans(text)] for text in texts]
        hits = np.flatnonzero(tags)
        begins = np.flatnonzero((tags[hits] == BEGIN) | np.r_[True, np.diff(hits) > 1][: len(hits)])
        for first, last in zip(hits[begins], hits[np.r_[begins[1:], len(hits)] - 1] if len(hits) else []):
            text = int(tokens.text[first])
            start, end = int(tokens.start[first] - tokens.offset[text]), int(tokens.end[last] - tokens.offset[text])
            if all(end <= a or b <= start for a, kind, b in found[text] if kind != "model"):
                found[text].append((start, "model", end))
        return [sorted(spans, key=lambda s: (s[0], KINDS.index(s[1]))) for spans in found]


def _values(text: str) -> list[tuple[int, int]]:
    return [(value, span[2]) for span, value in pattern_spans(text)]


def _disguised(text: str, rng: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """The text with each secret redrawn from another alphabet and announced by another word."""
    parts, values, at, length = [], [], 0, 0
    for (start, kind, end), value in pattern_spans(text):
        if start < at:
            continue
        secret = "".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(16, 40)))
        lead = text[at:start] + rng.choice(ANNOUNCED) + rng.choice(["=", ": ", ' = "', " "])
        parts += [lead, secret]
        length += len(lead) + len(secret)
        values.append((length - len(secret), length))
        at = end
    return "".join(parts) + text[at:], values


def _labels(values: Sequence[list[tuple[int, int]]], tokens: Tokens) -> np.ndarray:
    tags = np.zeros(len(tokens.start), np.int64)
    for offset, spans in zip(tokens.offset, values):
        for start, end in spans:
            inside = slice(*np.searchsorted(tokens.start, [offset + start, offset + end]))
            tags[inside] = INSIDE
            tags[inside.start:inside.start + 1] = BEGIN
    return tags


def fit(texts: Sequence[str], steps: int = 60, piece: int = 32, rate: float = 0.3, decay: float = 1e-5) -> SecretTagger:
    """Fit the tagger to the pattern matches in ``texts`` by gradient ascent on the conditional likelihood.

    Every text with a match is also trained in a disguised form, with its secrets redrawn and announced by
    other words. So the tagger learns how secrets differ from words, numbers and addresses, and finds values
    that no pattern covers. The tokens are trained in pieces. Without texts it tags nothing.
    """
    weights, moves = np.zeros((GROUPS.sum(), 3)), np.zeros((3, 3))
    weights[:, OUT] = 0.01
    if not any(texts):
        weights[:, OUT] = 1.0
        return SecretTagger(weights, moves)
    rng = random.Random(0)
    examples = [(t, _values(t)) for t in texts]
    examples += [_disguised(t, rng) for t, values in examples if values for _ in range(3)]
    tokens = Tokens([t for t, _ in examples])
    count = len(tokens.start) // piece * piece or len(tokens.start)
    piece = min(piece, count)
    gold = _labels([v for _, v in examples], tokens)[:count].reshape(-1, piece)
    features = tokens.features[:, :count]
    squares, move_squares = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    rows = np.arange(len(gold))[:, None]
    truth = np.zeros((*gold.shape, 3))
    truth[rows, np.arange(piece), gold] = 1
    true_moves = np.einsum("nia,nib->ab", truth[:, :-1], truth[:, 1:])
    for _ in range(steps):
        local = np.exp(np.clip(sum(weights[f] for f in features), -30, 30)).reshape(*gold.shape, 3)
        local /= local.sum(axis=2, keepdims=True)
        ahead, behind, jump = np.empty_like(local), np.ones_like(local), np.exp(moves)
        ahead[:, 0] = local[:, 0]
        for i in range(1, piece):  # scaled forward and backward passes over all pieces at once
            step = ahead[:, i - 1] @ jump * local[:, i]
            ahead[:, i] = step / step.sum(axis=1, keepdims=True)
            j = piece - 1 - i
            step = (behind[:, j + 1] * local[:, j + 1]) @ jump.T
            behind[:, j] = step / step.sum(axis=1, keepdims=True)
        chance = ahead * behind
        chance /= chance.sum(axis=2, keepdims=True)
        pairs = ahead[:, :-1, :, None] * jump * (behind * local)[:, 1:, None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        error = (truth - chance).reshape(-1, 3)
        slope = sum(np.stack([np.bincount(f, error[:, t], len(weights)) for t in range(3)], axis=1) for f in features)
        slope -= decay * len(error) * weights
        move_slope = true_moves - pairs.sum(axis=(0, 1))
        squares += slope ** 2
        move_squares += move_slope ** 2
        weights += rate * slope / np.sqrt(squares)
        moves += rate * move_slope / np.sqrt(move_squares)
    return SecretTagger(weights, moves)


def learn(docs: DataFrame, sample: int = 400, id_col: str = "doc_id", text_col: str = "text") -> SecretTagger:
    """Fit the tagger on up to ``sample`` documents with a likely secret and as many others, by a hash of their ids.

    The hashes are ranked first, so that only the chosen texts reach the Spark driver, however many partitions
    there are. Repeated rows count once. Texts of 20,000 characters and more are not chosen.
    """
    likely = F.col(text_col).rlike("(?i)password|passwd|secret|token|api_?key|[0-9a-f]{24}|AKIA")
    rows = docs.where(F.length(text_col).between(1, 19_999)).select(
        F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("draw"), likely.alias("likely"))
    place = F.row_number().over(Window.partitionBy("likely").orderBy("draw"))
    last = (rows.select("likely", "draw").withColumn("place", place).where(F.col("place") <= sample)
            .groupBy("likely").agg(F.max("draw").alias("draw")).collect())
    if not last:
        return fit([])
    chosen = reduce(or_, ((F.col("draw") <= r["draw"]) & (F.col("likely") == r["likely"]) for r in last))
    texts = rows.where(chosen).dropDuplicates(["draw"]).collect()
    return fit([r["text"] for r in sorted(texts, key=lambda r: (not r["likely"], r["draw"]))])


def find_secrets(docs: DataFrame, tagger: SecretTagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, spans`` for every row: an array of ``start, kind, end`` in code points, ends exclusive.

    Kinds ``assign``, ``access`` and ``hex`` are pattern matches; ``model`` marks what the tagger adds. Spans
    come in order of start, then kind. Null and empty texts have none, and an empty table gives no rows.
    Rows that repeat an id each get a row. Other columns of ``docs`` are not read, whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)  # of fixed size
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 128):
                part = batch.slice(first, 128)
                found = shared.value.find([t or "" for t in part.column("text").to_pylist()])
                spans = pa.array([[dict(zip(("start", "kind", "end"), s)) for s in row] for row in found], kind)
                yield pa.RecordBatch.from_arrays([part.column("id"), spans], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(convert, f"id {docs.schema[id_col].dataType.simpleString()}, "
                                    "spans array<struct<start: int, kind: string, end: int>>")
