"""Phrases against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from dataloom.llm import collocations, queries


def plain(rows, top, least, covered):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        found = []
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], start=1):
            out.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


def made_up_rows():
    rnd = random.Random(7)
    words = ["New", "york", "the", "of", "é", "É", "中文", "ﬀ", "\xa0x", "\x00", "\x1c", "a", "a", "b"]
    rows = [("".join(rnd.choice(words) + rnd.choice([" ", " ", "  ", "\t", ". ", ",", "\x0b", "\r\n", "\x85"]) for _ in range(rnd.randint(0, 60))),
             rnd.choice(["en", "en", "fr", None, "und"])) for _ in range(300)]
    return [*rows, *rows[:20], (None, "en"), ("", "de"), (" . ", None), ("one two three four five " * 4000, "en"), ("a " * 5000, "fr")]


def test_phrases_match_a_plain_count(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(t, lang, 1, "x", 0) for t, lang in rows], "text string, lang string, n int, phrase string, rank int").repartition(7)
    for top, least, covered in [(2000, 30, 80), (5, 3, 50)]:
        found = collocations.collocations(docs, top, least, covered)
        assert sorted(map(tuple, found.collect())) == plain(rows, top, least, covered)
    assert collocations.collocations(docs.limit(0)).collect() == []


def test_small_steps_and_few_marks_change_nothing():
    """Tasks that send stripes often and split long texts in steps, in one process."""
    text = "one two three. four five\tsix seven " * 50
    whole, steps = collocations.Vocabulary({b".": 0}), collocations.Vocabulary({b".": 0})
    wanted = [list(a) for a in collocations._words(text.encode(), whole)]
    at_once = collocations.AT_ONCE
    try:
        collocations.AT_ONCE = 10
        found = [n for a in collocations._words(text.encode(), steps) for n in a]
    finally:
        collocations.AT_ONCE = at_once
    assert found == [n for a in wanted for n in a] and whole == steps


def test_following_words_travel_as_one_text():
    vocabulary = collocations.Vocabulary({b".": 0})
    words = np.concatenate(list(collocations._words("a é a b a é. a".encode(), vocabulary)))
    stripes = [s for b in collocations._stripes("fr", vocabulary, words, 1, np.full(collocations.MARKS >> 3, 255, np.uint8), []) for s in b.to_pylist()]
    assert [(s["prefix"], s["words"], s["counts"]) for s in stripes] == [("a", "é b", [2, 1]), ("é", "a", [1]), ("b", "a", [1])]


def test_report_on_documents(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/documents.parquet").select("text", "lang").collect()
    found = queries.collocation_report(spark, sf01)
    assert found.dtypes == [("lang", "string"), ("rank", "bigint"), ("phrase", "string"), ("a", "bigint"), ("l", "bigint"), ("r", "bigint"),
                            ("n", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, found.collect())) == plain(rows, 2000, 30, 80)
