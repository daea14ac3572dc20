"""Mixing, sharding, tokenising, languages and secrets on small tables with odd rows."""

from __future__ import annotations

import math
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from dataloom.llm import byte_bpe, language_id, mixing, secrets, sharding, token_counts

DOCS = "doc_id bigint, text string, lang string, source string, size string, shard string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def documents(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_mix_reaches_targets(spark):
    rnd = random.Random(1)
    rows = [(i, "w " * rnd.randint(0, 60), None, rnd.choice(["a", "a", "a", "b", "c", None])) for i in range(2000)] + [(5000, None, None, "empty")]
    docs = documents(spark, rows)

    def weights(sources):
        return sources.withColumn("weight", F.when(F.col("source") == "b", 50.0).otherwise(1.0))

    report = mixing.mix_report(docs, weights, max_epochs=3.0).collect()
    words = {}
    for _, text, _, source in rows:
        words[source] = words.get(source, 0) + len((text or "").split())
    # b is clamped at three epochs; the others share the rest evenly
    rest = (sum(words.values()) - 3 * words["b"]) / 3
    want = {"a": rest, "b": 3 * words["b"], "c": rest, None: rest, "empty": 0}
    source_of, taken = {r[0]: r[3] for r in rows}, dict.fromkeys(want, 0)
    for r in report:
        assert math.isclose(r["target"], want[source_of[r["id"]]], rel_tol=1e-9) and r["taken"] <= 3 * r["size"]
        taken[source_of[r["id"]]] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= 60 for s in want)
    assert sorted(report) == sorted(mixing.mix_report(docs, weights, max_epochs=3.0).collect())
    mixed = mixing.mix(docs, weights, max_epochs=3.0)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(taken.values())
    assert mixing.mix_report(documents(spark, []), weights).count() == 0


def test_a_new_shard_takes_rows_only_into_itself(spark):
    docs = documents(spark, [(i, "é" * (i % 5), None, None) for i in range(4000)] + [(None, None, None, None)] * 3)
    rows = sharding.shard_documents(docs, sharding.layout(16), sharding.layout(17)).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 16)
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(150 < len(s) < 350 for s in slots.values())
    assert {r["size"] for r in rows} == {1, 3, 5, 7, 9}
    heavy = {place: 3.0 if place[2] == 5 else 1.0 for place in sharding.layout(16)}
    moved = [r for r in sharding.shard_documents(docs, sharding.layout(16), heavy).collect() if r["shard"] != r["grown_shard"]]
    assert moved and all(r["grown_shard"] // 8 == 0 for r in moved)  # only into or inside the region that changed


def test_encoding_equals_the_library(spark, ranks):
    rnd = random.Random(3)
    signs = [chr(c) for c in [*range(0x250), 0x1680, 0x180e, 0x2028, 0x3000, 0x4e2d, 0x1f600]] + list("  \n'stremlvd") * 20
    texts = ["".join(rnd.choices(signs, k=rnd.randint(0, 60))) for _ in range(500)] + [None, "", "a" * 30_000, "<|endoftext|>", "ab" * 20_000]
    got = byte_bpe.encode_documents(documents(spark, [(i, t, None, None) for i, t in enumerate(texts)]), ranks).collect()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in got:
        text = texts[r["id"]] or ""
        assert r["ids"] == library.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()
    assert len(got) == len(texts)


def test_token_counts_match_plain_segmentation(spark, ranks):
    texts = ["the thesis, there and then", "übergroß 12345", None, "", "a" * 300]
    got = {r["id"]: (r["n_pre_tokens"], r["n_tokens"]) for r in token_counts.count_tokens(
        documents(spark, [(i, t, None, None) for i, t in enumerate(texts)]), ranks).collect()}
    total = sum(1 / (r + 1) for r in ranks.values())

    def plain(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            ways = [(best[a][0] - math.log((ranks[word[a:end]] + 1) * total), end - a, best[a][1] + 1) for a in range(end) if word[a:end] in ranks]
            score, _, count = max(ways)
            best.append((score, count))
        return best[-1][1]

    for i, text in enumerate(texts):
        words = byte_bpe.SPLIT.findall(text or "")
        assert got[i] == (len(words), sum(plain(w.encode()) for w in words))


def test_languages_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 0
    model = language_id.learn(docs.where(~held_out))
    found = language_id.predict(docs.where(held_out & F.col("lang").isNotNull()), model, F.col("lang")).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.97 * len(found)
    assert all(0 <= r["score"] <= 1 for r in found)
    odd = documents(spark, [(1, None, None, None), (2, "", None, None), (3, "12 + 3", None, None), (4, "the " * 300_000, None, None), (5, "in", None, None)])
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.predict(odd, model, F.col("doc_id")).collect()}
    assert [got[i] for i in (1, 2, 3)] == ["und"] * 3 and got[4] == "en" and got[5] in model.languages
    assert sorted(r["doc_id"] for r in language_id.drop_unidentified(odd, model).collect()) == [4, 5]
    assert language_id.drop_unidentified(odd, language_id.learn(documents(spark, []))).count() == 5


def test_more_languages_than_a_word_has_bits(spark):
    # made-up languages, each with words of its own
    rnd = random.Random(6)
    words = {f"l{i:03}": ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(20)] for i in range(150)}
    docs = documents(spark, [(i, " ".join(rnd.choices(words[lang], k=50)), lang, None) for i, lang in enumerate([*words] * 4)])
    model = language_id.learn(docs.where("doc_id < 450"))
    found = language_id.predict(docs.where("doc_id >= 450"), model, F.col("lang")).collect()
    assert len(found) == 150 and all(r["lang"] == r["lang_pred"] for r in found)


def test_languages_with_few_frequent_n_grams_stay(spark):
    # made-up texts: Han signs without spaces, Kana and Han, and many rare words of a syllabary
    rnd = random.Random(7)
    signs = {"zh": [chr(0x4e00 + 7 * i) for i in range(2500)], "ja": [chr(c) for c in [*range(0x3042, 0x3090), *range(0x4e00, 0x9000, 14)]],
             "am": ["".join(chr(0x1200 + rnd.randrange(70)) for _ in range(4)) + " " for _ in range(20_000)]}
    rows = []
    for lang, flat, count in (("zh", 5, 300), ("ja", 5, 300), ("am", 900, 80)):
        weights = [1 / (i + flat) for i in range(len(signs[lang]))]
        rows += [("".join(rnd.choices(signs[lang], weights, k=count)), lang) for _ in range(200)]
    docs = documents(spark, [(i, text, lang, None) for i, (text, lang) in enumerate(rows)])
    model = language_id.learn(docs.where("doc_id % 4 > 0"))
    assert model.usual["zh"] > 0.9 and model.usual["ja"] > 0.9 and model.usual["am"] < 0.4
    held_out = docs.where("doc_id % 4 = 0")
    assert all(r["lang"] == r["lang_pred"] for r in language_id.predict(held_out, model, F.col("lang")).collect())
    assert language_id.drop_unidentified(held_out, model).count() == 150
    # a language that was not learned
    assert language_id.drop_unidentified(documents(spark, [(1, "unknown words " * 40, None, None)]), model).count() == 0


def test_secrets_keep_pattern_matches_and_add_others(spark):
    # all credentials here are made up for the test
    rnd = random.Random(5)
    plain = [" ".join("".join(rnd.choices("etaoinshr", k=rnd.randint(2, 9))) for _ in range(80)) for _ in range(120)]
    value = lambda: "".join(rnd.choices("0123456789abcdef", k=32))
    tagger = secrets.fit([f'{t} token = "{value()}" {t}' for t in plain[:60]] + plain[60:] + [f"{t} 4735662358 me@site.org" for t in plain[60:]])
    texts = ["Ünd API_KEY: 'abc123+/x' password=short end", "secret=12345 AKIA" + "A1" * 8 + " " + "ab" * 12, None, "",
             "ordinary words only", "private_key = q8Zr4Lm1Xc7Vb2Nn9Kd3 end"]
    got = {r["id"]: [tuple(s) for s in r["spans"]] for r in secrets.find_secrets(
        documents(spark, [(i, t, None, None) for i, t in enumerate(texts)]), tagger).collect()}
    assert [s for s in got[0] if s[1] != "model"] == [(4, "assign", 23)]
    assert [s for s in got[1] if s[1] != "model"] == [(13, "access", 33), (34, "hex", 58)]
    assert got[2] == got[3] == got[4] == []
    assert got[5] == [(14, "model", 34)]


def test_pipeline_stages_keep_the_document_columns(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.written(stage(spark, docs, odd_dir), name)
        assert docs.columns == columns
        assert 0 < docs.count() <= rows
    assert corpus_pipeline.run(spark, odd_dir).columns == ["doc_id", "ids", "decoded"]


def test_secret_training_takes_a_fixed_number_of_texts_of_each_kind(spark, monkeypatch):
    monkeypatch.setattr(secrets, "fit", lambda texts: texts)
    plain, likely = [f"plain {i}" for i in range(50)], [f"token {i}" for i in range(50)]
    rows = [*enumerate(plain + likely), *[(7, "plain 7")] * 30, (None, "token of no id"), (200, None), (201, ""), (202, "x" * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    every = secrets.learn(docs, sample=1000)
    assert len(every) == 101 and set(every[:51]) == {*likely, "token of no id"} and set(every[51:]) == set(plain)
    some = secrets.learn(docs.dropDuplicates(), sample=5)
    assert some == every[:5] + every[51:56]
    assert secrets.learn(docs.limit(0)) == []
