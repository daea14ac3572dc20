"""Token ids and decoded texts against the library that a model was made for."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from dataloom.llm import piece_bpe, queries
from dataloom.llm.merge_queue import MergeQueue


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    """Made-up texts of signs that pieces treat in a special way, nulls, and very long words and gaps."""
    rnd = random.Random(4)
    signs = [*"  ▁▁abé.,-”2\n\te<s/>0x1", "\x00", "中", "é", "😀", "ﬁ", "́", "　", "�"]
    texts = ["".join(rnd.choices(signs, k=rnd.randint(0, 40))) for _ in range(800)]
    return [*texts, None, "", " ", "again and again", "again and again", "ab" * 50_000, " " * 20_000 + "x", "中" * 9_000]


def test_pieces_match_the_library(spark, model_path):
    texts, library = odd_texts(), SentencePieceProcessor(model_file=model_path)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id bigint, text string, id string, ids string")
    model = piece_bpe.load_model(model_path)
    got = piece_bpe.encode_documents(docs, model).collect()
    assert len(got) == len(texts)
    for r in got:
        want = library.encode(texts[r["id"]] or "", add_eos=True)
        assert r["ids"] == want and r["decoded"] == library.decode(want)
    assert piece_bpe.encode_documents(docs.limit(0), model).collect() == []


def test_any_ids_decode_as_in_the_library(model_path):
    rnd, library, model = random.Random(5), SentencePieceProcessor(model_file=model_path), piece_bpe.load_model(model_path)
    for _ in range(5000):
        ids = [rnd.choice([0, 259, 28705, rnd.randrange(3, 259), rnd.randrange(259, 32_000)]) for _ in range(rnd.randint(0, 8))]
        ids = [1] * rnd.randint(0, 1) + ids + [2] * rnd.randint(0, 1)
        assert model.decode(ids) == library.decode(ids), ids


def test_models_with_crossing_pieces_are_refused():
    with pytest.raises(ValueError, match="cross"):
        piece_bpe.PieceBPE({"a▁b": (0, 0.0)}, range(256), {}, 1)


def test_pieces_of_letters_and_signs_keep_words_whole():
    """Words and signs may only be told apart if no piece joins them."""
    pieces = {"a": (300, -2.0), ".": (301, -3.0), "▁": (302, -4.0)}
    assert piece_bpe.PieceBPE(pieces, range(256), {}, 1).encode(["a.a"]) == [[302, 300, 301, 300, 1]]
    assert piece_bpe.PieceBPE(pieces | {"a.": (303, -1.0)}, range(256), {}, 1).encode(["a.a"]) == [[302, 303, 300, 1]]


def test_full_word_table_keeps_results(model_path, monkeypatch):
    monkeypatch.setattr("dataloom.llm.byte_bpe.REMEMBERED", 3)
    library, model = SentencePieceProcessor(model_file=model_path), piece_bpe.load_model(model_path)
    for text in ["one two three four", "four five", "one six seven eight nine", "two"]:
        assert model.encode([text]) == [library.encode(text, add_eos=True)]
    assert len(model.words) < 10


def test_parts_merge_by_rank_from_the_left():
    """Many words at once against a search for the best pair after every merge."""
    rnd = random.Random(6)
    for _ in range(300):
        # ranks in any order, some shared by several parts
        ranks = {"".join(rnd.choices("abc", k=rnd.randint(2, 5))): rnd.randint(0, 9) for _ in range(15)}

        def plain(word):
            parts = list(word)
            while True:
                best = min(((ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks), default=None)
                if best is None:
                    return tuple(parts)
                parts[best[1]:best[1] + 2] = ["".join(parts[best[1]:best[1] + 2])]

        words = ["".join(rnd.choices("abcd", k=rnd.randint(0, 12))) for _ in range(20)]
        assert MergeQueue(ranks).merge(words) == [plain(w) for w in words]
        in_bytes = MergeQueue({part.encode(): rank for part, rank in ranks.items()}).merge([w.encode() for w in words])
        assert in_bytes == [tuple(p.encode() for p in plain(w)) for w in words]


def test_piece_report_against_the_library(spark, tmp_path, model_path):
    texts, library = odd_texts()[::40] + [None, ""], SentencePieceProcessor(model_file=model_path)
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in queries.piece_encoding_report(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
