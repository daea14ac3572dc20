"""Exact, near and passage duplicates against brute force on small tables with odd rows."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from dataloom.llm import embedding_dedup, exact_dedup, simhash, substring_dedup
from dataloom.operators.graphs import connected_components

# columns named like those the operators make themselves
DOCS = "doc_id bigint, text string, keep_id string, row int, digest string, component_id string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, None, "y") for i, t in texts], DOCS)


def groups_of(pairs, nodes):
    """Smallest node reachable from each node."""
    top = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(top[a], top[b])
            if (top[a], top[b]) != (low, low):
                top[a] = top[b] = low
                changed = True
    return top


def test_components(spark):
    rnd = random.Random(1)
    pairs = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 440)] + [(500, None)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a int, b int")).collect()}
    linked = [(a, b) for a, b in pairs if b is not None and a != b]
    assert got == groups_of(linked, {n for p in linked for n in p})
    assert connected_components(spark.createDataFrame([], "a int, b int")).count() == 0


def test_exact_duplicates_with_odd_rows(spark):
    docs = documents(spark, [(1, "a"), (5, "a"), (5, "a"), (2, "A"), (3, None), (4, ""), (None, "z"), (None, "z"), (7, "é" * 50_000)])
    got = sorted(((r["id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(docs).collect()), key=str)
    assert got == sorted([(1, 5, 3, False), (5, 5, 3, True), (5, 5, 3, False), (2, 2, 1, True), (3, 4, 2, False), (4, 4, 2, True),
                          (None, None, 2, True), (None, None, 2, False), (7, 7, 1, True)], key=str)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [2, 4, 5, 7, None]
    assert exact_dedup.exact_duplicates(documents(spark, [])).count() == 0


def test_a_digest_index_remembers_earlier_batches(spark):
    index = exact_dedup.DigestIndex(spark)
    first, second = documents(spark, [(1, "a"), (2, "b")]), documents(spark, [(3, "b"), (4, "c")])
    assert exact_dedup.drop_exact_duplicates(first, index).count() == 2
    assert [r["doc_id"] for r in exact_dedup.drop_exact_duplicates(second, index).collect()] == [4]
    assert exact_dedup.drop_exact_duplicates(second, index).count() == 1  # a repeated run
    again = exact_dedup.DigestIndex(spark, index.path)
    assert exact_dedup.drop_exact_duplicates(first, again).count() == 2
    assert again.entries().count() == 3


def test_near_fingerprints_link_like_all_pairs(spark):
    rnd, values = random.Random(4), set()
    for _ in range(25):
        value = rnd.getrandbits(64)
        for _ in range(12):
            block = rnd.randrange(5)
            for _ in range(rnd.randint(1, 4)):
                value ^= 1 << (rnd.randrange(64) if block == 4 else 16 * block + rnd.randrange(16))
            values.add(value)
    values = np.array(sorted(values), np.uint64)
    links = simhash.near_fingerprints(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "v bigint")).collect()
    near = [(int(a), int(b)) for a in values for b in values if a < b and int(a ^ b).bit_count() <= 3]
    found = [(r["a"] % 2**64, r["b"] % 2**64) for r in links]
    assert all((a ^ b).bit_count() <= 3 for a, b in found)
    nodes = values.tolist()
    assert groups_of(found, nodes) == groups_of(near, nodes)


def test_simhash_of_odd_texts(spark):
    text = " ".join(f"w{i}" for i in range(400))
    docs = documents(spark, [(9, text), (2, text.upper()), (3, text + " end"), (4, None), (5, " \n"), (6, "one"), (6, "one"), (7, "lone words here now")])
    got = {(r["id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(9, 2), (2, 2), (3, 2), (4, 4), (5, 4), (6, 6), (7, 7)}
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


def test_a_copy_does_not_take_other_texts_of_its_id_along(spark):
    text, other = (" ".join(f"{c}{i}" for i in range(400)) for c in "vw")
    docs = documents(spark, [(1, text), (2, text + " end"), (2, other), (3, other + " end"), (None, text)])
    kept = [(r["doc_id"], r["text"]) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == [(1, text), (2, other), (None, text)]


def test_numbers_in_templates_keep_passages_apart(spark):
    """Texts that differ in one word only, with two words whose 32-bit hashes are equal."""
    template = "a b c d e f g h i j k l "
    texts = [(0, template + "w43506"), (1, template + "w309770"), *((i, template + f"w{i}") for i in range(2, 2000))]
    got = substring_dedup.drop_repeated_passages(spark.createDataFrame(texts, "doc_id bigint, text string"), window=13)
    assert got.where("n_removed > 0").count() == 0 and got.count() == len(texts)


def test_repeated_passages_match_brute_force(spark):
    rnd = random.Random(2)
    passages = [[rnd.choice("abcdefgh") * rnd.randint(1, 3) for _ in range(n)] for n in (5, 6, 9, 20, 40)]
    texts = [(rnd.choice([None, *range(30)]), " ".join(w for _ in range(rnd.randint(0, 5)) for w in rnd.choice(passages))) for _ in range(60)]
    texts += [(3, None), (50, "a " * 500), (51, "a " * 400), (51, "a " * 400)]
    window, first = 6, {}
    words = [(i, (t or "").split()) for i, t in texts]
    for i, w in words:
        for k in range(len(w) - window + 1) if i is not None else ():
            key = tuple(w[k:k + window])
            first[key] = min(first.get(key, i), i)
    want = []
    for i, w in words:
        gone = {k + j for k in range(len(w) - window + 1) if i is not None and first[tuple(w[k:k + window])] < i for j in range(window)}
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = [tuple(r) for r in substring_dedup.drop_repeated_passages(documents(spark, texts), window).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert substring_dedup.drop_repeated_passages(documents(spark, [])).count() == 0


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 16))
    vectors = np.concatenate([base, base[rng.integers(0, 5, 300)] + rng.normal(size=(300, 16)) * 0.08, base[:4], base[:2] * 3])
    rows = [(i, [float(x) for x in v], i % 2 if i < 300 else 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1), (904, [None] * 16, 1), (905, rows[0][1], None),
           (906, [1.0, 2.0], 1), (907, [1.0, 2.0], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    top = groups_of(np.argwhere(near).tolist(), range(len(rows)))
    want = {i: (int(near[i].sum()), top[i]) for i in range(len(rows))} | {i: (0, i) for i in range(900, 906)} | {906: (1, 906), 907: (1, 906)}
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in embedding_dedup.near_vectors(df, recall=1.0).collect()}
    assert got == want
    links = sum(r["n_links"] for r in embedding_dedup.near_vectors(df, recall=0.99).where("id < 900").collect())
    assert links >= 0.9 * near.sum()
    assert embedding_dedup.near_vectors(df.limit(0)).count() == 0


def test_vectors_of_every_length_link(spark):
    rng = np.random.default_rng(4)
    rows, want = [], {}
    for length, count in ((1, 300), (5, 20), (8, 400), (12, 350)):
        base = rng.normal(size=(count // 2, length))
        vectors = np.concatenate([base, base * 3 + rng.normal(size=base.shape) * 0.1])
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        near = unit @ unit.T >= 0.98
        np.fill_diagonal(near, False)
        top = groups_of(np.argwhere(near).tolist(), range(count))
        want |= {len(rows) + i: (int(near[i].sum()), len(rows) + top[i]) for i in range(count)}
        rows += [(len(rows) + i, v.tolist(), "a") for i, v in enumerate(vectors)]
    found = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label string"), recall=1.0)
    assert {r["id"]: (r["n_links"], r["component_id"]) for r in found.collect()} == want


def test_only_two_or_three_bits(spark):
    with pytest.raises(ValueError):
        simhash.near_fingerprints(spark.range(1), 5)


def test_fitting_many_cells_takes_little_memory():
    """The number of visits is what a full ranking of the cells gives, and 10,000 cells take no more than 100 MB."""
    sample = np.random.default_rng(4).normal(size=(3000, 16))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    tracemalloc.start()
    index = embedding_dedup.MultiIndex(sample, 100, 0.98, 0.99)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert index.cells == 10_000 and peak < 100e6
    cells = index.visit(sample[:50])
    near = [((part[:, None] - book) ** 2).sum(2) for part, book in zip((sample[:50, :8], sample[:50, 8:]), index.books)]
    total = (near[0][:, :, None] + near[1][:, None]).reshape(50, -1)
    assert np.allclose(np.take_along_axis(total, cells, 1), np.sort(total)[:, :index.visits])
