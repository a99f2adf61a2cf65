"""Near duplicates, exact duplicates and benchmark leaks against brute force, on made-up texts."""

from __future__ import annotations

import itertools
import random
import tempfile

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from surgeline.llm.components import connected_components
from surgeline.llm.decontamination import PassageFinder, leaked_passages
from surgeline.llm.digest_index import DigestIndex
from surgeline.llm.near_duplicates import band_count, near_duplicates, similar_links

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "en", "or", "um", "is")]
ODD = [None, "", " \t\n", "one", "One", "two words", "x" * 5000, "ÄÖ ß 漢字 😀 a b c"]


def _text(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) for _ in range(n)]


def _documents(spark, texts):
    """The texts with extra columns whose names clash with those that the operators use inside."""
    return spark.createDataFrame([(i, t, i, b"x", "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, id long, digest binary, component string")


def _shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ") if text else []
    words = [w for part in words for w in part.split()]
    return {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    texts = list(ODD)
    for _ in range(12):
        base = _text(rng, rng.choice([4, 9, 40, 150]))
        for edits in (0, 0, 1, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    sets = [_shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    got = {r["doc_id"]: r for r in near_duplicates(_documents(spark, texts)).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == dict(enumerate(root))
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (root[i] == i) for i, r in got.items())


def test_bands_grow_as_the_similarity_falls():
    for percent in (70, 80, 85, 95):
        assert (1 - (percent / 100) ** 6) ** band_count(percent) < 1e-4


def test_pipeline_drops_copies_from_80_percent_on(spark):
    words = [f"w{k}" for k in range(104)]  # 100 shingles; each lone edit changes five of them
    texts = []
    for edits in (0, 2, 3):  # similarities to the first: 0.82 and 0.74
        copy = list(words)
        for k in range(edits):
            copy[10 + 20 * k] = f"new{edits}{k}"
        texts.append(" ".join(copy))
    kept = corpus_pipeline.drop_near_duplicates(spark, _documents(spark, texts), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2]


def test_pipeline_drops_rows_and_not_ids(spark):
    copy = " ".join(f"w{k}" for k in range(60))
    rows = [(1, copy), (2, copy), (2, "a text of its own"), (None, copy + " more"), (None, "another one"), (None, "another one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = corpus_pipeline.drop_exact_duplicates(spark, docs, "")
    assert sorted(r["text"] for r in exact.collect()) == sorted({t for _, t in rows})
    near = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {(r["doc_id"], r["text"]) for r in near.collect()} == {rows[0], rows[2], rows[4]} and near.columns == docs.columns


def test_links_are_the_same_in_blocks():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 62, 200, np.uint64)
    sets = [np.unique(np.concatenate([base[k * 2:], rng.integers(0, 1 << 62, k * 2, np.uint64)])) for k in range(20)]
    ids = np.arange(20)

    def groups(links):
        root = list(range(20))
        for a, b in links:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
        return root

    whole = similar_links(ids, sets, np.zeros(20, int), 85)
    parts = []
    for pair in ([0], [1], [0, 1]):
        at = np.flatnonzero(np.isin(ids % 2, pair))
        parts += similar_links(ids[at], [sets[k] for k in at], ids[at] % 2, 85)
    assert groups(whole) == groups(parts)


def test_components_of_a_long_path(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, 101), (101, 101), (100, 101)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 61)} | {101: 100}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    assert DigestIndex(spark, tempfile.mkdtemp(prefix="digests-") + "/index").add(empty).count() == 0
    assert leaked_passages(empty, empty.toDF("item_id", "text")).count() == 0


def test_digest_index_keeps_the_longest_then_smallest_id(spark):
    index = DigestIndex(spark, tempfile.mkdtemp(prefix="digests-") + "/index")
    first = {r["doc_id"]: r for r in index.add(_documents(spark, ["a b", "ab", "a  b", "a\n\tb", "c", None, " "])).collect()}
    assert [first[i]["keep_id"] for i in range(7)] == [2, 2, 2, 2, 4, 6, 6]  # "a  b" and "a\n\tb" are equally long
    assert first[0]["group_size"] == 4


def test_digest_index_remembers_earlier_batches(spark):
    path = tempfile.mkdtemp(prefix="digests-") + "/index"
    DigestIndex(spark, path).add(_documents(spark, ["known text", "other"])).count()
    later = spark.createDataFrame([(10, "knowntext"), (11, "new"), (12, "n e w")], "doc_id long, text string")
    got = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in DigestIndex(spark, path).add(later).collect()}
    assert got == {10: (0, False), 11: (12, False), 12: (12, True)}
    assert DigestIndex(spark, path).rows().count() == 3


def test_edited_passages_are_found_and_others_are_not():
    rng = random.Random(9)
    items = [(k, " ".join(_text(rng, rng.randint(12, 60)))) for k in range(40)]
    finder = PassageFinder([*items, (99, "too short"), (98, None)])
    texts, most = [], []
    for _, item in items * 5:
        words = item.split()
        edits = (len(words) - 1) // 5
        for _ in range(edits):
            at = rng.randrange(len(words))
            words[at: at + 1] = rng.choice([[], ["qqq"], [words[at], "qqq"]])
        texts.append(" ".join([*_text(rng, 50), *words, *_text(rng, 30)]).upper())
        most.append(edits)
    found = finder.find(texts)
    right = {(number, item) for number, item, *_ in found if item == number % 40}
    assert len(right) >= 0.97 * len(texts)  # at the largest distance allowed; lighter edits are found more surely
    assert len(found) == len(right)
    assert finder.find([" ".join(_text(rng, 400)) for _ in range(50)] + ["", "a b"]) == []


def test_passages_cut_at_the_start_of_a_text_are_found():
    rng = random.Random(11)
    for length, cut in ((100, 10), (60, 11), (100, 19)):
        items = [(k, " ".join(_text(rng, length))) for k in range(60)]
        texts = [" ".join([*item.split()[cut:], *_text(rng, 40)]) for _, item in items]
        found = PassageFinder(items).find(texts)
        assert sum(number == item and first == 0 for number, item, first, *_ in found) >= 0.97 * len(items)


def test_leaked_passages_on_odd_rows(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta"
    docs = _documents(spark, [*ODD, f"x {item} y", item.upper() + "!", item[:20]])
    bench = spark.createDataFrame([(7, item), (8, item), (9, None), (9, "")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["edited_words"]) for r in leaked_passages(docs, bench).collect()}
    assert got == {(d, i, 0) for d in (8, 9) for i in (7, 8)}


def test_index_survives_stops_and_new_sessions(spark, tmp_path):
    """A batch added again keeps its documents; an index opened for another batch size knows its texts."""
    path = f"{tmp_path}/index"
    first = spark.range(300).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 200).alias("text"))
    index = DigestIndex(spark, path, 4)
    before = sorted(map(tuple, index.add(first, batch="monday").collect()))
    assert sorted(map(tuple, index.add(first, batch="monday").collect())) == before and index.rows().count() == 200
    spark.sql(f"DROP TABLE {index.table}")  # as in a session that has not seen the index; its files stay
    opened = DigestIndex(spark, path, 8)
    assert opened.buckets == 4 and opened.add(first, batch="tuesday").where("kept").count() == 0
    assert opened.rows().count() == 200
