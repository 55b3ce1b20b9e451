"""Operators that compare documents, against brute force or held-out labels."""

import datetime
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadstar.llm import decision_list, near_copies, neighbour_votes, repeats, revisits, toxicity, vector_links

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(draw, n):
    """Made-up words, rarely the same twice."""
    return [f"w{draw.randrange(100_000)}" for _ in range(n)]


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.fixture(scope="module")
def copied_texts(odd_texts):
    """Made-up corpus with exact copies, near copies and shared passages."""
    draw = random.Random(8)
    texts = [*odd_texts]
    passage = prose(draw, 60)
    for _ in range(12):
        base = prose(draw, draw.randrange(40, 300))
        texts.append(" ".join(base))
        for _ in range(draw.randrange(4)):
            near = [*base]
            for _ in range(draw.randrange(4)):
                near[draw.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
        texts.append(" ".join(prose(draw, 30) + passage + prose(draw, 30)))
    return texts + ["  ".join(passage * 2)] + texts[12:15]


def test_near_copies_match_all_pairs(documents, copied_texts):
    bags = []
    for text in copied_texts:
        words = WORD.findall(text or "")
        size = min(5, len(words))
        bags.append(Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if words else Counter())
    links = [(i, j) for i in range(len(bags)) for j in range(i) if bags[i] and (bags[i] & bags[j]).total() >= 0.8 * (bags[i] | bags[j]).total()]
    expected = components(range(len(bags)), links)
    found = near_copies.near_copy_classes(documents(copied_texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == expected
    assert all(r["kept"] == (r["doc_id"] == r["class_id"]) for r in found)


def test_variants_without_their_original_match_all_pairs(documents):
    """Made-up family of separately edited copies whose similarities lie around 0.8."""
    draw = random.Random(1)
    base, texts, runs = prose(draw, 600), [], []
    for v in range(300):
        words = [*base]
        for place in draw.sample(range(len(words)), 8):
            words[place] = f"v{v}x{place}"
        texts.append(" ".join(words))
        runs.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)})
    links = [(i, j) for i in range(len(runs)) for j in range(i) if len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j])]
    found = near_copies.near_copy_classes(documents(texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == components(range(len(runs)), links)


def test_different_texts_under_one_id_all_stay(spark, documents):
    """Made-up texts: two under one id, a copy of each, and two without an id."""
    draw = random.Random(3)
    x, y, z = (" ".join(prose(draw, 50)) for _ in range(3))
    docs = documents([(9, x, "a"), (9, y, "a"), (9, y, "a"), (10, x + " more", "a"), (11, z, "a"), (None, z, "a"), (None, z, "a")])
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").select("doc_id", "text").collect()
    assert Counter(map(tuple, kept)) == Counter([(9, x), (9, y), (11, z), (None, z), (None, z)])


def test_large_buckets_are_compared_block_by_block(documents, copied_texts, monkeypatch):
    usual = near_copies.near_copy_classes(documents(copied_texts)).orderBy("doc_id").collect()
    monkeypatch.setattr(near_copies, "BLOCK_BYTES", 3000)
    assert near_copies.near_copy_classes(documents(copied_texts)).orderBy("doc_id").collect() == usual


def test_repeated_runs_match_brute_force(documents, copied_texts):
    texts = [WORD.findall(t or "") for t in copied_texts]
    runs = Counter(tuple(w[i : i + 35]) for w in texts for i in range(len(w) - 34))
    found = repeats.remove_repeats(documents(copied_texts), keep=["source"]).orderBy("doc_id").collect()
    for words, row in zip(texts, found, strict=True):
        gone = {i + k for i in range(len(words) - 34) if runs[tuple(words[i : i + 35])] > 1 for k in range(35)}
        assert (row["n_words"], row["n_removed"]) == (len(words), len(gone))
        assert WORD.findall(row["text"]) == [w for i, w in enumerate(words) if i not in gone]
        assert row["row"]["source"] == "a"


def test_runs_are_found_across_the_borders_of_ranges(spark, documents, copied_texts):
    usual = repeats.remove_repeats(documents(copied_texts)).orderBy("doc_id").collect()
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", 300)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert repeats.remove_repeats(documents(copied_texts)).orderBy("doc_id").collect() == usual
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(30, 16))
    vectors = [(centres[i % 30] + draw.normal(scale=0.12, size=16)).tolist() for i in range(400)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [
        (1000, vectors[0], 0), (1001, vectors[0], 0), (1002, None, 0), (1003, [0.0] * 16, 0), (1004, vectors[0], None),
        (1005, [float("nan")] * 16, 0), (1006, [None] * 16, 0), (1007, [], 0)]
    sound = {i: (np.array(v) / np.linalg.norm(v), k) for i, v, k in rows if i < 1002}
    links = [(i, j) for i, (a, k) in sound.items() for j, (b, m) in sound.items() if j < i and k == m and a @ b >= 0.93]
    degree, expected = Counter(x for pair in links for x in pair), components([r[0] for r in rows], links)
    found = vector_links.vector_links(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()
    assert len(found) == len(rows)
    assert sum(r["n_links"] for r in found) >= 0.99 * 2 * len(links) > 0
    assert all(r["n_links"] <= degree[r["vec_id"]] for r in found)
    assert np.mean([r["component_id"] == expected[r["vec_id"]] for r in found]) > 0.98


def test_vector_links_count_for_both_ends(spark, monkeypatch):
    """Also where only one of two vectors looks into the other's cell."""
    monkeypatch.setattr(vector_links, "CELL_ROWS", 4)
    monkeypatch.setattr(vector_links, "RECALL", 0.5)
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(300, 16))
    rows = [(2 * i + k, (v + k * draw.normal(scale=0.2, size=16)).tolist(), 0) for i, v in enumerate(vectors) for k in (0, 1)]
    found = {r["vec_id"]: r for r in vector_links.vector_links(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()}
    pairs = [(found[i], found[i + 1]) for i in range(0, 600, 2)]
    assert all(a["n_links"] == b["n_links"] == int(a["component_id"] == b["component_id"]) for a, b in pairs)
    assert sum(a["n_links"] for a, _ in pairs) > 100


def test_links_of_vectors_that_differ_in_few_dimensions(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CELL_ROWS", 8)
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(1500, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = vectors.copy()
    near[np.arange(1500), draw.integers(0, 32, 1500)] += 0.35
    linked = (vectors * near).sum(axis=1) / np.linalg.norm(near, axis=1) >= 0.93
    rows = [(2 * i + k, v.tolist(), 0) for i, pair in enumerate(zip(vectors, near)) for k, v in enumerate(pair)]
    found = {r["vec_id"]: r["n_links"] for r in vector_links.vector_links(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    assert np.mean([found[2 * i] == found[2 * i + 1] == 1 for i in np.flatnonzero(linked)]) >= 0.99


def test_revisits_resolve_to_the_latest_earlier_response(spark):
    def capture(record, url, hour, status, **headers):
        at = None if hour is None else datetime.datetime(2024, 1, 1, hour)
        return record, url, at, status, [(k.replace("_", "-"), v) for k, v in headers.items()]

    page = "http://Example.org:80"
    rows = [
        capture(1, page, 1, 200, ETag="a", Content_Length="9", Date="1"), capture(2, page + "/#x", 2, 304, etag='W/a', Content_Length="0", Date="2"),
        capture(3, "http://example.org/", 3, 200, ETag="b"), capture(4, page, 4, 304, ETag="a"), capture(5, page, 5, 304),
        capture(6, page, 0, 304, ETag="a"), capture(7, None, 5, 304), capture(8, page, None, 304), capture(9, "http://example.org/other", 9, 304)]
    schema = "record_id bigint, url string, captured_at timestamp, status int, headers array<struct<name:string,value:string>>"
    found = {r["record_id"]: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {k: (r["response_id"], r["outcome"]) for k, r in found.items()} == {
        2: (1, "resolved"), 4: (3, "changed"), 5: (3, "unchecked"), 6: (None, "no_response"), 7: (None, "no_response"),
        8: (None, "no_response"), 9: (None, "no_response")}
    assert {h["name"]: h["value"] for h in found[2]["headers"]} == {"content-length": "9", "etag": "W/a", "date": "2"}


def test_classifiers_are_right_on_held_out_rows(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    held = labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    quality = neighbour_votes.score_quality(docs, neighbour_votes.train_quality(docs, labels)).join(held, "doc_id").toPandas()
    assert ((quality["quality_score"] >= neighbour_votes.THRESHOLD) == quality["quality"]).mean() > 0.95
    toxic = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).join(held, "doc_id").toPandas()
    assert toxic["toxicity"].between(0, 1).all()
    assert toxic[toxic["toxic"] == 1]["toxicity"].mean() > toxic[toxic["toxic"] == 0]["toxicity"].mean()
    kept, rules = decision_list.quality_rules(docs, labels)
    rows = kept.where("not base_failed").join(held, "doc_id").toPandas()
    assert rules and (rows["kept"] == (rows["quality"] == 1)).mean() > 0.95


def test_scores_without_labels_or_rows(spark, documents, odd_texts):
    docs = documents(odd_texts)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).count() == len(odd_texts)
    assert neighbour_votes.score_quality(docs, neighbour_votes.train_quality(docs, labels)).count() == len(odd_texts)
    assert decision_list.quality_rules(docs, labels)[0].count() == len(odd_texts)
    none = docs.limit(0)
    assert near_copies.near_copy_classes(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
