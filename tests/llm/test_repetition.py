"""Repetition inside texts, across documents and across conversations, against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from roadstar.llm import conversation_trie, periodic_runs, shared_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    """Every stretch with smallest period p of 12 words and two periods or more, found by looking at all periods."""
    found = []
    for p in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - p:
            end = start
            while end < len(words) - p and words[end] == words[end + p]:
                end += 1
            length = end - start + p
            part = words[start : start + length]
            if length >= max(12, 2 * p) and all(part[q:] != part[:-q] for q in range(1, p)):
                found.append((start, length, p))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_words(draw, n):
    words = []
    while len(words) < n:
        some = [draw.choice("abc") for _ in range(draw.randrange(1, 9))]
        words += (some * 9)[: draw.randrange(1, 40)]
    return words


def test_runs_match_brute_force():
    draw = random.Random(2)
    for _ in range(500):
        words = periodic_words(draw, draw.randrange(1, 90))
        values = np.array([ord(w) for w in words], np.uint64)
        assert [tuple(r) for r in periodic_runs.runs_of(values).tolist()] == plain_runs(words)


def test_runs_are_cut_to_one_period(documents, odd_texts):
    draw = random.Random(3)
    texts = [*odd_texts, *(" ".join(periodic_words(draw, 60)) for _ in range(60)), "w " * 13, "w " * 13]
    texts = [t for t in texts if len(t or "") < 6000]
    rows = periodic_runs.collapse_runs(documents(texts)).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for text, row in zip(texts, rows):
        words = WORD.findall(text or "")
        runs = plain_runs(words)
        assert [tuple(r) for r in row["runs"]] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert WORD.findall(row["text"]) == [w for i, w in enumerate(words) if i not in gone]


@pytest.fixture(scope="module")
def lined_texts():
    """Made-up texts with lines that few, five or many of them share."""
    draw = random.Random(4)
    lines = [" ".join(str(draw.randrange(10**6)) for _ in range(9)) + " É" for _ in range(30)] + ["é" * 39, "é" * 40, "short", ""]
    texts = []
    for i in range(120):
        own = [draw.choice(lines[: 3 + i % 30] + lines[-4:]) for _ in range(draw.randrange(9))]
        texts.append("\n".join(["  " * (i % 2) + (x.lower() if i % 3 else x.replace("a", "A")) + "\t" * (i % 5) for x in own]))
    return [None, "", "\n", *texts, texts[5], "\n".join([lines[0]] * 12)]


def expected_lines(rows):
    keys = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\x0b\x0c\r")) for x in (text or "").split("\n")]
    holders = defaultdict(set)
    for doc, text in rows:
        for key in keys(text):
            if len(key) >= 40 and doc is not None:
                holders[key].add(doc)
    return [(doc, "\n".join(x for x, k in zip((text or "").split("\n"), keys(text))
                            if doc is None or len(holders.get(k, ())) < 5 or doc == max(holders[k]))) for doc, text in rows]


@pytest.mark.parametrize("parts", [1, 7])
def test_shared_lines_match_brute_force(spark, documents, lined_texts, parts):
    rows = list(enumerate(lined_texts))
    rows += [(50, "another text under one id\n" + lined_texts[60]), (None, lined_texts[60])]
    usual = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        # Small parts and batches, so that lines with one key lie on both sides of a border.
        spark.conf.set("spark.sql.shuffle.partitions", 40 * parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", parts)
        found = shared_lines.drop_shared_lines(documents([(d, t, "a") for d, t in rows])).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual[1])
    order = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(((r["doc_id"], r["text"]) for r in found), key=order) == sorted(expected_lines(rows), key=order)
    assert all(r["n_lines"] - r["n_dropped"] == r["text"].count("\n") + 1 or r["text"] == "" for r in found)


def plain_tree(conversations):
    members = defaultdict(list)
    for conv, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        kids = [n for n in members if n and n[:-1] == node]
        saved = sum(below[k][1] for k in kids) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        below[node] = sum(below[k][0] for k in kids) or 1, saved, len(kids)
    for node, (leaves, saved, kids) in below.items():
        ends = sorted(c for c, turns in conversations if tuple(turns) == node)
        yield (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), kids, leaves, saved,
               hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())


@pytest.mark.parametrize("parts", [1, 30])
def test_prefix_tree_matches_brute_force(spark, parts):
    """Made-up chats; in small parts, openings run over many borders."""
    draw = random.Random(parts)
    turns = [("user", "é" * i) for i in range(3)] + [("assistant", "ok"), ("", "")]
    talks = [(i, draw.choices(turns, k=draw.randrange(7))) for i in range(150)] + [(200 + i, turns * 3) for i in range(20)] + [(300, [])]
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = conversation_trie.prefix_tree(spark.createDataFrame(talks, "conv_id bigint, turns array<struct<role:string,text:string>>")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain_tree(talks)))


def test_turns_are_ordered(spark):
    """Made-up turns: without a number, repeated, and without role or text."""
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 2, "user", "a"), (None, 1, "user", "x"), (2, 0, "user", None)]
    found = conversation_trie.ordered_turns(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found} == {1: [("", ""), ("user", "a"), ("user", "b")], 2: [("user", "")]}


def test_tables_without_rows(spark, documents):
    none = documents([]).limit(0)
    assert periodic_runs.collapse_runs(none).count() == 0
    assert shared_lines.drop_shared_lines(none).count() == 0
    assert conversation_trie.prefix_tree(spark.createDataFrame([], "conv_id bigint, turns array<struct<role:string,text:string>>")).count() == 0
