"""Operators on single texts, against plain Python and the tokenizer libraries."""

import base64
import os
import random
import re
import time

import numpy as np
import pytest

from roadstar.llm import byte_pairs, source_mix, text_statistics, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def random_texts(n):
    """Made-up texts of parts that are hard to split."""
    parts = ["'", "s", "t", "re", "ve", "ll", "l", "r", "d", " ", "  ", "\n", "\t", "　", "é", "中", "5", "½", "!", "😀", "a", "B", "\r\n"]
    draw = random.Random(3)
    return ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(n)]


def counts(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_statistics_match_plain_python(documents, odd_texts):
    texts = [t for t in odd_texts if len(t or "") < 4000] + random_texts(200) + ["a b c d a b c # | é\na b c"]
    rows = text_statistics.text_statistics(documents(texts)).orderBy("doc_id").collect()
    assert [tuple(r[1:6]) for r in rows] == [counts(t) for t in texts]


def test_byte_pairs_match_the_library_and_decode(documents, odd_texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_pairs.read_ranks(path)
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    draw = random.Random(4)
    long = ["".join(draw.choices(letters, k=n)) for n in (257, 3000) for letters in ("ab", "the nation", "aé中")]
    texts = odd_texts + random_texts(500) + ["<|endoftext|>"] + long + [x.replace(" ", "") for x in long]
    rows = byte_pairs.decode_tokens(byte_pairs.encode_texts(documents(texts), ranks), ranks).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        ids = library.encode_ordinary(text or "")
        assert bytes(row["token_ids"]) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert bytes(row["decoded"]) == (text or "").encode()
        ends = [int.from_bytes(row["token_ends"][i : i + 4], "little") for i in range(0, len(row["token_ends"]), 4)]
        assert len(ends) == len(ids) and (not ends or ends[-1] == len((text or "").encode()))


def test_a_million_letters_merge_in_seconds():
    vocabulary = byte_pairs.Vocabulary(byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    letters = np.random.default_rng(2).integers(97, 123, 1_000_000, dtype=np.uint8)
    began = time.monotonic()
    ids, _, length = vocabulary.encode(letters, np.array([0]), np.array([len(letters)]))
    assert time.monotonic() - began < 60
    assert length[0] == len(ids) and np.array_equal(vocabulary.decode(ids), letters)


def test_token_files_round_trip(spark, documents, odd_texts, tmp_path):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        source = f.read()
    library = Tokenizer.from_str(source)
    library.encode_special_tokens = True
    texts = odd_texts + random_texts(300)
    path = f"file://{tmp_path}/tokens"
    token_files.write_token_files(documents(texts), path, source, end_id=2)
    rows = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    start = 0
    for text, row in zip(texts, rows, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert bytes(row["ids"]) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_mix_comes_near_its_targets(documents):
    draw = random.Random(4)
    rows = [(i, "w " * draw.randrange(1, 60), draw.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(900)]
    mixed = source_mix.mix_sources(documents(rows)).collect()
    assert len(mixed) == len(rows)
    sources = {r[0]: r[2] for r in rows}
    size, taken, target = {}, {}, {}
    for r in mixed:
        s = sources[r["doc_id"]]
        size[s], taken[s], target[s] = size.get(s, 0) + r["size"], taken.get(s, 0) + r["taken"], r["target"]
        assert r["taken"] <= 2 * r["size"] and r["taken"] % r["size"] == 0
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    weight = {"a": 3, "b": 1, "c": 2, "d": 3, None: 1}
    free = {s: target[s] / weight[s] for s in size if target[s] < 2 * size[s]}
    assert max(free.values()) == pytest.approx(min(free.values()))
    assert all(target[s] <= 2 * size[s] and abs(taken[s] - target[s]) <= 60 for s in size)
    again = source_mix.mix_sources(documents(rows)).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in again) == sorted((r["doc_id"], r["taken"]) for r in mixed)


def test_empty_tables(spark, documents):
    none = documents([]).limit(0)
    assert source_mix.mix_sources(none).count() == 0
    assert text_statistics.text_statistics(none).count() == 0
