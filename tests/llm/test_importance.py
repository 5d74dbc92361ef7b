"""Importance resampling against a plain count of spelled-out features."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from personae.llm.importance import resample, run_checksums

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lower)
    runs = words + [" ".join(pair) for pair in zip(words, words[1:])]
    return len(words), [crc32(r.encode()) % 10_000 for r in runs]


def by_hand(rows, target):
    corpus, wanted = Counter(), Counter()
    for _, text in rows:
        corpus.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    s, t = corpus.total(), wanted.total()
    out = []
    for n, (doc_id, text) in enumerate(rows):
        words, at = features(text)
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))
                for b in at]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, words, len(at), weight, score, None])
    part = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    for rank, row in enumerate(part[:len(part) * 25 // 100], 1):
        row[5] = rank
    return out


def made_up_rows():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abCDé9中😀") for _ in range(rng.randint(1, 7)))
    texts = [None, "", " .,- ", "One", "one-two", "x" * 5000, "A b\x00c\x7fd e " * 4000]
    texts += ["".join(word() + rng.choice([" ", "\n", ", ", "--"]) for _ in range(rng.randint(1, 80)))
              for _ in range(120)]
    texts += [texts[9]] * 20
    ids = [*range(len(texts) - 2), None, 5]
    return list(zip(ids, texts, strict=True))


def test_run_checksums_are_those_of_the_spelled_out_runs():
    words = [b"a", b"", b"long" * 5000, b"b", b"\xff\x00", b"c" * 33]
    got = run_checksums(words, 4)
    assert [list(map(int, x)) for x in got] == [
        [crc32(b" ".join(words[i:i + n])) for i in range(len(words) - n + 1)] for n in (1, 2, 3, 4)]


def test_draw_matches_plain_counts(spark):
    rows = made_up_rows()
    target = ["one two three", None, rows[10][1], rows[11][1]]
    docs = spark.createDataFrame([(i, t, 0, "clash") for i, t in rows],
                                 "doc_id long, text string, rank int, weight string").repartition(4)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    order = lambda r: tuple((x is None, x or 0) for x in r)
    got = sorted((tuple(r) for r in resample(docs, wanted).collect()), key=order)
    assert got == sorted(map(tuple, by_hand(rows, target)), key=order)
    assert sum(r[5] is not None for r in got) > 20


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert resample(none, some).count() == 0
    assert resample(some, none).first()["n_features"] == 3
