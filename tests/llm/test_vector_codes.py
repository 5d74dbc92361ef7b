"""Vector codes against a plain Lloyd's algorithm over all rows in memory."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from personae.llm import vector_codes as vc

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def made_up_vectors():
    rng = random.Random(5)
    rows = [[i, [float(np.float32(rng.gauss(0, 1))) for _ in range(8)], rng.choice([0, 1, None]), "clash"]
            for i in range(300)]
    rows += [[i + 400, rows[7][1], 2, None] for i in range(150)]
    rows += [[3, None, 1, None], [900, [], 1, None], [901, [1.0] * 6, 1, None], [902, [math.nan] + [0.0] * 7, 1, None],
             [-5, [math.inf] + [0.0] * 7, 1, None], [903, [None] + [0.0] * 7, 1, None], [5, rows[5][1], 0, None],
             [904, [3e38] * 8, 0, None]]
    rng.shuffle(rows)
    return rows


def by_hand(rows, parts, entries, rounds):
    scaled = {}
    kept = []
    for i, vec, label, _ in rows:
        if vec and len(vec) == 8 and all(x is not None and math.isfinite(x) for x in vec):
            kept.append((i, [max(-vc.LARGEST, min(vc.LARGEST, math.floor(256 * x))) for x in vec], label))
    kept.sort(key=lambda r: (r[0], r[1]))
    width = 8 // parts
    cut = lambda v: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)]
    books = [[cut(v)[p] for _, v, _ in kept[:entries]] for p in range(parts)]
    near = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, c)), e) for e, c in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            own = defaultdict(list)
            for _, v, _ in kept:
                own[near(cut(v)[p], book)[1]].append(cut(v)[p])
            for e, members in own.items():
                book[e] = tuple(sum(x) // len(members) for x in zip(*members))
    codes = [(i, label, *zip(*(near(x, books[p]) for p, x in enumerate(cut(v))))) for i, v, label in kept]
    return books, sorted((i, label or -1, list(code), sum(errors)) for i, label, errors, code in codes)


@pytest.mark.parametrize("parts, entries, rounds", [(4, 10, 3), (2, 1000, 1), (8, 3, 2), (1, 5, 0)])
def test_codes_match_plain_lloyd(spark, parts, entries, rounds):
    rows = made_up_vectors()
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    books = vc.train(vectors, parts, entries, rounds)
    want_books, want = by_hand(rows, parts, entries, rounds)
    assert [list(map(tuple, b.tolist())) for b in books] == want_books
    got = sorted((r.vec_id, r.label or -1, list(r.code), r.error) for r in vc.encode(vectors, books).collect())
    assert got == want


def test_only_parts_that_change_their_entry_move(spark):
    vectors = spark.createDataFrame(made_up_vectors(), SCHEMA)
    first = vc.first_codebooks(vectors, 4, 10)
    residents = vc.dealt(vc.whole_vectors(vectors, 8), first)
    second = vc.means(residents, first)
    after = vc.migrated(residents, second)
    count = lambda df: df.agg({"n": "sum"}).first()[0]
    assert count(after) == count(residents)
    assert 0 < count(after.where("moved")) < count(residents) / 2


def test_tables_without_usable_vectors(spark):
    for rows in ([], [(1, None, 0, None), (2, [math.nan], 0, None)]):
        vectors = spark.createDataFrame(rows, SCHEMA)
        assert vc.encode(vectors, vc.train(vectors)).count() == 0
