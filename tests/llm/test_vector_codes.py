"""Vector compression against a plain version, on rows that are made up here."""

from __future__ import annotations

import math
import random
from hashlib import sha256

import numpy as np
import pytest

from casestar.llm import corpus_jobs, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts, entries, rounds):
    """Codes and errors by vector id, and the codebooks, in plain integers."""
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[p * width: (p + 1) * width] for p in range(parts)]
    books = [[cut(v)[p] for _, v in kept[:entries]] for p in range(parts)]

    def assign(v):
        distances = [[sum((a - b) ** 2 for a, b in zip(x, e)) for e in book] for x, book in zip(cut(v), books)]
        return [(d.index(min(d)), min(d)) for d in distances]
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            for p, (e, _) in enumerate(assign(v)):
                members.setdefault((p, e), []).append(cut(v)[p])
        for (p, e), own in members.items():
            books[p][e] = [sum(c) // len(own) for c in zip(*own)]
    return {i: (bytes(e for e, _ in assign(v)), sum(d for _, d in assign(v))) for i, v in kept}, books


def made_up_vectors():
    rng = np.random.default_rng(7)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=8) * (1 + i % 3)], i % 4 or None) for i in range(150)]
    rows += [(150 + i, rows[i % 5][1], 1) for i in range(40)]
    return rows + [(300 + i, v, 1) for i, v in enumerate([None, [], [float("nan")] * 8, [None] * 8, [1.0] * 7 + [float("inf")], [0.0] * 8])]


def test_codes_errors_and_codebooks(spark):
    rows = made_up_vectors()
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), parts=4, entries=10, rounds=2)
    want, want_books = plain_codes(rows, 4, 10, 2)
    assert {r.vec_id: (bytes(r.codes), r.error) for r in coded.collect()} == want
    assert books.entries.tolist() == want_books


def test_job_sums_errors_by_label(spark, scratch):
    rng = np.random.default_rng(8)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=32)], i % 3 or None) for i in range(90)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    want, books = plain_codes(rows, 16, 64, 2)
    of_label = lambda label: sum(want[i][1] for i, _, own in rows if own == label)
    digest = sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    got = {tuple(r) for r in corpus_jobs.compressed_vectors(spark, scratch).collect()}
    assert got == {(i, want[i][0].hex(), want[i][1], of_label(label), digest) for i, _, label in rows}


def test_products_of_large_numbers_are_exact():
    rnd = random.Random(9)
    left, right = ([[rnd.randint(-2 ** 29, 2 ** 29) for _ in range(7)] for _ in range(20)] for _ in range(2))
    want = [[sum(a * b for a, b in zip(x, y)) for y in right] for x in left]
    assert vector_codes.exact_products(np.array(left), np.array(right)).tolist() == want


def test_odd_tables(spark):
    """No rows, repeated rows, another length, and further columns with names in use."""
    schema = f"{SCHEMA}, vector int, codes string, error int, entry int, n int"
    more = (1, "c", 2, 3, 4)
    assert vector_codes.compress_vectors(spark.createDataFrame([], schema))[0].count() == 0
    rows = [(1, [1.0, 2.0], 1, *more), (1, [1.0, 2.0], 1, *more), (None, [3.0, -0.001], None, *more), (2, [5.0], 1, *more), (3, None, None, *more)]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, schema), parts=2)
    assert sorted((str(r.vec_id), r.error) for r in coded.collect()) == [("1", 0), ("1", 0), ("2", None), ("None", 0)]
    assert books.entries[1].ravel().tolist() == [512, 512, -1]
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(spark.createDataFrame(rows, schema), parts=3)
