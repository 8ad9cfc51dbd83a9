"""Ranked search against a plain version, on texts that are made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from casestar.llm import ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, queries, count):
    """Every document scored for every query."""
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    size, total, holding = len(counts), sum(sum(c.values()) for _, c in counts), Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        terms = set(plain_terms(text))
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * size // total
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
            scores += [(-score, i)] if score else []
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:count])]
    return sorted(out)


@pytest.mark.parametrize("wave, bucket, postings", [(100_000, 4096, 4_000_000), (20, 8, 300)])
def test_best_documents(spark, monkeypatch, wave, bucket, postings):
    monkeypatch.setattr(ranked_search, "FIRST_WAVE", wave)
    monkeypatch.setattr(ranked_search, "GROWTH", 3)
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "Zß", "日本"]
    text = lambda n: rnd.choice([" ", "-", "\n", "_"]).join(rnd.choice(words[: rnd.randint(2, 64)]).replace("w", rnd.choice("wW")) for _ in range(n))
    docs = [(i, text(rnd.choice([1, 5, 30, 200]))) for i in range(300)]
    docs += [(300 + i, docs[i][1]) for i in range(40)] + [(400, None), (401, ""), (402, "!?"), (403, "w1 " * 50_000)]
    queries = [(i, text(rnd.randint(1, 12))) for i in range(30)] + [(40, None), (41, "unknown"), (42, "w0 unknown w0")]
    found = ranked_search.ranked_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(6),
                                           spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == plain_ranking(docs, queries, 10)


def test_queries_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 3)
    docs = [(i, f"a{i % 3} b{i % 5} c") for i in range(40)]
    queries = [(i, f"a{i % 4} b{i}") for i in range(8)]
    found = ranked_search.ranked_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string"), 3)
    assert sorted(tuple(r) for r in found.collect()) == plain_ranking(docs, queries, 3)


def test_odd_tables(spark):
    """No rows, repeated rows, NULL ids, and further columns with names in use."""
    doc_schema, query_schema = "doc_id long, text string, n string, terms int, score int", "item_id string, text string, rank int, doc_id long"
    docs = spark.createDataFrame([(1, "red cat", "n", 1, 2), (1, "red cat", "n", 1, 2), (None, "red dog", "n", 1, 2), (3, None, None, None, None)], doc_schema)
    queries = spark.createDataFrame([("q", "cat", 1, 1), ("q", "cat dog", 1, 1), (None, "red", 1, 1)], query_schema)
    rows = ranked_search.ranked_documents(docs, queries).collect()
    assert [(r.rank, r.doc_id) for r in sorted(rows, key=lambda r: r.rank) if r.item_id == "q"] == [(1, None), (2, 1), (3, 1)]
    assert sorted((r.rank, r.doc_id) for r in rows if r.item_id is None) == [(1, 1), (2, 1), (3, None)]
    assert ranked_search.ranked_documents(docs.limit(0), queries).count() == ranked_search.ranked_documents(docs, queries.limit(0)).count() == 0
