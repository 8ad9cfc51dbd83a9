"""The quality classifier, on texts that are made up here."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np

from casestar.llm import corpus_jobs, quality_model


def made_up_text(rnd: random.Random, good: bool) -> str:
    words = ["".join(rnd.choice("aeioubdkmnrst") for _ in range(rnd.randint(2, 9))) for _ in range(rnd.randint(5, 80))]
    return " ".join(words) if good else " ".join(rnd.choice([w.upper() + "!!", f"{w}$$", f"{w} {w} {w}"]) for w in words)


def test_labels_of_unseen_texts_are_predicted(spark):
    rnd = random.Random(1)
    rows = [(i, made_up_text(rnd, i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows[:400]] + [(5000, 1), (1, None)], "doc_id long, label int")
    model = quality_model.learn_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality_model.score_quality(docs, model).collect()}
    assert len(scores) == 600 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.7) == label for i, _, label in rows[400:]]) > 0.97


def test_blocks_of_a_long_text_have_the_features_of_the_whole(monkeypatch):
    text = " ".join(made_up_text(random.Random(2), True) for _ in range(30)) + "\n\té x"
    whole = quality_model.feature_weights(text)
    monkeypatch.setattr(quality_model, "BLOCK", 50)
    cut = quality_model.feature_weights(text)
    assert (whole[0] == cut[0]).all() and np.allclose(whole[1], cut[1])


def test_words_sequences_and_pairs_are_counted():
    found = {kind: [] for kind in range(3)}
    for kind, buckets in quality_model.hashed_features("ab cde ab  ab"):
        found[kind] += buckets.tolist()
    shared, *words = found[0]
    assert words[0] == words[2] == words[3] != words[1] and len(found[1]) == 4
    # " ab" "ab " " ab " for each "ab", six sequences for "cde" with its spaces.
    assert len(found[2]) == 3 * 3 + 3 + 2 + 1
    assert [b.tolist() for _, b in quality_model.hashed_features(None)] == [[shared]]


def test_odd_tables(spark):
    """No labels, NULL, empty and very long texts, repeated rows, names in use."""
    rows = [(1, None, "s", 1), (1, "", "s", 1), (None, "a " * 400_000, "s", 1), (2, "x" * 700_000, None, 2), (2, "x" * 700_000, None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, label int")
    none = spark.createDataFrame([], "doc_id long, label int")
    model = quality_model.learn_quality(docs, none)
    assert [r.score for r in quality_model.score_quality(docs, model).collect()] == [0.5] * 5
    model = quality_model.learn_quality(docs, spark.createDataFrame([(1, 0), (2, 1), (2, 1)], "doc_id long, label int"))
    scored = quality_model.score_quality(docs, model)
    assert scored.columns == ["doc_id", "text", "label", "score"] and scored.count() == 5
    assert quality_model.score_quality(docs.limit(0), model).count() == 0


def test_job_learns_nothing_from_held_out_documents(spark, scratch):
    """All labels lie in the held-out quarter, so nothing is known."""
    held_out = [i for i in range(200) if crc32(str(i).encode()) % 4 == 2]
    spark.createDataFrame([(i, "some words") for i in range(200)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in held_out], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows = corpus_jobs.document_quality_scores(spark, scratch).collect()
    assert len(rows) == 200 and {(r.score, r.predicted) for r in rows} == {(0.5, 0)}
    assert {r.doc_id for r in rows if r.held_out} == set(held_out)
