"""Corpus operators against plain versions, on rows that are made up here."""

from __future__ import annotations

import base64
import os
import random
import sys
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

sys.path.insert(0, os.path.dirname(__file__))
import plain

import corpus_pipeline
from casestar.llm import (embedding_links, languages, line_quality, line_runs, mixing, near_duplicates, packing, personal_data, token_counts,
                          tokens, web_archives)

SCHEMA = "doc_id long, text string, lang string, source string"


def made_up_texts() -> list[tuple]:
    """Random words with copies, shared lines, odd spacing and invented
    personal data, besides NULL, empty and very long texts."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeéßABC") for _ in range(rnd.randint(2, 6)))
    line = lambda n: " ".join(word() for _ in range(n))
    shared = [line(12) for _ in range(4)]
    rows, base = [], [line(60) for _ in range(6)]
    for i in range(120):
        words = base[i % 6].split(" ")
        for _ in range(i % 5):
            words[rnd.randrange(60)] = word()
        text = " ".join(words) + "\n" + rnd.choice(shared).swapcase().replace("É", "é").replace("SS", "ß") + " \n" + line(8)
        rows.append((i, text if i % 3 else line(rnd.randint(1, 40)) + "\n  " + shared[i % 4] + "\t", "xy"[i % 2], f"s{i % 7}" if i % 11 else None))
    odd = [None, "", " \n\t ", "one", "a b c d", "A b C d", "x" * 70_000, "ab " * 30_000, "\n" * 500, "$ # 12 | <a>", "1.2.3.4.5.6.7.8 999.1.1.1",
           "4111 1111 1111 1111 and 4111111111111112", "call +1 (555) 010-9999 or a.b@c.d_e@f.gh, é@x.yz", "\U0001F600 me@example.com \U0001F600 10.0.0.1"]
    return rows + [(200 + i, t, None, "s1") for i, t in enumerate(odd)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.tokenizer_file()


def test_near_duplicates(docs, texts):
    for percent in (80, 85):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, percent).collect()}
        assert got == plain.near_duplicates({r[0]: r[1] for r in texts}, percent)


def test_one_of_each_group_stays_also_of_repeated_rows(spark, docs, texts):
    groups = plain.near_duplicates({r[0]: r[1] for r in texts}, 80)
    kept = near_duplicates.drop_near_duplicates(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, root) in groups.items() if i == root)


def test_a_row_repeated_very_often_is_compared_once(spark, monkeypatch):
    """Each tile gets one set of shingles for all repeats of a row."""
    seen = spark.sparkContext.accumulator(0)
    compare = near_duplicates._tile_links

    def counted(percent):
        run = compare(percent)

        def counting(batches):
            def each():
                for batch in batches:
                    seen.add(len(batch))
                    yield batch
            return run(each())
        return counting
    monkeypatch.setattr(near_duplicates, "_tile_links", counted)
    text = " ".join(f"w{i}" for i in range(60))
    rows = spark.range(5000).selectExpr("1L as doc_id", f"'{text}' as text").union(spark.createDataFrame([(2, text + " more")], "doc_id long, text string"))
    got = near_duplicates.near_duplicate_groups(rows.repartition(8))
    assert got.groupBy("doc_id", "component_id").count().collect() and {tuple(r) for r in got.select("doc_id", "component_id").distinct().collect()} == {(1, 1), (2, 1)}
    assert 0 < seen.value <= 2 * near_duplicates.BANDS


def test_quality(docs, texts):
    got = {r[0]: tuple(r[1:7]) for r in line_quality.judge_documents(docs).collect()}
    assert got == {r[0]: plain.quality(r[1]) for r in texts}


def test_lines_that_a_host_repeats_leave_documents_depleted(spark):
    own = lambda i, k: " ".join(f"w{i}x{j}y{k}" for j in range(12))
    page = "\n".join(own(0, k) for k in range(4))
    rows = [(i, page + f"\nword{i}", None, "host") for i in range(6)] + [(10 + i, own(i, 9), None, "host") for i in range(6)]
    rows += [(20, page + "\nword0", None, "other")]
    kept = {r.doc_id: r.kept for r in line_quality.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(kept[i] for i in range(6)) == 1 and all(kept[i] for i in kept if i >= 10)


def test_lines_are_common_by_the_size_of_their_host(spark):
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(12))
    shared = "\n".join(" ".join(f"menu{k}x{j}" for j in range(12)) for k in range(3))
    rows = [(i, f"{shared}\n{own(i)}", None, "small") for i in range(8)]
    rows += [(100 + i, f"{shared}\n{own(i)}" if i < 8 else own(i), None, "large") for i in range(100)]
    kept = {r.doc_id for r in line_quality.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect() if r.kept}
    assert len([i for i in kept if i < 100]) == 1 and len([i for i in kept if i >= 100]) == 100


def test_the_share_of_a_host_decides_at_every_size(spark):
    """A line in a twentieth of a host's documents is no boilerplate, in a fifth it is."""
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(12))
    line = lambda name: " ".join(f"{name}{j}" for j in range(30))
    for size in (100, 2000):
        rows = [(i, own(i) + (f"\n{line('rare')}" if i % 20 == 1 else f"\n{line('menu')}" if i % 5 == 0 else ""), None, "host") for i in range(size)]
        kept = {r.doc_id for r in line_quality.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect() if r.kept}
        assert {i for i in range(size) if i % 5} <= kept and len([i for i in kept if i % 5 == 0]) == 1


def test_kept_documents_lose_the_lines_of_their_host(spark):
    own = lambda i: "\n".join(" ".join(f"w{i}x{j}y{k}" for j in range(12)) for k in range(3))
    rows = [(i, f"Home  Menu\n{own(i)}\n", None, "host") for i in range(8)] + [(8, own(8), None, "host"), (9, "few words", None, "host"), (10, None, None, None)]
    texts = [r.text for r in line_quality.clean_documents(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(t.replace("Home  Menu\n", "") for t in texts) == sorted([*(own(i) + "\n" for i in range(8)), own(8)])
    assert sum(t.startswith("Home") for t in texts) == 1


def test_one_of_the_copies_of_a_page_stays_on_its_host(spark):
    """An invented notice under many ids, also in repeated rows."""
    notice = "This page has moved and cannot be shown here any more, please go back\nAsk the desk if that does not help"
    rows = [(i, notice, None, "host") for i in range(60)] + [(200, notice, None, "other")] * 9
    kept = [r.doc_id for r in line_quality.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect() if r.kept]
    assert len([i for i in kept if i < 60]) == 1 and kept.count(200) == 9


def test_common_lines(docs, texts):
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_runs.drop_common_lines(docs).collect()}
    assert got == plain.without_common_lines({r[0]: r[1] for r in texts})
    assert sum(n for _, _, n in got.values()) > 20


def test_personal_data(docs, texts):
    got = {r.doc_id: [tuple(s) for s in r.base] for r in personal_data.find_personal_data(docs).collect()}
    assert got == {r[0]: plain.personal_data(r[1]) for r in texts}


def test_places_in_a_text_of_very_many_matches(spark):
    """Invented addresses, more than are summed up in one block."""
    text = "".join(f"é{'-' * (i % 3)} a{i}@b.example\n" for i in range(3 * personal_data.BLOCK + 1))
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text, None, None)], SCHEMA)).first()
    assert [tuple(s) for s in row.base] == plain.personal_data(text)


def test_contexts_find_further_identifiers(spark):
    """Invented numbers: the word before them tells what they are."""
    rows = [(i, f"text{i} phone: +1 555 010 {1000 + i} end and total 20{10 + i} too", None, None) for i in range(30)]
    rows.append((99, "my phone: 5550101234 but code 77881234", None, None))
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.pop(99) == [("phone", 10, 20)]
    assert not any(found.values())


def test_contexts_find_numbers_written_in_groups(spark):
    """Invented numbers in the ways that people space them."""
    rows = [(i, f"text{i} phone: +1 555 010 {1000 + i} end", None, None) for i in range(30)]
    numbers = ["555 010 1234", "(555) 010-1234", "555.010.1234", "1 (555) 010 1234", "5550101234", "555-010-1234"]
    rows += [(100 + i, f"my phone: {n}, or code 77 88 12", None, None) for i, n in enumerate(numbers)]
    rows += [(200, "phone: 5550101234 20 items", None, None), (201, "phone: 12 34ab", None, None), (202, "7 " * 40_000 + "phone: 555 010 1234", None, None)]
    text = {r[0]: r[1] for r in rows}
    found = {r.doc_id: [text[r.doc_id][s.start:s.end] for s in r.found] for r in personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[100 + i] for i in range(len(numbers))] == [[n] for n in numbers]
    assert (found[200], found[201], found[202]) == (["5550101234"], [], ["555 010 1234"])


def test_identifiers_are_found_over_many_generations(spark):
    """Invented numbers. Each context is only trusted once the one before has
    shown what five of its numbers are."""
    rows = [(i, f"word{i} phone: +1 555 010 {1000 + i}", None, None) for i in range(100)]
    number = lambda step: [5550000000 + 100 * step + i for i in range(5)]
    plain_numbers = [5559000000 + i for i in range(15)]
    contexts = {"phone:": plain_numbers + number(0)}
    for step, name in enumerate(["mobile:", "cell:", "home:", "work:", "desk:"]):
        contexts[name] = plain_numbers + number(step) + number(step + 1)
    told = [(name, n) for name, numbers in contexts.items() for n in numbers]
    rows += [(1000 + i, f"text{i} {name} {n}", None, None) for i, (name, n) in enumerate(told)]
    found = {r.doc_id: len(r.found) for r in personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[1000 + i] == 1 for i in range(len(told)))


def test_found_identifiers_lead_to_further_contexts(spark):
    """Invented numbers; no number with a plus sign ever follows "mobile:"."""
    rows = [(i, f"text{i} phone: +1 555 010 {1000 + i} end", None, None) for i in range(60)]
    rows += [(100 + i, f"phone: 555010200{i}", None, None) for i in range(8)] + [(200 + i, f"mobile: 555010200{i}", None, None) for i in range(8)]
    rows += [(300, "mobile: 5550109999", None, None), (301, "code: 5550102000", None, None)]
    found = {r.doc_id: [(s.kind, s.start) for s in r.found] for r in personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[300] == [("phone", 8)] and found[207] == [("phone", 8)] and found[301] == []


def test_packing_keeps_every_token(docs, texts, tokenizer):
    rows = packing.pack_sequences(packing.token_pieces(docs, tokenizer, 256), 256).toPandas()
    plain_tokens, want = Tokenizer.from_file(tokenizer), {}
    for i, text, *_ in texts:
        ids = np.array([*plain_tokens.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want |= {(i, k // 256): (k, len(ids[k: k + 256]), zlib.crc32(ids[k: k + 256].tobytes())) for k in range(0, len(ids), 256)}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows.itertuples()} == want
    rows = rows.sort_values(["sequence_id", "offset"])
    groups = rows.groupby("sequence_id").length
    assert (groups.cumsum() - rows.length == rows.offset).all() and groups.sum().max() <= 256
    assert rows.sequence_id.nunique() <= 1.02 * packing.least_bins(rows.length.to_numpy(), 256) + 1


def test_words_beyond_ascii_have_the_ids_of_the_tokenizer(tokenizer):
    encode, whole = tokens.word_encoder(tokenizer).encode, Tokenizer.from_file(tokenizer)
    rnd = random.Random(11)
    letters = [chr(c) for c in range(0xC0, 0x250)]
    texts = ["İstanbul", "Iİi. ŉa"] + [f"ab{c}d {c} {c}{c}." for c in letters]
    texts += ["".join(chr(rnd.choice([rnd.randrange(0x20, 0x250), rnd.randrange(0x250, 0xD800), rnd.randrange(0xE000, 0x1FFFF)])) for _ in range(8)) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_packing_goes_on_while_it_saves_sequences(spark, monkeypatch):
    """Groups so small that pieces find a place only after many exchanges."""
    turns, count = [], packing.count
    monkeypatch.setattr(packing, "GROUP_PIECES", 10)
    monkeypatch.setattr(packing, "count", lambda: (turns.append(i) or i for i in count()))
    pieces = spark.createDataFrame([(i, 0, 0, random.Random(i).randint(20, 70), i) for i in range(2000)], "doc_id long, piece long, start long, length long, ids_crc32 long")
    rows = packing.pack_sequences(pieces, 100).toPandas()
    assert sorted(rows.doc_id) == list(range(2000)) and rows.groupby("sequence_id").length.sum().max() <= 100 and len(turns) > 3


def test_groups_above_their_bound_exchange_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 40)
    rnd = random.Random(2)
    sizes = [rnd.randint(20, 70) for _ in range(400)]
    pieces = spark.createDataFrame([(i, 0, 0, n, i) for i, n in enumerate(sizes)], "doc_id long, piece long, start long, length long, ids_crc32 long")
    rows = packing.pack_sequences(pieces, 100).toPandas()
    assert sorted(rows.doc_id) == list(range(400)) and rows.groupby("sequence_id").length.sum().max() <= 100
    assert rows.sequence_id.nunique() >= packing.least_bins(np.array(sizes), 100)


def edited(text: str, edits) -> str:
    for a, b, new in sorted(edits, reverse=True):
        text = text[:a] + new + text[b:]
    return text


def random_edits(rnd: random.Random, text: str) -> list[tuple[int, int, str]]:
    cuts = sorted(rnd.sample(range(len(text) + 1), min(len(text) + 1, 2 * rnd.randint(0, 4)) // 2 * 2))
    return [(a, b, rnd.choice(["", " ", "z", "q w\n"])) for a, b in zip(cuts[::2], cuts[1::2])]


def test_counts_follow_edits_again_and_again(tokenizer):
    encode, rnd = tokens.word_encoder(tokenizer).encode, random.Random(3)
    count = lambda part: len(encode(part)) // 4
    for _ in range(300):
        text = "".join(rnd.choice(["ab", "c ", " ", "\n", "1", ".", "é", "foo bar ", "x" * rnd.randint(1, 300)]) for _ in range(rnd.randint(0, 60)))
        tree = token_counts.CountTree(token_counts.leaves(text), count)
        assert tree.total == count(text)
        for _ in range(4):
            edits = random_edits(rnd, text)
            text = edited(text, edits)
            tree = token_counts.CountTree(tree.parts, count, tree.sums)
            assert tree.edit(edits) == count(text) and "".join(tree.parts) == text


def test_kept_trees_encode_only_what_edits_touch(spark, texts, docs, scratch, tokenizer):
    whole, rnd = Tokenizer.from_file(tokenizer), random.Random(4)
    count = lambda text: len(whole.encode(text, add_special_tokens=False).ids)
    text = {r[0]: r[1] or "" for r in texts}
    trees = token_counts.count_trees(docs, tokenizer)
    for turn in range(2):
        trees.select("doc_id", "parts", "sums").write.parquet(f"{scratch}/{turn}")
        edits = {i: random_edits(rnd, t)[:1] for i, t in text.items()}
        given = spark.createDataFrame(list(edits.items()), "doc_id long, edits array<struct<start:int,end:int,new:string>>")
        trees = token_counts.edit_trees(spark.read.parquet(f"{scratch}/{turn}").join(given, "doc_id"), tokenizer)
        rows = {r.doc_id: r for r in trees.collect()}
        after = {i: edited(t, edits[i]) for i, t in text.items()}
        assert {i: (r.n_tokens, r.n_tokens_after, r.n_edits) for i, r in rows.items()} == {i: (count(text[i]), count(after[i]), len(edits[i])) for i in text}
        assert all(r.n_chars_encoded == 0 for i, r in rows.items() if not edits[i])
        text = after


def test_mix_meets_targets(spark, docs, texts):
    size = {i: len(plain.WORD.findall(t or "")) for i, t, *_ in texts}
    rows = mixing.mix_sources(docs).toPandas()
    assert dict(zip(rows.doc_id, rows["size"])) == size
    assert rows.copies.max() <= 3
    by = rows.assign(taken=rows.copies * rows["size"]).groupby("source", dropna=False).agg(
        taken=("taken", "sum"), target=("target", "first"), own=("source_size", "first"), longest=("size", "max"))
    assert by.target.sum() == pytest.approx(sum(size.values())) and (by.target <= 3 * by.own + 1e-6).all()
    assert (abs(by.taken - by.target) <= by.longest).all()
    assert mixing.draw_mix(docs).count() == rows.copies.sum()


def test_rates_are_those_of_a_plain_solver(spark):
    """Scaling sources and bands in turn, on texts whose lengths differ by source."""
    rnd = random.Random(12)
    rows = [(i, "w " * (rnd.choice([3, 20, 90]) if i % 3 else rnd.choice([20, 90, 400])), None, f"s{i % 3}") for i in range(600)]
    got = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).toPandas()
    got["band"] = (np.log2(got["size"]) / 2).astype(int)
    cells = got.groupby(["source", "band"]).agg(words=("size", "sum"), target=("target", "first"), rate=("rate", "first"), rates=("rate", "nunique")).reset_index()
    assert (cells.rates == 1).all() and cells.groupby("source").rate.nunique().min() > 1
    wanted, rate = cells.groupby("band").words.transform("sum"), np.ones(len(cells))
    for _ in range(2000):
        rate = rate * wanted / (cells.words * rate).groupby(cells.band).transform("sum")
        rate = rate * cells.target / (cells.words * rate).groupby(cells.source).transform("sum")
    assert np.abs(rate - cells.rate).max() < 0.05 and rate.max() < 3
    assert np.allclose((cells.words * cells.rate).groupby(cells.source).sum(), cells.groupby("source").target.first())
    assert np.allclose((cells.words * cells.rate).groupby(cells.band).sum(), cells.groupby("band").words.sum(), rtol=0.02)


def test_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(20, 16))
    vectors = [(i, (base[i % 20] * (1 + i % 3) + rng.normal(size=16) * 0.12 * (i % 7)).tolist(), i % 2) for i in range(300)]
    vectors += [(300 + i, v, 0) for i, v in enumerate([None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16])] + [(400, vectors[0][1], None)]
    rows = embedding_links.linked_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int"), 0.93).collect()
    unit = {i: np.array(v, np.float32).astype(float) for i, v, _ in vectors[:300]}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    links = [(a, b) for a in unit for b in range(a) if (a - b) % 2 == 0 and unit[a] @ unit[b] >= 0.93]
    ends = [x for link in links for x in link]
    roots = plain.components([v[0] for v in vectors], links)
    assert {r.vec_id: (r.n_links, r.component_id) for r in rows} == {i: (ends.count(i), roots[i]) for i in roots}


def test_archives_give_pages_back(spark, scratch):
    long = "<p>é\r\n0\r\n\r\nWARC/1.1\r\n</p>" * 5000
    pages = [(1, "http://a/", long), (2, None, long), (3, "http://b/ c", "short"), (4, "u", "short"), (5, "u", None), (None, "u", "x" * 200), (7, "u", "x" * 200), (7, "u", "x" * 200)]
    web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    rows = web_archives.read_archives(spark, f"{scratch}/warc").collect()
    page = lambda record: record.split(":")[2]
    stored = sorted((page(r.record_id), bytes(r.payload).decode()) for r in rows if r.type == "response")
    assert stored == sorted([("1", long), ("3", "short"), ("4", "short"), ("5", ""), ("7", "x" * 200)])
    assert sorted((page(r.record_id), page(r.refers_to)) for r in rows if r.type == "revisit") == [("", "7"), ("2", "1"), ("7", "7")]


def test_broken_framing_gives_no_payload():
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert web_archives.payload_of(head + b"3\r\nabc\r\n0\r\n\r\n") == b"abc"
    for name in (b"transfer-encoding:chunked", b"Transfer-Encoding:\tgzip, Chunked "):
        assert web_archives.payload_of(b"HTTP/1.1 200 OK\r\n" + name + b"\r\n\r\n3\r\nabc\r\n0\r\n\r\n") == b"abc"
    assert web_archives.payload_of(b"HTTP/1.1 200 OK\r\nX-Note: transfer-encoding: chunked\r\n\r\nabc") == b"abc"
    assert web_archives.payload_of(head + b"5\r\nabc") is None and web_archives.payload_of(head + b"zz\r\n") is None


def test_languages_of_mixed_texts(spark):
    rnd = random.Random(6)
    sound = {"aa": "bado kilu mara tesi".split(), "bb": "schorf wringt kneps plotz".split()}
    text = lambda lang, n: " ".join("".join(rnd.sample(sound[lang], 2)) for _ in range(n))
    rows = [(text(lang, 40), lang) for lang in sound for _ in range(30)] + [(None, "aa"), ("x", None)]
    model = languages.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    asked = [(1, text("aa", 50), 0), (2, text("bb", 50) + " " + text("aa", 20), 0), (3, None, 0), (4, "12 !", 0), (5, "", 0)]
    got = {r.doc_id: r for r in languages.identify_languages(spark.createDataFrame(asked, "doc_id long, text string, score int"), model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["aa", "bb", "und", "und", "und"]
    assert set(got[2].lang_shares) == {"aa", "bb"} and set(got[1].lang_shares) == {"aa"} and 0.5 < got[2].score < 0.9
    long, _ = model.infer(text("aa", 9700) + " " + text("bb", 200))
    assert list(long) == ["aa", "bb"] and 0.01 < long["bb"] < 0.04 and set(model.infer(text("aa", 9700))[0]) == {"aa"}


def test_shares_are_those_of_a_long_estimation():
    """Two languages so alike that their shares settle slowly."""
    rnd = np.random.default_rng(3)
    counts = rnd.integers(1, 1000, (1, languages.BUCKETS)).repeat(2, axis=0)
    counts[1, ::10] += 300
    model = languages.LanguageModel(["aa", "bb"], counts)
    count = (counts[0] * 0.8 + counts[1] * 0.2).round()
    share, _ = model._fit(model.chance, count)
    steps = np.full(2, 0.5)
    for _ in range(20_000):
        steps = steps * ((count / (model.chance @ steps)) @ model.chance) / count.sum()
    assert abs(share - steps).max() < 0.01


def test_encoded_data_is_noise_and_foreign_words_are_not(spark):
    rnd = random.Random(8)
    sound = ["bado kilu mara tesi", "schorf wringt kneps plotz"]
    text = lambda i: " ".join(rnd.choice(sound[i].split()) for _ in range(60))
    rows = [(i, text(i % 2), "ab"[i % 2], "s") for i in range(60)]
    rows += [(100, base64.b64encode(rnd.randbytes(600)).decode(), None, "s"), (101, "доброе утро " * 20, None, "s"), (102, "xqz", None, "s")]
    kept = {r.doc_id for r in corpus_pipeline.in_known_language(spark, spark.createDataFrame(rows, SCHEMA), "").collect()}
    assert kept == {*range(60), 101, 102}

def test_unlabelled_documents_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None, "s"), (2, "12 !", None, "s"), (3, None, None, "s"), (4, "7 \u4e2d", None, "s"), (5, "", None, "s")], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.in_known_language(spark, docs, "").collect()} == {1, 4}


OVER_DOCUMENTS = [near_duplicates.near_duplicate_groups, near_duplicates.drop_near_duplicates, line_quality.judge_documents, line_runs.drop_common_lines,
                  personal_data.find_personal_data, mixing.mix_sources, mixing.draw_mix,
                  lambda d: languages.identify_languages(d, languages.learn_languages(d)),
                  lambda d: token_counts.edit_trees(token_counts.count_trees(d, tokens.tokenizer_file()).selectExpr("*", "cast(null as array<struct<start:int,end:int,new:string>>) as edits"), tokens.tokenizer_file()),
                  lambda d: packing.pack_sequences(packing.token_pieces(d, tokens.tokenizer_file(), 64), 64)]


@pytest.mark.parametrize("operator", OVER_DOCUMENTS)
def test_empty_tables_nulls_and_further_columns(spark, operator):
    extra = "size long, row string, key int, lines string, batch int, tile long, n_lines long, group string, copies int, score string, at int, w int"
    schema = f"{SCHEMA}, {extra}"
    more = (1, "r", 2, "l", 3, 4, 5, "g", 6, "s", 7, 8)
    assert operator(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, None, None, None, *more), (None, None, None, None, *more), (1, "some words here", "aa", "s", *more), (1, "some words here", "aa", "s", *more)]
    assert operator(spark.createDataFrame(rows, schema)).count() >= 1
