"""Corpus operators against brute force, round trips and held-out labels, on small made-up texts."""

from __future__ import annotations

import base64
import io
import os
import random
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from offersieve.llm import (
    decontamination,
    fingerprints,
    language,
    line_dedup,
    near_duplicates,
    packing,
    personal_data,
    quality,
    token_files,
    tokens,
    url_rules,
)

SCHEMA = "doc_id long, text string, lang string, tokens string, n long, dropped string, part string"


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark, texts, lang=None):
    """Texts with ids 0, 1, ... and columns whose names the operators use themselves."""
    rows = [(i, t, lang[i] if lang else None, "x", 7, "y", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_texts():
    """Null, empty, blank, copies, near copies, shared lines, a short text and a very long one."""
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    shared = "A shared closing line of some length"
    return [
        None, "", " \n\t", base, base, " ".join(near), "two words", "two words", "ÉTÉ\nété\n" + shared,
        prose(2, 30) + "\n  " + shared.upper() + " \n" + shared, prose(3, 20_000), base.upper(), "word " * 50,
    ]


def plain_shingles(text):
    """Every run of five words, or all words of a shorter text."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def test_near_duplicates_equal_brute_force(spark, odd_texts):
    rows = near_duplicates.near_duplicate_groups(documents(spark, odd_texts)).collect()
    sets = [plain_shingles(t) for t in odd_texts]
    parent = list(range(len(sets)))

    def find(i):
        return i if parent[i] == i else find(parent[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                parent[max(find(i), find(j))] = min(find(i), find(j))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), find(i)) for i, s in enumerate(sets)
    }


def test_line_dedup_equals_rule(spark, odd_texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(lower)
    first = {}
    for i, t in enumerate(odd_texts):
        for line in (t or "").split("\n"):
            first.setdefault(key(line), i)
    found = line_dedup.drop_repeated_lines(documents(spark, odd_texts))
    assert found.columns == [*SCHEMA.replace(",", "").split()[::2], "n_lines", "n_dropped"]
    for r in found.collect():
        lines = (odd_texts[r.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == r.doc_id]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_contamination_equals_scan(spark, odd_texts):
    item = " ".join(odd_texts[3].split()[40:55])
    items = spark.createDataFrame([(1, item), (2, "Two, words!"), (3, None), (4, "")], "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    spans = {1: [item.split()[k : k + 10] for k in range(6)], 2: [["two", "words"]]}
    for r in decontamination.contamination(documents(spark, odd_texts), items).collect():
        words = word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), odd_texts[r.doc_id] or ""))
        hit, ids = set(), set()
        for i, runs in spans.items():
            for run in runs:
                for k in range(len(words) - len(run) + 1):
                    if words[k : k + len(run)] == run:
                        hit.update(range(k, k + len(run)))
                        ids.add(str(i))
        assert (r.n_words, r.n_hit, r.item_ids) == (len(words), len(hit), sorted(ids))


def test_short_benchmark_texts_drop_no_documents(spark, tmp_path):
    passage = prose(7, 12)
    items = [(1, "Two, words!"), (2, passage), (3, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, ["two words " * 8, prose(8, 20) + " " + passage, None])
    assert {r.doc_id for r in corpus_pipeline.remove_benchmark_leaks(spark, docs, str(tmp_path)).collect()} == {0, 2}


def test_winnowing_finds_every_long_span():
    rng = np.random.default_rng(5)
    text = rng.integers(0, 2**63, 300).astype(np.uint64)
    whole = decontamination.run_hashes(text, 5)
    chosen = set(whole[decontamination.winnow(whole, 6)].tolist())
    for at in range(290):
        part = decontamination.run_hashes(text[at : at + 10], 5)
        assert set(part[decontamination.winnow(part, 6)].tolist()) & chosen


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 2**17 - 1), max_size=300), st.sampled_from([17, 19, 24, 32]))
def test_packed_integers_round_trip(ids, width):
    ids = np.array(ids, dtype="<u4")
    assert token_files.unpack(token_files.pack(ids, width), width, len(ids)).tolist() == ids.tolist()


def test_token_file_random_access():
    class Kept(io.BytesIO):
        def close(self):
            pass

    target, rng = Kept(), np.random.default_rng(1)
    docs = [rng.integers(0, 5000, n).astype("<u4") for n in (3, 0, 70_000, 1, 66_000)]
    writer = token_files.TokenFileWriter(target, 13)
    writer.add([5, 6, 7], [d.tobytes() for d in docs[:3]])
    writer.add([8, 9], [d.tobytes() for d in docs[3:]])
    writer.close()
    file = token_files.TokenFile(target)
    assert all(file.document(i).tolist() == d.tolist() for i, d in enumerate(docs))
    assert file.ids(65_530, 65_545).tolist() == np.concatenate(docs)[65_530:65_545].tolist()


def test_encoded_words_equal_whole_texts(tokenizer_path):
    encoder = tokens.WordEncoder(tokens.tokenizer_definition(tokenizer_path))
    texts = ["It's A test,  twice; e\u0301 É", "", "a\u00a0b\u3000c\x1cd\x85e", "<|endoftext|> x<|endoftext|>", "x" * 300, "12 345\n\t6"]
    plain = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == [x.ids for x in plain]


def test_token_files_and_packing(spark, odd_texts, tokenizer_path, tmp_path):
    docs = documents(spark, odd_texts)
    encoder = tokens.WordEncoder(tokens.tokenizer_definition(tokenizer_path))
    ids = [np.frombuffer(x, "<u4").tolist() + [tokens.END_ID] for x in encoder.encode([t or "" for t in odd_texts])]
    files = token_files.write_token_files(docs, tokenizer_path, str(tmp_path))
    rows = sorted(token_files.read_token_files(files).collect())
    crc = lambda x: zlib.crc32(np.array(x, "<u4").tobytes())
    assert [tuple(r) for r in rows] == [(i, sum(map(len, ids[:i])), len(x), crc(x)) for i, x in enumerate(ids)]
    placed = packing.pack_documents(docs, tokenizer_path).collect()
    sequences = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        assert r.ids_crc32 == crc(ids[r.doc_id][r.start : r.start + r.length])
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= packing.CAPACITY and sum(sequences.values()) == sum(map(len, ids))
    assert len(sequences) == -(-sum(map(len, ids)) // packing.CAPACITY)


def test_fingerprints_compare_with_edited_and_next(spark, odd_texts):
    docs = documents(spark, odd_texts)
    rows = sorted(fingerprints.compare_with_next(docs, fingerprints.build_lexicon(docs)).collect())
    assert [r.n_chars for r in rows] == [len(t or "") for t in odd_texts]
    assert rows[3].fingerprint == rows[4].fingerprint and rows[3].near_next == 1.0
    assert all(0 <= x <= 1 for r in rows for x in (r.near_edited, r.near_next))
    assert fingerprints.edited_text("abcde", "xyz") == "abcxy"


def test_every_lexicon_term_counts_in_fingerprints():
    terms = np.unique(np.random.default_rng(3).integers(0, 2**63, 2000).astype(np.uint64))
    whole = fingerprints.fingerprint(terms, terms)
    for i in range(0, len(terms), 100):
        other = fingerprints.fingerprint(np.delete(terms, i), terms)
        assert other != whole and 0.9 < fingerprints.likeness(whole, other) < 1


@pytest.mark.parametrize("n", [10, 60, 300, 2000, 20_000])
def test_fingerprints_tell_half_edited_texts_from_others(n):
    """All texts are hashed by the same subsets of the lexicon, whatever their size."""
    rng = np.random.default_rng(n)
    lexicon = np.unique(rng.integers(0, 2**63, 200_000).astype(np.uint64))
    edited, others = [], []
    for _ in range(40):
        terms, new = (np.sort(rng.choice(lexicon, n, replace=False)) for _ in range(2))
        half = np.union1d(rng.choice(terms, n // 2, replace=False), new[: n - n // 2])
        own = fingerprints.fingerprint(terms, lexicon)
        edited.append(fingerprints.likeness(own, fingerprints.fingerprint(half, lexicon)))
        others.append(fingerprints.likeness(own, fingerprints.fingerprint(new, lexicon)))
    assert np.mean(edited) > 0.12 and np.mean(others) < 0.12 * np.mean(edited) + 0.06


def test_subset_hashes_equal_plain_hashing():
    """A subset's byte depends on the lexicon terms of that subset alone."""
    rng = np.random.default_rng(5)
    lexicon = np.unique(rng.integers(0, 2**63, 3000).astype(np.uint64))
    terms = np.sort(rng.choice(lexicon, 100, replace=False))
    read = lambda x: np.frombuffer(base64.b64decode(x.split(":")[0]), dtype=np.uint8)
    whole = read(fingerprints.fingerprint(terms, lexicon))
    alone = np.array([read(fingerprints.fingerprint(terms[i : i + 1], lexicon)) > 0 for i in range(len(terms))])
    assert ((whole > 0) == alone.any(axis=0)).all()
    assert (alone[:, : fingerprints.SUBSETS].sum(axis=1) == 1).all()  # the first level holds every term once
    for i in range(len(terms)):
        changed = read(fingerprints.fingerprint(np.delete(terms, i), lexicon)) != whole
        assert not (changed & ~alone[i]).any() and changed.any()


def test_languages_of_held_out_texts_and_mixtures(spark):
    words = {"aa": "the and of with this that from were".split(), "bb": "der und ist nicht eine auch sich mit".split()}
    rng = random.Random(4)
    lang = [("aa", "bb")[i % 2] for i in range(60)]
    texts = [" ".join(rng.choices(words[x], k=40)) for x in lang]
    model = language.learn_languages(documents(spark, texts, lang))
    mixed = " ".join(rng.choices(words["aa"], k=60) + rng.choices(words["bb"], k=30))
    new = [" ".join(rng.choices(words["bb"], k=12)), mixed, None, "12 !", "THE AND OF"]
    rows = sorted(language.identify_languages(documents(spark, new), model).collect())
    assert [r.lang_pred for r in rows] == ["bb", "aa", "und", "und", "aa"]
    assert rows[1].languages == ["aa", "bb"] and abs(rows[1].shares[0] - 2 / 3) < 0.1
    assert language.learn_languages(documents(spark, [None, "x"])) is None
    # one word of hundreds of letters per language, and number signs, which are no letters
    unspaced = ["".join(rng.choices(words[x], k=120)) for x in ("aa", "bb", "aa")]
    rows = sorted(language.identify_languages(documents(spark, [" ".join(unspaced), "½ ²", "½ and the ²"]), model).collect())
    assert rows[0].lang_pred == "aa" and rows[0].languages == ["aa", "bb"] and rows[0].score > 0.5
    assert [r.lang_pred for r in rows[1:]] == ["und", "aa"]


def test_quality_from_positive_and_unlabelled_texts(spark):
    good = [prose(i, 80).capitalize() + "." for i in range(150)]
    bad = [(prose(i, 1) + "!! ").upper() * 60 for i in range(50)]
    texts = good + bad
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 200, 2)], "doc_id long, quality int")
    docs = documents(spark, texts)
    scores = [r.score for r in sorted(quality.score_quality(docs, quality.learn_quality(docs, labels)).collect())]
    assert min(scores[1:150:2]) > max(scores[151::2])
    assert quality.learn_quality(docs, labels.where("false")) is None


def test_personal_data_spans(spark):
    """All names, addresses and numbers are made up for the test."""
    texts = [
        None, "", "write to jo.doe@mail.example.com or 10.0.0.256 or 10.0.0.25.",
        "é +1 (555) 010-9999 card 4111 1111 1111 1111, not 4111 1111 1111 1112", "9" * 30_000,
    ]
    rows = personal_data.personal_data_spans(documents(spark, texts)).where("certain").collect()
    found = {(r.doc_id, r.kind, texts[r.doc_id][r.start : r.end]) for r in rows}
    assert found == {
        (2, "email", "jo.doe@mail.example.com"), (2, "ip", "10.0.0.25"),
        (3, "phone", "+1 (555) 010-9999"), (3, "card", "4111 1111 1111 1111"),
    }


def test_personal_data_learns_from_all_labelled_spans(spark, monkeypatch):
    """Addresses are made up for the test; those with a part above 255 are labelled wrong."""
    docs = spark.range(100_000).selectExpr("id AS doc_id", "concat('from 10.0.', id % 300, '.1 on') AS text")
    learnt, fit = [], personal_data.GBTClassifier.fit

    def recorded(trees, rows):
        learnt.append(rows.agg(F.sum(trees.getWeightCol())).first()[0] if trees.isSet("weightCol") else rows.count())
        return fit(trees, rows)

    monkeypatch.setattr(personal_data.GBTClassifier, "fit", recorded)
    assert personal_data.personal_data_spans(docs).count() == sum(i % 300 <= 255 for i in range(100_000))
    assert len(learnt) == 1 and 49_000 < learnt[0] < 51_000  # the other half sets the threshold


def test_url_rules(spark):
    urls = [None, "no scheme", "http://Example.ORG/es/1", "https://a.example.org/en/12?x", "http://b.org", "http://b.org/", "x://c.com/de/?a#b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = sorted(url_rules.judge_urls(pages).select("page_id", "host", "path", "rule").collect())
    assert [tuple(r)[1:] for r in rows] == [
        ("", "", None), ("", "", None), ("example.org", "/es/1", "example.org/es/"),
        ("a.example.org", "/en/12", "example.org/en/1"), ("b.org", "", None), ("b.org", "/", "org/"), ("c.com", "/de/", "com/de/"),
    ]


def test_mined_url_rules(spark):
    """Pages under /shop/ are blocked and others allowed wherever a fixed rule decides."""
    long_path = "/".join(f"part{chr(97 + i % 26)}{'x' * (i // 26)}" for i in range(40))
    urls = [f"http://a{i}.org/{'shop' if i % 2 else 'news'}/{chr(97 + i % 7)}" for i in range(50)] + [f"http://long.org/{long_path}"]
    new = ["http://x.net/shop/1", "http://x.net/news/1", "http://x.net/other", "http://x.net/partc", "http://x.net/shop/news"]
    rules = (("org", "/", "allow"), ("org", "/shop/", "block"))
    rows = [(i, u, "x", "y") for i, u in enumerate(urls + new)]
    pages = spark.createDataFrame(rows, "page_id long, url string, items string, token string")
    found = sorted(url_rules.judge_urls(pages, rules, default="block").select("page_id", "verdict").collect())
    assert [r.verdict for r in found[:51]] == ["block" if "/shop/" in u else "allow" for u in urls]
    assert [r.verdict for r in found[51:54]] == ["block", "allow", "block"] and found[54].verdict == "allow"


def test_pipeline_leaves_no_scraps_of_copies(spark):
    lines = [prose(i, 12) for i in range(40)]
    copy = [*lines[:20], "only this line of the copy is new, the rest is not", *lines[21:]]
    texts = ["\n".join(lines), "\n".join(copy), lines[0] + "\n" + prose(99, 60), None, ""]
    kept = sorted(corpus_pipeline.remove_repeated_lines(spark, documents(spark, texts).withColumn("n_chars", F.lit(1)), "").collect())
    assert [r.doc_id for r in kept] == [0, 2, 3, 4] and kept[1].text == prose(99, 60)


def test_empty_tables(spark, tokenizer_path, tmp_path):
    docs = documents(spark, ["x"]).where("false")
    assert near_duplicates.near_duplicate_groups(docs).isEmpty()
    assert line_dedup.drop_repeated_lines(docs).isEmpty()
    assert personal_data.personal_data_spans(docs).isEmpty()
    assert packing.pack_documents(docs, tokenizer_path).isEmpty()
    assert token_files.read_token_files(token_files.write_token_files(docs, tokenizer_path, str(tmp_path))).isEmpty()
    assert fingerprints.compare_with_next(docs, fingerprints.build_lexicon(docs)).isEmpty()
    assert decontamination.contamination(docs, docs.selectExpr("doc_id AS item_id", "text")).isEmpty()
    assert language.identify_languages(docs, None).isEmpty()
