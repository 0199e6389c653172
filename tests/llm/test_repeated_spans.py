"""Repeated byte spans against a count of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from offersieve.llm import repeated_spans
from offersieve.llm.repeated_spans import SPAN

from ..conftest import data_dir


def plain_removal(texts):
    """(bytes, removed bytes, spans, what stays) of each text."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + SPAN] for t in texts for i in range(len(t) - SPAN + 1))
    for text in texts:
        covered = np.zeros(len(text) + 1, int)
        for i in range(len(text) - SPAN + 1):
            if seen[text[i : i + SPAN]] > 1:
                covered[i] += 1
                covered[i + SPAN] -= 1
        gone = np.cumsum(covered)[:-1] > 0
        kept = bytes(b for b, g in zip(text, gone) if not g)
        yield len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept


def made_up_texts():
    """Copies, shared passages in new surroundings, one text that repeats itself, runs of one letter, odd bytes."""
    rng = random.Random(3)
    prose = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    passage = prose(400)
    texts = [None, "", "short", prose(199), prose(3000), "z" * 700, "\x00" * 250 + prose(100) + "\x00" * 300]
    texts += [prose(rng.randrange(60)) + passage[rng.randrange(50) : 300 + rng.randrange(100)] + prose(50) for _ in range(30)]
    texts += [texts[4], texts[4][:1500] + "!" + texts[4][1501:], passage + prose(20) + passage]
    return texts


@pytest.mark.parametrize("collection", [repeated_spans.COLLECTION, 5])
def test_removal_equals_count_of_windows(spark, collection):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, anchor int, kept string")
    got = sorted(repeated_spans.remove_repeated_spans(docs, collection).collect())
    want = [(i, kept, n, gone, spans) for i, (n, gone, spans, kept) in enumerate(plain_removal(texts))]
    assert [(r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got] == want


def test_corpus_query_equals_count_of_windows(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = {(d.doc_id, *row[:3], hashlib.sha256(row[3]).hexdigest()) for d, row in zip(docs, plain_removal([d.text for d in docs]))}
    assert {tuple(r) for r in repeated_spans.corpus_repeated_spans(spark, folder).collect()} == want


def test_no_documents(spark):
    assert repeated_spans.remove_repeated_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
