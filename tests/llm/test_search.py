"""Ranked search against scoring every document, over made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cardflow.llm import search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score long, rank string", "item_id long, text string, doc_id string"


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(docs, items, top):
    counts = [(i, Counter(_terms(t))) for i, t, *_ in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item_id, text in [i[:2] for i in items if i[0] is not None]:
        wanted.setdefault(item_id, set()).update(_terms(text))
    rows = []
    for item_id, terms in wanted.items():
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n_docs // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms if c[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdéñz19", k=rng.randint(1, 5))) for _ in range(400)]
    topics = [rng.sample(words, 40) for _ in range(8)]
    text = lambda n: " ".join(rng.choice(rng.choice([words[:20], topic])) for topic in [rng.choice(topics)] for _ in range(n))
    docs = [(i, text(rng.randint(1, 60)), 1, "x") for i in range(900)]
    docs += [(1000 + i, docs[i % 7][1].upper(), None, None) for i in range(40)]  # copies, so scores tie
    docs += [(2000, None, 1, ""), (2001, "", 1, ""), (2002, " .,;\n", 1, ""), (2003, text(50_000), 1, ""), (None, text(30), 1, "")]
    docs += [docs[5], docs[5]]
    items = [(i, text(25), "y") for i in range(30)] + [(50, None, ""), (51, "?!", ""), (52, "not-there", ""), (0, text(5), ""), (None, "a", "")]
    return docs, items


@pytest.mark.parametrize("limits", [{}, {"BLOCK": 4, "CELLS": 30_000, "MAX_TERMS": 200, "PIECE": 50}])
def test_equals_scoring_every_document(spark, tables, monkeypatch, limits):
    docs, items = tables
    for name, value in limits.items():
        monkeypatch.setattr(search, name, value)
    found = search.ranked_documents(spark.createDataFrame(docs, DOCS).repartition(4), spark.createDataFrame(items, ITEMS), 7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _expected(docs, items, 7)


def test_most_blocks_stay_closed():
    """A shard finds the best documents and scores few of those that hold a term."""
    rng = np.random.default_rng(1)
    topics = rng.random((20, 300)) < 0.1
    impacts = ((rng.random((3000, 300)) < 0.5) & topics[rng.integers(0, 20, 3000)]) * rng.integers(400_000, 900_000, (3000, 300))
    weights = rng.integers(1, 9000, 300).astype(float)
    shard, ids = search.Shard(impacts.astype(np.float32), weights), rng.permutation(3000)
    terms = np.flatnonzero(topics[0])
    scores = impacts[:, terms] @ weights[terms]
    found, best = shard.search(terms, weights[terms], ids, (np.empty(0, np.int64), np.empty(0)), 10)
    expected = sorted(zip(-scores, ids))[:10]
    assert list(zip(-best, found)) == expected
    assert shard.opened < (scores > 0).sum() / 3


def test_empty_tables(spark, tables):
    docs, items = spark.createDataFrame(tables[0][:5], DOCS), spark.createDataFrame(tables[1][:5], ITEMS)
    for no_docs, no_items in ((True, False), (False, True), (True, True)):
        found = search.ranked_documents(docs.limit(0) if no_docs else docs, items.limit(0) if no_items else items)
        assert found.collect() == []


def test_whole_table(spark, data_dir):
    source = f"{data_dir}/odd"
    rows = [spark.read.parquet(f"{source}/{t}.parquet").collect() for t in ("documents", "benchmark")]
    docs, items = ([(r["doc_id" if "doc_id" in r else "item_id"], r["text"]) for r in table] for table in rows)
    assert sorted(map(tuple, search.benchmark_matches(spark, source).collect())) == _expected(docs, items, 10)
