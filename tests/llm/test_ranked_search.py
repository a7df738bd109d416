"""Ranked search against scoring every document for every query."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tillsight.llm import ranked_search

TERM = re.compile(r"[0-9a-z\u0080-\U0010FFFF]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def scored(docs, queries, k):
    """``(item_id, rank, doc_id, score)`` by the formula in the docstring of ``rank_documents``."""
    held = [(doc_id, Counter(TERM.findall(lower(text)))) for doc_id, text in docs]
    lengths = [sum(c.values()) for _, c in held]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in queries:
        best = []
        for (doc_id, c), length in zip(held, lengths):
            score = 0
            for term in TERM.findall(lower(text)):
                if c[term]:
                    w = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
                    m = 75 + 25 * length * n // total
                    score += w * (10**9 * c[term] // (1000 * c[term] + 12 * m))
            if score > 0:
                best.append((-score, doc_id is not None, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(best, key=lambda r: r[:2] + (r[2] or 0,))[:k], 1)]
    return rows


def made_up_documents():
    """Texts with a few common and many rare words, copies, nulls and characters outside ASCII."""
    draw = np.random.default_rng(4)
    common = ["the", "OF", "and", "été", "x1"]
    texts = [" ".join(draw.choice(common) if draw.random() < 0.6 else f"w{draw.zipf(1.3) % 500}" for _ in range(draw.integers(1, 60))) for _ in range(300)]
    texts += [texts[7]] * 30 + [None, "", "...", "The", "w1 " * 5000, "Straße_ÉTÉ été"]
    return [(1000 - i, t) for i, t in enumerate(texts)] + [(None, texts[7]), (5000, texts[8]), (5000, texts[8])]


QUERIES = [(1, "the w1 w2 w2 of"), (2, None), (2, ""), (3, "Été STRASSE straße"), (None, "nowhere"), (4, "w7 w8 w9 w10 and x1"), (5, "the")]


def rows_of(found):
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("k", [3, 20, 1000])
def test_best_documents_are_those_of_scoring_all(spark, k):
    docs = made_up_documents()
    queries = QUERIES + [(i, docs[i][1]) for i in range(6, 12)]
    columns = "doc_id long, text string, score string, query string"
    table = spark.createDataFrame([(*d, "x", None) for d in docs], columns).repartition(4)
    asked = spark.createDataFrame([(*q, 7) for q in queries], "item_id long, text string, doc_id int")
    assert rows_of(ranked_search.rank_documents(table, asked, k)) == sorted(scored(docs, queries, k), key=str)


def test_blocks_and_bundles_of_any_size_give_the_same(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string")
    asked = spark.createDataFrame(QUERIES, "item_id long, text string")
    whole = rows_of(ranked_search.rank_documents(docs, asked, 5))
    monkeypatch.setattr(ranked_search, "BLOCK_BITS", 3)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 8)
    monkeypatch.setattr(ranked_search, "BUNDLE_BITS", 1)
    assert rows_of(ranked_search.rank_documents(docs, asked, 5)) == whole


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame(made_up_documents()[:5], "doc_id long, text string")
    asked = spark.createDataFrame(QUERIES, "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), asked).count() == 0
    assert ranked_search.rank_documents(docs, asked.limit(0)).count() == 0
