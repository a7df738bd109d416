"""The source audit against adding up every kept term for every pair of sources."""

import re
from collections import Counter, defaultdict

import numpy as np

from tillsight.llm import divergence

TERM = re.compile(r"[a-z\u0080-\U0010FFFF]+")


def f(p, q):
    return (p - q) ** 2 // (p + q)


def audited(docs, min_documents, top_terms):
    """The rows that ``audit_sources`` promises, from plain counts."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        words = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    rows = []
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= min_documents]
        groups = {source: c for (of, source), c in counts.items() if of == lang}
        together = sum((Counter({t: c[t] for t in kept}) for c in groups.values()), Counter())
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[x] for x in kept) + 2 * len(kept)) for t in kept}
        p, q = {source: share(c) for source, c in groups.items()}, share(together)
        for source, c in groups.items():
            pairs = [(-sum(f(p[source][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != source]
            terms = [(-f(p[source][t], q[t]), t.encode()) for t in kept if c[t] and p[source][t] > q[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                rows += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(values, 1)]
    return sorted(rows)


def made_up_documents():
    """Sources that favour different words; one holds most rows, one no term, one language is too small."""
    draw = np.random.default_rng(2)
    rows = []
    for i in range(400):
        source = "hot" if i % 3 else f"s{i % 5}"
        words = [f"w{'abcdefghij'[n % 10]}{'klmnopqrst'[n // 10 % 10]}" for n in draw.zipf(1.4, 30) * (3 if source == "hot" else 1)]
        rows.append(("en" if i % 4 else "fr", source, " ".join(words) + " Été x1y"))
    return rows + [("en", "mute", None), ("en", None, "..."), (None, "a", "lone words"), (None, None, ""), ("de", "only", "ein Wort"), rows[0], rows[0]]


def test_divergence_is_that_of_adding_up_every_term(spark):
    docs = made_up_documents()
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, source string, text string, count int, term string")
    found = divergence.audit_sources(table.repartition(5), min_documents=10, top_terms=10)
    assert sorted(map(tuple, found.collect())) == audited(docs, 10, 10)


def test_tasks_that_pass_counts_on_early_give_the_same(spark, monkeypatch):
    docs = made_up_documents()
    monkeypatch.setattr(divergence, "TERMS_HELD", 5)
    table = spark.createDataFrame(docs, "lang string, source string, text string")
    assert sorted(map(tuple, divergence.audit_sources(table, 2, 3).collect())) == audited(docs, 2, 3)


def test_an_empty_table_gives_no_rows(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
