"""Rank all documents for each query text, stage by stage through the owners of its terms.

The terms of the queries are dealt to owners by weight: the first stage owns the
rarest terms, the last one the most common.  Queries travel in bundles.  A bundle
carries, for each of its queries, the terms and a sparse set of accumulators: the
documents that have scored so far, with their sums.  At each stage the bundle meets
the postings of that stage's terms (a cogroup for each block of documents), adds
their contributions, and goes on to the next owner.  After the last stage the best
documents are selected.

All scores are integers, so the order of additions does not matter.  After each
stage the k-th best sum of a query is a lower bound of its final k-th best score.  A
document that cannot reach it any more, even with the largest contribution of
every term that is still to come, is let go; this never changes the result.

Blocks hold at most ``BLOCK_DOCS`` documents and bundles ``BUNDLE_QUERIES`` queries, so
a group's memory does not depend on the size of the tables or on a common term.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.common import slices, small_enough, utf8, written
from tillsight.llm.terms import splitter

BLOCK_BITS = 12
BLOCK_DOCS = 1 << BLOCK_BITS
BUNDLE_BITS = 9
BUNDLE_QUERIES = 1 << BUNDLE_BITS

# A stage owns the terms of at least this weight that no earlier stage owns: terms in
# up to a thousandth, a hundredth and a tenth of all documents, then all others.
STAGE_WEIGHTS = (6900, 4600, 2300, 0)

# Slots of the filter that tells tasks which terms a query may hold (one byte each).
FILTER_SLOTS = 1 << 22

QUERY_TERMS = "query long, term string, times long"
DOCUMENTS = "doc_id long, n_terms long, found array<struct<term: string, times: long>>"
SUMS = "query long, doc long, score long"


def query_terms(queries: DataFrame) -> DataFrame:
    """``query, term, times``: how often each query (column ``text``) holds each of its terms."""
    split = splitter(digits=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(q, term.decode(), times) for q, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)))
                    for term, times in Counter(split(text)).items()]
            query, term, times = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(query, pa.int64()), pa.array(term, pa.string()), pa.array(times, pa.int64())],
                ["query", "term", "times"],
            )

    return queries.select("query", "text").mapInArrow(run, QUERY_TERMS)


def term_lists(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Every document's number of terms, and how often it holds terms of the table ``terms``.

    Terms are sifted by a table of ``FILTER_SLOTS`` flags, one for each CRC-32 modulo
    that number.  Its size is fixed; a few other terms pass, which a later join drops.
    """
    slots = terms.select((F.crc32("term") % FILTER_SLOTS).alias("slot")).distinct().toArrow()
    flags = np.zeros(FILTER_SLOTS, np.uint8)
    flags[slots.column("slot").to_numpy()] = 1
    wanted = docs.sparkSession.sparkContext.broadcast(flags.tobytes())
    split = splitter(digits=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = wanted.value
        for batch in slices(batches):
            totals, ends, terms, times = [], [0], [], []
            for text in utf8(batch.column(1)):
                words = split(text)
                totals.append(len(words))
                found = {t: n for t, n in Counter(words).items() if passes[crc32(t) % FILTER_SLOTS]}
                terms += found.keys()
                times += found.values()
                ends.append(len(terms))
            pairs = pa.StructArray.from_arrays([pa.array(terms, pa.binary()).cast(pa.string()), pa.array(times, pa.int64())], ["term", "times"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)],
                ["doc_id", "n_terms", "found"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, DOCUMENTS)


def _add_contributions(bundle: pa.Table, postings: pa.Table, keep: int | None, block_docs: int) -> pa.Table:
    """Sums of one bundle in one block of documents after the postings of a stage.

    Bundle rows with a ``term`` say how often a query holds it, and whether documents
    without a sum may still begin one; the others are the sums so far.  With
    ``keep`` only sums that are among a query's ``keep`` best in the block are returned.
    """
    column = lambda table, name: table.column(name).to_numpy()
    if not bundle.num_rows:
        return pa.table({"query": pa.array([], pa.int64()), "doc": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
    query, number, amount = (column(bundle, c) for c in ("query", "number", "amount"))
    is_term, begins = column(bundle, "is_term"), column(bundle, "begins")
    names, row = np.unique(query, return_inverse=True)
    scores = np.zeros((len(names), block_docs), np.int64)
    alive = np.zeros((len(names), block_docs), bool)
    alive[row[is_term & begins]] = True
    sums = ~is_term
    scores[row[sums], number[sums] % block_docs] = amount[sums]
    alive[row[sums], number[sums] % block_docs] = True

    term, doc, gain = (column(postings, c) for c in ("number", "doc", "gain"))
    order = np.argsort(term, kind="stable")
    term, doc, gain = term[order], doc[order] % block_docs, gain[order]
    first, last = (np.searchsorted(term, number[is_term], side) for side in ("left", "right"))
    for q, times, a, b in zip(row[is_term].tolist(), amount[is_term].tolist(), first.tolist(), last.tolist()):
        if a < b:
            scores[q, doc[a:b]] += times * gain[a:b]
    scores *= alive
    if keep and keep < block_docs:
        least = np.partition(scores, block_docs - keep, axis=1)[:, block_docs - keep]
        scores *= scores >= least[:, None]
    q, d = np.nonzero(scores)
    base = bundle.column("block")[0].as_py() * block_docs
    return pa.table({"query": names[q], "doc": base + d, "score": scores[q, d]})


def _kth_best(sums: DataFrame, k: int) -> DataFrame:
    """``query, bound``: the k-th highest sum of each query that has so many."""
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    return sums.select("query", "score", place.alias("place")).where(f"place <= {k}").where(f"place = {k}").select(
        "query", F.col("score").alias("bound")
    )


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents (``doc_id, text``) that match each row of ``queries`` (``item_id, text``) best.

    Returns ``item_id, rank, doc_id, score`` with ranks from 1; equal scores are ordered
    by ``doc_id``.  The score sums, over a query's terms with repeats,
    ``w * (10^9 tf div (1000 tf + 12 m))``: ``w`` falls with the number of documents
    that hold the term, ``m`` grows with the document's length.

    Documents that share no term with a query are not returned, so null and empty
    texts never are.  Every row counts as a document or query of its own: repeated
    rows are ranked each, also with a null or repeated id (null ids come first among
    equal scores).  Other columns are ignored, and empty tables give no rows.
    """
    asked = written(
        queries.select("item_id", "text").withColumn("query", F.monotonically_increasing_id()), "queries"
    )
    terms_of = written(query_terms(asked), "query-terms")
    wanted = terms_of.select("term").distinct()
    lists = written(
        term_lists(docs, wanted).withColumn("doc", F.monotonically_increasing_id()), "term-lists"
    )
    n_docs, n_terms = lists.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()

    length = F.expr(f"75 + (25 * n_terms * {n_docs}) div {max(n_terms, 1)}")
    postings = lists.select("doc", length.alias("m"), F.explode("found").alias("p")).select(
        "doc", F.col("p.term"), F.expr("(1000000000 * p.times) div (1000 * p.times + 12 * m)").alias("gain")
    )
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1))).cast("long")
    stage = F.coalesce(*[F.when(F.col("w") >= w, i) for i, w in enumerate(STAGE_WEIGHTS)])
    owned = written(
        postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.max("gain").alias("most"))
        .join(wanted, "term").withColumn("w", weight).where("w > 0")
        .select("term", "w", "most", stage.alias("stage"), F.monotonically_increasing_id().alias("number")),
        "term-owners",
    )
    to_add = written(
        terms_of.join(owned, "term").select(
            F.shiftright("query", BUNDLE_BITS).alias("bundle"), "query", "stage", "number", "term", "w", "times",
            (F.col("times") * F.col("w") * F.col("most")).alias("most"),
        ),
        "query-bundles",
    )
    owners = written(to_add.select("stage", "bundle", "number", "term", "w").distinct(), "owners")
    blocks = lists.select(F.shiftright("doc", BLOCK_BITS).alias("block")).distinct()

    sums = docs.sparkSession.createDataFrame([], SUMS)
    for number in range(len(STAGE_WEIGHTS)):
        last = number == len(STAGE_WEIGHTS) - 1
        # What a query's documents can still gain, and what they must reach.
        outlook = written(
            to_add.groupBy("query").agg(F.sum(F.when(F.col("stage") >= number, F.col("most")).otherwise(0)).alias("rest"))
            .join(_kth_best(sums, k), "query", "left")
            .select("query", "rest", F.coalesce("bound", F.lit(0)).alias("bound")),
            "outlook",
        )
        sums = written(_stage(number, sums, to_add, owners, postings, outlook, blocks, k if last else None), "sums")

    best = sums.join(small_enough(_kth_best(sums, k)), "query", "left").where("bound is null or score >= bound")
    named = lists.select("doc", "doc_id").join(small_enough(written(best, "best")), "doc").join(
        small_enough(asked.select("query", "item_id")), "query"
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"), "doc")
    return named.select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score").where(f"rank <= {k}")


def _stage(
    number: int, sums: DataFrame, to_add: DataFrame, owners: DataFrame, postings: DataFrame, outlook: DataFrame,
    blocks: DataFrame, keep: int | None,
) -> DataFrame:
    """Carry all bundles through one term owner; returns the new sums."""
    block = F.shiftright("doc", BLOCK_BITS).alias("block")
    outlook = small_enough(outlook)
    carried = sums.join(outlook, "query").where("score + rest >= bound").select(
        F.shiftright("query", BUNDLE_BITS).alias("bundle"), block, "query", F.col("doc").alias("number"), F.col("score").alias("amount"),
        F.lit(False).alias("is_term"), F.lit(False).alias("begins"),
    )
    asked = to_add.where(F.col("stage") == number).join(outlook, "query").select(
        "bundle", "query", "number", F.col("times").alias("amount"), F.lit(True).alias("is_term"),
        (F.col("rest") >= F.col("bound")).alias("begins"),
    )
    # The stated queries meet every block of documents once.
    bundles = carried.unionByName(blocks.crossJoin(asked))
    mine = owners.where(F.col("stage") == number).drop("stage")
    added = postings.join(small_enough(mine), "term").select(
        "bundle", block, "number", "doc", (F.col("w") * F.col("gain")).alias("gain")
    )
    block_docs = BLOCK_DOCS
    return bundles.groupBy("bundle", "block").cogroup(added.groupBy("bundle", "block")).applyInArrow(
        lambda left, right: _add_contributions(left, right, keep, block_docs), SUMS
    )
