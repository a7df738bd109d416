"""How far do the sources of a language differ in their choice of words?

For each language the terms of enough documents are kept.  A group (language and
source) gives every kept term a share ``p`` that depends only on how often the term
occurs in the group.  The divergence of two groups sums ``f(p, q) = (p - q)^2 div (p + q)``
over all kept terms, so it depends only on how many terms have which pair of counts.

Those numbers come from bitmaps.  Terms get ids, and 64 ids share a word.  Each
(group, count) has a bitset of the terms that occur so often in the group; it is stored
as one long for each word that is not zero.  AND and a population count of the words of
two groups give their joint cells.  Cells with a count of zero need no bitmap: they are
the complement, the terms of one group's bitset that are in none of the other's.  With
``f0`` for the value of such a cell the sum over all terms is

    sum of joint cells * (f(a,b) - f(a,0) - f(0,b) + f(0,0))
    + sum of each group's bitsets * (f0 of its count - f(0,0)) + terms * f(0,0)

Term ids follow the terms' frequency, so most words hold terms with few different counts.
All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.common import slices, utf8, written
from tillsight.llm.terms import splitter

# A task passes its counts on once it holds so many terms.
TERMS_HELD = 1 << 20

COUNTS = "lang string, source string, term string, count long, documents long"
SCALE = 1_000_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each term by ``lang`` and ``source``, added up within each task.

    Every group also has a row with an empty term.
    """
    split = splitter(digits=False)

    def rows(found: dict) -> pa.RecordBatch:
        columns = [[], [], [], [], []]
        for (lang, source), (count, documents) in found.items():
            for column, values in zip(columns, ([lang] * len(documents), [source] * len(documents), documents.keys(),
                                                [count[t] for t in documents], documents.values())):
                column.extend(values)
        lang, source, term, count, documents = columns
        texts = [pa.array(c, pa.binary()).cast(pa.string()) for c in (lang, source, term)]
        return pa.RecordBatch.from_arrays([*texts, pa.array(count, pa.int64()), pa.array(documents, pa.int64())],
                                          ["lang", "source", "term", "count", "documents"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = defaultdict(lambda: (Counter(), Counter({b"": 1})))
        for batch in slices(batches):
            for lang, source, text in zip(*(utf8(batch.column(i)) for i in range(3))):
                words = split(text)
                count, documents = found[lang, source]
                count.update(words)
                documents.update(set(words))
            if sum(len(documents) for _, documents in found.values()) > TERMS_HELD:
                yield rows(found)
                found.clear()
        yield rows(found)

    return docs.select("lang", "source", "text").mapInArrow(run, COUNTS)


def _share(count: Column | str, total: str, terms: str = "terms") -> Column:
    """``1 + 10^9 (count + 2) div (total + 2 terms)``; null for a language without terms."""
    return F.expr(f"1 + (cast({SCALE} as decimal(20,0)) * ({count} + 2)) div nullif(cast({total} + 2 * {terms} as decimal(20,0)), 0)")


def _f(p: str, q: str) -> str:
    return f"((({p}) - ({q})) * (({p}) - ({q})) div (({p}) + ({q})))"


def audit_sources(docs: DataFrame, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Divergence of each source from the others of its language, and the terms it favours.

    ``docs`` needs ``lang, source, text``; nulls are read as ''.  Returns ``lang, source,
    part, item, value, rank``.  In part ``pair`` the items are all other sources of the
    language and the value is the divergence (0 if the language keeps no term).  In part
    ``term`` they are the ``top_terms`` terms with the largest ``f`` among those with a larger
    share in the source than in the language.  Equal values are ordered by item.

    Every row counts as a document, repeated rows included.  Other columns are
    ignored, and an empty table gives no rows.
    """
    # Each task adds up its own terms first, so one row for each group and task is left of a common term.
    by_term = term_counts(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")
    )
    everywhere = Window.partitionBy("lang", "term")
    counted = written(
        by_term.select("*", F.sum("count").over(everywhere).alias("in_lang"), F.sum("documents").over(everywhere).alias("found"))
        .where(f"term = '' or found >= {min_documents}").drop("documents", "found"),
        "term-counts",
    )
    kept = counted.where("term != ''")
    ids = written(
        kept.groupBy("lang", "term").agg(F.first("in_lang").alias("in_lang")).orderBy("lang", "in_lang", "term")
        .withColumn("id", F.monotonically_increasing_id()),
        "term-ids",
    )
    langs = ids.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    groups = counted.groupBy("lang", "source").agg(F.sum("count").alias("total")).join(langs, "lang", "left")
    groups = written(
        groups.select("lang", "source", "total", "lang_total", F.coalesce("terms", F.lit(0)).alias("terms"))
        .withColumn("none", _share("0", "total")),
        "groups",
    )

    favoured = (
        kept.join(groups, ["lang", "source"]).withColumns({"p": _share("count", "total"), "q": _share("in_lang", "lang_total")})
        .where("p > q").selectExpr("lang", "source", "'term' as part", "term as item", f"{_f('p', 'q')} as value")
    )
    pairs = _pair_values(kept, ids, groups).selectExpr("lang", "source", "'pair' as part", "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(favoured.select("*", rank).where(f"rank <= {top_terms}"))


def _pair_values(kept: DataFrame, ids: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the divergence of each two sources of a language, both ways round."""
    bitsets = written(
        kept.join(ids.select("lang", "term", "id"), ["lang", "term"]).groupBy("lang", "source", "count", F.shiftright("id", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(id & 63 as int))")).alias("bits"))
        .join(groups.select("lang", "source", "total", "terms", "none"), ["lang", "source"])
        .select("lang", "source", "count", "word", "bits", "none", _share("count", "total").alias("p")),
        "bitsets",
    )
    a, b = bitsets.alias("a"), bitsets.alias("b")
    joint = (
        a.join(b, F.expr("a.lang = b.lang and a.word = b.word and a.source < b.source and (a.bits & b.bits) != 0"))
        .groupBy("a.lang", "a.source", F.col("b.source").alias("item"))
        .agg(F.expr(
            f"sum(bit_count(a.bits & b.bits) * ({_f('a.p', 'b.p')} - {_f('a.p', 'b.none')} - {_f('a.none', 'b.p')} + {_f('a.none', 'b.none')}))"
        ).alias("value"))
    )
    levels = bitsets.groupBy("lang", "source", "p", "none").agg(F.sum(F.bit_count("bits")).alias("n")).alias("a")
    others = groups.select("lang", "source", "none", "terms").alias("b")
    # A group has few different counts beside its terms, and each meets the language's other sources.
    alone = (
        levels.join(others, F.expr("a.lang = b.lang and a.source != b.source"))
        .groupBy("a.lang", "a.source", F.col("b.source").alias("item"))
        .agg(F.expr(f"sum(n * ({_f('a.p', 'b.none')} - {_f('a.none', 'b.none')}))").alias("value"))
    )
    neither = groups.alias("a").join(others, F.expr("a.lang = b.lang and a.source < b.source")).selectExpr(
        "a.lang", "a.source", "b.source as item", f"coalesce(b.terms * {_f('a.none', 'b.none')}, 0) as value"
    )
    one_way = joint.unionByName(alone).unionByName(neither)
    both_ways = one_way.unionByName(one_way.selectExpr("lang", "item as source", "source as item", "value"))
    return both_ways.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
