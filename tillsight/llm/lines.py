"""Remove lines that are near copies of a line elsewhere in the corpus, by MinHash.

Built from column expressions, joins and grouping only.

* All character shingles of every distinct line are hashed.  Each hash belongs to one of
  ``BANDS`` bands, and a band's key is made of the ``ROWS`` hashes that come first
  in as many orders.  Lines with an equal key are candidates.
  So many values keep apart lines that share only a passage.
* Candidates are compared by the exact Jaccard similarity of their shingle sets,
  first with two lines of each of their band groups.  Those that are not linked to them
  are then compared with the others of the group.  So a large group of near copies takes
  few comparisons per line, and no link between unlike groups is lost.
* Before two texts are fetched, the sizes of their sets and ``WORDS`` words of parity bits
  tell how much the sets differ at least.  That rules out most unlike pairs and no similar one.
* Links form components by distributed contraction; of each component, and of
  each line that comes more than once, the first occurrence stays.

Looking at the bits takes one step per pair of a group with lines that are still apart, so
it grows with the square of a family of lines that are just too different.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import small_enough, written
from tillsight.llm.components import connected_components

SHINGLE = 10
# Sets are similar if they share at least this part of their union: 4 of 5.
SHARED, UNION = 4, 5
SIMILARITY = SHARED / UNION
# Recall of a pair at similarity s is 1 - (1 - s**ROWS) ** BANDS: 0.998 at 0.8, 0.999997 at 0.9.
BANDS, ROWS = 12, 4
# Parity bits of a shingle set, in words of 64; a power of two.
WORDS = 16


def _wide(line: str) -> Column:
    """The line with four bytes per character, so that a shingle is cut out without a search."""
    return F.encode(line, "UTF-32")


def _starts(wide: Column, width: int = 4) -> Column:
    """Where the shingles begin: all runs of ``SHINGLE`` characters; a shorter line is its own only shingle."""
    return F.sequence(F.lit(1), F.greatest(F.lit(1), F.octet_length(wide) - width * (SHINGLE - 1)), F.lit(width))


def _hash_at(wide: Column, start: Column, width: int = 4) -> Column:
    return F.xxhash64(F.substring(wide, start, F.lit(width * SHINGLE)))


def shingle_hashes(line: str) -> Column:
    """The hashes of all shingles of a line, repeats included."""
    # Bound in an array of one, so that Spark encodes the line only once.
    return F.transform(F.array(_wide(line)), lambda wide: F.transform(_starts(wide), lambda start: _hash_at(wide, start)))[0]


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, position, line, line_id`` of every line that isn't blank."""
    split = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    return split.where(F.trim("line") != "").withColumn("line_id", F.xxhash64("line"))


def band_keys(lines: DataFrame) -> DataFrame:
    """``line_id, key``: every distinct line with the keys of its bands.

    Here a character takes two bytes, and one beyond U+FFFF counts as two characters.  Lines that
    share a run of characters share its halves too, so such lines still meet.
    """
    # Grouped by line, the texts lie where their shingles are grouped afterwards.
    distinct = lines.groupBy("line_id").agg(F.first("line").alias("line"))
    wide = distinct.select("line_id", F.encode("line", "UTF-16BE").alias("wide"))
    hashed = wide.select("*", F.explode(_starts(F.col("wide"), 2)).alias("start")).select(
        "line_id", _hash_at(F.col("wide"), F.col("start"), 2).alias("h")
    )
    # Rotated hashes come in other orders.
    turned = lambda n: F.shiftleft("h", n).bitwiseOR(F.shiftrightunsigned("h", 64 - n)) if n else F.col("h")
    smallest = [f"m{row}" for row in range(ROWS)]
    # The upper half of a hash, as a part of its range, gives the band; that is faster than a division.
    band = F.shiftrightunsigned(F.shiftrightunsigned("h", 32) * BANDS, 32)
    grouped = hashed.groupBy("line_id", band.alias("band")).agg(
        *[F.min(turned(64 // ROWS * row)).alias(m) for row, m in enumerate(smallest)]
    )
    return grouped.select("line_id", F.xxhash64("band", *smallest).alias("key"))


BITS = [f"bits{word}" for word in range(WORDS)]


def _sketches(texts: DataFrame) -> DataFrame:
    """``line_id, n, bits0, bits1, ...``: the size of each line's shingle set and its parity bits.

    Every member of the set turns one bit over.  So two sets differ in at least as many
    members as their bits differ.
    """
    # Repeats are dropped within each line's array, so that only one row per line is held while grouping.
    members = texts.repartition("line_id").select("line_id", F.explode(F.array_distinct(shingle_hashes("line"))).alias("h"))
    word, bit = F.shiftright("h", 6).bitwiseAND(F.lit(WORDS - 1)), F.expr("shiftleft(1L, cast(h & 63 as int))")
    bits = members.select("line_id", word.alias("word"), bit.alias("bit"))
    return bits.groupBy("line_id").agg(
        F.count("*").alias("n"),
        *[F.bit_xor(F.when(F.col("word") == i, F.col("bit")).otherwise(F.lit(0))).alias(name) for i, name in enumerate(BITS)],
    )


def _other(sketches: DataFrame, name: str) -> DataFrame:
    """``sketches`` with the line as ``name`` and all other columns as ``other_...``."""
    return sketches.select(F.col("line_id").alias(name), *[F.col(c).alias(f"other_{c}") for c in ("n", *BITS)])


def _may_be_similar() -> Column:
    """Whether the sets of a row's two sketches can reach ``SIMILARITY``."""
    n, other = F.col("n"), F.col("other_n")
    differing = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in BITS), F.lit(0))
    return (UNION * F.least(n, other) >= SHARED * F.greatest(n, other)) & (
        (UNION + SHARED) * differing <= (UNION - SHARED) * (n + other)
    )


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b, both: the sizes of their sets added up) whose shingle sets reach ``SIMILARITY``."""
    both = pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
    common = F.size(F.array_intersect(shingle_hashes("line_a"), shingle_hashes("line_b")))
    return both.where((UNION + SHARED) * common >= SHARED * F.col("both")).select("a", "b")


def _pairs_apart(placed: DataFrame, sketches: DataFrame) -> DataFrame:
    """``a, b, both``: lines of a band group that may be similar and lie in different parts, each pair once.

    ``placed`` has ``key, line_id, first, part``, one row per line and band group.
    """
    firsts = placed.where("line_id = first").select("key", F.col("part").alias("first_part"))
    members = placed.join(firsts, "key").select("key", "line_id", "part", (F.col("part") != F.col("first_part")).alias("apart"))
    open_keys = small_enough(written(members.where("apart").select("key").distinct(), "open-groups"))
    members = written(members.join(open_keys, "key", "left_semi"), "open-members")
    # Lines that share several groups are compared in the one with the smallest key.
    keyed = written(members.groupBy("line_id").agg(F.collect_set("key").alias("keys")).join(sketches, "line_id"), "open-lines")
    left = members.where("apart").drop("apart").join(keyed, "line_id")
    right = members.toDF("key", "other", "other_part", "other_apart").join(
        _other(keyed, "other").join(keyed.select(F.col("line_id").alias("other"), F.col("keys").alias("other_keys")), "other"), "other"
    )
    once = ~F.col("other_apart") | (F.col("line_id") < F.col("other"))
    smallest = F.array_min(F.array_intersect("keys", "other_keys")) == F.col("key")
    met = left.join(right, "key").where((F.col("part") != F.col("other_part")) & once & _may_be_similar() & smallest)
    return met.select(F.col("line_id").alias("a"), F.col("other").alias("b"), (F.col("n") + F.col("other_n")).alias("both"))


def similar_lines(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """``node, root``: the lines that have a similar one, by id; those connected by similar lines share ``root``."""
    # Most keys belong to one line. Only counts travel to find the others.
    shared = written(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "shared-keys")
    banded = written(keys.join(small_enough(shared), "key"), "band-members")
    # Each group has two lines of its own choice to compare with, so that near copies meet many.
    drawn = F.struct(F.xxhash64("line_id", "key").alias("h"), "line_id")
    groups = banded.groupBy("key").agg(
        F.min(drawn)["line_id"].alias("first"), F.max(drawn)["line_id"].alias("last"), F.count("*").alias("size")
    )
    members = written(banded.join(groups.where("first != last"), "key"), "band-groups")
    wanted = small_enough(written(members.select("line_id").distinct(), "candidates"))
    texts = written(
        lines.join(wanted, "line_id", "left_semi").select("line_id", "line").dropDuplicates(["line_id"]), "candidate-lines"
    )
    sketches = written(_sketches(texts), "sketches")
    both = (F.col("n") + F.col("other_n")).alias("both")
    drawn_pairs = members.select("line_id", F.explode(F.array("first", "last")).alias("other")).where("line_id != other")
    drawn_pairs = drawn_pairs.select(F.least("line_id", "other").alias("line_id"), F.greatest("line_id", "other").alias("other"))
    drawn_pairs = drawn_pairs.distinct().join(sketches, "line_id").join(_other(sketches, "other"), "other").where(_may_be_similar())
    near_first = _similar(drawn_pairs.select(F.col("line_id").alias("a"), F.col("other").alias("b"), both), texts)
    # What is linked by now needs no further comparison, nor do groups of up to three lines: all their pairs were drawn.
    linked = written(connected_components(near_first), "linked-lines").toDF("line_id", "part")
    placed = written(
        members.where("size > 3").join(linked, "line_id", "left")
        .select("key", "line_id", "first", F.coalesce("part", "line_id").alias("part")),
        "placed-members",
    )
    met = _similar(written(_pairs_apart(placed, sketches), "pairs-apart"), texts)
    # Further links join whole parts; a line without a link so far is a part of its own.
    parts = placed.select("line_id", "part").distinct()
    joined = met.join(parts.toDF("a", "part_a"), "a").join(parts.toDF("b", "part_b"), "b").select(
        F.col("part_a").alias("a"), F.col("part_b").alias("b")
    )
    roots = connected_components(joined)
    return linked.join(roots, F.col("part") == F.col("node"), "full").select(
        F.coalesce("line_id", "node").alias("node"), F.coalesce("root", "part").alias("root")
    )


def drop_similar_lines(docs: DataFrame, counts: bool = True) -> DataFrame:
    """``docs`` with each line removed that is similar to an earlier one (by doc_id, then position).

    Needs ``doc_id`` and ``text``; all columns are returned, and two are added:
    ``n_lines`` and ``n_removed``, replacing columns of these names (none without
    ``counts``).  Blank lines are
    neither compared nor removed.  A document may end up with an empty text.  Null
    texts stay null.  Rows without a doc_id stay as they are, and their lines are not
    compared.  Rows that share a doc_id lose the lines at the same positions.
    """
    lines = _lines(docs)
    places = written(lines.drop("line"), "line-places")
    keys = written(band_keys(lines), "line-keys")
    roots = similar_lines(lines, keys)
    repeated = written(
        places.groupBy("line_id").count().where("count > 1").join(roots.withColumnRenamed("node", "line_id"), "line_id", "full")
        .select("line_id", F.coalesce("root", "line_id").alias("root")),
        "repeated-lines",
    )
    found = written(places.join(small_enough(repeated), "line_id").select("root", "doc_id", "position"), "occurrences")
    first = written(found.groupBy("root").agg(F.min(F.struct("doc_id", "position")).alias("first")), "first-lines")
    later = found.join(small_enough(first), "root").where(F.struct("doc_id", "position") != F.col("first"))
    removed = written(later.groupBy("doc_id").agg(F.collect_set("position").alias("gone")), "removed-lines")

    text, gone = F.col("doc.text"), F.col("removed.gone")
    # Only texts that lose lines are split again.
    left = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(gone, i))
    shorter = F.when(gone.isNull(), text).otherwise(F.array_join(left, "\n")).alias("text")
    breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    added = {"n_lines": breaks + 1, "n_removed": F.size(gone)} if counts else {}
    return docs.alias("doc").join(small_enough(removed).alias("removed"), "doc_id", "left").select(
        *[shorter if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns if c not in added],
        *[F.coalesce(n, F.lit(0)).cast("long").alias(c) for c, n in added.items()],
    )
