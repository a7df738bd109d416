"""Remove long repeated passages, wherever they begin, with suffix arrays over shards.

A byte is removed if it lies in a string of ``length`` bytes that also starts
earlier in the corpus (in a document with a smaller id, or earlier in the same one).

* Sharding: in each such string the short string with the smallest hash is found, and
  the start is filed under the text around it: that before it if it lies in the second
  half of the string, else that behind it.  Equal strings are filed alike, so they meet in
  one shard, and neighbouring starts mostly are too, so they travel as one segment.
  Segments whose hash comes only once cannot hold a repeat and are left out.
* Of a segment only a hash of its bytes travels at first, once.  Segments with equal bytes
  are reduced to their earliest place, first among the texts that a task holds at once and
  then in all; the others of them are repeats as a whole.
* Bytes are fetched, once for each different segment, where one hash has several
  of them, or where a segment may repeat itself (long runs of one character do).
* Each shard leaves out segments none of whose strings has the hash of another string,
  sorts the suffixes of the others by induced sorting, and neighbours that share
  ``length`` bytes belong to equal strings.
* A short string that many documents share may give its hash to any number of different
  segments.  Those of such a hash are spread by the strings they hold instead, so that
  no task needs all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.common import slices, small_enough, utf8, written
from tillsight.llm.suffixes import permuted_common_prefixes, suffix_array

GRAM = 16
PIECE_BYTES = 4 << 20
CROWDED_BYTES = 1 << 20  # different segments of one hash that are sorted together, at most
PLACE_BITS = np.uint64(23)  # positions within a piece
LONGEST_SEGMENT = 4096  # starts; text that repeats itself at short distance would make longer ones
FACTOR = 0xD1342543DE82EF95  # odd, so that it has an inverse modulo 2**64


def _hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes at each position."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    mixed = words[:-8] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += words[8:]
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return mixed


class RunHashes:
    """Hashes of any runs of neighbouring values, from sums of the values times powers of a factor."""

    def __init__(self, values: np.ndarray):
        powers = lambda factor: np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(values), factor, np.uint64)])
        self.sums = np.r_[np.uint64(0), np.cumsum(values * powers(FACTOR)[:-1])]
        self.inverse = powers(pow(FACTOR, -1, 1 << 64))

    def of(self, begins: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return (self.sums[begins + sizes] - self.sums[begins]) * self.inverse[begins]


def segments(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First start, number of starts, hash they are filed under, hash of all bytes, and whether it may repeat itself, of each segment.

    ``ends`` are the ends of the documents laid together in ``text``; strings
    that cross one are left out.
    """
    if len(text) < length:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2 + (np.empty(0, bool),)
    hashes = _hashes(text)
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    smallest = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width, window = 1, length - GRAM + 1
    while 2 * width <= window:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    if window > width:
        smallest = np.minimum(smallest[: width - window], smallest[window - width :])
    place = (smallest & low).astype(np.int64)
    inside = np.ones(len(place) + length, bool)
    for end in ends.tolist():
        inside[max(end - length + 1, 0) : end] = False
    inside = inside[: len(place)]
    begins = np.flatnonzero(inside & np.r_[True, (place[1:] != place[:-1]) | ~inside[:-1]])
    stops = np.flatnonzero(inside & np.r_[(place[1:] != place[:-1]) | ~inside[1:], True]) + 1
    if not len(begins):
        return segments(text[:0], ends, length)
    # All strings whose smallest hash lies ``half`` or more behind the start hold the text from
    # ``half`` before it on; all others hold as much behind it.
    runs, half, chosen = RunHashes(hashes), window // 2, place[begins]
    turn = np.clip(chosen - half + 1, begins, stops)
    begins, stops = np.c_[begins, turn].ravel(), np.c_[turn, stops].ravel()
    around = np.c_[chosen - half, chosen].ravel()
    sizes = np.tile([half + 1, window - half + 1], len(chosen))
    some = begins < stops
    begins, stops = begins[some], stops[some]
    filed = runs.of(around[some], sizes[some])
    # Neighbours filed alike hold that text at different places: they may repeat themselves.
    heads = np.flatnonzero(np.r_[True, (filed[1:] != filed[:-1]) | (begins[1:] != stops[:-1])])
    tails = np.r_[heads[1:], len(begins)] - 1
    begins, starts, filed, inner = begins[heads], stops[tails] - begins[heads], filed[heads], tails > heads
    parts = -(-starts // LONGEST_SEGMENT)
    of = np.repeat(np.arange(len(parts)), parts)
    skipped = (np.arange(len(of)) - (np.cumsum(parts) - parts)[of]) * LONGEST_SEGMENT
    begins, starts = begins[of] + skipped, np.minimum(starts[of] - skipped, LONGEST_SEGMENT)
    return begins, starts, filed[of], runs.of(begins, starts + length - GRAM), inner[of]


def earlier_copies(
    hashes: np.ndarray, contents: np.ndarray, docs: np.ndarray, places: np.ndarray, inner: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which segments come at a smaller (doc, place) too, and ``inner`` with what is known of their copies."""
    mixed = hashes ^ (contents * np.uint64(FACTOR))
    order = np.argsort(mixed)
    same = mixed[order[1:]] == mixed[order[:-1]]
    order = order[np.r_[same, False] | np.r_[False, same]]
    copy, inner = np.zeros(len(hashes), bool), inner.copy()
    if len(order):
        order = order[np.lexsort((places[order], docs[order], contents[order], hashes[order]))]
        heads = np.r_[True, (hashes[order[1:]] != hashes[order[:-1]]) | (contents[order[1:]] != contents[order[:-1]])]
        firsts = np.flatnonzero(heads)
        first = order[firsts][np.cumsum(heads) - 1]
        copy[order] = (docs[order] != docs[first]) | (places[order] != places[first])
        inner[order[firsts]] = np.logical_or.reduceat(inner[order], firsts)
    return copy, inner


SEGMENT = "doc_id bigint, start bigint, starts int, hash bigint, content bigint, inner boolean, copy boolean"


def _filed(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, start, starts, hash, content, inner, copy`` of all segments.

    ``copy`` marks those with an equal one at a smaller place among the texts that were
    handled together.  They need no further comparison and have any hash, so a passage of
    very many documents does not gather under one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, PIECE_BYTES):
            ids, texts = part.column(0).to_numpy(zero_copy_only=False), utf8(part.column(1))
            # A text longer than a piece is cut; pieces overlap so that no start is lost.
            cut = [(i, k, t[k : k + PIECE_BYTES + length - 1]) for i, t in enumerate(texts) for k in range(0, len(t), PIECE_BYTES)]
            groups, size = [[]], 0
            for piece in cut:
                if size + len(piece[2]) > PIECE_BYTES + length and groups[-1]:
                    groups.append([])
                    size = 0
                groups[-1].append(piece)
                size += len(piece[2])
            for group in filter(None, groups):
                owner, base = (np.array([p[k] for p in group], np.int64) for k in (0, 1))
                ends = np.cumsum([len(p[2]) for p in group])
                begins, starts, hashes, contents, inner = segments(np.frombuffer(b"".join(p[2] for p in group), np.uint8), ends, length)
                at = np.searchsorted(ends, begins, "right")
                place, doc = begins - np.r_[0, ends[:-1]][at] + base[at], ids[owner[at]].astype(np.int64)
                copy, inner = earlier_copies(hashes, contents, doc, place, inner)
                hashes = np.where(copy, hashes + np.arange(len(hashes), dtype=np.uint64) * np.uint64(FACTOR), hashes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc), pa.array(place), pa.array(starts.astype(np.int32)),
                        pa.array(hashes.view(np.int64)), pa.array(contents.view(np.int64)), pa.array(inner), pa.array(copy),
                    ],
                    ["doc_id", "start", "starts", "hash", "content", "inner", "copy"],
                )

    return docs.mapInArrow(run, SEGMENT)


def shared_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, start, starts, hash, copy``: copies, and the first of each different segment that may hold a repeat.

    Rows come sorted by hash, content and place.  A first segment is left out if its hash has
    no other content and it can't repeat itself.  Only one segment is held from batch to
    batch, however many share a hash.
    """
    names = ["doc_id", "start", "starts", "hash", "copy"]

    def rows(columns: list[np.ndarray], chosen: np.ndarray, copy: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array(c[chosen]) for c in columns), pa.array(np.full(len(chosen), copy))], names)

    last, unlike = None, False  # the latest different segment, and whether its hash has another before it
    for batch in batches:
        known = batch.column("copy")
        yield batch.filter(known).select(names)
        batch = batch.filter(pc.invert(known))
        if not batch.num_rows:
            continue
        columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in (*names[:4], "content", "inner")]
        if last:
            columns = [np.r_[np.array([value], c.dtype), c] for value, c in zip(last, columns)]
        doc, start, _, hashes, contents, inner = columns
        heads = np.r_[True, (hashes[1:] != hashes[:-1]) | (contents[1:] != contents[:-1])]
        firsts = np.flatnonzero(heads)
        first = firsts[np.cumsum(heads) - 1]
        yield rows(columns[:4], np.flatnonzero((doc != doc[first]) | (start != start[first])), True)
        again = hashes[firsts[1:]] == hashes[firsts[:-1]]
        before = np.r_[unlike, again]
        inner = np.logical_or.reduceat(inner, firsts)
        yield rows(columns[:4], firsts[:-1][(before[:-1] | again | inner[:-1])], False)
        last, unlike = [*(c[firsts[-1]] for c in columns[:5]), inner[-1]], bool(before[-1])
    if last and (unlike or last[5]):
        yield rows([np.array([value]) for value in last[:4]], np.array([0]), False)


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Bytes of the wanted segments of each document."""
    for part in slices(batches, PIECE_BYTES):
        rows = [
            (doc, s["start"], s["starts"], s["hash"], s["crowded"], text[s["start"] : s["start"] + s["starts"] + length - 1])
            for doc, text, wanted in zip(part.column(0).to_pylist(), utf8(part.column(1)), part.column(2).to_pylist())
            for s in wanted
            if s["start"] + s["starts"] + length - 1 <= len(text)  # another row may have this doc_id and a longer text
        ]
        columns = list(zip(*rows)) or [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.bool_()), pa.array(columns[5], pa.binary())],
            ["doc_id", "start", "starts", "hash", "crowded", "bytes"],
        )


def repeated_starts(contents: list[bytes], starts: np.ndarray, docs: np.ndarray, places: np.ndarray, length: int):
    """Segment and offset of each start whose string also comes at a smaller (doc, place)."""
    sizes = np.array([len(c) + 1 for c in contents])
    bases = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"\0".join(contents) + b"\0", np.uint8).astype(np.uint16) + np.uint16(1)
    text[bases + sizes - 1] = 0
    order = suffix_array(text)
    common = permuted_common_prefixes(text, order, length)
    owner = np.repeat(np.arange(len(contents)), sizes)
    offset = np.arange(len(text)) - bases[owner]
    group = np.cumsum(common[order] < length)
    counts = offset[order] < starts[owner[order]]
    position, group = order[counts], group[counts]
    doc, place = docs[owner[position]], places[owner[position]] + offset[position]
    by = np.lexsort((place, doc, group))
    position, group, doc, place = position[by], group[by], doc[by], place[by]
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])[np.cumsum(np.r_[True, group[1:] != group[:-1]]) - 1]
    later = np.sort(position[(doc != doc[first]) | (place != place[first])])
    return owner[later], offset[later]


def may_repeat(contents: list[bytes], starts: np.ndarray, length: int) -> np.ndarray:
    """Which segments hold a string whose hash comes more than once; no other can hold a repeat."""
    sizes = np.array([len(c) for c in contents])
    owner = np.repeat(np.arange(len(contents)), starts)
    at = np.arange(len(owner)) + np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(starts) - starts), starts)
    strings = RunHashes(_hashes(np.frombuffer(b"".join(contents), np.uint8))).of(at, length - GRAM + 1)
    order = np.argsort(strings)
    same = strings[order[1:]] == strings[order[:-1]]
    found = np.zeros(len(contents), bool)
    found[owner[order[1:][same]]] = found[owner[order[:-1][same]]] = True
    return found


def _compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeats within and among the different segments of each hash; rows come sorted by hash."""

    def compared(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.filter(pa.array(may_repeat(rows.column("bytes").to_pylist(), rows.column("starts").to_numpy(), length)))
        begin = end = doc = np.empty(0, np.int64)
        if rows.num_rows:
            starts, docs, places = (rows.column(c).to_numpy() for c in ("starts", "doc_id", "start"))
            owner, offset = repeated_starts(rows.column("bytes").to_pylist(), starts, docs, places, length)
            if len(owner):
                breaks = np.r_[True, (np.diff(owner) != 0) | (np.diff(offset) != 1)]
                head, tail = np.flatnonzero(breaks), np.flatnonzero(np.r_[breaks[1:], True])
                doc = docs[owner[head]]
                begin, end = places[owner[head]] + offset[head], places[owner[tail]] + offset[tail] + length
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(begin), pa.array(end)], ["doc_id", "begin", "end"])

    held, size = [], 0
    for batch in slices(batches, PIECE_BYTES):
        held.append(batch)
        size += batch.nbytes
        last = batch.column("hash")[batch.num_rows - 1].as_py()
        if size > PIECE_BYTES and held[0].column("hash")[0].as_py() != last:
            rows = pa.Table.from_batches(held)
            whole = int(np.searchsorted(rows.column("hash").to_numpy(), last))
            yield compared(rows.slice(0, whole))
            held = rows.slice(whole).to_batches()
            size = sum(b.nbytes for b in held)
    if held:
        yield compared(pa.Table.from_batches(held))


def _compare_strings(crowded: DataFrame, length: int) -> DataFrame:
    """Repeats among different segments, by grouping the strings at all their starts."""
    every = F.expr(f"transform(sequence(0, int(starts) - 1), k -> substring(bytes, k + 1, {length}))")
    strings = crowded.select("doc_id", F.col("start").alias("segment"), F.posexplode(every).alias("k", "string")).select(
        "doc_id", "segment", (F.col("segment") + F.col("k")).alias("start"),
        F.xxhash64("string").alias("x"), F.xxhash64(F.lit(1), "string").alias("y"),  # 128 bits stand for the string
    )
    firsts = strings.groupBy("x", "y").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
    firsts = small_enough(written(firsts.where("n > 1").drop("n"), "repeated-strings"))
    later = strings.join(firsts, ["x", "y"]).where(F.struct("doc_id", "start") != F.col("first"))
    # Strings of ``length`` bytes overlap if they start less than that apart.
    return later.groupBy("doc_id", "segment", F.floor((F.col("start") - F.col("segment")) / length)).agg(
        F.min("start").alias("begin"), (F.max("start") + length).alias("end")
    ).select("doc_id", "begin", "end")


def _merged(spans: DataFrame) -> DataFrame:
    """``doc_id, spans``: the spans of each document, those that touch or overlap as one."""
    by_begin = Window.partitionBy("doc_id").orderBy("begin")
    reached = F.max("end").over(by_begin.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("apart", F.when(F.col("begin") <= reached, 0).otherwise(1))
    runs = apart.withColumn("run", F.sum("apart").over(by_begin.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("doc_id", "run").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    return runs.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its removed spans, which may overlap."""
    for part in slices(batches):
        rows = []
        for text, spans in zip(utf8(part.column(1)), part.column(2).to_pylist()):
            kept, at, merged = [], 0, 0
            for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
                if begin > at or not merged:
                    kept.append(text[at:begin])
                    merged += 1
                at = max(at, end)
            kept.append(text[at:])
            left = b"".join(kept)
            rows.append((len(text), len(text) - len(left), merged, left))
        columns = list(zip(*rows))
        yield pa.RecordBatch.from_arrays(
            [part.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def drop_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte of ``docs`` (doc_id, text) that repeats earlier text of ``length`` bytes or more.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed runs) and
    ``kept``, the remaining UTF-8 bytes, which may begin or end within a
    character.  Null texts count as empty.  Rows without a doc_id are returned whole and
    not compared.  Rows with the same doc_id count as one place: equal ones do
    not remove each other.
    """
    named = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    order = ["hash", "content", "doc_id", "start"]
    shared = written(
        _filed(named, length).repartition("hash").sortWithinPartitions(*order)
        .mapInArrow(shared_segments, "doc_id bigint, start bigint, starts int, hash bigint, copy boolean"),
        "shared-segments",
    )
    size = F.col("starts") + length - 1
    copies = shared.where("copy").select("doc_id", F.col("start").alias("begin"), (F.col("start") + size).alias("end"))
    unlike = shared.where("not copy")
    crowded = unlike.groupBy("hash").agg(F.sum(size).alias("size")).where(F.col("size") > CROWDED_BYTES)
    crowded = small_enough(written(crowded.select("hash", F.lit(True).alias("crowded")), "crowded-hashes"))
    wanted = unlike.join(crowded, "hash", "left").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "starts", "hash", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("wanted")
    )
    cut = written(
        named.join(small_enough(written(wanted, "wanted")), "doc_id").select("doc_id", "text", "wanted").mapInArrow(
            lambda batches: _cut(batches, length),
            "doc_id bigint, start bigint, starts bigint, hash bigint, crowded boolean, bytes binary",
        ),
        "segments",
    )
    spread = _compare_strings(cut.where("crowded"), length)
    others = (
        cut.where("not crowded").drop("crowded").repartition("hash").sortWithinPartitions("hash")
        .mapInArrow(lambda batches: _compare(batches, length), "doc_id bigint, begin bigint, end bigint")
    )
    spans = small_enough(written(_merged(copies.union(others).union(spread)), "repeated-spans"))
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _without, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
