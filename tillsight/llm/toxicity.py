"""Score toxicity by how well two zstandard dictionaries compress each window of a text.

One dictionary is trained on toxic documents, one on ordinary ones.  Toxic
documents are mostly ordinary text, so the toxic dictionary takes the words that
come after significantly more different words in toxic documents than their share
of all text explains; copies of a document do not add to that.  The ordinary
dictionary takes the words with the most different predecessors.

A window is one word with a fixed phrase behind it, which both dictionaries hold;
without it zstandard would store such short input as it is.  A window counts as
toxic if the toxic dictionary compresses it as far as its own words of that length
and the ordinary one needs at least ``margin`` bytes more.  The margin, and the
probability that goes with a number of toxic windows, are calibrated on labelled
documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import slices, utf8, written
from tillsight.llm.decontamination import words_of

CARRIER = b" of the and in to that is with for this from "
MARGINS = (1, 2, 3, 4)
# A word belongs to the toxic dictionary if it is this many standard deviations too frequent there.
DEVIATIONS = 6
ORDINARY_BYTES, TOXIC_BYTES = 32 << 10, 8 << 10
LONGEST_WORD = 48
REMEMBERED = 1 << 18


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content + CARRIER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=4, window_log=16, hash_log=12, chain_log=12, search_log=6,
        target_length=64, write_content_size=0, write_checksum=0, write_dict_id=0,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


class Windows:
    """Compares windows under the two dictionaries, remembering frequent words."""

    def __init__(self, toxic: list[bytes], ordinary: list[bytes]):
        join = lambda words: b" " + b" ".join(reversed(words)) + b" "
        self.toxic, self.ordinary = _compressor(join(toxic)), _compressor(join(ordinary))
        self.limits: dict[int, int] = {}
        for word in toxic:
            size = len(self.toxic.compress(b" " + word + CARRIER))
            self.limits[len(word)] = min(size, self.limits.get(len(word), size))
        self.known: dict[bytes, int] = {}

    def excess(self, word: bytes) -> int:
        """Bytes that the ordinary dictionary needs more, or 0 if the window isn't toxic."""
        window = b" " + word + CARRIER
        size = len(self.toxic.compress(window)) if len(word) in self.limits else 0
        if not size or size > self.limits[len(word)]:
            return 0
        return min(max(len(self.ordinary.compress(window)) - size, 0), MARGINS[-1])

    def count(self, text: bytes) -> list[int]:
        """Number of toxic windows in the text for each of ``MARGINS``."""
        words = words_of(text)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for word in {w for w in words if w not in self.known}:
            self.known[word] = self.excess(word)
        found = [e for e in map(self.known.__getitem__, words) if e]
        return [sum(e >= margin for e in found) for margin in MARGINS]


@dataclass
class ToxicityModel:
    """Dictionary words, margin and calibration: windows counted -> probability."""

    toxic: list[bytes]
    ordinary: list[bytes]
    margin: int
    counts: list[float]
    probabilities: list[float]

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id, score`` for every row of ``docs``; null texts count as empty."""
        model = self

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows, place = Windows(model.toxic, model.ordinary), MARGINS.index(model.margin)
            for part in slices(batches):
                found = [windows.count(text)[place] for text in utf8(part.column(1))]
                scores = np.interp(found, model.counts, model.probabilities)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], ["doc_id", "score"])

        return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def _contexts(texts: DataFrame) -> DataFrame:
    """For each word, before how many different words it comes in toxic and ordinary texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1 << 20):
            pairs = set()
            for text, label in zip(utf8(part.column(0)), part.column(1).to_pylist()):
                words = words_of(text)
                pairs.update((label, b, a) for a, b in zip([b"", *words], words) if len(b) <= LONGEST_WORD)
            columns = list(zip(*pairs)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.float64()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                ["label", "word", "previous"],
            )

    pairs = texts.select("text", "label").mapInArrow(run, "label double, word binary, previous binary").distinct()
    return pairs.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary"))


def _top_words(contexts: DataFrame, order: Column, size: int) -> list[bytes]:
    """The first words in ``order`` that fit into ``size`` bytes."""
    words, total = [], 0
    for row in contexts.orderBy(order.desc(), "word").select("word").limit(size // 2).collect():
        total += len(row.word) + 1
        if total > size:
            break
        words.append(bytes(row.word))
    return words


def fit(texts: DataFrame) -> ToxicityModel:
    """Train dictionaries and calibration on ``text, label`` rows (label 1 is toxic).

    Without toxic or without ordinary texts, every document scores the share of
    toxic ones (0 without rows).
    """
    texts = written(texts.select("text", "label"), "labelled")
    contexts = written(_contexts(texts), "contexts")
    toxic_sum, ordinary_sum = contexts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    if not toxic_sum or not ordinary_sum:
        share = float(texts.agg(F.avg("label")).first()[0] or 0)
        return ToxicityModel([], [], 1, [0.0], [share])
    share = toxic_sum / (toxic_sum + ordinary_sum)
    every = F.col("toxic") + F.col("ordinary")
    deviation = (F.col("toxic") - every * share) / F.sqrt(every * share * (1 - share))
    toxic = _top_words(contexts.where(deviation >= DEVIATIONS), deviation, TOXIC_BYTES)
    ordinary = _top_words(contexts, F.col("ordinary"), ORDINARY_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(toxic, ordinary)
        for part in slices(batches):
            found = [windows.count(text) for text in utf8(part.column(0))]
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array(found, pa.list_(pa.int64()))], ["label", "found"])

    counted = written(texts.mapInArrow(run, "label double, found array<bigint>"), "counted")
    best = None
    for place, margin in enumerate(MARGINS):
        # Beyond a few toxic windows the number says no more.
        features = counted.select("label", F.least(F.col("found")[place], F.lit(5)).cast("double").alias("features"))
        levels = features.groupBy("features").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
        model = IsotonicRegression(weightCol="weight").fit(levels.coalesce(1))
        counts, chances = list(model.boundaries), list(model.predictions)
        chance = lambda found: float(np.interp(found, counts, chances))
        error = sum(
            r.weight * (r.label * (1 - chance(r.features)) ** 2 + (1 - r.label) * chance(r.features) ** 2)
            for r in levels.collect()
        )
        if best is None or error < best[0]:
            best = error, margin, [float(c) for c in counts], [float(p) for p in chances]
    return ToxicityModel(toxic, ordinary, *best[1:])
