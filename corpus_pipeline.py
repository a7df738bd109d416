"""Turn raw documents into packed training sequences, one written stage after another.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the one
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import decontamination, lines, quality, queries, simhash, training
from tillsight.llm.common import small_enough, written


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the rule ensemble scores below the quality threshold."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    use = training.fold(queries.QUALITY_FOLDS) != queries.QUALITY_HELD_OUT
    rules = quality.fit_rules(training.labelled_sample(docs, labels, "quality", use, queries.TRAINING_ROWS))
    return docs.where(rules.score("text") >= queries.THRESHOLD)


def drop_similar_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that come, alike or nearly so, earlier in the corpus."""
    cleaned = lines.drop_similar_lines(docs, counts=False)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group; rows without an id stay."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    dropped = written(groups.where("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(small_enough(dropped), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; rows without an id stay."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontamination.benchmark_overlap(docs, benchmark)
    dropped = written(found.where("n_hit > 0 and doc_id is not null").select("doc_id").distinct(), "contaminated")
    return docs.join(small_enough(dropped), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens; one row per piece of a document."""
    return queries.packed_pieces(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("line dedup", drop_similar_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again for the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
