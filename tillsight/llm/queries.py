"""Corpus jobs of ``(spark, tables_dir)``, with the parameters used in production.

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars) and,
where a job needs them, ``benchmark.parquet``, ``labels.parquet`` and
``embeddings.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (
    decontamination, divergence, embeddings, lines, packing, personal_data, quality, ranked_search, repeats, sharding,
    simhash, token_files, toxicity, training,
)
from tillsight.session import job_folder

SHARDS = 24
WINDOW_TOKENS = 1024


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer_file(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _id_list(ids: str) -> F.Column:
    """SHA-256 of a list of ids joined by commas."""
    return F.sha2(F.array_join(ids, ","), 256)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which shard does each document go to, with sources mixed alike in all 24 shards."""
    text = F.coalesce("text", F.lit(""))
    sized = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(sized, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; one row per piece of a document.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    return packed_pieces(_table(spark, tables_dir, "documents"), tokenizer_dir)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.pack(docs, _tokenizer_file(tokenizer_dir), WINDOW_TOKENS)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is text of benchmark items, in runs of ten words."""
    docs, benchmark = (_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    found = decontamination.benchmark_overlap(docs, benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        _id_list("item_ids").alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of four-word shingles, and the group of documents within 4 bits."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


QUALITY_FOLDS, QUALITY_HELD_OUT = 4, 2
TRAINING_ROWS = 20_000  # labelled documents that a classifier is fitted to, at most
THRESHOLD = 0.7


def quality_rules(spark: SparkSession, tables_dir: str) -> quality.RuleEnsemble:
    """Rules fitted to the labelled documents outside the held-out fold."""
    docs, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    use = training.fold(QUALITY_FOLDS) != QUALITY_HELD_OUT
    return quality.fit_rules(training.labelled_sample(docs, labels, "quality", use, TRAINING_ROWS))


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with a rule ensemble fitted to the labels."""
    score = quality_rules(spark, tables_dir).score("text")
    return _table(spark, tables_dir, "documents").select(
        "doc_id", (training.fold(QUALITY_FOLDS) == QUALITY_HELD_OUT).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


TOXICITY_FOLDS, TOXICITY_HELD_OUT = 3, 1


def classify_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity with compression dictionaries fitted to the labels."""
    docs, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    use = training.fold(TOXICITY_FOLDS) != TOXICITY_HELD_OUT
    model = toxicity.fit(training.labelled_sample(docs, labels, "toxic", use, TRAINING_ROWS))
    return model.score(docs).select(
        "doc_id", (training.fold(TOXICITY_FOLDS) == TOXICITY_HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def remove_similar_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that come, alike or nearly so, earlier in the corpus."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.drop_similar_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without text of 100 bytes or more that comes earlier."""
    found = repeats.drop_repeated_passages(_table(spark, tables_dir, "documents"), length=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def link_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, and how many links each has."""
    return embeddings.near_duplicates(_table(spark, tables_dir, "embeddings"), similarity=0.9)


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail or IP addresses, card or phone numbers."""
    found = personal_data.personal_data(_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: ~s["added"])
    number = lambda kind: F.size(F.filter("spans", lambda s: ~s["added"] & (s["kind"] == kind))).cast("long")
    return found.select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, by weighted terms."""
    docs, benchmark = (_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return ranked_search.rank_documents(docs, benchmark, k=20)


END_OF_DOCUMENT = 2


def store_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as binary token files; one row per document, read back from them.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = job_folder(spark, "token-files")
    token_files.write_token_files(
        _table(spark, tables_dir, "documents"), _tokenizer_file(tokenizer_dir), folder, END_OF_DOCUMENT
    )
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and the words each one favours."""
    return divergence.audit_sources(_table(spark, tables_dir, "documents"), min_documents=10, top_terms=10)
