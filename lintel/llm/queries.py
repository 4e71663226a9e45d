"""Queries that run each corpus operator with its standard settings on a directory of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.llm import contamination, language, simhash, substrings, tokens, warc
from lintel.llm.decision_list import fit_decision_list
from lintel.llm.frames import stored
from lintel.llm.licenses import scan_licenses
from lintel.llm.piece_model import PieceModel
from lintel.llm.rule_ensemble import fit_rule_ensemble
from lintel.llm.sharding import Topology, assign_shards
from lintel.llm.text_statistics import add_text_statistics
from lintel.runtime import scratch_path

NUM_SHARDS = 16
QUALITY_THRESHOLD = 0.3
TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_tokenizer_model(model_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece tokenizer model from ``model_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return PieceModel.load(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE)
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _materialize_text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the text statistics once so that training and scoring can both reuse them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return stored(add_text_statistics(docs).drop("text"), "statistics")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licenses it matches or declares."""
    return scan_licenses(read(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents and report the removals per document."""
    return substrings.remove_repeats(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and read back a page inventory."""
    monolithic_path = scratch_path(spark, "monolithic")
    seekable_path = scratch_path(spark, "seekable")
    warc.write_archives(read(spark, data_dir, "pages"), monolithic_path)
    report = warc.normalise_archives(spark, monolithic_path, seekable_path)
    if corrupt_archive := report.where("damage IS NOT NULL").first():
        raise OSError(f"{corrupt_archive.source} is damaged: {corrupt_archive.damage}")
    return warc.page_inventory(warc.read_archives(spark, seekable_path))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a rule ensemble trained with a fifth of the labels held out."""
    statistics = _materialize_text_statistics(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = fit_rule_ensemble(
        statistics, read(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = model.transform(statistics)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(read(spark, data_dir, "documents"))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards, and report their shard after adding a 17th in a third region."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    doc_metadata = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = Topology.regular(NUM_SHARDS + 1).shard_of(F.col("doc_id"))
    return assign_shards(doc_metadata, Topology.regular(NUM_SHARDS)).withColumn(
        "grown_shard", grown_shard
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return tokens.round_trip(docs, load_tokenizer_model()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    docs = read(spark, data_dir, "documents")
    items = read(spark, data_dir, "benchmark")
    return contamination.find_contamination(docs, items)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = language.fit_language_model(docs.where(~held_out))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, fixed and learned rule results, and any rejection reason."""
    statistics = _materialize_text_statistics(spark, data_dir)
    rules = fit_decision_list(statistics, read(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rules.transform(statistics).select(
        "doc_id", *count_cols, "base_failed", "kept", "reason"
    )
