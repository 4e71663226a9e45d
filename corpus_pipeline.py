"""Corpus preprocessing: language identification, deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve their input columns, regardless of name. Every stage processes the full
text and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.llm import contamination, language, simhash, substrings, tokens
from lintel.llm.frames import materialize_with_cleanup
from lintel.llm.queries import load_tokenizer_model, read


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a clearly dominant language among those in the ``lang`` column.

    Texts that are null or contain no letters are dropped. Filtering uses only the text, so rows
    with a null ``lang`` or ``doc_id`` can pass and duplicate rows get the same result. If ``lang``
    is null in every row, all texts containing a letter are kept.
    """
    return language.filter_by_language(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each SimHash cluster, linked by Hamming distance <= 4.

    Null ids sort last, duplicate rows collapse to one, and null and empty texts form one cluster.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHash(shingle_words=4, max_distance=4)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50+ words, keeping each in the document with the smallest ``doc_id``.

    Documents that lose all their words are dropped, and ``n_chars`` is updated for shortened texts.
    Null, empty and short texts and rows with a null id are unchanged. Duplicate rows get the same
    result.
    """
    return substrings.drop_repeats(
        docs, length="n_chars" if "n_chars" in docs.columns else None
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Filtering uses only the text. Null and empty texts are kept; duplicate rows get the same result.
    """
    return contamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag per row.

    Null text is treated as empty and yields no tokens. Null ids and duplicate rows are preserved.
    """
    return tokens.round_trip(
        docs.select("doc_id", "text"), load_tokenizer_model()
    ).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    Each intermediate table is deleted once the next is written, so at most two exist at a time.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read(spark, sf_dir, "documents")
        name, stage = STAGES[num_stages - 1]
        return materialize_with_cleanup(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))
