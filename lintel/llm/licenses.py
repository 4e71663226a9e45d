"""Licence detection by hashing canonicalized text, using built-in Spark functions.

Canonicalization ignores differences that the SPDX matching guidelines treat as insignificant: case,
whitespace, punctuation, list markers, copyright lines and spelling variants. Any other change, even
to a single word, changes the digest, so a modified licence never matches the original.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.llm.frames import column, lookup, evaluate_once, stored, sanitize_text
from lintel.llm.license_digests import LONG_LICENSES
from lintel.llm.license_texts import iter_license_variants

# Maximum digest count for a broadcast join. Larger catalogues use a shuffle join.
BROADCAST_DIGESTS = 100_000

# Spelling variants and their canonical forms, applied after removing spaces and punctuation.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Wrapped licence text can also start a line with "copyright". Without a symbol or year, the line is
# only a notice if it follows a title or complete sentence and its next word is not one of these.
_PROSE_CONTINUATION = (
    r"(?:and|holders?|interests?|laws?|licen[cs]es?|notices?|or|owners?)\b"
)
_MARKED_COPYRIGHT_NOTICE = (
    r"(?:copyright:?[ \t]*+(?:\(c\)|[©\[<{]|\d{4})|©|\(c\)[ \t]*\d{4})[^\n]*"
)
_BARE_COPYRIGHT_NOTICE = rf"copyright:?[ \t]++(?!{_PROSE_CONTINUATION})[^\s,.][^\n]*"
_NEW_SENTENCE = r"(?:(?<!(?:[\p{L},]|\d\))[ \r]?\n)|(?<=licen[cs]e[ \r]?\n))"
# Likewise, a number that ends a wrapped cross-reference such as "section 7." is not a list marker.
_LIST_MARKER = r"(?:\d{1,2}[.)]|[a-z]\))(?=[ \t]+\p{L})"
_NOT_CROSS_REFERENCE = (
    r"(?<!(?:article|clause|paragraph|section|version|\d and|\d or)s?[ \r]?\n)"
)
_LINE_PREFIX = r"[^\p{L}\p{N}\n]*?"
_IGNORED_START = (
    rf"\n(?:{_LINE_PREFIX}{_MARKED_COPYRIGHT_NOTICE}|{_NEW_SENTENCE}{_LINE_PREFIX}{_BARE_COPYRIGHT_NOTICE}"
    rf"|{_NOT_CROSS_REFERENCE}{_LINE_PREFIX}{_LIST_MARKER})"
)
# Markers such as "(a)" can also appear mid-sentence, so they are stripped at any position.
_IGNORED_ANYWHERE = r"[^a-z\n&(\p{L}\p{N}]+|\((?:(?:\d{1,2}|[a-z])\))?"


def _canonicalize_lines(text: Column) -> Column:
    """Canonicalize text, preserving line breaks."""
    lowercased = F.concat(F.lit("\n"), F.lower(text))
    stripped = F.regexp_replace(lowercased, _IGNORED_START, "\n")
    return F.regexp_replace(stripped, _IGNORED_ANYWHERE, "")


def _hash_lines(lines: Column) -> Column:
    canonical = F.replace(lines, F.lit("\n"))
    for variant, replacement in SPELLING_VARIANTS.items():
        canonical = F.replace(canonical, F.lit(variant), F.lit(replacement))
    return F.sha2(canonical, 256)


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the canonicalized text."""
    return _hash_lines(_canonicalize_lines(text))


def _build_lookup_table(
    spark: SparkSession, pairs: Iterable[tuple[str, str]], name: str
) -> DataFrame:
    entries = F.from_json(F.lit(json.dumps(list(pairs))), "array<array<string>>")
    entries_df = spark.range(0, 1, 1, 1).select(F.explode(entries).alias("entry"))
    return entries_df.selectExpr("entry[0] AS license", f"entry[1] AS {name}")


def _to_digest_catalogue(catalogue_df: DataFrame) -> DataFrame:
    digest = (
        canonical_digest(sanitize_text("text"))
        if "text" in catalogue_df.columns
        else F.col("digest")
    )
    return catalogue_df.select("license", digest.alias("digest"))


def load_license_catalogue(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Load the built-in catalogue as a DataFrame with ``license`` and ``digest`` columns.

    ``folder`` optionally supplies additional licences, each in a text file named after the licence.
    """
    texts_df = _build_lookup_table(spark, iter_license_variants(), "text")
    if folder is not None:
        license_name = F.regexp_replace("_metadata.file_name", r"\.(txt|md)$", "")
        texts_df = texts_df.union(
            spark.read.text(folder, wholetext=True).select(license_name, "value")
        )
    return _to_digest_catalogue(texts_df).union(
        _build_lookup_table(spark, LONG_LICENSES, "digest")
    )


def scan_licenses(
    docs_df: DataFrame,
    catalogue_df: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Match each document's full text, paragraphs and lines against a licence catalogue by digest.

    ``catalogue_df`` needs a ``license`` column and either ``text`` or ``digest``, and defaults to
    ``load_license_catalogue``. The output has the document key, its canonical ``digest``, the
    ``license`` matching the full text (if any), and a sorted ``licenses`` array of all matches.
    Paragraphs are separated by blank lines.

    Null and empty texts get the empty string's digest and never match, even an empty catalogue
    entry. If licences share a digest, the first in alphabetical order is reported. Rows are
    deduplicated by key and digest, including null keys. Other columns are not read, and text is
    not shuffled. Empty input returns an empty DataFrame.
    """
    catalogue_df = (
        load_license_catalogue(docs_df.sparkSession)
        if catalogue_df is None
        else catalogue_df
    )
    lookup_df = _to_digest_catalogue(catalogue_df).groupBy(
        F.col("digest").alias("part")
    )
    lookup_df = stored(lookup_df.agg(F.min("license").alias("license")), "licenses")
    lookup_df = lookup_df.where(F.col("part") != F.sha2(F.lit(""), 256))

    def split_text(separator: str) -> Column:
        # Skip single-part texts, since the full-text digest already covers them.
        lines = F.btrim(F.col("lines"), F.lit("\n"))
        return F.when(lines.contains(separator), F.split(lines, separator)).otherwise(
            F.array()
        )

    canonical_lines = evaluate_once(_canonicalize_lines(sanitize_text(text))).alias(
        "lines"
    )
    canonical_df = docs_df.select(column(key).alias("key"), canonical_lines)
    canonical_df = canonical_df.withColumn(
        "digest", evaluate_once(_hash_lines(F.col("lines")))
    )
    part_digests = F.transform(
        F.array_union(split_text("\n\n"), split_text("\n")), _hash_lines
    )
    parts_df = canonical_df.select(
        "key",
        "digest",
        F.explode(F.concat(F.array("digest"), part_digests)).alias("part"),
    )

    if lookup_df.count() <= BROADCAST_DIGESTS:
        joined_df = parts_df.join(F.broadcast(lookup_df), "part", "left")
    else:
        joined_df = lookup(parts_df, lookup_df, "part", "left")
    is_full_text = F.col("part") == F.col("digest")
    by_document = joined_df.where(is_full_text | F.col("license").isNotNull()).groupBy(
        "key", "digest"
    )
    return by_document.agg(
        F.get(F.collect_set(F.when(is_full_text, F.col("license"))), 0).alias(
            "license"
        ),
        F.sort_array(F.collect_set("license")).alias("licenses"),
    ).withColumnRenamed("key", key)
