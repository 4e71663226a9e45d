"""Deduplicate passages across documents using MinHash LSH on paragraphs.

Paragraphs that collide in a band are verified by exact Jaccard similarity and clustered into
connected components. Each cluster is kept in the document with the smallest key and removed from
all others.

Paragraph-level similarity misses passages copied into the middle of a paragraph, so sliding windows
go through the same pipeline, with one MinHash each and exact-match verification.

Only hash keys are shuffled to find collisions. Text is fetched only for colliding paragraphs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.llm.batches import (
    CHUNK_BYTES,
    to_list_array,
    map_texts,
    pieces,
    make_text_udf,
    text_sizes,
    rebatch_by_key,
)
from lintel.llm.buckets import find_bucket_components
from lintel.llm.components import EDGE_SCHEMA, Pairs, reduce_to_spanning_edges
from lintel.llm.frames import (
    column,
    lookup,
    evaluate_once,
    unique_column_name,
    stored,
    materialize_with_cleanup,
    sanitize_text,
)
from lintel.llm.passages import Passages, DedupSettings, jaccard_matrix
from lintel.llm.words import TokenizedTexts, distinct, segment_ids, split_at_spaces
from lintel.runtime import disable_broadcast

_DEDUP_RESULT_SCHEMA = (
    "struct<text: string, words: long, spans: array<struct<start: int, end: int>>>"
)


def _extract_dedup_keys(repeats: DedupSettings, docs: pa.RecordBatch) -> Iterator[dict]:
    """Yield each text's digest and the LSH keys of its distinct paragraphs and windows."""
    passages = Passages(docs["text"].to_pylist(), repeats)
    paragraphs = passages.paragraphs
    paragraphs = paragraphs.take(distinct(paragraphs.text_no, paragraphs.digest))
    bands = passages.band_keys(paragraphs)

    text_idx = passages.windows.text_no
    keys = passages.window_keys()
    run_starts = np.flatnonzero(
        np.diff(keys, prepend=0) | np.diff(text_idx, prepend=-1)
    )
    run_starts = run_starts[distinct(text_idx[run_starts], keys[run_starts])]

    text_idx = np.concatenate(
        [np.repeat(paragraphs.text_no, bands.shape[1]), text_idx[run_starts]]
    )
    keys = np.concatenate([bands.ravel(), keys[run_starts]])[
        np.argsort(text_idx, kind="stable")
    ]
    full_texts = passages.wholes
    yield {
        "doc": docs["doc"].take(full_texts.text_no),
        "unit": full_texts.digest,
        "keys": to_list_array(
            keys, np.bincount(text_idx, minlength=len(docs))[full_texts.text_no]
        ),
    }


def _extract_colliding_units(
    repeats: DedupSettings, docs: pa.RecordBatch
) -> Iterator[dict]:
    """Yield the windows and paragraphs that match one of their text's colliding ``keys``."""
    passages = Passages(docs["text"].to_pylist(), repeats)
    colliding_keys = docs["keys"].flatten().to_numpy()
    windows = passages.windows.take(np.isin(passages.window_keys(), colliding_keys))
    windows = windows.take(distinct(windows.text_no, windows.digest))
    yield {"doc": docs["doc"].take(windows.text_no), "unit": windows.digest}

    bands = passages.band_keys(passages.paragraphs)
    collision_mask = np.isin(bands, colliding_keys)
    counts = collision_mask.sum(axis=1)
    paragraphs = passages.paragraphs.take(counts > 0)
    yield {
        "doc": docs["doc"].take(paragraphs.text_no),
        "unit": paragraphs.digest,
        "text": passages.wording(paragraphs),
        "bands": to_list_array(bands[collision_mask], counts[counts > 0]),
    }


def _find_similar_pairs(
    repeats: DedupSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[Pairs]:
    """Yield the paragraph pairs within each group that meet the Jaccard similarity threshold."""
    for table in rebatch_by_key(batches, "group", CHUNK_BYTES):
        bounds = np.r_[
            np.unique(table["group"].to_numpy(), return_index=True)[1], len(table)
        ]
        for chunk in pieces(np.add.reduceat(text_sizes(table["text"]), bounds[:-1])):
            rows = table[bounds[chunk.start] : bounds[chunk.stop]]
            words = TokenizedTexts.of(rows["text"].to_pylist(), split_at_spaces())
            shingles, sizes = words.shingle_sets(repeats.shingle_words)
            nodes = rows["node"].to_numpy()
            offsets = np.r_[0, np.cumsum(sizes)]
            for start, end in pairwise(
                bounds[chunk.start : chunk.stop + 1] - bounds[chunk.start]
            ):
                scores = jaccard_matrix(
                    shingles[offsets[start] : offsets[end]], sizes[start:end]
                )
                left, right = np.nonzero(scores >= repeats.similarity)
                yield nodes[start + left[left < right]], nodes[
                    start + right[left < right]
                ]


def _explode_shingles(
    repeats: DedupSettings, paragraphs: pa.RecordBatch
) -> Iterator[dict]:
    words = TokenizedTexts.of(paragraphs["text"].to_pylist(), split_at_spaces())
    shingles, sizes = words.shingle_sets(repeats.shingle_words)
    row_idx = segment_ids(sizes)
    yield {
        "node": paragraphs["node"].take(row_idx),
        "size": sizes[row_idx],
        "shingle": shingles,
    }


def _cluster_paragraphs(paragraphs: DataFrame, repeats: DedupSettings) -> DataFrame:
    """Cluster the digests of colliding paragraphs by verified similarity, as (node, root)."""
    by_digest = paragraphs.groupBy(F.col("unit").alias("node"))
    nodes = by_digest.agg(
        F.first("text").alias("text"), F.first("bands").alias("bands")
    )
    nodes = stored(nodes, "paragraphs")
    node_texts = nodes.select("node", "text")

    def verify_candidates(groups: DataFrame) -> DataFrame:
        keyed = groups.select(F.xxhash64("members").alias("group"), "members")
        members = lookup(
            keyed.select("group", F.explode("members").alias("node")),
            node_texts,
            "node",
        )
        ordered = members.repartition("group").sortWithinPartitions("group")
        return ordered.mapInArrow(
            lambda batches: reduce_to_spanning_edges(
                _find_similar_pairs(repeats, batches)
            ),
            EDGE_SCHEMA,
        )

    def find_isolated_nodes(candidates: DataFrame) -> DataFrame:
        # A common passage can skew a bucket with paragraphs that have too many unique shingles
        # to ever meet the similarity threshold.
        texts = node_texts.join(disable_broadcast(candidates), "node", "left_semi")
        shingles = map_texts(
            texts,
            partial(_explode_shingles, repeats),
            "node long, size long, shingle long",
        )
        shingle_counts = shingles.groupBy("shingle").agg(
            F.count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        unique_counts = (
            shingle_counts.where("holders = 1").groupBy("node", "size").count()
        )
        shared_ratio = (F.col("size") - F.col("count")) / F.col("size")
        return unique_counts.where(shared_ratio < repeats.similarity).select("node")

    entries = nodes.select(F.explode("bands").alias("bucket"), "node")
    return find_bucket_components(
        entries, verify_candidates, repeats.block_size, find_isolated_nodes
    )


def _find_duplicate_occurrences(units: DataFrame) -> DataFrame:
    """Return the (doc, unit) rows whose ``cluster`` also occurs in a doc with a smaller key."""
    bounds = units.groupBy("cluster").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last")
    )
    shared_clusters = bounds.where(F.col("first") < F.col("last")).drop("last")
    duplicates = lookup(units, shared_clusters, "cluster").where(
        F.col("doc") > F.col("first")
    )
    return duplicates.select("doc", "unit")


def _find_units_to_remove(texts: DataFrame, repeats: DedupSettings) -> DataFrame:
    """Return the digests of the units to remove from each document that contains duplicates."""
    doc_ddl = f"doc {texts.schema['doc'].dataType.simpleString()}"
    sketches = map_texts(
        texts,
        partial(_extract_dedup_keys, repeats),
        f"{doc_ddl}, unit long, keys array<long>",
    )
    sketches = stored(sketches, "sketches")
    # Exact duplicates are removed in full, so only their originals go through the later stages.
    exact_duplicates = _find_duplicate_occurrences(
        sketches.selectExpr("doc", "unit", "unit AS cluster")
    )
    exact_duplicates = stored(exact_duplicates, "copies")

    originals = sketches.join(exact_duplicates, ["doc", "unit"], "left_anti")
    keys = originals.select("doc", F.explode("keys").alias("key"))
    colliding_keys = keys.groupBy("key").count().where("count > 1").select("key")
    candidates = lookup(keys, colliding_keys, "key", "left_semi").groupBy("doc")
    candidates = stored(candidates.agg(F.collect_set("key").alias("keys")), "suspects")

    schema = f"{doc_ddl}, unit long, text string, bands array<long>"
    candidate_texts = texts.join(disable_broadcast(candidates), "doc")
    units = stored(
        map_texts(candidate_texts, partial(_extract_colliding_units, repeats), schema),
        "units",
    )
    windows = units.where("text IS NULL").selectExpr("doc", "unit", "unit AS cluster")
    paragraphs = units.where("text IS NOT NULL")
    roots = _cluster_paragraphs(paragraphs, repeats).toDF("unit", "root")
    clustered = lookup(paragraphs.select("doc", "unit"), roots, "unit", "left")
    clustered = clustered.selectExpr("doc", "unit", "coalesce(root, unit) AS cluster")

    removals = exact_duplicates.union(
        _find_duplicate_occurrences(windows.union(clustered))
    )
    return removals.groupBy("doc").agg(F.collect_set("unit").alias("units"))


def _remove_units(
    repeats: DedupSettings, texts: Sequence[str], units: pa.ListArray
) -> list[tuple]:
    text_idx = segment_ids(units.value_lengths().fill_null(0).to_numpy())
    return list(Passages(texts, repeats).without(text_idx, units.flatten().to_numpy()))


def _with_dedup_result(
    docs: DataFrame, repeats: DedupSettings, key: str, text: str
) -> tuple[DataFrame, str]:
    """Add a ``_DEDUP_RESULT_SCHEMA`` column and return the DataFrame and that column's name."""
    texts = docs.select(column(key).alias("doc"), sanitize_text(text).alias("text"))
    doc_col, units_col, result_col = (
        unique_column_name(docs, name) for name in ("doc", "units", "cut")
    )
    find_removals = partial(
        _find_units_to_remove, texts.where("doc IS NOT NULL"), repeats
    )
    removals = materialize_with_cleanup(find_removals, "removals").toDF(
        doc_col, units_col
    )
    affected_text = F.when(F.col(units_col).isNotNull(), sanitize_text(text)).otherwise(
        ""
    )
    remove_udf = make_text_udf(
        docs.sparkSession, partial(_remove_units, repeats), _DEDUP_RESULT_SCHEMA
    )
    joined = docs.join(removals, column(key) == F.col(doc_col), "left")
    return (
        joined.withColumn(
            result_col, evaluate_once(remove_udf(affected_text, units_col))
        ).drop(doc_col, units_col),
        result_col,
    )


def remove_repeats(
    docs: DataFrame,
    repeats: DedupSettings = DedupSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove from each text the passages that also occur in a document with a smaller key.

    All rows and columns are preserved. Adds ``removed_words`` and ``removed_spans``, replacing
    existing columns with those names. Spans are zero-based, end-exclusive code point offsets into
    the original text.

    Texts are processed without truncation. Null, empty and short texts are unchanged, and an exact
    duplicate of a longer text becomes empty. Duplicates within a document are kept. Rows that share
    a key, including duplicate rows, count as one document. Rows with a null key cannot be ordered,
    so they are unchanged and cause no removals elsewhere. Empty input produces empty output. Words
    are compared by 64-bit digests.
    """
    df, result_col = _with_dedup_result(docs, repeats, key, text)
    result = F.col(result_col)
    output_cols = {
        text: F.when(result["words"] > 0, result["text"]).otherwise(column(text)),
        "removed_words": result["words"],
        "removed_spans": result["spans"],
    }
    return df.withColumns(output_cols).drop(result_col)


def drop_repeats(
    docs: DataFrame,
    repeats: DedupSettings = DedupSettings(),
    key: str = "doc_id",
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Deduplicate like ``remove_repeats``, but add no columns and drop rows that become empty.

    ``length`` optionally names a character count column to update for the shortened texts.
    """
    df, result_col = _with_dedup_result(docs, repeats, key, text)
    result = F.col(result_col)
    is_unchanged = result["words"] == 0
    output_cols = {text: F.when(is_unchanged, column(text)).otherwise(result["text"])}
    if length is not None:
        new_length = F.length(result["text"]).cast(docs.schema[length].dataType)
        output_cols[length] = F.when(is_unchanged, column(length)).otherwise(new_length)
    return (
        df.where(is_unchanged | (result["text"] != ""))
        .withColumns(output_cols)
        .drop(result_col)
    )
