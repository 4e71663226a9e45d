"""Near-duplicate document detection using SimHash and an inverted index of positional bytes.

Two fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index maps
(position, byte) entries to posting lists of fingerprints. Candidate pairs that share a posting list
are filtered by their number of matching bytes, then verified by exact Hamming distance.

The posting list of a single entry would hold 1/256 of the corpus. Lists are therefore intersected
before candidate generation by combining ``list_bytes`` entries into each index key, or more if the
corpus is so large that typical lists would exceed the block size. Every pair with the minimum
number of matching bytes is still found.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lintel.llm.batches import CHUNK_BYTES, pieces, make_text_udf
from lintel.llm.buckets import find_bucket_components
from lintel.llm.components import EDGE_SCHEMA, Pairs, reduce_to_spanning_edges
from lintel.llm.frames import (
    column,
    lookup,
    unique_column_name,
    stored,
    materialize_with_cleanup,
    sanitize_text,
)
from lintel.runtime import disable_broadcast

FINGERPRINT_BYTES = 8
# Number of fingerprints whose postings are enough work to justify a separate task.
_MIN_TASK_PRINTS = 20_000


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting and matching settings. ``list_bytes`` and ``block_size`` only affect speed.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A fingerprint bit
    is 1 if it is set in the XXH64 hash of more than half of the shingles, including duplicates. A
    text with fewer than ``shingle_words`` words forms a single shingle. Null, empty and
    whitespace-only texts have fingerprint zero.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    list_bytes: int = 3
    block_size: int = 512

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < FINGERPRINT_BYTES:
            raise ValueError(
                f"Only distances below {FINGERPRINT_BYTES} guarantee a shared byte"
            )
        if min(self.shingle_words, self.list_bytes, self.block_size) < 1:
            raise ValueError("Shingles, lists and blocks need a size of at least 1")

    @property
    def min_shared_bytes(self) -> int:
        """Minimum number of matching bytes between fingerprints within ``max_distance``."""
        return FINGERPRINT_BYTES - self.max_distance

    def sized_for(self, rows: int) -> SimHash:
        """Return a copy with ``list_bytes`` tuned to target average lists of at most half a block."""
        key_bytes = self.list_bytes
        while (
            key_bytes < self.min_shared_bytes
            and 2 * rows > self.block_size * 256**key_bytes
        ):
            key_bytes += 1
        return replace(self, list_bytes=key_bytes)

    def fingerprints(self, texts: Sequence[str]) -> np.ndarray:
        """Compute the 64-bit SimHash fingerprint of each text."""
        bits = np.zeros((len(texts), 8 * FINGERPRINT_BYTES), bool)
        for row, text in zip(bits, texts):
            words = text.encode().lower().split()
            shifted = (
                words[shift:] for shift in range(min(self.shingle_words, len(words)))
            )
            shingles = map(b" ".join, zip(*shifted))
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(self.seed)), np.uint64
            )
            hash_bits = np.unpackbits(hashes.view(np.uint8)).reshape(
                -1, 8 * FINGERPRINT_BYTES
            )
            row[:] = hash_bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
        return np.packbits(bits).view(np.int64)

    def postings(self, fingerprint: Column) -> Column:
        """Return the array of composite index keys for a fingerprint.

        A pair is found through the key built from its first matching bytes. Trailing positions
        need no indexing, since the remaining required matches must come after those bytes.
        """
        key_bytes = min(self.list_bytes, self.min_shared_bytes)
        entries = [
            F.shiftrightunsigned(fingerprint, 8 * position).bitwiseAND(255)
            + 256 * position
            for position in range(self.max_distance + key_bytes)
        ]
        return F.array(
            *(
                F.xxhash64(*key_entries)
                for key_entries in combinations(entries, key_bytes)
            )
        )

    def close_pairs(self, posting_lists: pa.ListArray) -> Iterator[Pairs]:
        """Yield pairs in each posting list that pass the byte count and Hamming distance filters."""
        lengths = posting_lists.value_lengths().to_numpy()
        for chunk in pieces(lengths, rows=CHUNK_BYTES):
            fingerprints = posting_lists[chunk].flatten().to_numpy()
            end_offsets = np.repeat(np.cumsum(lengths[chunk]), lengths[chunk])
            indices = np.arange(len(fingerprints))
            for offset in range(1, lengths[chunk].max()):
                indices = indices[indices + offset < end_offsets[indices]]
                left = fingerprints[indices]
                right = fingerprints[indices + offset]
                matching_bytes = left.view(np.uint8) == right.view(np.uint8)
                is_candidate = (
                    np.bitwise_count(matching_bytes.view(np.uint64))
                    >= self.min_shared_bytes
                )
                left = left[is_candidate]
                right = right[is_candidate]
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64))
                    <= self.max_distance
                )
                yield left[is_match], right[is_match]


def _find_component_roots(rows: DataFrame, settings: SimHash) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the minimum fingerprint in its connected component."""
    row_count = rows.count()
    simhash = settings.sized_for(row_count)

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce_to_spanning_edges(
            p for batch in batches for p in simhash.close_pairs(batch["members"])
        )

    # Set the partition count explicitly so tasks are sized for the exploded postings, not the input.
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = rows.select("node").repartition(
        min(shuffle_partitions, 1 + row_count // _MIN_TASK_PRINTS), "node"
    )
    index = index.distinct().withColumn(
        "bucket", F.explode(simhash.postings(F.col("node")))
    )
    return find_bucket_components(
        index,
        lambda posting_lists: posting_lists.mapInArrow(generate_edges, EDGE_SCHEMA),
        simhash.block_size,
    )


def _with_components(
    docs: DataFrame, tag: Column, text: str, simhash: SimHash
) -> DataFrame:
    """Return each row's ``tag``, fingerprint (``node``) and connected component ID (``root``)."""
    fingerprint_udf = make_text_udf(docs.sparkSession, simhash.fingerprints, "long")
    rows = docs.select(
        tag.alias("tag"), fingerprint_udf(sanitize_text(text)).alias("node")
    )
    rows = stored(rows, "fingerprints")
    roots = materialize_with_cleanup(
        partial(_find_component_roots, rows, simhash), "roots"
    )
    return lookup(rows, roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, hex ``fingerprint`` and ``component_id`` (its group's minimum key).

    Texts are not truncated, and null and empty texts are matched like any other. Duplicate input
    rows produce duplicate output rows. Rows with null keys are grouped but do not contribute to
    ``component_id``, which is null if all keys in the group are null. Other columns are not read.
    Empty input produces empty output.
    """
    rows = _with_components(docs, column(key), text, simhash)
    component_ids = rows.groupBy("root").agg(F.min("tag").alias("component_id"))
    hex_fingerprint = F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint")
    return lookup(rows, component_ids, "root").select(
        F.col("tag").alias(key), hex_fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns.

    The row with the smallest key is kept, with nulls sorted last and ties broken by row values.
    Exact duplicates collapse to one row, as do all null and empty texts. Empty input produces
    empty output.
    """
    tag_col = unique_column_name(docs, "identity")
    row_number_col = unique_column_name(docs, "place")
    tag = F.struct(
        column(key).isNull().alias("keyless"),
        column(key).alias("key"),
        F.xxhash64(column(text)).alias("text"),
    )
    groups = _with_components(docs, tag, text, simhash).groupBy("root")
    representatives = groups.agg(F.min("tag").alias(tag_col)).select(tag_col)
    tiebreaker = F.struct(
        *(column(name) for name in docs.columns if name != text)
    ).cast("string")
    dedup_window = Window.partitionBy(tag_col).orderBy(tiebreaker)
    ranked = docs.withColumn(tag_col, tag).withColumn(
        row_number_col, F.row_number().over(dedup_window)
    )
    deduplicated = ranked.where(F.col(row_number_col) == 1).join(
        disable_broadcast(representatives), tag_col, "left_semi"
    )
    return deduplicated.select(*map(column, docs.columns))
