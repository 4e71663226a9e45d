"""Training data that is binned once and cached on the executors for reuse across fits."""

from __future__ import annotations

import logging
import math
import operator
import threading
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property, partial, reduce
from typing import Any

from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame

from lintel.boosting.blocks import (
    SERIALIZED_BLOCK_SCHEMA,
    Rows,
    bundled_codes,
    checksum,
    needed_codes,
    pack_parcels,
    unpack_parcels,
)
from lintel.boosting.splits import (
    SplitCandidates,
    build_indicator_splits,
    build_numeric_splits,
)
from lintel.boosting.trees import Feature
from lintel.functions.sql import quote
from lintel.operators.columns import TEXT, columns_of_kind, number, require_columns
from lintel.operators.one_hot import MAX_LEARNED_LEVELS, OneHotEncoder
from lintel.operators.quantiles import equal_weight_bins
from lintel.runtime import (
    run_concurrently,
    shared_folder,
    ship_package,
    repartition_for_cores,
)
from lintel.sources.files import remove_checkpoint

NO_FOLD = -1

# With fewer rows, a task would spend more time transferring histograms than computing them.
_MIN_TASK_ROWS = 16_000
# Approximate maximum number of partial results merged in one reduce step.
_FAN_IN = 32

log = logging.getLogger(__name__)


def feature_value_exprs(features: Sequence[Feature]) -> list[str]:
    """Return SQL expressions casting numeric features to DOUBLE and categorical ones to STRING."""
    dtypes = ("DOUBLE" if feature.levels is None else "STRING" for feature in features)
    return [
        f"CAST({quote(feature.name)} AS {dtype})"
        for feature, dtype in zip(features, dtypes)
    ]


def cached_singly(rdd: RDD) -> RDD:
    """Cache an RDD with a serializer batch size of 1, so that two such RDDs zip without copying."""
    reserialized_rdd = rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))
    return reserialized_rdd.persist(StorageLevel.MEMORY_AND_DISK)


def _sum_partition(results: Iterator[Any]) -> Iterator[Any]:
    """Yield the sum of a partition's results, or nothing if the partition is empty."""
    for first in results:
        yield reduce(operator.add, results, first)


def _compute_split_candidates(
    df: DataFrame,
    features: Sequence[str],
    max_bins: int,
    known_levels: Mapping[str, Sequence[str]],
) -> tuple[SplitCandidates, int]:
    """Return the candidate splits for ``features`` and the row count of ``df``."""
    text_cols = columns_of_kind(df, TEXT, features)
    numeric_cols = [name for name in features if name not in text_cols]
    cols_to_fit = [name for name in text_cols if name not in known_levels]
    bins, encoder, num_rows = run_concurrently(
        df.sparkSession,
        [
            partial(equal_weight_bins, df, numeric_cols, max_bins),
            partial(OneHotEncoder(cols_to_fit, MAX_LEARNED_LEVELS).fit, df),
            df.count,
        ],
    )
    levels = {**known_levels, **encoder.levels}
    feature_splits = [
        build_numeric_splits(name, bins[name], num_rows) for name in numeric_cols
    ]
    feature_splits += [build_indicator_splits(name, levels[name]) for name in text_cols]
    return SplitCandidates(feature_splits), num_rows


class BinnedTable:
    """Cached row blocks with one or two bytes per feature. Use as a context manager to free them.

    Numeric and boolean columns are binned, and text columns are treated as one-hot encoded. Bins,
    and any ``levels`` not provided, are learned from the rows matching the SQL predicate
    ``learn_where``. ``folds`` names integer columns that fits can use to select rows. Rows without
    a finite label are dropped.

    The blocks are an RDD because training runs hundreds of short dependent jobs over them, and
    query planning would take longer than execution. Most of those jobs compute histograms and read
    only the much smaller ``bundled`` codes of each block.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        label: str,
        features: Sequence[str],
        max_bins: int = 200,
        folds: Sequence[str] = (),
        learn_where: str = "true",
        levels: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        require_columns(df, [key, label, *features, *folds])
        if not features:
            raise ValueError("Training needs at least one feature")
        self.spark = df.sparkSession
        self.max_bins = max_bins
        shared_folder(self.spark)
        ship_package(self.spark)
        labeled_df = df.where(f"{number(df, label)} IS NOT NULL")
        binning_df = labeled_df.where(learn_where)
        self.candidates, num_rows = _compute_split_candidates(
            binning_df, features, max_bins, levels or {}
        )
        log.info("%d rows allow %d splits", num_rows, len(self.candidates.splits))

        projected_df = labeled_df.selectExpr(
            *(
                f"{expr} AS _f{i}"
                for i, expr in enumerate(feature_value_exprs(self.features))
            ),
            f"{number(df, label)} AS _label",
            f"xxhash64({quote(key)}) AS _key_hash",
            *(
                f"smallint(coalesce({quote(name)}, {NO_FOLD})) AS {quote(name)}"
                for name in folds
            ),
        )
        serialized_df = projected_df.mapInArrow(
            partial(pack_parcels, self.features), SERIALIZED_BLOCK_SCHEMA
        )
        deserialize = partial(unpack_parcels, self.features, folds)
        self.blocks = cached_singly(
            repartition_for_cores(
                serialized_df, num_rows, _MIN_TASK_ROWS
            ).rdd.mapPartitions(deserialize)
        )
        self.blocks.checkpoint()
        # Residuals are matched to rows by position, but shuffle order is nondeterministic.
        # Materialize now so that concurrent fits cannot compute different versions of a block.
        self.blocks.count()
        self.bundled = cached_singly(
            self.blocks.map(partial(bundled_codes, self.candidates.sizes))
        )
        self._divided_by = next(iter(folds), None)
        self._bundled_folds: dict[tuple[int, ...], RDD] = {}
        self._bundling = threading.Lock()
        self._depth = max(
            1, math.ceil(math.log(max(self.blocks.getNumPartitions(), 1), _FAN_IN))
        )

    def __enter__(self) -> BinnedTable:
        return self

    def __exit__(self, *_: object) -> None:
        for cached_rdd in (*self._bundled_folds.values(), self.bundled, self.blocks):
            cached_rdd.unpersist()
        remove_checkpoint(self.spark, self.blocks)

    @property
    def features(self) -> Sequence[Feature]:
        """The encoding of each feature."""
        return self.candidates.features

    @cached_property
    def fingerprint(self) -> str:
        """A checksum of the binned rows, independent of row order and partitioning."""
        return f"{self.blocks.map(checksum).sum() % 2**64:016x}"

    def bundled_for(self, subsets: Sequence[Rows]) -> RDD:
        """Return the bundled codes. Blocks with no rows in any of ``subsets`` may be empty."""
        if self._divided_by is None or any(
            subset.column != self._divided_by for subset in subsets
        ):
            return self.bundled
        folds = tuple(sorted({fold for subset in subsets for fold in subset.folds}))
        with self._bundling:
            if folds not in self._bundled_folds:
                pack = partial(
                    needed_codes, self.candidates.sizes, Rows(self._divided_by, folds)
                )
                self._bundled_folds[folds] = cached_singly(self.blocks.map(pack))
            return self._bundled_folds[folds]

    def total(self, results: RDD) -> Any:
        """Sum partial results from the blocks, reducing on the executors with bounded fan-in."""
        if self._depth > 1:
            return results.treeReduce(operator.add, self._depth)
        # With this few partitions, treeReduce's setup overhead exceeds the cost of summing.
        return reduce(operator.add, results.mapPartitions(_sum_partition).collect())
