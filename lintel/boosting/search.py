"""Resumable random search over a model family's hyperparameter grid (Bergstra and Bengio, 2012)."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from hashlib import sha256
from itertools import batched, count
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame

from lintel.boosting.binned import BinnedTable
from lintel.boosting.blocks import Rows
from lintel.boosting.journal import CheckpointLog
from lintel.boosting.settings import BoosterSettings, ModelFamily
from lintel.boosting.training import (
    FitSpec,
    boost,
    compute_final_errors,
    max_concurrent_fits,
    train,
)
from lintel.boosting.trees import Ensemble
from lintel.boosting.validation import build_fold_specs
from lintel.runtime import local_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchBudget:
    """Resource limits and sampling options for a hyperparameter search.

    Attributes:
        candidates: Number of grid points to sample.
        tree_limit: Maximum number of trees per model, regardless of the candidate's settings.
        seed: Random seed for sampling grid points.
        parallelism: Maximum number of candidates trained in the same passes over the data.
            Each caches its own residuals.
        stratified: Whether to spread each hyperparameter's values evenly over the candidates.
    """

    candidates: int = 100
    tree_limit: int | None = None
    seed: int = 0
    parallelism: int = 8
    stratified: bool = False


def sample_settings(
    space: Mapping[str, Sequence[float]],
    num_samples: int,
    seed: int = 0,
    stratified: bool = False,
) -> list[dict[str, float]]:
    """Sample distinct grid points uniformly. A smaller sample is a prefix of a larger one.

    If ``stratified``, each hyperparameter's values are instead sampled without replacement and
    reshuffled once exhausted. Even a short search then tries every learning rate before repeating
    one.
    """
    grid_size = math.prod(len(set(values)) for values in space.values())
    if not 1 <= num_samples <= grid_size:
        raise ValueError(
            f"Cannot draw {num_samples} distinct candidates from a grid of {grid_size}"
        )

    def sample_stratified(name: str) -> Iterator[float]:
        for cycle in count():
            yield from sorted(
                space[name],
                key=lambda v: sha256(f"{seed}:{name}:{cycle}:{v}".encode()).digest(),
            )

    def sample_uniform(name: str) -> Iterator[float]:
        values = sorted(set(space[name]))
        for i in count():
            digest = sha256(f"{seed}:{name}:{i}".encode()).digest()
            yield values[int.from_bytes(digest) % len(values)]

    unique_points: dict[tuple[float, ...], None] = {}
    proposals = zip(*map(sample_stratified if stratified else sample_uniform, space))
    while len(unique_points) < num_samples:
        unique_points.setdefault(next(proposals))
    return [dict(zip(space, point)) for point in unique_points]


class RandomSearch:
    """Evaluates candidates by k-fold cross-validated RMSE, with folds given by ``fold_column``.

    Candidate IDs start at 1. Candidates with similar tree counts train all their folds in the same
    passes over the data, and each one's scores are committed to ``checkpoint_dir`` as soon as its
    last tree is built. A later search using that directory skips completed candidates, and rejects
    their checkpoints if the settings or data differ.
    """

    def __init__(
        self,
        table: BinnedTable,
        family: ModelFamily,
        budget: SearchBudget,
        checkpoint_dir: str,
        fold_column: str,
        folds: int,
    ) -> None:
        self._table = table
        self._family = family
        self._budget = budget
        self._rows = Rows(fold_column, list(range(folds)))
        self._journal = CheckpointLog(table, checkpoint_dir)
        samples = sample_settings(
            family.space, budget.candidates, budget.seed, budget.stratified
        )
        self.candidates = dict(enumerate(samples, start=1))

    def run(self, stop_after: int | None = None) -> int:
        """Evaluate pending candidates, up to ``stop_after`` if set. Return the number evaluated."""
        finished = self._finished()
        run_no = 1 + max((entry["run_no"] for entry in finished.values()), default=0)
        pending = [cid for cid in self.candidates if cid not in finished][:stop_after]
        log.info(
            "%s: %d candidates done, %d to go",
            self._family.name,
            len(finished),
            len(pending),
        )
        if pending:
            capacity = max_concurrent_fits(
                self._table, list(map(self._fit, pending))
            ) // len(self._rows.folds)
            by_tree_count = sorted(
                pending, key=lambda cid: self._fit(cid).settings.trees
            )
            for batch in batched(
                by_tree_count, max(1, min(capacity, self._budget.parallelism))
            ):
                with closing(self._train_together(batch)) as results:
                    for models in results:
                        self._score(models, run_no)
        return len(pending)

    def fold_scores(self) -> DataFrame:
        """Return one row per completed candidate and fold, with the run that completed it."""
        rows = [
            (
                cid,
                fold,
                sum(entry["fold_rows"]) - fold_rows,
                fold_rows,
                rmse,
                entry["run_no"],
            )
            for cid, entry in self._finished().items()
            for fold, (fold_rows, rmse) in enumerate(
                zip(entry["fold_rows"], entry["fold_rmse"])
            )
        ]
        return local_table(
            self._table.spark,
            rows,
            "candidate int, fold int, fit_rows bigint, fold_rows bigint, rmse double, run_no int",
        )

    def trials(self) -> DataFrame:
        """Return one row per completed candidate, ranked by ``mean_rmse``, then candidate ID."""
        finished = self._finished()
        ranking = sorted(
            (fmean(entry["fold_rmse"]), cid) for cid, entry in finished.items()
        )
        rows = [
            (cid, *self.candidates[cid].values(), self._budget.tree_limit)
            + (
                sum(finished[cid]["fold_rows"]),
                finished[cid]["fold_rmse"],
                mean_rmse,
                rank,
            )
            for rank, (mean_rmse, cid) in enumerate(ranking, start=1)
        ]
        param_schema = ", ".join(
            f"{name} {'double' if any(isinstance(value, float) for value in values) else 'int'}"
            for name, values in self._family.space.items()
        )
        return local_table(
            self._table.spark,
            rows,
            f"candidate int, {param_schema}, tree_limit int, search_rows bigint, "
            "fold_rmse array<double>, mean_rmse double, place int",
        )

    def _fit(self, candidate_id: int) -> FitSpec:
        settings = replace(self._family.settings, **self.candidates[candidate_id])
        return FitSpec(settings.limited_to(self._budget.tree_limit), self._rows)

    def _finished(self) -> dict[int, dict[str, Any]]:
        entries = {
            cid: e
            for cid, e in self._journal.entries().items()
            if cid in self.candidates
        }
        for cid, entry in entries.items():
            self._journal.verify(entry, self._fit(cid))
        return entries

    def _train_together(
        self, batch: Sequence[int]
    ) -> Iterator[dict[int, Sequence[Ensemble]]]:
        """Train a batch of candidates, yielding their per-fold models as they complete."""
        folds = len(self._rows.folds)
        settings = {cid: self._fit(cid).settings for cid in batch}
        specs = [
            spec
            for cid in batch
            for spec in build_fold_specs(settings[cid], self._rows.column, folds)
        ]
        if len(batch) == 1:
            # Even a single candidate's folds may not all fit in memory at once.
            yield {batch[0]: train(self._table, specs)}
            return
        with closing(boost(self._table, specs)) as rounds:
            for num_trees, models in enumerate(rounds, start=1):
                by_candidate = zip(batch, batched(models, folds))
                if finished := {
                    cid: fold_models
                    for cid, fold_models in by_candidate
                    if settings[cid].trees == num_trees
                }:
                    yield finished

    def _score(self, models: Mapping[int, Sequence[Ensemble]], run_no: int) -> None:
        """Evaluate models on their held-out folds in one pass and checkpoint each candidate."""
        held_out = [Rows(self._rows.column, [fold]) for fold in self._rows.folds]
        eval_pairs = [
            pair
            for fold_models in models.values()
            for pair in zip(fold_models, held_out)
        ]
        for cid, errors in zip(
            models,
            batched(compute_final_errors(self._table, eval_pairs), len(held_out)),
        ):
            fold_rows, fold_rmse = zip(*errors)
            if not all(fold_rows):
                raise ValueError("A search needs at least one row in every fold")
            scores = {"run_no": run_no, "fold_rows": fold_rows, "fold_rmse": fold_rmse}
            self._journal.add(cid, self._fit(cid), scores)
            log.info(
                "%s: candidate %d has mean RMSE %.4f",
                self._family.name,
                cid,
                fmean(fold_rmse),
            )


def get_best_trial(
    trials_df: DataFrame, family: ModelFamily, keep_base: bool = False
) -> tuple[int, BoosterSettings]:
    """Return the ID and settings of the top-ranked candidate in a trials table.

    Hyperparameters outside the search space are reset to ``family.plain``, which among other things
    disables row sampling. With ``keep_base``, they keep the values used during the search.
    """
    best_trial = trials_df.where("place = 1").first()
    if best_trial is None:
        raise ValueError("The trials table has no finished candidate")
    best_params = {name: best_trial[name] for name in family.space}
    settings = replace(family.settings if keep_base else family.plain, **best_params)
    return best_trial.candidate, settings.limited_to(best_trial.tree_limit)
