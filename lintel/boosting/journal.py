"""Checkpointing for long training runs, so they can resume without repeating or losing work."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import closing
from dataclasses import asdict, replace
from typing import Any

from lintel.boosting.binned import BinnedTable
from lintel.boosting.training import FitSpec, boost
from lintel.boosting.trees import Ensemble
from lintel.sources.files import read_json, write_json
from lintel.sources.versions import VersionedFolder


class CheckpointMismatchError(ValueError):
    """Raised when a checkpoint was created with different settings or data."""


class CheckpointLog:
    """Versioned JSON checkpoints for one binned table. Partial writes are never visible."""

    def __init__(self, table: BinnedTable, checkpoint_dir: str) -> None:
        self._table = table
        self._store = VersionedFolder(table.spark, checkpoint_dir)

    def add(self, version: int, spec: FitSpec, payload: Mapping[str, Any]) -> None:
        """Commit the results of ``spec`` as a new checkpoint version."""
        entry = {"origin": self._origin(spec), **payload}
        with self._store.new_version(version) as version_dir:
            write_json(self._table.spark, f"{version_dir}/entry.json", entry)

    def entries(self) -> dict[int, dict[str, Any]]:
        """Return the committed entries, keyed by version."""
        versions = self._store.versions().items()
        return {
            v: read_json(self._table.spark, f"{path}/entry.json")
            for v, path in versions
        }

    def verify(self, entry: Mapping[str, Any], spec: FitSpec) -> None:
        """Raise ``CheckpointMismatchError`` unless ``entry`` matches ``spec`` and this table."""
        mismatched = [
            k for k, value in self._origin(spec).items() if entry["origin"][k] != value
        ]
        if mismatched:
            raise CheckpointMismatchError(
                f"{self._store.root} holds results of other {' and '.join(mismatched)}; "
                "choose a new folder"
            )

    def _origin(self, spec: FitSpec) -> dict[str, Any]:
        return {
            "data": self._table.fingerprint,
            "settings": asdict(spec.settings),
            "rows": [spec.rows.column, *spec.rows.folds],
        }


def train_with_checkpoints(
    table: BinnedTable, spec: FitSpec, checkpoint_dir: str, save_every: int = 10
) -> Ensemble:
    """Train one model, resuming from ``checkpoint_dir`` and periodically saving new trees to it.

    Checkpoints are valid for any ``trees`` setting, so a finished model can also be extended.
    """
    checkpoint_log = CheckpointLog(table, checkpoint_dir)
    normalized_spec = spec._replace(settings=replace(spec.settings, trees=1))
    model = Ensemble(table.features, 0.0, [])
    for entry in checkpoint_log.entries().values():
        checkpoint_log.verify(entry, normalized_spec)
        restored = Ensemble.from_dict(entry)
        model = model._replace(base=restored.base, trees=model.trees + restored.trees)

    num_saved_trees = len(model.trees)
    with closing(boost(table, [spec], resume=[model])) as iterations:
        for (model,) in iterations:
            if len(model.trees) in (num_saved_trees + save_every, spec.settings.trees):
                increment = model._replace(trees=model.trees[num_saved_trees:])
                num_saved_trees = len(model.trees)
                checkpoint_log.add(
                    num_saved_trees, normalized_spec, increment._asdict()
                )
    return model._replace(trees=model.trees[: spec.settings.trees])
