"""A histogram memory budget shared by all concurrent fits in an application."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

MEMORY_CONFIG_KEY = "spark.lintel.histogramMemoryMb"
DEFAULT_MEMORY_MB = 2048

_reservations_changed = threading.Condition()
_reservations: list[int] = []


def get_memory_budget(spark: SparkSession) -> int:
    """Return the session's histogram memory budget in bytes."""
    return int(float(spark.conf.get(MEMORY_CONFIG_KEY, str(DEFAULT_MEMORY_MB))) * 2**20)


@contextmanager
def reserved(spark: SparkSession, size: int) -> Iterator[None]:
    """Reserve ``size`` bytes of the budget for a ``with`` block, waiting until they are free."""
    budget = get_memory_budget(spark)
    if size > budget:
        raise ValueError(
            f"The histograms need {size >> 20} MB of memory; raise {MEMORY_CONFIG_KEY}, "
            "or allow fewer leaves or bins"
        )
    with _reservations_changed:
        _reservations_changed.wait_for(lambda: sum(_reservations) + size <= budget)
        _reservations.append(size)
    try:
        yield
    finally:
        with _reservations_changed:
            _reservations.remove(size)
            _reservations_changed.notify_all()
