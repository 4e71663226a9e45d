"""Lintel: build evaluated, reusable price models from raw tables on Apache Spark.

Executors import this package to run its Arrow and NumPy helpers, so the ``__init__`` files contain
no imports. Import directly from the submodules.
"""

__version__ = "0.1.0"
