"""Helpers for functions that run in Python workers: making them importable there, and returning memory.

Functions handed to ``applyInPandasWithState`` or ``foreachPartition`` are
pickled by reference to their module, which the workers would then have to
import.  Registering a module here pickles its functions by value instead, so
the jobs run on executors where this package is not installed (numpy, pandas
and pyspark still come from the workers' own environment).
"""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa
from pyspark import cloudpickle


def ship_with_functions(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when they are sent to workers."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def release_memory() -> None:
    """Return memory that this process has freed but still holds to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)
