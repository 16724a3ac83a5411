"""Running NumPy kernels inside Spark tasks with bounded memory."""

import ctypes
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Slices of this many bytes keep a kernel's temporary arrays in the processor's cache.
SMALL_SLICE = 1 << 19
# Kernels that gain from words being repeated, or have a high cost per call, take larger ones.
LARGE_SLICE = 1 << 22
# A batch lies in memory on both sides of the socket, and kernels gain nothing from more than two large slices.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000


def iter_slices(rows: pa.Array, size: int) -> Iterator[slice]:
    """Divide strings, binaries or lists into runs of whole rows with at most `size` bytes or items plus one row."""
    lengths = (
        pc.list_value_length(rows)
        if pa.types.is_list(rows.type)
        else pc.binary_length(rows)
    )
    run_numbers = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(run_numbers)) + 1).tolist(), len(rows)]
    return (slice(start, end) for start, end in pairwise(cuts))


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """The rows of `batches`, divided by the `slices` of one column."""
    for batch in batches:
        yield from (batch[part] for part in iter_slices(batch[column], size))
    _release_memory()


def kernel_udf(
    kernel: Callable[..., pa.Array], result_type: str, size: int = SMALL_SLICE
) -> Callable[..., Column]:
    """A column function that hands `kernel` its arguments as Arrow arrays, in `slices` of the first.

    Each slice's result goes back to Spark at once, so a worker never holds the results of a whole batch. The
    session's Arrow batches are limited in bytes, unless it has a limit of its own.
    """
    settings = SparkSession.active().conf
    if settings.get(_BATCH_SETTING, None) is None:
        settings.set(_BATCH_SETTING, _BATCH_BYTES)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            yield from (
                kernel(*(column[part] for column in columns))
                for part in iter_slices(columns[0], size)
            )
        _release_memory()

    apply.__name__ = kernel.__name__
    return F.arrow_udf(apply, result_type)


def _release_memory() -> None:
    """Hand back what the allocators of Arrow and glibc keep for reuse, since a worker outlives its task."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def cache_per_worker[T](
    spark: SparkSession, build: Callable[..., T], *arguments: object
) -> Callable[[], T]:
    """A function for use in tasks that returns `build(*arguments)`, built once in each Python worker.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    shared = spark.sparkContext.broadcast({"arguments": arguments})

    def built() -> T:
        held = shared.value
        if "built" not in held:
            held["built"] = build(*held["arguments"])
        return held["built"]

    return built
