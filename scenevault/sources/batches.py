"""Helpers for tasks that write files directly from Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def consecutive_runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by `key`, holding at most one batch in memory."""

    def iter_slices() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            runs, start = pc.run_end_encode(batch[key]), 0
            for value, end in zip(
                runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
            ):
                yield value, batch.slice(start, end - start)
                start = end

    for value, group in groupby(iter_slices(), itemgetter(0)):
        yield value, map(itemgetter(1), group)


@contextmanager
def system_pool() -> Iterator[pa.MemoryPool]:
    """Temporarily switch Arrow to the system allocator, which also backs the batches from Spark.

    `release_unused` only affects Arrow's current pool, regardless of the pool it is called on.
    """
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield pa.default_memory_pool()
    finally:
        pa.set_memory_pool(previous_pool)


def for_each_partition(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """Call `func` on each partition's Arrow batches. A task may run more than once."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func(batches)
        yield from ()

    df.mapInArrow(process_partition, "nothing boolean").collect()
