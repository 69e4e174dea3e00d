"""Slice Arrow batches to limit Python worker memory usage."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def iter_bounded_slices(
    batches: Iterator[pa.Array], length_fn: Callable[[pa.Array], pa.Array], limit: int
) -> Iterator[pa.Array]:
    """Yield all values in order, in slices whose total length is at most `limit` plus one value.

    Spark's batches can be about ten times larger than the ideal processing size.
    """
    for batch in batches:
        slice_ids = length_fn(batch).to_numpy().cumsum() // limit
        _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, counts)
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
