"""Iterate over a task's Arrow batches by group, without loading a whole group into memory."""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Batches]]:
    """Group consecutive rows by non-null ``keys``, yielding the key values and an iterator of batch slices."""

    def split_on_key_change() -> Batches:
        for batch in filter(len, batches):
            key_changed = reduce(
                pc.or_, [pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys]
            )
            group_starts = [
                index + 1 for index in pc.indices_nonzero(key_changed).to_pylist()
            ]
            for start, end in pairwise([0, *group_starts, len(batch)]):
                yield batch[start:end]

    return groupby(
        split_on_key_change(),
        lambda batch_slice: tuple(batch_slice[key][0].as_py() for key in keys),
    )
