"""Find equal values among sorted rows by looking at neighbours only.

A value that a third of all rows share can be sorted by range into many tasks;
none of them has to hold, count or even see the whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def compare_neighbours(major: str, minor: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` over rows sorted by two columns of numbers.

    It returns the other columns of two kinds of rows: ``repeated`` ones have a
    neighbour that is equal in both columns, ``open`` ones a neighbour that is
    equal in ``major`` alone.  So for each ``major`` with several ``minor``
    values, every one of these has an open row.  Neighbours beyond the partition
    can't be seen; rows at its ends are always open.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = None, (True, False)
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            first, second = batch.column(major).to_numpy(), batch.column(minor).to_numpy()
            equal = first[1:] == first[:-1]
            same = np.concatenate([[before[0]], equal])
            whole = np.concatenate([[before[1]], equal & (second[1:] == second[:-1])])
            held, before = batch.slice(batch.num_rows - 1), (same[-1], whole[-1])
            yield judged(batch.slice(0, batch.num_rows - 1), same, whole)
        if held is not None:
            yield judged(held, np.array([before[0], True]), np.array([before[1], False]))

    def judged(rows: pa.RecordBatch, same: np.ndarray, whole: np.ndarray) -> pa.RecordBatch:
        """same, whole: whether each row equals the one before it; one more for the row after the last."""
        repeated = whole[:-1] | whole[1:]
        is_open = (same & ~whole)[:-1] | (same & ~whole)[1:]
        names = [n for n in rows.schema.names if n not in (major, minor)]
        columns = [rows.column(n) for n in names] + [pa.array(repeated), pa.array(is_open)]
        return pa.record_batch(columns, [*names, "repeated", "open"]).filter(pa.array(repeated | is_open))

    return compared
