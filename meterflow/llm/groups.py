"""Walking over the groups of a sorted partition without holding more than one group at a time."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches cut so that rows with equal values in the first column stay together.

    The rows must lie together by that column. With each batch come the
    positions at which its groups start, and its length.
    """
    rest: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None and batch.num_rows:
            rest.append(batch)
            if batch.column(0)[-1] == rest[0].column(0)[0]:
                continue  # still inside one group
        if not rest:
            continue
        rows = pa.Table.from_batches(rest).combine_chunks().to_batches()[0]
        cuts = np.flatnonzero(np.diff(rows.column(0).to_numpy())) + 1
        end = rows.num_rows if batch is None else int(cuts[-1])
        yield rows.slice(0, end), np.unique([0, *cuts[cuts < end], end])
        rest = [rows.slice(end)] if end < rows.num_rows else []
