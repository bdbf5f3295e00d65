"""Map-side aggregation of counts in bounded memory, to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

_HELD_ROWS = 1 << 20
_BATCH_ROWS = 1 << 16


def sum_by_first_column(tables: Sequence[pa.Table]) -> pa.Table:
    """Concatenate the tables, group by the first column and sum the remaining columns."""
    keys, *counts = (values.to_numpy() for values in pa.concat_tables(tables).columns)
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    sums = (np.add.reduceat(count[sort_order], group_starts) for count in counts)
    return pa.table([keys[group_starts], *sums], tables[0].column_names)


def merge_partial_counts(
    partial_counts: Iterable[pa.Table],
) -> Iterator[pa.RecordBatch]:
    """Merge a task's partial counts by integer key, flushing the buffer when merging frees too little space."""
    buffer: list[pa.Table] = []
    for table in partial_counts:
        if sum(map(len, buffer)) > _HELD_ROWS:
            buffer = [sum_by_first_column(buffer)]
            if len(buffer[0]) > 0.75 * _HELD_ROWS:
                yield from buffer.pop().to_batches(_BATCH_ROWS)
        buffer.append(table)
    if buffer:
        yield from sum_by_first_column(buffer).to_batches(_BATCH_ROWS)
