"""Rows of equal key, read one group at a time from sorted partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def repeated(batches: Iterator[pa.RecordBatch], key: int = 0) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows whose key occurs more than once, with the bounds of each group.

    ``batches`` are sorted by the bigint column ``key``; a group may span several.
    Yields tables of whole groups: group i is the rows from ``bounds[i]`` to
    ``bounds[i + 1]``.
    """
    held: list[pa.RecordBatch] = []

    def groups(rows: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
        keys = rows.column(key).to_numpy()
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
        sizes = np.diff(np.r_[starts, len(keys)])
        if (sizes > 1).any():
            keep = np.repeat(sizes > 1, sizes)
            yield rows.filter(pa.array(keep)).combine_chunks(), np.r_[0, np.cumsum(sizes[sizes > 1])]

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            yield from groups(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield from groups(pa.Table.from_batches(held))
