"""Reading the sorted rows of a partition key by key, while they stream in."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

Columns = dict[str, np.ndarray]


def whole_lists(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[Columns]:
    """Columns of rows sorted by ``key``, cut so that no key's rows are apart."""
    held: list[Columns] = []

    def joined() -> Columns:
        return {name: np.concatenate([h[name] for h in held]) for name in held[0]}

    for batch in batches:
        if not batch.num_rows:
            continue
        columns = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
        keys = columns[key]
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1][key][-1] != keys[0]):
            held.append({n: v[:last] for n, v in columns.items()})
            yield joined()
            held = []
        held.append({n: v[last:] for n, v in columns.items()})
    if held:
        yield joined()
