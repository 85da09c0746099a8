"""Arrow batches cut by the size of their texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows that hold about ``limit`` bytes of ``column``.

    A single longer text makes a slice of its own, so memory follows the longest text
    and not the number of rows in a batch.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column).cast(pa.large_binary())).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + (size or 0) > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size or 0
        if start < batch.num_rows:
            yield batch.slice(start)
