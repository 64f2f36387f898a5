"""Arrow batches in small slices, so that a task holds the results of few documents at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

SLICE_ROWS = 500


def sliced(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
