"""Arrow batches of texts, cut to a bounded size before numpy works on them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

from bandwatch.llm.hashing import SLICE_BYTES, slices


def text_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """The rows of ``batches`` in order, in pieces holding about ``limit`` bytes of text, with their texts."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        for part in slices(sizes, limit):
            piece = batch.slice(part.start, part.stop - part.start)
            yield piece, piece.column(column).to_pylist()
