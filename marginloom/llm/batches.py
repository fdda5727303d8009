"""Working on Arrow batches of texts inside a task, in portions of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marginloom.llm.shipping import ship_library


def select_ids_and_texts(docs: DataFrame, *more: str) -> DataFrame:
    """The columns that Arrow operators read, with the workers ready for them.

    A null text is empty, and bytes that are not UTF-8 become replacement characters.
    """
    ship_library(docs.sparkSession)
    text = "make_valid_utf8(coalesce(text, '')) AS text"
    return docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", text, *more)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], text_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows, regrouped so that each batch ends with the row that fills ``text_bytes``."""
    held, room = [], text_bytes
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        )
        first = taken = 0
        while first < len(batch):
            last = min(np.searchsorted(ends, taken + room), len(batch) - 1)
            held.append(batch.slice(first, last + 1 - first))
            room -= ends[last] - taken
            first, taken = last + 1, ends[last]
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], text_bytes
    if held:
        yield pa.concat_batches(held)


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, with A to Z in lower case, and how many each text has."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(split.values).to_numpy() > 0
    before = sizes_to_offsets(is_word)[split.offsets.to_numpy()]
    return split.values if is_word.all() else split.values.filter(is_word), np.diff(
        before
    )


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries in a row, and the offsets between them. No copy."""
    large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)
    offsets = offsets[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each offset and the next. No copy."""
    bounds = pa.array(offsets.astype(np.int64) * values.itemsize).cast(pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds.buffers()[1], data]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes begin, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of runs of these sizes, the number of its run and its place in it."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - sizes_to_offsets(sizes)[run]
