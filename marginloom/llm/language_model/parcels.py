"""Pack many small records into a few rows for efficient shuffling.

A Spark row per word pair would be several times larger than the pair itself. Instead, each message
(or parcel) is one row holding a compressed array of all records from one sender to one shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from zstandard import ZstdCompressor, ZstdDecompressor

MESSAGE_SCHEMA = "shard bigint, sender bigint, records binary"

_COMPRESSION_LEVEL = 1


def to_records(dtype: DTypeLike, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(records.dtype.names, fields, strict=True):
        records[name] = values
    return records


def pack_messages(records: np.ndarray, shard_ids: np.ndarray, sender: int) -> pa.Table:
    """Pack records into one compressed message per run of equal ``shard_ids``."""
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    payloads = np.split(records.view(np.uint8), starts * records.itemsize)[1:]
    return pa.table(
        {
            "shard": shard_ids[starts],
            "sender": np.full(len(starts), sender, np.int64),
            "records": pa.array(
                map(ZstdCompressor(_COMPRESSION_LEVEL).compress, payloads), pa.binary()
            ),
        }
    )


def unpack_messages(
    messages: pa.Table, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return all records ordered by sender, along with each record's sender ID.

    Responses packed with these sender IDs reach each sender in its original request order.
    """
    messages = messages.sort_by("sender")
    payloads = list(map(ZstdDecompressor().decompress, messages["records"].to_numpy()))
    records = np.frombuffer(b"".join(payloads), dtype)
    record_counts = (
        np.fromiter(map(len, payloads), np.int64, len(payloads)) // records.itemsize
    )
    return records, np.repeat(messages["sender"].to_numpy(), record_counts)


def compress_integers(values: np.ndarray) -> bytes:
    """Compress small integers, grouping bytes by significance to improve the compression ratio."""
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return ZstdCompressor(_COMPRESSION_LEVEL).compress(byte_planes.tobytes())


def decompress_integers(compressed: pa.Scalar, dtype: DTypeLike) -> np.ndarray:
    """Decode the output of ``compress_integers``."""
    byte_planes = np.frombuffer(
        ZstdDecompressor().decompress(compressed.as_buffer()), np.uint8
    )
    return byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.ravel().view(dtype)


def decode_binary_column(
    rows: pa.Table | pa.RecordBatch, column: str, dtype: DTypeLike
) -> np.ndarray:
    """Decode the non-null values of a binary column into one array, in row order."""
    return np.frombuffer(
        b"".join(value.as_buffer() for value in rows[column].drop_null()), dtype
    )


def iter_shard_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the shard ID and a single-row batch for each row."""
    for batch in batches:
        for index, shard in enumerate(batch["shard"].to_pylist()):
            yield shard, batch.slice(index, 1)


def build_shard_row(shard: int, **columns: object) -> pa.Table:
    """Build a single-row table for a shard, serializing NumPy arrays as binary columns."""
    values = {
        n: v.tobytes() if isinstance(v, np.ndarray) else v for n, v in columns.items()
    }
    return pa.Table.from_pylist([{"shard": shard, **values}])


def deliver(
    messages_df: DataFrame,
    shards_df: DataFrame,
    handler: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema: str,
    *extra_keys: str,
) -> DataFrame:
    """Cogroup by shard and ``extra_keys``; call ``handler`` with the shard ID, messages and rows."""

    def process_group(key: tuple, messages: pa.Table, shard_rows: pa.Table) -> pa.Table:
        return handler(key[0].as_py(), messages, shard_rows)

    cogrouped = messages_df.groupBy("shard", *extra_keys).cogroup(
        shards_df.groupBy("shard", *extra_keys)
    )
    return cogrouped.applyInArrow(process_group, schema)
