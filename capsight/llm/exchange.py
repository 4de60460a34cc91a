"""Moves large numbers of small fixed-width entries between Spark tasks.

Billions of 20-byte entries cost far more as rows than as arrays. A task sorts
its entries into buckets and emits one row per bucket whose columns hold the
packed arrays; Spark shuffles the rows and a group of one bucket unpacks them.
The bucket count follows ``spark.sql.shuffle.partitions``, so a bucket holds
about as much as any shuffle partition of the session.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def bucket_count(spark: SparkSession) -> int:
    return max(1, min(60_000, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def packed_schema(*columns: str) -> str:
    return ", ".join(["bucket int", *(f"{c} binary" for c in columns)])


def pack(key: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket in use; entry ``i`` goes to ``key[i]`` modulo
    the bucket count."""
    bucket = (key % np.uint64(buckets)).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    cuts = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))])
    used = np.flatnonzero(np.diff(cuts))
    ends = np.concatenate([cuts[used], cuts[-1:]])
    arrays = [pa.array(used.astype(np.int32))]
    for values in columns.values():
        data = np.ascontiguousarray(values[order])
        offsets = (ends * data.itemsize).astype(np.int32)
        arrays.append(pa.Array.from_buffers(
            pa.binary(), len(used), [None, pa.py_buffer(offsets), pa.py_buffer(data)]))
    return pa.RecordBatch.from_arrays(arrays, ["bucket", *columns])


def unpack(table: pa.Table | pa.RecordBatch, column: str, dtype) -> np.ndarray:
    """All entries of one packed column, in row order."""
    chunks = table.column(column)
    chunks = chunks.chunks if isinstance(chunks, pa.ChunkedArray) else [chunks]
    parts = []
    for chunk in chunks:
        if len(chunk):
            ends = np.frombuffer(chunk.buffers()[1], np.int32)
            lo, hi = ends[chunk.offset], ends[chunk.offset + len(chunk)]
            parts.append(np.frombuffer(chunk.buffers()[2], np.uint8)[lo:hi].view(dtype)
                         if hi > lo else np.empty(0, dtype))
    return np.concatenate(parts) if parts else np.empty(0, dtype)


def shrink(packed: pa.RecordBatch, names: tuple[str, ...] = (), **kinds) -> pa.RecordBatch:
    """The packed columns compressed, for entries that are many and alike. The first
    bytes of a row's entries stand before all second ones. Unsigned 64-bit entries
    are stored as differences, which are small where entries rise. ``names`` lists
    the columns of the result, where those not in ``packed`` are null."""
    def small(cell: pa.Scalar, kind) -> bytes:
        width = np.dtype(kind).itemsize
        values = np.frombuffer(cell.as_buffer(), np.uint8)
        if kind is np.uint64:
            values = np.diff(values.view(np.uint64), prepend=np.uint64(0)).view(np.uint8)
        data = values.reshape(-1, width).T.tobytes()
        return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)

    columns = {name: pa.array([small(cell, kind) for cell in packed.column(name)], pa.binary())
               for name, kind in kinds.items()}
    names = names or tuple(kinds)
    return pa.RecordBatch.from_arrays(
        [packed.column("bucket"), *(columns.get(n, pa.nulls(len(packed), pa.binary())) for n in names)],
        ["bucket", *names])


def unshrink(table: pa.Table, column: str, kind) -> np.ndarray:
    """All entries of one column that ``shrink`` made, in row order."""
    parts, width = [np.empty(0, kind)], np.dtype(kind).itemsize
    for cell in table.column(column).drop_null():
        data = cell.as_buffer()
        size = int.from_bytes(data[:8], "little")
        plain = np.frombuffer(pa.decompress(data[8:], size, "zstd"), np.uint8).reshape(width, -1).T
        values = np.ascontiguousarray(plain).reshape(-1)
        parts.append((np.cumsum(values.view(np.uint64), dtype=np.uint64) if kind is np.uint64
                      else values).view(kind))
    return np.concatenate(parts)
