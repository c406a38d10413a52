"""Serialize arrays to compressed bytes, which are far smaller than the equivalent rows."""

import struct

import numpy as np
import pyarrow as pa

# Header fields: dtype, row count, column count and number of delta-encoded columns.
_HEADER_FORMAT = "<3sIBB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_CODEC = "zstd"


def pack(array: np.ndarray, ascending: int = 0) -> bytes:
    """Byte-shuffle and compress ``array``.

    The first ``ascending`` columns are delta-encoded and should hold mostly ascending integers.
    """
    num_columns = array.shape[1] if array.ndim > 1 else 0
    rows = np.array(array, order="C").reshape(-1, max(num_columns, 1))
    if ascending:
        rows[1:, :ascending] = rows[1:, :ascending] - rows[:-1, :ascending]
    header = struct.pack(
        _HEADER_FORMAT, array.dtype.str.encode(), len(array), num_columns, ascending
    )
    return header + pa.compress(rows.view(np.uint8).T.ravel(), _CODEC, asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize the output of :func:`pack` into a new array."""
    dtype_name, num_rows, num_columns, ascending = struct.unpack_from(
        _HEADER_FORMAT, packed
    )
    array = np.empty((num_rows, max(num_columns, 1)), dtype_name.decode())
    rows = array.view(np.uint8)
    decompressed = pa.decompress(
        memoryview(packed)[_HEADER_BYTES:], array.nbytes, _CODEC
    )
    for offset, byte_plane in enumerate(
        np.frombuffer(decompressed, np.uint8).reshape(rows.T.shape)
    ):
        rows[:, offset] = byte_plane
    for column in array.T[:ascending]:
        column[:] = column.cumsum(dtype=array.dtype)
    return array if num_columns else array.ravel()


def pack_by_key(
    keys: np.ndarray, rows: np.ndarray, ascending: int = 0
) -> tuple[np.ndarray, pa.BinaryArray]:
    """Group ``rows`` by the sorted ``keys``; return the distinct keys and each group, packed."""
    starts = find_run_starts(keys)
    packed_groups = [pack(group, ascending) for group in np.split(rows, starts)[1:]]
    return keys[starts].astype(np.int32), pa.array(packed_groups, pa.binary())


def unpack_all(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Unpack the array in each row of ``column``."""
    return [unpack(packed) for packed in column.to_pylist()]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def make_single_row_table(**columns: object) -> pa.Table:
    """Build a single-row table from the given column values."""
    return pa.table({name: [value] for name, value in columns.items()})
