"""NumPy helpers for the work inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier that mixes well: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A cheap 64-bit hash of each non-empty span of ``text``, from its length and its first and last eight bytes."""
    eight_bytes = np.ndarray(len(text) + 9, "<u8", text.join([bytes(8)] * 2), strides=1)
    sizes = (ends - starts).astype(np.uint64)
    surplus = 64 - 8 * np.minimum(sizes, 8)
    heads = eight_bytes[8:][starts] << surplus
    tails = eight_bytes[ends] >> surplus
    return (
        (tails * HASH_MULTIPLIER + sizes ^ heads).byteswap() * HASH_MULTIPLIER
    ).byteswap()


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """True at each place of sorted ``keys`` where any of them differs from the place before."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def stable_argsort(*keys: np.ndarray) -> np.ndarray:
    """The order that sorts by unsigned ``keys``, the first one first. NumPy sorts their 16-bit digits by radix."""
    digits = (
        np.ascontiguousarray(key).view("<u2").reshape(-1, key.itemsize // 2).T.copy()
        for key in reversed(keys)
    )
    return np.lexsort([digit for of_key in digits for digit in of_key])


def code_points(text: str) -> np.ndarray:
    """The characters of ``text`` as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1. A row of zeros stays as it is."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths == 0, 1, lengths)


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, filled up to ``width`` with zeros."""
    values = pc.list_flatten(lists).to_numpy()
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def as_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def decode_utf8(texts: pa.Array) -> list[str]:
    """UTF-8 bytes as Python strings. Broken sequences become U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Equally long arrays as the fields of one."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
