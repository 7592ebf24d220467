"""Array utilities for processing Arrow batches inside Spark tasks."""

import ctypes
import os
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-word arrays use many times more memory than the source text, so batches are processed in slices.
SLICE_BYTES = 2 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of non-null texts, each at most ``max_bytes`` long excluding its first text.

    Unused memory is released after the last slice has been processed.
    """
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    for start, end in pairwise(run_bounds(end_offsets // max_bytes).tolist()):
        yield slice(start, end)
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Workers outlive tasks and would otherwise retain each allocator's peak usage."""
    pa.default_memory_pool().release_unused()
    if os.name == "posix" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def dictionary_encode_words(split_texts: pa.ListArray) -> EncodedWords:
    """Dictionary-encode the tokens of split texts, skipping empty tokens."""
    tokens = split_texts.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    bounds = offsets(is_word)[offsets(split_texts.value_lengths().to_numpy())]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def to_object_array(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert string or binary values to a NumPy object array. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets in ``bounds``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def pack_arrays(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment delimited by ``bounds`` into a binary value, which Spark transfers without decoding."""
    byte_offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def unpack_arrays(packed: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack binary values produced by ``pack_arrays`` into a single flat array."""
    return np.frombuffer(b"".join(to_object_array(packed)), dtype)
