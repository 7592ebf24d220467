"""Executor-side steps of substring deduplication: anchoring suffixes, sorting them, and removing spans.

A suffix's window is its first ``depth`` bytes. Its anchor is a substring of the window selected by content
alone (a minimizer), so equal windows have equal anchors at equal offsets. Adjacent suffixes usually share
the same anchor; they form a run, which is stored as one row.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from propgraph.llm.batches import (
    to_object_array,
    offsets,
    parent_indices,
    run_bounds,
    slice_by_bytes,
)

RUN_SCHEMA = "text_key binary, start int, n_suffixes int, anchor_at int, anchor bigint, digest binary, times int"
PIECE_SCHEMA = "text_key binary, start int, anchor_at int, anchor bigint, data binary"
SPAN_SCHEMA = "text_key binary, start int, end int"

# An anchor starts at the position where the hash of this many bytes is smallest.
RANK_BYTES = 8
DIGIT_BYTES = 40

_SUFFIX_BATCH_SIZE = 1 << 18
_RUN_BATCH_SIZE = 1 << 16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def find_runs(
    depth: int, anchor_bytes: int, pieces: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs in each piece of text as ``RUN_SCHEMA`` batches.

    A run's ``digest`` is a hash of all the bytes its windows cover. Consecutive identical runs, which occur
    in periodic text, are collapsed into one row with their count in ``times``.
    """
    for batch in pieces:
        records = zip(
            to_object_array(batch["text_key"]),
            batch["start"].to_pylist(),
            batch["data"],
        )
        rows = (
            (key, piece_start + start, *run)
            for key, piece_start, data in records
            for start, *run in _iter_run_records(
                memoryview(data.as_buffer()), depth, anchor_bytes
            )
        )
        while batch_rows := list(islice(rows, _RUN_BATCH_SIZE)):
            yield _build_run_batch(batch_rows)


def cut_runs(depth: int, texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the bytes covered by each text's ``runs`` as ``PIECE_SCHEMA`` batches."""
    for batch in texts:
        for row_slice in slice_by_bytes(batch["data"]):
            runs, data = batch["runs"][row_slice], to_object_array(
                batch["data"][row_slice]
            )
            text_indices = parent_indices(offsets(runs.value_lengths().to_numpy()))
            starts, n_suffixes, anchor_at, anchors = runs.flatten().flatten()
            ends = starts.to_numpy() + n_suffixes.to_numpy() + (depth - 1)
            byte_ranges = zip(
                text_indices.tolist(), starts.to_numpy().tolist(), ends.tolist()
            )
            substrings = pa.array(
                [data[text_idx][start:end] for text_idx, start, end in byte_ranges],
                pa.binary(),
            )
            yield pa.record_batch(
                [
                    batch["text_key"][row_slice].take(text_indices),
                    starts,
                    anchor_at,
                    anchors,
                    substrings,
                ],
                ["text_key", "start", "anchor_at", "anchor", "data"],
            )


def sort_bucket(depth: int, pieces: pa.Table) -> pa.Table:
    """Return ``SPAN_SCHEMA`` rows covering a bucket's repeated windows. It must hold all pieces for its anchors."""
    sizes = pc.binary_length(pieces["data"]).to_numpy()
    suffix_bounds = offsets(sizes - (depth - 1))
    piece_indices = parent_indices(suffix_bounds)
    local_offsets = np.arange(len(piece_indices)) - suffix_bounds[piece_indices]
    suffixes = offsets(sizes)[piece_indices] + local_offsets
    _, anchor_codes = np.unique(pieces["anchor"].to_numpy(), return_inverse=True)
    first_digits = (anchor_codes * depth + pieces["anchor_at"].to_numpy())[
        piece_indices
    ] - local_offsets

    data = b"".join(to_object_array(pieces["data"]))
    is_repeated = np.zeros(len(data), bool)
    is_repeated[repeated_suffixes(data, suffixes, first_digits, depth)] = True
    repeat_indices = np.flatnonzero(is_repeated[suffixes])
    span_bounds = run_bounds(suffixes[repeat_indices] - np.arange(len(repeat_indices)))
    first_indices = repeat_indices[span_bounds[:-1]]
    starts = (
        pieces["start"].to_numpy()[piece_indices[first_indices]]
        + local_offsets[first_indices]
    )
    ends = starts + np.diff(span_bounds) + (depth - 1)
    keys = pieces["text_key"].take(piece_indices[first_indices])
    return pa.table(
        {
            "text_key": keys,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


def repeated_suffixes(
    data: bytes, suffixes: np.ndarray, first_digits: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes that share both their first digit and their first ``depth`` bytes with another suffix.

    Uses a most-significant-digit radix sort that stops at ``depth``. Each pass splits the groups of tied
    suffixes by their next ``DIGIT_BYTES`` bytes. Singleton groups need no further sorting and are dropped,
    so the groups that remain at the end are the repeated windows.
    """
    order = np.argsort(first_digits, kind="stable")
    suffixes, sizes = _drop_singleton_groups(
        suffixes[order], run_bounds(first_digits[order])
    )
    for byte_offset in range(0, depth, DIGIT_BYTES):
        width = min(DIGIT_BYTES, depth - byte_offset)
        digits = _sliding_view(data, np.dtype(f"S{width}"))[suffixes + byte_offset]
        bounds = offsets(sizes)
        group_ids = parent_indices(bounds)
        is_boundary = np.zeros(len(suffixes) + 1, bool)
        is_boundary[1:-1] = (digits[1:] != digits[:-1]) & (
            group_ids[1:] == group_ids[:-1]
        )

        # No need to sort groups whose digits are all equal, or pairs, which split the same way in either order.
        is_mixed = np.zeros(len(sizes), bool)
        is_mixed[group_ids[is_boundary[:-1]]] = True
        indices = np.flatnonzero((is_mixed & (sizes > 2))[group_ids])
        order = indices[np.lexsort((digits[indices], group_ids[indices]))]
        suffixes[indices] = suffixes[order]
        is_boundary[indices[1:]] = digits[order[1:]] != digits[order[:-1]]

        is_boundary[bounds] = True
        suffixes, sizes = _drop_singleton_groups(suffixes, np.flatnonzero(is_boundary))
    return suffixes


def remove_spans(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's sorted ``spans`` where they overlap or touch, and yield them with the remaining bytes."""
    for batch in texts:
        for row_slice in slice_by_bytes(batch["data"]):
            rows = batch[row_slice]
            merged = [_merge(spans) for spans in rows["spans"]]
            cleaned = [
                _remove_spans(data, spans)
                for data, spans in zip(to_object_array(rows["data"]), merged)
            ]
            n_bytes = pc.binary_length(rows["data"]).cast(pa.int64())
            yield pa.record_batch(
                [
                    rows["id"],
                    n_bytes,
                    pa.array(merged, _SPAN_LIST_TYPE),
                    pa.array(cleaned, pa.binary()),
                ],
                ["id", "n_bytes", "spans", "kept"],
            )


def _sliding_view(data: bytes | memoryview, dtype: np.dtype) -> np.ndarray:
    """Return a zero-copy view of the overlapping ``dtype`` values that start at each byte."""
    return np.ndarray(len(data) - dtype.itemsize + 1, dtype, data, strides=(1,))


def _iter_runs(
    data: memoryview, depth: int, anchor_bytes: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start offset, suffix count and anchor position of each run."""
    n_candidates = depth - anchor_bytes + 1
    for start in range(0, len(data) - depth + 1, _SUFFIX_BATCH_SIZE):
        n_positions = (
            min(_SUFFIX_BATCH_SIZE, len(data) - depth + 1 - start) + n_candidates - 1
        )
        hashes = (
            _sliding_view(data, np.dtype(f"<u{RANK_BYTES}"))[
                start : start + n_positions
            ]
            * _ODD_MULTIPLIER
        )
        # Pack the position into the lower 32 bits, so the minimum carries its position and ties go to the earliest.
        minima = (hashes >> 32 << 32) | np.arange(
            start, start + n_positions, dtype=np.uint64
        )
        n_covered = 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            minima = np.minimum(minima[:-step], minima[step:])
            n_covered += step
        bounds = run_bounds(minima)
        yield from zip(
            (bounds[:-1] + start).tolist(),
            np.diff(bounds).tolist(),
            (minima[bounds[:-1]] % 2**32).tolist(),
        )


def _iter_run_records(
    data: memoryview, depth: int, anchor_bytes: int
) -> Iterator[tuple]:
    def hash_run(run: tuple[int, int, int]) -> bytes:
        return sha256(data[run[0] : run[0] + run[1] + depth - 1]).digest()[:16]

    for digest, identical_runs in groupby(
        _iter_runs(data, depth, anchor_bytes), hash_run
    ):
        start, n_suffixes, anchor_at = next(identical_runs)
        anchor = (
            xxhash.xxh3_64_intdigest(data[anchor_at : anchor_at + anchor_bytes]) >> 1
        )
        yield start, n_suffixes, anchor_at - start, anchor, digest, 1 + sum(
            1 for _ in identical_runs
        )


def _build_run_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {
        "text_key": pa.binary(),
        **dict.fromkeys(("start", "n_suffixes", "anchor_at"), pa.int32()),
        "anchor": pa.int64(),
        "digest": pa.binary(),
        "times": pa.int32(),
    }
    return pa.record_batch(
        [pa.array(values, dtype) for values, dtype in zip(zip(*rows), types.values())],
        list(types),
    )


def _drop_singleton_groups(
    suffixes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes in groups of two or more, and the sizes of those groups."""
    sizes = np.diff(bounds)
    return suffixes[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]


def _merge(spans: pa.ListScalar) -> list[tuple[int, int]]:
    if not spans.is_valid:
        return []
    starts, ends = (values.to_numpy() for values in spans.values.flatten())
    max_ends = np.maximum.accumulate(ends)
    breaks = np.flatnonzero(starts[1:] > max_ends[:-1])
    return list(
        zip(
            starts[np.append(0, breaks + 1)].tolist(),
            max_ends[np.append(breaks, -1)].tolist(),
        )
    )


def _remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    return b"".join(
        data[left[1] : right[0]]
        for left, right in pairwise([(0, 0), *spans, (len(data), len(data))])
    )
