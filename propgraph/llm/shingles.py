"""Word shingles and their document frequencies across a corpus.

Counting with one row per shingle would shuffle many times the corpus size, so texts are hash-partitioned into
chunks instead. Each chunk pre-aggregates its shingle counts and sends one packed row to each hash bucket. Each
bucket sums the counts and returns totals only for shingles that appear in multiple texts. Even a shingle that
appears in a third of all texts costs just one entry per chunk.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from propgraph.llm.batches import (
    dictionary_encode_words,
    to_object_array,
    offsets,
    pack_arrays,
    release_memory,
    run_bounds,
    slice_by_bytes,
    unpack_arrays,
)
from propgraph.llm.corpus import group_one_per_partition
from propgraph.session import get_shuffle_partitions

CHUNK_BYTES = 8 << 20

# A text's distinct shingles and the document frequency of each.
CountedSet = tuple[np.ndarray, np.ndarray]

_MESSAGE_SCHEMA = "chunk int, bucket int, keys binary, counts binary"
_PACKED_DTYPE = np.dtype("<u4")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``width``
    words produces one shingle, and a text with no words produces none.
    """
    for row_slice in slice_by_bytes(texts):
        words = dictionary_encode_words(
            pc.ascii_split_whitespace(pc.ascii_lower(texts[row_slice]))
        )
        vocabulary = to_object_array(words.distinct.cast(pa.binary()))
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[words.codes]
        shingles = _hash_shingles(hashes, width)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= width:
                text_shingles = np.sort(shingles[start : end - width + 1])
                yield text_shingles[run_bounds(text_shingles)[:-1]]
            else:
                yield _hash_shingles(hashes[start:end], max(1, end - start))


def map_counted_sets(
    texts: DataFrame,
    n_bytes: int,
    width: int,
    func: Callable[[pa.Table, Iterator[CountedSet]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each chunk of rows and its counted shingle sets. Values of ``text`` must be distinct.

    Counts are keyed by a truncated hash, so collisions may inflate them. A count is never too low, and
    every text sees the same count for a given shingle.
    """
    n_chunks = max(get_shuffle_partitions(texts.sparkSession), n_bytes // CHUNK_BYTES)

    def count_shingles(chunk: pa.Table) -> pa.Table:
        shingles = np.concatenate(
            list(shingle_sets(chunk["text"].combine_chunks(), width))
        )
        keys, counts = np.unique(
            _to_bucket_keys(shingles, n_chunks), return_counts=True
        )
        bounds = run_bounds(keys >> 32)
        buckets = (keys[bounds[:-1]] >> 32).astype(np.int32)
        return _build_messages(
            np.full_like(buckets, chunk["chunk"][0].as_py()),
            buckets,
            keys,
            counts,
            bounds,
        )

    def map_chunk(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        sets = shingle_sets(chunk["text"].combine_chunks(), width)
        result = func(chunk, _with_counts(sets, totals, n_chunks))
        release_memory()
        return result

    chunks = texts.withColumn(
        "chunk", pmod(xxhash64("text"), lit(n_chunks)).cast("int")
    )
    partial_counts = group_one_per_partition(chunks, "chunk", n_chunks).applyInArrow(
        count_shingles, _MESSAGE_SCHEMA
    )
    totals = group_one_per_partition(partial_counts, "bucket", n_chunks).applyInArrow(
        _aggregate_bucket_counts, _MESSAGE_SCHEMA
    )
    cogrouped = group_one_per_partition(chunks, "chunk", n_chunks).cogroup(
        group_one_per_partition(totals, "chunk", n_chunks)
    )
    return cogrouped.applyInArrow(map_chunk, schema)


def _hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` word hashes into one shingle hash."""
    combined = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for shift in range(width):
        combined ^= hashes[shift : shift + len(combined)]
        combined *= _ODD_MULTIPLIER
        combined ^= combined >> 29
    return combined


def _to_bucket_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Replace the upper 32 bits of each hash with its bucket id."""
    return ((shingles >> 32) * n_buckets >> 32 << 32) | (shingles & 0xFFFFFFFF)


def _build_messages(
    chunks: np.ndarray,
    buckets: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    bounds: np.ndarray,
) -> pa.Table:
    counts = np.minimum(counts, np.iinfo(_PACKED_DTYPE).max)
    packed = {
        "keys": pack_arrays(keys.astype(_PACKED_DTYPE), bounds),
        "counts": pack_arrays(counts.astype(_PACKED_DTYPE), bounds),
    }
    return pa.table({"chunk": chunks, "bucket": buckets, **packed}).filter(
        np.diff(bounds) > 0
    )


def _count_entries(messages: pa.Table) -> np.ndarray:
    return pc.binary_length(messages["keys"]).to_numpy() // _PACKED_DTYPE.itemsize


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return, per chunk, the totals of its keys that appear in multiple texts."""
    _, codes = np.unique(
        unpack_arrays(bucket["keys"], _PACKED_DTYPE), return_inverse=True
    )
    totals = np.bincount(codes, unpack_arrays(bucket["counts"], _PACKED_DTYPE))[codes]
    is_shared = totals > 1
    bounds = offsets(is_shared)[offsets(_count_entries(bucket))]
    keys = unpack_arrays(bucket["keys"], _PACKED_DTYPE)[is_shared]
    return _build_messages(
        bucket["chunk"].to_numpy(),
        bucket["bucket"].to_numpy(),
        keys,
        totals[is_shared],
        bounds,
    )


def _with_counts(
    sets: Iterator[np.ndarray], totals: pa.Table, n_buckets: int
) -> Iterator[CountedSet]:
    totals = totals.sort_by("bucket")
    buckets = np.repeat(
        totals["bucket"].to_numpy().astype(np.uint64), _count_entries(totals)
    )
    # Append a sentinel larger than every key so that searchsorted always returns a valid index.
    keys = np.append(
        buckets << 32 | unpack_arrays(totals["keys"], _PACKED_DTYPE), ~np.uint64(0)
    )
    counts = np.append(unpack_arrays(totals["counts"], _PACKED_DTYPE), 1)
    for shingles in sets:
        lookup_keys = _to_bucket_keys(shingles, n_buckets)
        indices = np.searchsorted(keys, lookup_keys)
        yield shingles, np.where(keys[indices] == lookup_keys, counts[indices], 1)
