"""Executor-side steps of the Jaccard join: summarizing shingle sets and matching queries against groups."""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from propgraph.llm.batches import offsets, parent_indices
from propgraph.llm.shingles import CountedSet

SET_SCHEMA = (
    "node bigint, text_key binary, copies bigint, size bigint, n_probes int, n_leads int, signature bigint, "
    "tokens array<bigint>"
)
LINK_SCHEMA = "node bigint, leader bigint, n_links bigint"

# Overlaps are computed by multiplying binary incidence matrices, this many columns of the token union at a time.
_COLUMNS = 8192
_NO_NODE = np.iinfo(np.int64).max


class _Members(NamedTuple):
    """The token sets of one group. ``tokens[i]`` belongs to the member at index ``holders[i]``."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    holders: np.ndarray


def describe_sets(
    threshold: Fraction, chunk: pa.Table, sets: Iterator[CountedSet]
) -> pa.Table:
    """Build one ``SET_SCHEMA`` row for each text in a chunk.

    Shingles unique to one text cannot be in any intersection, so ``tokens`` holds only shared shingles, rarest
    first. It is null if there are too few for any match. Prefix filtering (Xiao et al., 2008): if two sets match,
    one of the first ``n_leads`` tokens of the smaller set is among the first ``n_probes`` of the other.

    The ``signature`` is a MinHash over tokens of near-median frequency. It is not determined by boilerplate
    or by the edits in a single near-duplicate, so a cluster of near-duplicates has few distinct signatures.
    """
    equal_size_overlap = 2 * threshold / (1 + threshold)
    sizes = []
    n_probes = []
    n_leads = []
    signatures = []
    tokens = []
    for shingles, counts in sets:
        size = len(shingles)
        n_shared = np.count_nonzero(counts > 1)
        sizes.append(size)
        for prefix_lengths, min_overlap_ratio in (
            (n_probes, threshold),
            (n_leads, equal_size_overlap),
        ):
            prefix_lengths.append(
                max(0, n_shared + 1 - max(1, ceil(min_overlap_ratio * size)))
            )
        signature = shared_tokens = None
        if n_probes[-1]:
            rarest_first = np.argsort(counts, kind="stable")[size - n_shared :]
            shared_tokens = shingles[rarest_first].view(np.int64)
            counts = counts[rarest_first]
            median = counts[len(counts) // 2]
            signature = shared_tokens[
                (2 * counts >= median) & (counts <= 2 * median)
            ].min()
        signatures.append(signature)
        tokens.append(shared_tokens)
    return pa.table(
        {
            **{name: chunk[name] for name in ("node", "text_key", "copies")},
            "size": pa.array(sizes, pa.int64()),
            "n_probes": pa.array(n_probes, pa.int32()),
            "n_leads": pa.array(n_leads, pa.int32()),
            "signature": pa.array(signatures, pa.int64()),
            "tokens": pa.array(tokens, pa.list_(pa.int64())),
        }
    )


def open_groups(
    threshold: Fraction, visits: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each row's ``queries`` with a group's ``members``, pruning queries that its ``union`` rules out.

    If ``queries`` is null, the members are compared with each other. Instead of pairs, each input row emits at
    most one ``LINK_SCHEMA`` row per set, with its smallest connected node id and its number of matching documents.
    """
    for batch in visits:
        links = []
        for queries, members, union in zip(
            batch["queries"], batch["members"], batch["union"]
        ):
            group = _read_members(members)
            links += _match_queries(
                _read_members(queries) if queries.is_valid else group,
                group,
                union,
                threshold,
            )
        if links:
            yield pa.record_batch(
                list(map(np.concatenate, zip(*links))), ["node", "leader", "n_links"]
            )


def _read_members(members: pa.ListScalar) -> _Members:
    nodes, copies, sizes, tokens = members.values.flatten()
    member_indices = parent_indices(offsets(tokens.value_lengths().to_numpy()))
    return _Members(
        nodes.to_numpy(),
        copies.to_numpy(),
        sizes.to_numpy(),
        tokens.flatten().to_numpy(),
        member_indices,
    )


def _match_queries(
    queries: _Members, group: _Members, token_union: pa.ListScalar, threshold: Fraction
) -> list[tuple]:
    union = token_union.values.to_numpy()
    union_indices = np.searchsorted(union, queries.tokens).clip(max=len(union) - 1)
    in_union = union[union_indices] == queries.tokens
    # A query's overlap with the union is an upper bound on its overlap with any member.
    max_overlaps = np.bincount(queries.holders[in_union], minlength=len(queries.nodes))
    is_candidate = (
        max_overlaps * threshold.denominator >= queries.sizes * threshold.numerator
    )
    if not is_candidate.any():
        return []

    token_mask = in_union & is_candidate[queries.holders]
    query_coords = (
        offsets(is_candidate)[queries.holders[token_mask]],
        union_indices[token_mask],
    )
    member_coords = group.holders, np.searchsorted(union, group.tokens)
    nodes = queries.nodes[is_candidate]
    copies = queries.copies[is_candidate]
    sizes = queries.sizes[is_candidate]
    overlaps = np.zeros((len(nodes), len(group.nodes)), np.int64)
    for start in range(0, len(union), _COLUMNS):
        columns = range(start, min(len(union), start + _COLUMNS))
        product = (
            _incidence_matrix(*query_coords, len(nodes), columns)
            @ _incidence_matrix(*member_coords, len(group.nodes), columns).T
        )
        overlaps += product.astype(np.int64)

    union_sizes = sizes[:, None] + group.sizes - overlaps
    adjacency = (
        overlaps * threshold.denominator >= union_sizes * threshold.numerator
    ) & (nodes[:, None] != group.nodes)
    query_leaders, member_leaders = _component_leaders(adjacency, nodes, group.nodes)
    sides = [(nodes, query_leaders, adjacency @ group.copies)]
    # In a self-join each link appears in both directions, so count links on one side only.
    sides.append(
        (group.nodes, member_leaders, (copies @ adjacency) * (queries is not group))
    )
    return [
        tuple(values[adjacency.any(axis)] for values in side)
        for side, axis in zip(sides, (1, 0))
    ]


def _incidence_matrix(
    row_indices: np.ndarray, col_indices: np.ndarray, n_rows: int, columns: range
) -> np.ndarray:
    in_range = (col_indices >= columns.start) & (col_indices < columns.stop)
    matrix = np.zeros((n_rows, len(columns)), np.float32)
    matrix[row_indices[in_range], col_indices[in_range] - columns.start] = 1
    return matrix


def _component_leaders(
    adjacency: np.ndarray, row_labels: np.ndarray, col_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of an adjacency matrix with the smallest node id in its connected component."""
    while True:
        row_labels = np.minimum(
            row_labels, np.where(adjacency, col_labels, _NO_NODE).min(axis=1)
        )
        new_col_labels = np.minimum(
            col_labels, np.where(adjacency, row_labels[:, None], _NO_NODE).min(axis=0)
        )
        if np.array_equal(new_col_labels, col_labels):
            return row_labels, col_labels
        col_labels = new_col_labels
