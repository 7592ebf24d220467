"""Node embeddings whose cosine similarity reflects proximity in the graph."""

import sys
from collections.abc import Callable, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    lit,
    xxhash64,
)
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from propgraph.algorithms.blocks import BLOCK_ARCS, partition_into_blocks, holding
from propgraph.algorithms.iteration import CHECKPOINT_INTERVAL
from propgraph.operators.frames import conform_to_schema, create_local_df, union_all
from propgraph.workspace import materialize

# Per-hop message to a block: a node's ``vector`` of packed floats, or a hub's neighbour ``sums``.
_MESSAGE_SCHEMA = "block int, hop int, node_id {}, vector binary, sums array<double>"

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def embed_nodes(
    arcs: DataFrame,
    dimensions: int = 32,
    hops: int = 4,
    seed: int = 0,
    *,
    keep: Sequence[str] = (),
    side: Column | None = None,
    block_arcs: int = BLOCK_ARCS,
) -> DataFrame:
    """Compute and materialize a unit-length ``embedding`` for each ``node_id`` in an undirected graph.

    Uses iterative random projection (Chen et al., 2019): vectors are initialized with random signs and repeatedly
    replaced by the normalized sum of their neighbours' vectors, down-weighting high-degree neighbours. The last two
    iterations are summed so that both sides of a bipartite graph share one embedding space.

    Sums are computed within blocks of nearby nodes. A vector is shuffled only to other blocks that contain
    a neighbour, once per block, and a hub receives one partial sum from each block.

    The ``keep`` columns are attributes of an arc's ``src``; a node gets one row per distinct combination of values.
    ``side`` and ``block_arcs`` are passed to ``partition_into_blocks`` and affect only performance.
    """
    if hops < 2:
        raise ValueError("An embedding takes at least two hops")
    blocks = partition_into_blocks(arcs, keep, side, block_arcs)
    message_schema = _MESSAGE_SCHEMA.format(arcs.schema["src"].dataType.simpleString())
    sign_columns = {
        f"{endpoint}_signs_{word}": xxhash64(endpoint, lit(seed), lit(word))
        for endpoint in ("src", "dst")
        for word in range(ceil(dimensions / 64))
    }
    block_contents, inboxes = blocks.deliver(blocks.contents(arcs), **sign_columns), []

    def apply_per_block(
        func: Callable[[_Block], pa.Table], hop: int, schema: StructType | str
    ) -> DataFrame:
        def process_block(contents: pa.Table, inbox: pa.Table) -> pa.Table:
            block_id = contents["block"][0].as_py()
            return func(
                _Block(
                    block_id,
                    _flatten_to_table(contents["parcel"]),
                    _flatten_to_table(inbox["parcel"]),
                    dimensions,
                    hop,
                )
            )

        inbox = union_all(
            inboxes
            or [blocks.deliver(create_local_df(arcs.sparkSession, [], message_schema))]
        )
        return (
            block_contents.groupBy("block")
            .cogroup(inbox.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    with holding() as persist:
        persist(block_contents)
        for hop in range(1, hops + 1):
            sent = apply_per_block(
                _Block.messages if hop < hops else _Block.hub_sums, hop, message_schema
            )
            is_partial_sum = col("sums").isNotNull().alias("is_part")
            # Each hop's query plan includes all previous hops, so materialize periodically to truncate the lineage.
            received = persist(
                blocks.deliver(
                    sent if hop % CHECKPOINT_INTERVAL else materialize(sent),
                    is_partial_sum,
                )
            )
            hub_totals = materialize(
                _aggregate_hub_sums(
                    received.filter("is_part").select("block", inline("parcel")),
                    dimensions,
                )
            )
            inboxes += [
                received.filter(~col("is_part")),
                blocks.deliver(conform_to_schema(hub_totals, message_schema)),
            ]
        node_schema = blocks.nodes.schema["rows"].dataType.elementType
        schema = StructType(
            [*node_schema, StructField("embedding", ArrayType(FloatType()))]
        )
        return materialize(apply_per_block(_Block.embeddings, hops, schema))


def _aggregate_hub_sums(partial_sums: DataFrame, dimensions: int) -> DataFrame:
    """Aggregate each hub's partial ``sums`` and emit the total for every contributing block."""
    sums = array(*(F.sum(col("sums")[dim]) for dim in range(dimensions)))
    totals = partial_sums.groupBy("hop", "node_id").agg(
        collect_list("block").alias("block"), sums.alias("sums")
    )
    return totals.withColumn("block", explode("block"))


class _Block:
    """The state of one block after ``hop`` hops. Matrices have shape (dimensions, nodes).

    Earlier hops are recomputed from the received messages to avoid shuffling the block's own vectors.
    """

    def __init__(
        self,
        block_id: int,
        contents: pa.Table,
        inbox: pa.Table,
        dimensions: int,
        hop: int,
    ):
        self.number, self.hop = block_id, hop
        edges = contents.filter(contents["dst"].is_valid())
        self.own = contents.filter(contents["dst"].is_null())

        def concat_endpoint_columns(suffix: str) -> pa.Array:
            src, dst = f"src{suffix}", f"dst{suffix}"
            return pa.concat_arrays(
                [*edges[src].chunks, *edges[dst].chunks, *self.own[src].chunks]
            )

        encoded = concat_endpoint_columns("").dictionary_encode()
        self.ids = encoded.dictionary
        node_indices = encoded.indices.to_numpy().astype(np.int64)
        first_occurrences = np.unique(node_indices, return_index=True)[1]
        self.homes = concat_endpoint_columns("_home").to_numpy()[first_occurrences]
        src_idx = node_indices[: len(edges)]
        dst_idx = node_indices[len(edges) : 2 * len(edges)]
        self.src = np.append(src_idx, dst_idx[src_idx != dst_idx])
        self.dst = np.append(dst_idx, src_idx[src_idx != dst_idx])

        weights = 1 / np.sqrt(
            concat_endpoint_columns("_degree").to_numpy()[first_occurrences]
        )
        sign_words = [
            concat_endpoint_columns(f"_signs_{word}").to_numpy()[first_occurrences]
            for word in range(ceil(dimensions / 64))
        ]
        self.layer = np.array(
            [
                (sign_words[dim // 64] >> dim % 64 & 1) * 2 - 1
                for dim in range(dimensions)
            ]
        )
        for current_hop in range(1, hop + 1):
            self.sums = np.zeros(self.layer.shape)
            for sums, values in zip(self.sums, self.layer):
                sums += np.bincount(
                    self.dst, (values * weights)[self.src], len(first_occurrences)
                )
            received = inbox.filter(pc.equal(inbox["hop"], current_hop))
            hubs = received.filter(received["sums"].is_valid())
            non_hubs = received.filter(received["sums"].is_null())
            self._take_over(
                self.sums, hubs["node_id"], pc.list_flatten(hubs["sums"]).to_numpy()
            )
            self.earlier, self.layer = self.layer, _l2_normalize(self.sums)
            self._take_over(
                self.layer,
                non_hubs["node_id"],
                _deserialize_vectors(non_hubs["vector"]),
            )

    def hub_sums(self) -> pa.Table:
        """Return this block's partial sums for each hub that it references."""
        hubs = np.flatnonzero(self.homes < 0)
        return self._addressed(
            np.full(len(hubs), self.number),
            hubs,
            sums=_matrix_to_lists(self.sums[:, hubs]),
        )

    def messages(self) -> pa.Table:
        """Return ``hub_sums`` plus each local node's vector, addressed to every other block that owns a neighbour."""
        targets = self.homes[self.dst].astype(np.int64)
        is_outbound = (
            (self.homes[self.src] == self.number)
            & (targets != self.number)
            & (targets >= 0)
        )
        targets, senders = np.divmod(
            np.unique(targets[is_outbound] * len(self.ids) + self.src[is_outbound]),
            len(self.ids),
        )
        vectors = self._addressed(
            targets, senders, vector=_serialize_vectors(self.layer[:, senders])
        )
        return pa.concat_tables([self.hub_sums(), vectors])

    def embeddings(self) -> pa.Table:
        """Return the local node rows, with the normalized sum of their last two vectors as ``embedding``."""
        rows = _flatten_to_table(self.own["rows"])
        node_indices = self._places(rows["node_id"])
        combined = _l2_normalize(
            self.earlier[:, node_indices].astype(np.float64)
            + self.layer[:, node_indices]
        )
        return rows.append_column("embedding", _matrix_to_lists(combined))

    def _places(self, ids: pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(ids, self.ids).to_numpy()

    def _take_over(
        self, matrix: np.ndarray, ids: pa.ChunkedArray, values: np.ndarray
    ) -> None:
        matrix[:, self._places(ids)] = values.reshape(-1, len(matrix)).T

    def _addressed(
        self, targets: np.ndarray, node_indices: np.ndarray, **payload: pa.Array
    ) -> pa.Table:
        n_rows = len(node_indices)
        header = {
            "block": targets.astype(np.int32),
            "hop": np.full(n_rows, self.hop, np.int32),
        }
        null_payload = {
            "vector": pa.nulls(n_rows, pa.binary()),
            "sums": pa.nulls(n_rows, pa.list_(pa.float64())),
        }
        return pa.table(
            {
                **header,
                "node_id": self.ids.take(node_indices),
                **null_payload,
                **payload,
            }
        )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return (
        matrix / np.maximum(np.sqrt(sum(values * values for values in matrix)), 1e-12)
    ).astype(np.float32)


def _flatten_to_table(lists: pa.ChunkedArray) -> pa.Table:
    """Flatten lists of structs into a single table."""
    return pa.Table.from_struct_array(lists.combine_chunks().flatten())


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert each matrix column to an Arrow list."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, len(matrix), dtype=np.int32), matrix.T.ravel()
    )


def _serialize_vectors(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix column to bytes, which Spark copies in bulk rather than element by element."""
    packed_type = pa.binary(len(matrix) * matrix.itemsize)
    data = pa.py_buffer(matrix.T.tobytes())
    return pa.Array.from_buffers(packed_type, matrix.shape[1], [None, data]).cast(
        pa.binary()
    )


def _deserialize_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_numpy()), np.float32)
