"""Block-partitioned adjacency lists for iterative algorithms that update one value per vertex.

Vertices are hash-partitioned into *blocks* with a bounded number of arcs (directed edges). The arcs
are shuffled only once. In each iteration, a block sends every other block a *packet*: the values of
its vertices that have a neighbour there, in vertex order. Because the graph is undirected, both
blocks can derive that vertex list from their own arcs, so packets need no vertex IDs.

A hub's block does not store the hub's arcs to non-hub vertices. Instead, the blocks of those
vertices pre-aggregate their messages to the hub and send them in the packet's ``notes`` column.
"""

import sys
from collections.abc import Callable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.skew import HotKeys
from tallyard.settings import Settings, get_task_slots

# Pickle this module's functions by value so that executors do not need to import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARCS_PER_BLOCK = 1 << 20

PACKET_SCHEMA = "block int, source int, values binary, notes binary"

# Sentinel source ID for the packet that carries a block's own values to the next iteration.
SELF_SOURCE = -1


class Messages(NamedTuple):
    """Values addressed by receiver index. A combined message has the sum of its inputs' weights."""

    receivers: np.ndarray
    values: np.ndarray
    weights: np.ndarray


Update = Callable[[np.ndarray, Messages], np.ndarray]
Combine = Callable[[Messages], Messages]


class Adjacency:
    """A graph's ``n_arcs`` materialized ``arcs`` in blocks, cached when used as a context manager.

    Each edge must appear in both directions, as ``vertex`` and ``neighbour``. Weights default to 1
    if there is no ``weight`` column.
    """

    def __init__(self, arcs: DataFrame, n_arcs: int, hubs: HotKeys):
        spark = arcs.sparkSession
        min_blocks = min(
            n_arcs // Settings.of(spark).hot_key_rows + 1, get_task_slots(spark)
        )
        self.n_blocks = n_blocks = max(min_blocks, ceil(n_arcs / ARCS_PER_BLOCK))
        self._id_type = dict(arcs.dtypes)["vertex"]

        is_hub = hubs.holds(["vertex"])
        neighbour_is_hub = hubs.holds(["neighbour"])
        block_columns = {
            "block": self._block_of("vertex"),
            "source": self._block_of("neighbour"),
        }
        arcs = arcs.withColumns({**block_columns, "to_hub": neighbour_is_hub & ~is_hub})
        if hubs:
            is_hub_to_non_hub = is_hub & ~neighbour_is_hub
            hub_routes = (
                arcs.filter(is_hub_to_non_hub)
                .select("vertex", *block_columns, "to_hub")
                .distinct()
            )
            arcs = arcs.filter(~is_hub_to_non_hub).unionByName(
                hub_routes, allowMissingColumns=True
            )
        binary_fields = ", ".join(f"{name} binary" for name in _AdjacencyBlock._fields)
        schema = f"block int, vertices array<{self._id_type}>, {binary_fields}"
        grouped = self._by_block(arcs).groupBy("block")
        blocks = grouped.applyInArrow(
            lambda table: _serialize_block(table, n_blocks), schema
        )
        self._blocks = self._by_block(blocks)

    def __enter__(self) -> "Adjacency":
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK).count()
        return self

    def __exit__(self, *error) -> None:
        self._blocks.unpersist()

    def iterate(
        self, values: DataFrame, update: Update, combine: Combine, steps: int
    ) -> DataFrame:
        """Return each ``vertex``, its final ``value`` and whether the last step ``changed`` it.

        ``values`` must have one row per vertex. ``update`` computes a block's new values from its
        old values and incoming messages. ``combine`` pre-aggregates messages to hubs. Its output
        must be sorted by receiver and give the same result when passed to ``update``.
        """
        value_type = dict(values.dtypes)["value"]
        dtype = np.dtype({"int": "<i4", "bigint": "<i8", "double": "<f8"}[value_type])

        def initialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row, block in _deserialize_blocks(batches):
                yield _build_packets(
                    row["block"].as_py(), block, row["inbox"].values.to_numpy(), combine
                )

        def run_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row, block in _deserialize_blocks(batches):
                new = update(*_read_packets(block, row["inbox"].as_py(), dtype)).astype(
                    dtype
                )
                yield _build_packets(row["block"].as_py(), block, new, combine)

        def run_final_step(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row, block in _deserialize_blocks(batches):
                old, messages = _read_packets(block, row["inbox"].as_py(), dtype)
                vertices = row["vertices"].values
                new = update(old, messages).astype(dtype)
                yield pa.record_batch(
                    {"vertex": vertices, "value": new, "changed": new != old}
                )

        ordered_values = F.sort_array(F.collect_list(F.struct("vertex", "value")))[
            "value"
        ]
        packets = (
            self._deliver(values, ordered_values)
            .drop("vertices")
            .mapInArrow(initialize, PACKET_SCHEMA)
        )
        inbox = F.collect_list(F.struct("source", "values", "notes"))
        for _ in range(steps - 1):
            packets = (
                self._deliver(packets, inbox)
                .drop("vertices")
                .mapInArrow(run_step, PACKET_SCHEMA)
            )
        schema = f"vertex {self._id_type}, value {value_type}, changed boolean"
        return self._deliver(packets, inbox).mapInArrow(run_final_step, schema)

    def _block_of(self, vertex_column: str) -> Column:
        return F.pmod(F.xxhash64(vertex_column), self.n_blocks).cast("int")

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.n_blocks, "block")

    def _deliver(self, df: DataFrame, inbox: Column) -> DataFrame:
        """Aggregate ``df`` by block (derived from ``vertex`` if absent) and join to the blocks."""
        if "block" not in df.columns:
            df = df.withColumn("block", self._block_of("vertex"))
        inboxes = self._by_block(df).groupBy("block").agg(inbox.alias("inbox"))
        return self._blocks.join(inboxes.hint("shuffle_hash"), "block")


class _AdjacencyBlock(NamedTuple):
    """A block's arcs sorted by vertex, with the number of arcs per vertex in ``degrees``.

    ``senders`` holds each arc's index into the incoming values, and ``exports`` the indices of the
    vertices whose values are sent. The bounds are per-block offsets into the outgoing and incoming
    values. ``hub_arcs`` holds the indices of the arcs from a non-hub vertex to a hub.
    """

    degrees: np.ndarray
    senders: np.ndarray
    weights: np.ndarray
    hub_arcs: np.ndarray
    exports: np.ndarray
    export_bounds: np.ndarray
    import_bounds: np.ndarray


def _serialize_block(arcs: pa.Table, n_blocks: int) -> pa.Table:
    """Serialize a block's arcs to one row. Arcs with a null neighbour only route a hub's value."""

    def dictionary_encode(ids: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
        unique_ids = ids.unique().sort()
        return unique_ids, pc.index_in(ids, unique_ids).to_numpy()

    vertices, vertex_indices = dictionary_encode(arcs["vertex"])
    sources = arcs["source"].to_numpy().astype(np.int64) << 32
    to_hub = arcs["to_hub"].to_numpy()
    exports = np.unique((sources | vertex_indices)[~to_hub])
    arc_indices = arcs["neighbour"].is_valid().to_numpy().nonzero()[0]
    arc_indices = arc_indices[vertex_indices[arc_indices].argsort()]
    _, neighbour_indices = dictionary_encode(arcs["neighbour"].take(arc_indices))
    imports, senders = np.unique(
        sources[arc_indices] | neighbour_indices, return_inverse=True
    )
    block_start_keys = np.arange(n_blocks + 1) << 32
    block = _AdjacencyBlock(
        degrees=np.bincount(vertex_indices[arc_indices], minlength=len(vertices)),
        senders=senders,
        weights=(
            arcs["weight"].take(arc_indices).to_numpy()
            if "weight" in arcs.column_names
            else [1]
        ),
        hub_arcs=to_hub[arc_indices].nonzero()[0],
        exports=exports & 0xFFFFFFFF,
        export_bounds=exports.searchsorted(block_start_keys),
        import_bounds=imports.searchsorted(block_start_keys),
    )
    serialized = {
        name: [np.asarray(v, _get_field_dtype(name)).tobytes()]
        for name, v in block._asdict().items()
    }
    vertex_list = pa.ListArray.from_arrays([0, len(vertices)], vertices)
    return pa.table({"block": arcs["block"][:1], "vertices": vertex_list, **serialized})


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, _AdjacencyBlock]]:
    for batch in batches:
        for row in batch.to_struct_array():
            block = _AdjacencyBlock(
                *(
                    np.frombuffer(row[f].as_buffer(), _get_field_dtype(f))
                    for f in _AdjacencyBlock._fields
                )
            )
            yield row, block._replace(
                weights=np.broadcast_to(block.weights, len(block.senders))
            )


def _get_field_dtype(field: str) -> str:
    return "<f8" if field == "weights" else "<i4"


def _get_hub_message_dtype(value_dtype: np.dtype) -> np.dtype:
    return np.dtype([("place", "<i4"), ("value", value_dtype), ("weight", "<f8")])


def _build_packets(
    block_id: int, block: _AdjacencyBlock, values: np.ndarray, combine: Combine
) -> pa.RecordBatch:
    """Build a block's packets. A hub is addressed by its index in the packet from its own block."""
    hub_arcs = block.hub_arcs
    sender_values = values[block.degrees.cumsum().searchsorted(hub_arcs, "right")]
    combined = combine(
        Messages(block.senders[hub_arcs], sender_values, block.weights[hub_arcs])
    )
    hub_messages = np.asarray(
        np.rec.fromarrays(combined, _get_hub_message_dtype(values.dtype))
    )
    message_bounds = hub_messages["place"].searchsorted(block.import_bounds)
    hub_messages["place"] -= block.import_bounds[:-1].repeat(np.diff(message_bounds))

    outgoing = np.split(values[block.exports], block.export_bounds[1:-1])
    packets = [(block_id, SELF_SOURCE, values.tobytes(), b"")]
    for target, (target_values, target_messages) in enumerate(
        zip(outgoing, np.split(hub_messages, message_bounds[1:-1]))
    ):
        if len(target_values) or len(target_messages):
            packets.append(
                (target, block_id, target_values.tobytes(), target_messages.tobytes())
            )
    field_types = {
        "block": pa.int32(),
        "source": pa.int32(),
        "values": pa.binary(),
        "notes": pa.binary(),
    }
    return pa.record_batch(
        list(map(list, zip(*packets))), schema=pa.schema(field_types)
    )


def _read_packets(
    block: _AdjacencyBlock, inbox: list[dict], dtype: np.dtype
) -> tuple[np.ndarray, Messages]:
    """Decode a block's inbox into its current values and the messages to its vertices."""
    self_packet, *packets = sorted(inbox, key=lambda packet: packet["source"])
    incoming = np.frombuffer(b"".join(packet["values"] for packet in packets), dtype)
    if len(incoming) != block.import_bounds[-1]:
        raise ValueError("the arcs must list each link both ways")
    receivers = np.arange(len(block.degrees)).repeat(block.degrees)
    parts = [Messages(receivers, incoming.take(block.senders), block.weights)]
    for packet in packets:
        if packet["notes"]:
            hub_messages = np.frombuffer(packet["notes"], _get_hub_message_dtype(dtype))
            hubs = block.exports[
                block.export_bounds[packet["source"]] + hub_messages["place"]
            ]
            parts.append(Messages(hubs, hub_messages["value"], hub_messages["weight"]))
    messages = Messages(*map(np.concatenate, zip(*parts))) if parts[1:] else parts[0]
    return np.frombuffer(self_packet["values"], dtype), messages
