"""Join corpus-wide n-gram aggregates back to each document with a small shuffle.

Exploding a corpus into one row per n-gram, aggregating and joining back would shuffle dozens of
times its size. Instead, documents are grouped into blocks of a few megabytes. Each block
deduplicates its keys and sends them in compressed batches to nodes, each of which owns a key range.
Replies preserve the request order, so they do not need to include the keys.

Each sender's fan-out is bounded to keep batches large. When there are more blocks than that bound,
nodes partially aggregate their requests and forward them to the next level. A hot key that occurs
in every document therefore costs a node only one entry per sender.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_sequence_ids,
    run_offsets,
)

BLOCK_BYTES = 6 << 20
MOST_RECEIVERS = 2048

# Maps a block to its distinct keys (sorted, uniformly distributed over 64 bits) and value rows.
RequestFn = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
# Takes the offsets of each key's entries and the value rows; reduces each row to one value per key.
CombineFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Maps a block and the rows of aggregates for its keys to the block's output.
FinalizeFn = Callable[[pa.Table, np.ndarray], pa.Table]

_MESSAGE_SCHEMA = "sender bigint, receiver bigint, content binary"


def _pack(rows: np.ndarray) -> bytes:
    """Compress rows of 64-bit values, splitting them into byte planes for a better ratio."""
    planes = (
        np.ascontiguousarray(rows)
        .view(np.uint8)
        .reshape(len(rows), -1, 8)
        .swapaxes(1, 2)
    )
    return bytes([len(rows)]) + zstandard.compress(np.ascontiguousarray(planes), 1)


def _unpack(payload: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], 8, -1
    )
    return np.stack(planes.swapaxes(0, 1), axis=-1).view(np.int64)[..., 0]


class _RequestBatch:
    """A node's incoming requests, with their distinct `keys` and per-key entry offsets (`runs`)."""

    def __init__(self, messages: pa.Table):
        self._messages = messages
        self._requests = [
            _unpack(payload) for payload in messages["content"].to_pylist()
        ]
        keys = np.concatenate([request[0].cumsum() for request in self._requests]).view(
            np.uint64
        )
        self._order = np.argsort(keys)
        self.runs = run_offsets(keys[self._order])
        self.keys = keys[self._order[self.runs[:-1]]]

    def combined(self, combine_fn: CombineFn) -> np.ndarray:
        values = np.hstack([request[1:] for request in self._requests])
        return combine_fn(self.runs, values.take(self._order, axis=1))

    def replies(self, aggregates: np.ndarray) -> pa.Table:
        key_ids = np.empty_like(self._order)
        key_ids[self._order] = offsets_to_sequence_ids(self.runs)
        offsets = lengths_to_offsets([request.shape[1] for request in self._requests])
        payloads = [
            _pack(aggregates.take(ids, axis=1))
            for ids in np.split(key_ids, offsets[1:-1])
        ]
        return self._messages.drop_columns("content").append_column(
            "content", pa.array(payloads)
        )


def _unpack_replies(replies: pa.Table) -> np.ndarray:
    parts = [
        _unpack(payload)
        for payload in replies.sort_by("receiver")["content"].to_pylist()
    ]
    return np.hstack(parts) if parts else np.zeros((1, 0), np.int64)


@dataclass(frozen=True)
class _RoutingLevel:
    """One routing hop towards the nodes that own the keys.

    The ids of blocks and of each level's `nodes` are treated as base-`fan_out` numbers. A hop
    replaces the sender's digit at place value `unit` with the same digit of the key's owner.
    """

    nodes: int
    fan_out: int
    unit: int

    def requests(self, sender: int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
        owner = ((keys >> np.uint64(32)) * np.uint64(self.nodes) >> np.uint64(32)).view(
            np.int64
        )
        runs = run_offsets(owner // self.unit)
        deltas = (
            owner[runs[:-1]] // self.unit % self.fan_out
            - sender // self.unit % self.fan_out
        )
        payloads = [
            _pack(np.vstack((np.diff(keys[start:end].view(np.int64), prepend=0), part)))
            for (start, end), part in zip(
                pairwise(runs), np.split(values, runs[1:-1], axis=1)
            )
        ]
        return pa.table(
            {
                "sender": np.full(len(payloads), sender),
                "receiver": sender + deltas * self.unit,
                "content": pa.array(payloads, pa.binary()),
            }
        )

    def replies(
        self, requests: DataFrame, combine_fn: CombineFn, reply_fn: Callable
    ) -> DataFrame:
        next_level = replace(self, unit=self.unit // self.fan_out)

        def build_replies(messages: pa.Table) -> pa.Table:
            batch = _RequestBatch(messages)
            return batch.replies(reply_fn(batch.combined(combine_fn)))

        def forward_requests(messages: pa.Table) -> pa.Table:
            batch = _RequestBatch(messages)
            node_id = messages["receiver"][0].as_py()
            return next_level.requests(node_id, batch.keys, batch.combined(combine_fn))

        def relay_replies(messages: pa.Table, replies: pa.Table) -> pa.Table:
            return _RequestBatch(messages).replies(_unpack_replies(replies))

        grouped = requests.groupBy("receiver")
        if self.unit == 1:
            return grouped.applyInArrow(build_replies, _MESSAGE_SCHEMA)
        next_replies = next_level.replies(
            grouped.applyInArrow(forward_requests, _MESSAGE_SCHEMA),
            combine_fn,
            reply_fn,
        )
        return grouped.cogroup(next_replies.groupBy("sender")).applyInArrow(
            relay_replies, _MESSAGE_SCHEMA
        )


def add_up(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the counts for each key. Implements `CombineFn`."""
    return np.diff(counts.cumsum(axis=1).take(runs[1:] - 1, axis=1), prepend=0)


def map_with_corpus_aggregates(
    documents: DataFrame,
    min_blocks: float,
    request_fn: RequestFn,
    combine_fn: CombineFn,
    finalize_fn: FinalizeFn,
    schema: str,
    reply_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Apply `finalize_fn` to each block of documents and the corpus-wide aggregates of its keys.

    Rows (`doc_id`, `text`) are hashed into at least `min_blocks` blocks. Rows with the same id go
    to the same block, whose id is in the `block` column. A key's aggregate is `reply_fn` applied
    to its values after they have been combined across all blocks.

    Row order within a block may differ between `request_fn` and `finalize_fn`, and on task retries.
    """
    min_blocks = max(
        min_blocks, documents.sparkSession.sparkContext.defaultParallelism, 2
    )
    num_levels = math.ceil(math.log(min_blocks, MOST_RECEIVERS))
    fan_out = math.ceil(min_blocks ** (1 / num_levels))
    level = _RoutingLevel(fan_out**num_levels, fan_out, fan_out ** (num_levels - 1))

    def build_requests(block: pa.Table) -> pa.Table:
        return level.requests(block["block"][0].as_py(), *request_fn(block))

    def finalize_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        return finalize_fn(block, _unpack_replies(replies))

    doc_hash = F.xxhash64("doc_id", F.when(F.isnull("doc_id"), F.col("text")))
    grouped = documents.withColumn(
        "block", F.pmod(doc_hash, F.lit(level.nodes))
    ).groupBy("block")
    replies = level.replies(
        grouped.applyInArrow(build_requests, _MESSAGE_SCHEMA), combine_fn, reply_fn
    )
    return grouped.cogroup(replies.groupBy("sender")).applyInArrow(
        finalize_block, schema
    )
