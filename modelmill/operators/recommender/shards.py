"""The per-shard half-step of an ALS iteration, and the messages exchanged between user and movie shards.

A message contains ids and either their factor vectors or partial sums of their normal equations. Sums are serialized
as the upper triangle of the symmetric equations, followed by the rating count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr

from modelmill.arrays import build_list_array
from modelmill.operators.recommender.blocks import unpack_blocks

MESSAGE_SCHEMA = (
    "shard int, sender int, has_sums boolean, ids array<bigint>, numbers binary"
)
# Sentinel destination for vectors that go to the fitted model rather than to a shard.
RESULT_SHARD = -1
# A multiplicative hash that SQL and NumPy can both compute without overflow.
PRIME, MULTIPLIER = 2**31 - 1, 1_583_458_089

# Takes ids, their normal equations and their rating counts, and returns their factor vectors.
Solver = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class Message(NamedTuple):
    shard: int
    sender: int
    has_sums: bool
    ids: np.ndarray
    numbers: np.ndarray


def shard_column(key: str, n_shards: int) -> Column:
    return expr(
        f"int(pmod({key}, {PRIME}) * {MULTIPLIER} % {PRIME} * {n_shards} DIV {PRIME}) AS shard"
    )


def compute_shard_ids(ids: np.ndarray, n_shards: int) -> np.ndarray:
    return ids % PRIME * MULTIPLIER % PRIME * n_shards // PRIME


@dataclass(frozen=True)
class HalfStep:
    """One side's update in an ALS iteration.

    ``start`` initializes partner vectors that have not been received yet. If ``reports`` is set, the solved vectors
    are also emitted to ``RESULT_SHARD``.
    """

    rank: int
    n_other_shards: int
    solver: Solver
    start: Callable[[np.ndarray], np.ndarray] | None = None
    reports: bool = False

    def run(self, key: tuple[pa.Scalar], packed: pa.Table, inbox: pa.Table) -> pa.Table:
        """Solve the shard's factors from local ratings and received partial sums, and return the outgoing messages."""
        shard = key[0].as_py()
        blocks = unpack_blocks(packed)
        messages = list(read_messages(inbox.sort_by("sender")))
        triu = np.triu_indices(self.rank, m=self.rank + 1)

        partner_ids = _distinct_ids([block.partners for block in blocks])
        partner_vectors = (
            self.start(partner_ids)
            if self.start
            else np.zeros((len(partner_ids), self.rank), np.float32)
        )
        for message in messages:
            if not message.has_sums:
                partner_vectors[np.searchsorted(partner_ids, message.ids)] = (
                    message.numbers
                )

        requests = [message for message in messages if message.has_sums]
        remote_ids, remote_equations, remote_counts = self._added_up(requests, triu)
        remote_vectors = np.empty((len(remote_ids), self.rank), np.float32)
        is_unsolved = np.ones(len(remote_ids), bool)
        partner_sums = np.zeros((len(partner_ids), len(triu[0]) + 1), np.float32)
        solved = []
        for block in blocks:
            rows = np.searchsorted(partner_ids, block.partners)
            equations = block.owner_equations(partner_vectors[rows])
            counts = block.owner_counts.astype(np.float64)
            _, local_idx, remote_idx = np.intersect1d(
                block.owners, remote_ids, assume_unique=True, return_indices=True
            )
            equations[local_idx] += remote_equations[remote_idx]
            counts[local_idx] += remote_counts[remote_idx]
            vectors = self.solver(block.owners, equations, counts)
            remote_vectors[remote_idx], is_unsolved[remote_idx] = (
                vectors[local_idx],
                False,
            )
            partner_sums[rows] += np.column_stack(
                [block.partner_equations(vectors)[:, *triu], block.partner_counts]
            )
            if self.reports:
                solved.append((block.owners, vectors))
        if len(pending := np.flatnonzero(is_unsolved)):
            remote_vectors[pending] = self.solver(
                remote_ids[pending], remote_equations[pending], remote_counts[pending]
            )
            solved.append((remote_ids[pending], remote_vectors[pending]))

        outbox = [
            Message(RESULT_SHARD, shard, False, *result)
            for result in solved
            if self.reports
        ]
        for request in requests:
            vectors = remote_vectors[np.searchsorted(remote_ids, request.ids)]
            outbox.append(Message(request.sender, shard, False, request.ids, vectors))
        target_shards = compute_shard_ids(partner_ids, self.n_other_shards)
        shard_order = np.argsort(target_shards, kind="stable")
        for rows in filter(
            len,
            np.split(
                shard_order, np.flatnonzero(np.diff(target_shards[shard_order])) + 1
            ),
        ):
            outbox.append(
                Message(
                    target_shards[rows[0]],
                    shard,
                    True,
                    partner_ids[rows],
                    partner_sums[rows],
                )
            )
        return _messages_to_table(outbox)

    def _added_up(
        self, requests: list[Message], triu: tuple[np.ndarray, ...]
    ) -> tuple[np.ndarray, ...]:
        """Aggregate the received partial sums by id. Return the ids, full normal equations and rating counts."""
        ids = _distinct_ids([request.ids for request in requests])
        sums = np.zeros((len(ids), len(triu[0]) + 1))
        for request in requests:
            sums[np.searchsorted(ids, request.ids)] += request.numbers
        packed_idx = np.zeros((self.rank + 1, self.rank + 1), np.int64)
        packed_idx[triu] = packed_idx.T[triu] = np.arange(len(triu[0]))
        return ids, sums.astype(np.float32)[:, packed_idx[:-1]], sums[:, -1].copy()


def read_messages(table: pa.Table | pa.RecordBatch) -> Iterator[Message]:
    for shard, sender, has_sums, ids, payload in zip(
        *(table[name] for name in Message._fields)
    ):
        matrix = np.frombuffer(payload.as_py(), np.float32).reshape(len(ids), -1)
        yield Message(
            shard.as_py(),
            sender.as_py(),
            has_sums.as_py(),
            ids.values.to_numpy(),
            matrix,
        )


def _messages_to_table(messages: list[Message]) -> pa.Table:
    shards, senders, has_sums, ids, matrices = zip(*messages)
    id_lists = build_list_array(list(map(len, ids)), np.concatenate(ids))
    payloads = [matrix.astype(np.float32).tobytes() for matrix in matrices]
    return pa.table(
        [np.int32(shards), np.int32(senders), has_sums, id_lists, payloads],
        Message._fields,
    )


def _distinct_ids(id_lists: list[np.ndarray]) -> np.ndarray:
    return np.unique(np.concatenate([np.empty(0, np.int64), *id_lists]))
