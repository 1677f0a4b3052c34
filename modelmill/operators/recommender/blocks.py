"""Packed rating blocks and the batched least-squares solvers that run on them within a task.

A rating's *owner* is the user or movie whose factors are solved in the shard that stores the rating. Its *partner*
is the entity on the other side of the matrix. Normal equations are stored as augmented matrices ``[X'X | X'r]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from modelmill.arrays import build_list_array

BLOCK_SCHEMA = (
    "shard int, owners array<bigint>, owner_counts array<int>, partner_by_owner array<int>, "
    "rating_by_owner array<float>, partners array<bigint>, partner_counts array<int>, owner_by_partner array<int>, "
    "rating_by_partner array<float>"
)
BLOCK_RATINGS = 150_000
SYSTEMS_PER_CHUNK = 2000
SWEEPS_PER_CHECK = 3
MAX_CHECKS = 20_000


class RatingBlock(NamedTuple):
    """Ratings for a subset of a shard's owners, stored twice: in ``owners`` order and in ``partners`` order.

    Both id arrays are sorted by ascending rating count. Each copy refers to the other side by index into its id array.
    """

    owners: np.ndarray
    owner_counts: np.ndarray
    partner_by_owner: np.ndarray
    rating_by_owner: np.ndarray
    partners: np.ndarray
    partner_counts: np.ndarray
    owner_by_partner: np.ndarray
    rating_by_partner: np.ndarray

    def owner_equations(self, partner_vectors: np.ndarray) -> np.ndarray:
        return _build_normal_equations(
            partner_vectors,
            self.partner_by_owner,
            self.rating_by_owner,
            self.owner_counts,
        )

    def partner_equations(self, owner_vectors: np.ndarray) -> np.ndarray:
        return _build_normal_equations(
            owner_vectors,
            self.owner_by_partner,
            self.rating_by_partner,
            self.partner_counts,
        )


def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack one shard's ``(shard, owner, partner, rating)`` rows, already sorted by owner, into one row per block."""
    for ratings in _rebatch_by_owner(batches):
        shard, owner_id, partner_id, rating = (
            column.to_numpy() for column in ratings.columns
        )
        owners, owner_counts, owner_idx = _index_by_frequency(owner_id)
        partners, partner_counts, partner_idx = _index_by_frequency(partner_id)
        owner_order = np.argsort(owner_idx.astype(np.int64) << 32 | partner_idx)
        partner_order = np.argsort(partner_idx.astype(np.int64) << 32 | owner_idx)
        block = RatingBlock(
            *(owners, owner_counts, partner_idx[owner_order], rating[owner_order]),
            *(
                partners,
                partner_counts,
                owner_idx[partner_order],
                rating[partner_order],
            ),
        )
        list_arrays = {
            name: build_list_array([len(values)], values)
            for name, values in block._asdict().items()
        }
        yield pa.record_batch({"shard": shard[:1], **list_arrays})


def unpack_blocks(table: pa.Table) -> list[RatingBlock]:
    """Deserialize the rows produced by :func:`pack_blocks` into rating blocks."""
    rows = zip(*table.select(RatingBlock._fields).columns)
    return [RatingBlock(*(values.values.to_numpy() for values in row)) for row in rows]


def solve_ridge(equations: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """Solve each linear system with its ``ridge`` penalty added to the diagonal."""
    regularized = equations[:, :, :-1] + ridge[:, None, None] * np.eye(
        equations.shape[1], dtype=np.float32
    )
    return np.linalg.solve(regularized, equations[:, :, -1:])[:, :, 0]


def solve_nonnegative(
    equations: np.ndarray, ridge: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve the :func:`solve_ridge` systems with a non-negativity constraint, in chunks that fit in the CPU cache.

    A system converges once a few sweeps change no coefficient by more than ``tolerance`` times the largest one.
    Convergence is checked per system, so a solution does not depend on the others in its chunk.
    """
    chunks = (
        slice(start, start + SYSTEMS_PER_CHUNK)
        for start in range(0, len(ridge), SYSTEMS_PER_CHUNK)
    )
    return np.vstack(
        [
            _coordinate_descent(equations[chunk], ridge[chunk], tolerance)
            for chunk in chunks
        ]
    )


def _coordinate_descent(
    equations: np.ndarray, ridge: np.ndarray, tolerance: float
) -> np.ndarray:
    diagonal = np.arange(equations.shape[1])
    systems = equations.transpose(1, 2, 0).copy()
    gram, rhs = systems[:, :-1], systems[:, -1]
    gram[diagonal, diagonal] += ridge
    # Start at the optimal multiple of the right-hand side to fit the dominant direction, where sweeps are slowest.
    x = np.maximum(rhs, 0) / ridge
    curvature = (x * np.einsum("ijn,jn->in", gram, x)).sum(axis=0)
    x *= (x * rhs).sum(axis=0) / np.maximum(curvature, np.finfo(np.float32).tiny)
    systems *= 1 / gram[diagonal, diagonal][:, None]
    gram[diagonal, diagonal] = 0

    solutions, rows, is_active = (
        np.empty_like(x.T),
        np.arange(len(ridge)),
        np.ones(len(ridge), bool),
    )
    rng = np.random.default_rng(0)
    for _ in range(MAX_CHECKS):
        x_prev = x.copy()
        # Correlated coordinates converge much faster when randomly permuted each sweep (Lee and Wright 2019).
        for i in rng.permuted(np.tile(diagonal, (SWEEPS_PER_CHECK, 1)), axis=1).flat:
            np.maximum(
                systems[i, -1] - np.einsum("jn,jn->n", systems[i, :-1], x), 0, out=x[i]
            )
        has_converged = is_active & (
            np.abs(x - x_prev).max(axis=0) <= tolerance * x.max(axis=0)
        )
        solutions[rows[has_converged]] = x.T[has_converged]
        is_active &= ~has_converged
        if not is_active.any():
            return solutions
        if is_active.mean() < 0.25:
            systems, x, rows, is_active = (
                np.compress(is_active, arr, axis=-1)
                for arr in (systems, x, rows, is_active)
            )
    raise ArithmeticError(
        "A non-negative solve did not converge. Check the ratings, or raise the regularization"
    )


def _build_normal_equations(
    vectors: np.ndarray, indices: np.ndarray, ratings: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Build normal equations for consecutive groups of ``counts`` ratings, with one batched matmul per group size."""
    rank = vectors.shape[1]
    augmented = np.pad(vectors, ((0, 0), (0, 1))).take(indices, axis=0)
    augmented[:, rank] = ratings
    equations = np.empty((len(counts), rank, rank + 1), np.float32)
    offset = 0
    for group_size, start, n_groups in zip(
        *np.unique(counts, return_index=True, return_counts=True)
    ):
        groups = augmented[offset : offset + n_groups * group_size].reshape(
            n_groups, group_size, rank + 1
        )
        np.matmul(
            groups[:, :, :rank].transpose(0, 2, 1),
            groups,
            out=equations[start : start + n_groups],
        )
        offset += n_groups * group_size
    return equations


def _rebatch_by_owner(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables of about ``BLOCK_RATINGS`` rows, splitting only at owner boundaries."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        owner_boundaries = np.flatnonzero(np.diff(batch["owner"].to_numpy())) + 1
        if (
            len(owner_boundaries)
            and sum(map(len, buffer)) + owner_boundaries[-1] >= BLOCK_RATINGS
        ):
            yield pa.Table.from_batches([*buffer, batch[: owner_boundaries[-1]]])
            buffer, batch = [], batch[owner_boundaries[-1] :]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _index_by_frequency(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique ids sorted by ascending frequency, their counts, and each row's index into them."""
    unique_ids, inverse, counts = np.unique(
        ids, return_inverse=True, return_counts=True
    )
    order = np.argsort(counts, kind="stable")
    return (
        unique_ids[order],
        counts[order].astype(np.int32),
        np.argsort(order).astype(np.int32)[inverse],
    )
