"""Distributed dual coordinate descent (Hsieh et al., 2008) for a linear model with hinge loss.

Each example is a set of features and a sign (its label, -1 or +1). Feature ``j`` has value ``scales[j]`` when present.

Examples have one dual variable each and are partitioned into blocks of a few megabytes. In each iteration, every block
starts from the broadcast weights and runs coordinate descent on its own variables. The combined updates form one
proposal, which overshoots more as the number of blocks grows. The next iteration therefore starts from the convex
combination of all proposals so far that maximises the dual objective (simplicial decomposition; von Hohenbalken,
1977). Proposals are checkpointed with their block after each iteration, so a lost executor costs one task, and only
vectors with one entry per feature are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.llm.arrays import pack, row_sums, unpack
from trialmill.llm.tasks import Columns, map_batches, map_groups, sum_vectors
from trialmill.sources.scratch import IterationCheckpoint

_BLOCKS_SCHEMA = "signs binary, offsets binary, features binary"
_UPDATES_SCHEMA = f"{_BLOCKS_SCHEMA}, proposals binary, places binary, amounts binary"

# Sum in fixed point so that results do not depend on task order.
_FIXED_POINT_SCALE = float(1 << 30)

_MIXING_STEPS = 2000


@dataclass(frozen=True)
class SolverConfig:
    """Solver settings. ``cost`` weights the hinge loss relative to the L2 penalty.

    Training stops when the relative duality gap is at most ``tolerance``, or after ``max_steps`` iterations. In each
    iteration, every block of about ``block_bytes`` runs ``passes`` epochs over its examples.
    """

    cost: float = 0.01
    tolerance: float = 0.01
    max_steps: int = 16
    passes: int = 2
    block_bytes: int = 8 << 20


class FitResult(NamedTuple):
    """Fitted weights (each present feature's contribution to the margin) and the relative duality gap."""

    weights: np.ndarray
    gap: float


class ExampleBlock(NamedTuple):
    """Examples in CSR layout: ``i`` has label ``signs[i]`` and distinct ``features[offsets[i]:offsets[i + 1]]``."""

    signs: np.ndarray
    offsets: np.ndarray
    features: np.ndarray

    @classmethod
    def at(cls, batch: pa.RecordBatch, row: int) -> ExampleBlock:
        """Deserialize one block from a row written by ``partition_examples``."""
        dtypes = {"signs": np.int8, "offsets": np.int64, "features": np.uint32}
        return cls(
            *[
                unpack(batch[name].slice(row, 1), dtype)[0]
                for name, dtype in dtypes.items()
            ]
        )


def partition_examples(examples: DataFrame, block_bytes: int) -> IterationCheckpoint:
    """Partition (``identity``, ``sign``, packed ``features``) rows into blocks and checkpoint one row per block.

    The result does not depend on input order.
    """
    checkpoint = IterationCheckpoint(examples, "examples")
    size = (
        checkpoint.rows.agg(F.sum(F.length("features").cast("bigint"))).first()[0] or 1
    )
    n_blocks = math.ceil(size / block_bytes)

    def pack_block(group: pa.RecordBatch) -> Columns:
        group = group.sort_by("identity")
        features, offsets = unpack(group["features"], np.uint32)
        arrays = group["sign"].to_numpy().astype(np.int8), offsets, features
        return [pack(array, [0, len(array)]) for array in arrays]

    with_block_id = checkpoint.rows.withColumn(
        "block", F.pmod("identity", F.lit(n_blocks)).cast("int")
    )
    checkpoint.replace(
        map_groups(
            with_block_id.repartitionById(n_blocks, "block"),
            ["block"],
            pack_block,
            _BLOCKS_SCHEMA,
        )
    )
    return checkpoint


def fit_hinge(
    blocks: IterationCheckpoint,
    scales: np.ndarray,
    class_weights: np.ndarray,
    config: SolverConfig = SolverConfig(),
) -> FitResult:
    """Minimise half the squared L2 norm of the weights plus ``cost`` times the total hinge loss.

    ``class_weights`` scales the loss of negative and positive examples, in that order. The dual objective increases
    with every iteration, but the primal need not decrease, so the best weights seen are returned.
    """
    sc = blocks.rows.sparkSession.sparkContext
    size = len(scales)
    # Track each proposal's weights and sum of dual variables. The first proposal is all zeros.
    proposed_weights = np.zeros((1, size))
    proposed_sums = np.zeros(1)
    mixture = np.ones(1)
    best_weights = proposed_weights[0]
    best_objective = math.inf
    gap = 1.0
    for _ in range(config.max_steps):
        weights = mixture @ proposed_weights
        sum_of_duals = mixture @ proposed_sums
        shared = sc.broadcast((weights, scales, config.cost * class_weights))
        blocks.replace(
            map_batches(
                blocks.rows,
                partial(_update_blocks, shared, config.passes, mixture),
                _UPDATES_SCHEMA,
            )
        )
        shared.destroy()
        totals = (
            sum_vectors(
                blocks.rows.select("places", "amounts"),
                partial(_scatter_add, size + 2),
                size + 2,
            )
            / _FIXED_POINT_SCALE
        )
        weight_delta, (dual_sum_delta, loss) = totals[:size], totals[size:]
        penalty = weights @ weights / 2
        if (objective := penalty + loss) < best_objective:
            best_weights, best_objective = weights, objective
        gap = (
            (best_objective - (sum_of_duals - penalty)) / best_objective
            if best_objective
            else 0.0
        )
        if gap <= config.tolerance:
            break
        proposed_weights = np.vstack([proposed_weights, weights + weight_delta])
        proposed_sums = np.append(proposed_sums, sum_of_duals + dual_sum_delta)
        mixture = _optimize_mixture(
            proposed_weights @ proposed_weights.T,
            proposed_sums,
            np.append(mixture, 0.0),
        )
    return FitResult(best_weights * scales, gap)


def _optimize_mixture(
    gram: np.ndarray, dual_sums: np.ndarray, mixture: np.ndarray
) -> np.ndarray:
    """Maximise the dual by repeatedly shifting ``mixture`` weight from the lowest- to the highest-gradient proposal.

    ``gram`` is the Gram matrix of the proposals' weights. Any convex combination keeps the dual variables in bounds.
    """
    for _ in range(_MIXING_STEPS):
        gradient = dual_sums - gram @ mixture
        best = gradient.argmax()
        worst = np.where(mixture > 0, gradient, np.inf).argmin()
        if (slope := gradient[best] - gradient[worst]) <= 0:
            break
        curvature = gram[best, best] + gram[worst, worst] - 2 * gram[best, worst]
        step_size = (
            mixture[worst] if slope >= curvature * mixture[worst] else slope / curvature
        )
        mixture[[best, worst]] += step_size, -step_size
    return mixture


def _update_blocks(
    shared: Broadcast, passes: int, mixture: np.ndarray, batch: pa.RecordBatch
) -> Columns:
    """Run coordinate descent on each block from the given ``mixture`` of its proposals, and append the new proposal.

    The ``places`` and ``amounts`` columns hold the indices and values of the sparse weight update. Two extra indices
    hold the change in the sum of the dual variables and the weighted hinge loss before the update.
    """
    (weights, scales, class_costs), rows = shared.value, []
    for row in range(batch.num_rows):
        block, rng = ExampleBlock.at(batch, row), np.random.default_rng(
            len(mixture) - 1
        )
        prev_proposals = (
            np.frombuffer(batch["proposals"][row].as_py())
            if len(mixture) > 1
            else np.zeros(len(block.signs))
        )
        duals, costs = (
            mixture @ prev_proposals.reshape(len(mixture), -1),
            class_costs[block.signs.clip(min=0)],
        )
        coefs = weights * scales
        loss = costs @ (
            1 - block.signs * row_sums(coefs[block.features], block.offsets)
        ).clip(min=0)
        update_order = np.concatenate(
            [rng.permutation(len(duals)) for _ in range(passes)]
        )
        new_duals = _run_coordinate_descent(
            block, duals, costs, coefs, scales**2, update_order
        )
        signed_deltas = np.repeat(
            (new_duals - duals) * block.signs, np.diff(block.offsets)
        )
        weight_delta = np.bincount(block.features, signed_deltas, len(scales)) * scales
        values = np.rint(
            np.append(weight_delta, [(new_duals - duals).sum(), loss])
            * _FIXED_POINT_SCALE
        ).astype(np.int64)
        indices = np.flatnonzero(values).astype(np.uint32)
        rows.append(
            [
                array.tobytes()
                for array in (
                    np.append(prev_proposals, new_duals),
                    indices,
                    values[indices],
                )
            ]
        )
    return *batch.select(ExampleBlock._fields).columns, *zip(*rows)


def _run_coordinate_descent(
    block: ExampleBlock,
    duals: np.ndarray,
    costs: np.ndarray,
    coefs: np.ndarray,
    squared_scales: np.ndarray,
    update_order: np.ndarray,
) -> np.ndarray:
    """Set each dual variable in ``update_order`` to its optimum in [0, cost]. Updates ``coefs`` in place."""
    feature_rows = np.split(block.features.astype(np.intp), block.offsets[1:-1])
    squared_norms = row_sums(squared_scales[block.features], block.offsets)
    examples = list(
        zip(feature_rows, block.signs.tolist(), squared_norms.tolist(), costs.tolist())
    )
    new_duals = duals.tolist()
    for i in update_order.tolist():
        (features, sign, squared_norm, cost), old = examples[i], new_duals[i]
        gradient = sign * coefs[features].sum() - 1
        new = (
            min(max(old - gradient / squared_norm, 0.0), cost) if squared_norm else cost
        )
        if new != old:
            coefs[features] += (new - old) * sign * squared_scales[features]
            new_duals[i] = new
    return np.array(new_duals)


def _scatter_add(size: int, moves: pa.RecordBatch) -> np.ndarray:
    totals = np.zeros(size, np.int64)
    np.add.at(
        totals,
        unpack(moves["places"], np.uint32)[0],
        unpack(moves["amounts"], np.int64)[0],
    )
    return totals
