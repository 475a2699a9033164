"""Strengths fitted to paired comparisons, with a ridge penalty.

Each row ``(a, b, weight, observed)`` models ``observed`` as ``weight * link(x[a] - x[b])``.
The link is the identity for least squares and the exponential for Poisson counts. The fit uses
Newton's method, with each step solved by diagonally preconditioned conjugate gradients.

The Hessian is ``ridge`` plus a graph Laplacian. Connected components are therefore independent
problems, and the error in any strength is bounded by the largest gradient divided by ``ridge``,
which gives the convergence criterion. Components that fit in one task are batched and solved in memory.
Larger ones run the same algorithm as joins and aggregations that shuffle only node values, not edges.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    exp,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from touchline.operators.components import split_by_component
from touchline.operators.groups import explode_variants, sum_by_keys
from touchline.runtime import MAX_COMPONENT_EDGES, materialize, release, get_size_limit

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_NEWTON_STEPS = 200
# Each Newton step reduces the residual of its linear system by this factor.
_CG_RESIDUAL_REDUCTION = 1e-3
# Relative floating-point error allowed for a sum over a large number of comparisons.
_SUMMATION_ERROR = 1e-12
# Trust region for the exponential link; larger Newton steps are scaled down to this size.
_MAX_POISSON_STEP = 0.5


def fit_strengths(
    comparisons: DataFrame, ridge: float, poisson: bool, tolerance: float
) -> DataFrame:
    """Fit the strength ``x`` of each ``node`` to within ``tolerance`` of the unique optimum."""
    pairs = materialize(
        sum_by_keys(["a", "b"], comparisons.select("a", "b", "weight", "observed"))
    )
    bundled, oversized = split_by_component(pairs, "a", "b")
    schema = f"node {pairs.schema['a'].dataType.simpleString()}, x double"
    fitted = bundled.groupBy("bundle").applyInPandas(
        lambda pdf: _fit_in_task(pdf, ridge, poisson, tolerance), schema
    )
    if oversized is not None:
        fitted = fitted.unionByName(
            _fit_with_joins(materialize(oversized), ridge, poisson, tolerance)
        )
    return fitted


def _compute_step_scale(max_abs_step: float, poisson: bool) -> float:
    return (
        _MAX_POISSON_STEP / max_abs_step
        if poisson and max_abs_step > _MAX_POISSON_STEP
        else 1.0
    )


def _fit_in_task(
    pairs: pd.DataFrame, ridge: float, poisson: bool, tolerance: float
) -> pd.DataFrame:
    pairs = pairs.sort_values(["a", "b"])
    endpoints, nodes = pd.factorize(pd.concat([pairs["a"], pairs["b"]]))
    a, b = np.split(endpoints, 2)
    weight = pairs["weight"].to_numpy(float)
    observed = pairs["observed"].to_numpy(float)

    def compute_net_flow(edge_flow: np.ndarray) -> np.ndarray:
        return np.bincount(endpoints, np.concatenate([edge_flow, -edge_flow]))

    x = np.zeros(len(nodes))
    for _ in range(_MAX_NEWTON_STEPS):
        expected = weight * (np.exp(x[a] - x[b]) if poisson else x[a] - x[b])
        slope = expected if poisson else weight
        residual = compute_net_flow(observed - expected) - ridge * x
        diagonal = ridge + np.bincount(endpoints, np.tile(slope, 2))
        if (np.abs(residual) <= tolerance * ridge + _SUMMATION_ERROR * diagonal).all():
            return pd.DataFrame({"node": nodes, "x": x})
        step = np.zeros_like(x)
        direction = residual / diagonal
        norm_sq = initial_norm_sq = (residual * direction).sum()
        while norm_sq > initial_norm_sq * _CG_RESIDUAL_REDUCTION**2:
            hessian_product = ridge * direction + compute_net_flow(
                slope * (direction[a] - direction[b])
            )
            alpha = norm_sq / (direction * hessian_product).sum()
            step = step + alpha * direction
            residual = residual - alpha * hessian_product
            norm_sq, prev_norm_sq = (residual * residual / diagonal).sum(), norm_sq
            direction = residual / diagonal + norm_sq / prev_norm_sq * direction
        x += step * _compute_step_scale(np.abs(step).max(), poisson)
    raise ArithmeticError("the strengths did not converge")


def _with_strength_difference(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    joined = pairs.join(nodes.toDF("a", "at_a"), "a").join(nodes.toDF("b", "at_b"), "b")
    return joined.select(
        *pairs.columns, (col("at_a") - col("at_b")).alias("difference")
    )


def _to_directed_edges(linearized_pairs: DataFrame) -> DataFrame:
    """Expand each pair into two directed edges from ``node`` to ``other``, with the slope and signed residual."""
    a, b, residual = map(col, ("a", "b", "miss"))
    return linearized_pairs.select(
        explode_variants(
            {"node": a, "other": b, "net": residual},
            {"node": b, "other": a, "net": -residual},
        ),
        "slope",
    )


def _fit_with_joins(
    pairs: DataFrame, ridge: float, poisson: bool, tolerance: float
) -> DataFrame:
    nodes = (
        pairs.select(explode(array("a", "b")).alias("node"))
        .distinct()
        .withColumn("x", lit(0.0))
    )
    expected = col("weight") * (exp("difference") if poisson else col("difference"))
    pair_terms = {
        "miss": col("observed") - expected,
        "slope": expected if poisson else col("weight"),
    }
    node_terms = {
        "residual": col("net") - ridge * col("x"),
        "diagonal": col("slope") + ridge,
        "slices": ceil(
            col("degree") / get_size_limit(pairs.sparkSession, MAX_COMPONENT_EDGES)
        ),
    }
    solution = nodes
    for _ in range(_MAX_NEWTON_STEPS):
        linearized_pairs = materialize(
            _with_strength_difference(pairs, nodes)
            .withColumns(pair_terms)
            .select("a", "b", *pair_terms)
        )
        sums = sum_by_keys(
            ["node"],
            nodes,
            _to_directed_edges(linearized_pairs)
            .drop("other")
            .withColumn("degree", lit(1)),
        )
        system = materialize(
            sums.withColumns(node_terms).select("node", "x", *node_terms)
        )
        release(solution)
        if system.where(
            F.abs("residual") > tolerance * ridge + _SUMMATION_ERROR * col("diagonal")
        ).isEmpty():
            release(pairs, linearized_pairs)
            return system.select("node", "x")
        links = _partition_edges(linearized_pairs, system).persist()
        try:
            solution = _solve_with_joins(links, system)
        finally:
            links.unpersist()
        release(linearized_pairs, system)
        step_scale = _compute_step_scale(
            solution.agg(F.max(F.abs("step"))).first()[0], poisson
        )
        nodes = solution.select(
            "node", (col("x") + step_scale * col("step")).alias("x")
        )
    raise ArithmeticError("the strengths did not converge")


def _partition_edges(linearized_pairs: DataFrame, system: DataFrame) -> DataFrame:
    """Partition edges by the solver's join keys. High-degree nodes are salted into ``slices`` that each fit a task."""
    links = _to_directed_edges(linearized_pairs).join(
        system.select("node", "slices"), "node"
    )
    links = links.select(
        "node", pmod(xxhash64("other"), col("slices")).alias("slice"), "other", "slope"
    )
    return links.repartition(
        int(linearized_pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "node",
        "slice",
    )


def _pulls(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each node's ``slope * direction`` as a ``pull`` per neighbour: the Hessian product's off-diagonal terms."""
    replicated_nodes = nodes.select(
        "node", explode(sequence(lit(0), col("slices") - 1)).alias("slice"), "direction"
    )
    joined = links.join(replicated_nodes, ["node", "slice"])
    return joined.select(
        col("other").alias("node"), (col("slope") * col("direction")).alias("pull")
    )


def _solve_with_joins(links: DataFrame, system: DataFrame) -> DataFrame:
    """Solve by conjugate gradients. Each iteration replaces the node table and computes all inner products in one pass.

    ``system`` is not released, since Spark needs it to recompute cached ``links`` after an executor is lost.
    """
    residual, diagonal, direction = map(col, ("residual", "diagonal", "direction"))
    hessian_product = diagonal * direction - col("pull")
    products = [
        direction * hessian_product,
        residual**2 / diagonal,
        residual * hessian_product / diagonal,
        hessian_product**2 / diagonal,
    ]

    checkpoint = nodes = system.withColumns(
        {"step": lit(0.0), "direction": residual / diagonal}
    )
    norm_sq = initial_norm_sq = nodes.agg(F.sum(residual * direction)).first()[0]
    while norm_sq > initial_norm_sq * _CG_RESIDUAL_REDUCTION**2:
        prev_checkpoint = checkpoint
        checkpoint = materialize(sum_by_keys(["node"], nodes, _pulls(links, nodes)))
        release(prev_checkpoint)
        curvature, prev_norm_sq, cross_term, quadratic_term = checkpoint.agg(
            *map(F.sum, products)
        ).first()
        alpha = prev_norm_sq / curvature
        norm_sq = prev_norm_sq - 2 * alpha * cross_term + alpha**2 * quadratic_term
        updates = {
            "step": col("step") + alpha * direction,
            "residual": residual - alpha * hessian_product,
        }
        nodes = checkpoint.withColumns(updates).drop("pull")
        nodes = nodes.withColumn(
            "direction", residual / diagonal + norm_sq / prev_norm_sq * direction
        )
    solution = materialize(nodes.select("node", "x", "step"))
    release(checkpoint)
    return solution
