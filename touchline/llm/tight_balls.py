"""Detect large, dense clusters in which every pair of vectors meets the similarity threshold.

By the triangle inequality, two vectors within half the threshold angle of a centre are within the
threshold angle of each other. Links inside such a *ball* can therefore be counted without pairwise
comparisons, and only vectors within 1.5 times that angle of the centre can link to a member.
Sampling is only used to pick the centres; every vector is compared with them in double precision.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, col, transform, when

from touchline.llm.proximity_graph import NO_NEIGHBOUR
from touchline.llm.vectors import group_by_dimension, ragged_lists

_MIN_SAMPLED_MEMBERS = 4
_FLOAT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Balls:
    """Balls defined by unit-vector ``centres`` and a shared angular ``radius``."""

    centres: list[np.ndarray]
    radius: float

    def place(self, vectors: pa.Array | pa.ChunkedArray) -> pa.StructArray:
        """Return each vector's nearest enclosing ``ball`` (or ``NO_NEIGHBOUR``) and those it may link to (``in_reach``)."""
        scores = np.full((len(vectors), len(self.centres)), -np.inf)
        for dims, (row_indices, unit_vecs) in group_by_dimension(vectors).items():
            if ball_ids := [
                ball_id
                for ball_id, centre in enumerate(self.centres)
                if len(centre) == dims
            ]:
                scores[np.ix_(row_indices, ball_ids)] = unit_vecs @ np.column_stack(
                    [self.centres[ball_id] for ball_id in ball_ids]
                )
        ball = (
            np.insert(
                scores, 0, math.cos(self.radius) + _FLOAT_TOLERANCE, axis=1
            ).argmax(axis=1)
            + NO_NEIGHBOUR
        )
        is_near = scores >= math.cos(min(3 * self.radius, math.pi)) - _FLOAT_TOLERANCE
        candidate_balls = ragged_lists(
            np.broadcast_to(np.arange(len(self.centres)), scores.shape), is_near
        )
        return pa.StructArray.from_arrays(
            [pa.array(ball), candidate_balls], ["ball", "in_reach"]
        )


def find_balls(sample: pa.ChunkedArray, threshold: float, least_share: float) -> Balls:
    """Centre a ball on the mean of each near-duplicate group that covers at least ``least_share`` of the sample."""
    min_members = max(least_share * len(sample), _MIN_SAMPLED_MEMBERS)
    centres = []
    for _, unit_vecs in group_by_dimension(sample).values():
        unassigned = np.ones(len(unit_vecs), bool)
        for unit_vec in unit_vecs:
            members = unassigned & (unit_vecs @ unit_vec >= threshold)
            if members.sum() >= min_members:
                vector_sum = unit_vecs[members].sum(axis=0)
                centres.append(vector_sum / np.linalg.norm(vector_sum))
                unassigned &= ~members
    return Balls(centres, math.acos(threshold) / 2)


def assign_balls(nodes: DataFrame, balls: Balls) -> DataFrame:
    """Add each node's ``ball`` and ``visits``, the cells of the nearby balls that it must probe.

    A ball member's ``cells`` are replaced by that ball's single cell. When two balls are in range
    of each other, only members of the higher-numbered ball probe the other.
    """

    @arrow_udf("struct<ball: long, in_reach: array<long>>")
    def assign_ball(vectors: pa.Array) -> pa.Array:
        return balls.place(vectors)

    def to_cell_id(ball_id: Column) -> Column:
        return -1 - ball_id

    ball = col("place.ball")
    probed_balls = F.filter(
        "place.in_reach", lambda candidate: (ball == NO_NEIGHBOUR) | (candidate < ball)
    )
    cells = when(ball == NO_NEIGHBOUR, col("cells")).otherwise(array(to_cell_id(ball)))
    assigned = nodes.withColumn("place", assign_ball("vector"))
    return assigned.withColumns(
        {"ball": ball, "cells": cells, "visits": transform(probed_balls, to_cell_id)}
    ).drop("place")


def links_within_balls(nodes: DataFrame) -> DataFrame:
    """Count each member's ``links`` to the ``copies`` of other nodes in its ball, whose minimum node is the ``leader``."""
    members = nodes.filter(col("ball") != NO_NEIGHBOUR)
    totals = members.groupBy("ball").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("leader")
    )
    # Safe to broadcast: the number of balls is bounded by the sample size.
    joined = members.join(broadcast(totals), "ball")
    return joined.select(
        "node", "ball", (col("rows") - col("copies")).alias("links"), "leader"
    )
