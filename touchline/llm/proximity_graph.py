"""Build and search a robust-pruned proximity graph over one shard of unit vectors (Subramanya et al., 2019).

A greedy search finds candidate neighbours for each new point, and pruning keeps those that lie in
different directions. Inserts and searches are batched as matrix operations.
A graph is a matrix with a row of neighbours per point, padded with ``NO_NEIGHBOUR``.
"""

import numpy as np

from touchline.llm.rows import concat_ranges

NO_NEIGHBOUR = -1
SEARCH_BATCH_SIZE = 512

# A beam entry packs a distance, a point id and an "expanded" bit into one sortable integer.
_EMPTY_SLOT = np.iinfo(np.int64).max
_NUM_LANDMARKS = 16


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build a graph with at most ``degree`` out-neighbours per point.

    The order of ``points`` should be independent of their positions in the vector space.
    """
    graph = np.full((len(points), degree), NO_NEIGHBOUR, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        batch = np.arange(
            num_inserted,
            min(
                num_inserted + min(num_inserted // 2 + 1, SEARCH_BATCH_SIZE),
                len(points),
            ),
        )
        entry_points = _select_landmarks(points[:num_inserted])
        nearest_ids = beam_search(
            points[:num_inserted], graph, entry_points, points[batch], beam_width
        )
        candidates = np.hstack([nearest_ids, np.tile(entry_points, (len(batch), 1))])
        graph[batch] = robust_prune(points, batch, candidates, degree, alpha)
        _add_reverse_edges(points, graph, batch, alpha)
        num_inserted += len(batch)
    return graph


def find_entry_points(points: np.ndarray, graph: np.ndarray) -> np.ndarray:
    """Return the search entry points: the medoid, a few landmarks, and any point unreachable from those."""
    visited = np.zeros(len(points) + 1, bool)
    visited[NO_NEIGHBOUR] = True
    frontier = entry_points = _select_landmarks(points)
    while len(frontier):
        visited[frontier] = True
        neighbours = graph[frontier]
        frontier = np.unique(neighbours[~visited[neighbours]])
    return np.append(entry_points, np.flatnonzero(~visited))


def beam_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the ``beam_width`` nearest visited points per query, always expanding the nearest unexpanded one."""
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, entry_points] = visited[:, NO_NEIGHBOUR] = True
    beams = np.hstack(
        [
            _encode_beam_entries(queries @ points[entry_points].T, entry_points),
            np.full((len(queries), beam_width), _EMPTY_SLOT),
        ]
    )
    beams = np.sort(beams)[:, :beam_width]
    results = np.empty_like(beams)
    active = np.arange(len(queries))
    while len(active):
        nearest = np.arange(len(active)), (beams & 1).argmin(axis=1)
        if (is_finished := beams[nearest] & 1 == 1).any():
            results[active[is_finished]] = beams[is_finished]
            active = active[~is_finished]
            beams = beams[~is_finished]
            continue
        neighbours = graph[_decode_point_ids(beams[nearest])]
        beams[nearest] |= 1
        candidates = _encode_beam_entries(
            (points[neighbours] @ queries[active, :, None])[..., 0], neighbours
        )
        candidates[visited[active[:, None], neighbours]] = _EMPTY_SLOT
        visited[active[:, None], neighbours] = True
        beams = np.sort(np.hstack([beams, candidates]))[:, :beam_width]
    return _decode_point_ids(results)


def robust_prune(
    points: np.ndarray,
    point_ids: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each point's nearest candidates, pruning those much closer to an already selected neighbour.

    The first pass selects candidates that are closer to the point than to any selected neighbour. The second
    fills the remaining slots, pruning only candidates at least ``alpha`` times closer to a selected neighbour.
    """
    candidates = np.sort(
        np.pad(
            candidates,
            [(0, 0), (0, max(degree - candidates.shape[1], 0))],
            constant_values=NO_NEIGHBOUR,
        )
    )
    distances = 1 - (points[candidates] @ points[point_ids, :, None])[..., 0]
    distances[np.diff(candidates, prepend=NO_NEIGHBOUR) == 0] = np.inf
    order = np.argsort(distances, kind="stable")
    candidates = np.take_along_axis(candidates, order, 1)
    distances = np.take_along_axis(distances, order, 1)
    candidate_vectors = points[candidates]
    pairwise_dist = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1).copy()

    is_selected = np.zeros(candidates.shape, bool)
    counts = np.zeros(len(point_ids), int)
    dist_to_selected = np.full(candidates.shape, np.inf, np.float32)
    for relaxation in (1, alpha):
        for column in range(candidates.shape[1]):
            is_diverse = relaxation * dist_to_selected[:, column] > np.maximum(
                distances[:, column], 1e-6
            )
            rows = np.flatnonzero(
                is_diverse & ~is_selected[:, column] & (counts < degree)
            )
            is_selected[rows, column] = True
            counts[rows] += 1
            dist_to_selected[rows, column:] = np.minimum(
                dist_to_selected[rows, column:], pairwise_dist[rows, column, column:]
            )
    selected_first = np.argsort(~is_selected, kind="stable")[:, :degree]
    return np.take_along_axis(
        np.where(is_selected, candidates, NO_NEIGHBOUR), selected_first, 1
    )


def to_padded_rows(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Split ``values`` into rows of the given lengths, padded with ``NO_NEIGHBOUR``."""
    rows = np.full((len(counts), counts.max(initial=1)), NO_NEIGHBOUR, values.dtype)
    rows[
        np.repeat(np.arange(len(counts)), counts),
        concat_ranges(np.zeros_like(counts), counts),
    ] = values
    return rows


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, batch: np.ndarray, alpha: float
) -> None:
    """Add edges back to each new point from its neighbours, and prune rows that then exceed the maximum degree."""
    degree = graph.shape[1]
    rows, columns = np.nonzero(graph[batch] != NO_NEIGHBOUR)
    targets = graph[batch[rows], columns]
    point_ids, counts = np.unique(targets, return_counts=True)
    candidates = np.hstack(
        [
            graph[point_ids],
            to_padded_rows(batch[rows][np.argsort(targets, kind="stable")], counts),
        ]
    )
    candidates = -np.sort(-candidates)
    graph[point_ids] = candidates[:, :degree]
    out_degrees = (candidates != NO_NEIGHBOUR).sum(axis=1)
    rows_to_prune = np.argsort(-out_degrees, kind="stable")[
        : (out_degrees > degree).sum()
    ]
    while len(rows_to_prune):
        width = out_degrees[rows_to_prune[0]]
        chunk, rows_to_prune = np.split(
            rows_to_prune, [SEARCH_BATCH_SIZE * degree**2 // width**2 + 1]
        )
        graph[point_ids[chunk]] = robust_prune(
            points, point_ids[chunk], candidates[chunk, :width], degree, alpha
        )


def _select_landmarks(points: np.ndarray) -> np.ndarray:
    """Return the medoid plus a few arbitrary points, since a search from the medoid can stall in a dense cluster."""
    return np.union1d(
        (points @ points.mean(axis=0)).argmax(),
        np.arange(min(_NUM_LANDMARKS, len(points))),
    )


def _encode_beam_entries(similarities: np.ndarray, point_ids: np.ndarray) -> np.ndarray:
    return (
        np.abs(1 - similarities).view(np.int32).astype(np.int64) << 32 | point_ids << 1
    )


def _decode_point_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1
