"""Per-task k-d tree search for ``event_groups``: prune by bounding box, and compare pairs only where necessary.

Probes (query points) and events are arrays with one row each for x, y, z, timestamp and magnitude.
"""

import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TIME, _MAGNITUDE = 3, 4
# Axis scaling for choosing the split dimension: one week is equivalent to about 100 km.
_KM_PER_UNIT = np.array([[1], [1], [1], [1 / 6e6]])
_MAX_PAIRS_PER_BATCH = 2**14
_PROBES_PER_BLOCK = 32


class PairBounds(NamedTuple):
    """Bounds over all events in a tree node relative to a probe, with one entry per probe-node pair.

    Distances are chord lengths in km, and a lag is positive when the event precedes the probe.
    """

    min_chord: np.ndarray
    max_chord: np.ndarray
    min_lag_ms: np.ndarray
    max_lag_ms: np.ndarray
    min_magnitude: np.ndarray
    max_magnitude: np.ndarray
    probe_magnitude: np.ndarray


BoundsFunction = Callable[[PairBounds], np.ndarray]
# Maps an event's magnitude, lag and chord to a bin index. Must be non-decreasing in lag and chord.
BinFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
# Averages a function of a node's event delays after the probe, given their mean and second to fourth central moments.
MomentFunction = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class _TreeLevel(NamedTuple):
    """Nodes of one tree level: bounding boxes, lowest and max-magnitude event indices, counts and time moments."""

    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    strongest: np.ndarray
    events: np.ndarray
    moments: np.ndarray


def to_point_array(table: pa.Table) -> np.ndarray:
    return np.array(
        [table[name].to_numpy() for name in ("x", "y", "z", "timestamp", "magnitude")],
        float,
    )


def update_min_cost_matches(
    probes: np.ndarray,
    events: np.ndarray,
    fan_out: int,
    cost_fn: BoundsFunction,
    best_costs: np.ndarray,
    best_indices: np.ndarray,
) -> None:
    """Update ``best_costs`` and ``best_indices`` in place with each probe's minimum-cost event.

    Ties go to the lowest index. An unmatched probe has infinite cost and the event count as a sentinel index.
    """
    no_match = events.shape[1]

    def visit(
        level: _TreeLevel,
        probe_idx: np.ndarray,
        node_idx: np.ndarray,
        bounds: PairBounds,
    ) -> np.ndarray:
        lower_bound = cost_fn(bounds)
        is_candidate = (lower_bound <= best_costs[probe_idx]) & (lower_bound < np.inf)
        active_idx = probe_idx[is_candidate]
        event_idx = level.strongest[node_idx[is_candidate]]
        probe_points = probes.take(active_idx, 1)
        event_points = events.take(event_idx, 1)
        exact_cost = cost_fn(
            _compute_pair_bounds(probe_points, probe_points, event_points, event_points)
        )
        best_indices[active_idx[exact_cost < best_costs[active_idx]]] = no_match
        np.minimum.at(best_costs, active_idx, exact_cost)
        np.minimum.at(
            best_indices,
            active_idx,
            np.where(
                (exact_cost == best_costs[active_idx]) & (exact_cost < np.inf),
                event_idx,
                no_match,
            ),
        )
        return is_candidate & (
            (lower_bound < best_costs[probe_idx])
            | (
                (lower_bound == best_costs[probe_idx])
                & (level.first[node_idx] < best_indices[probe_idx])
            )
        )

    _traverse_tree(probes, events, fan_out, visit)


def aggregate_matches_by_lag(
    probes: np.ndarray,
    events: np.ndarray,
    fan_out: int,
    may_match: BoundsFunction,
    is_homogeneous: BoundsFunction,
    lag_edges: np.ndarray,
    mean_fn: MomentFunction | None,
) -> tuple[np.ndarray, ...]:
    """Return the probe index, lowest event index, match count and total for each non-empty probe and lag bin."""
    num_bins = len(lag_edges) + 1
    min_event_idx = np.full(probes.shape[1] * num_bins, events.shape[1])
    counts = np.zeros(len(min_event_idx), np.int64)
    totals = np.zeros(len(min_event_idx))

    def visit(
        level: _TreeLevel,
        probe_idx: np.ndarray,
        node_idx: np.ndarray,
        bounds: PairBounds,
    ) -> np.ndarray:
        is_candidate = may_match(bounds)
        is_resolved = is_candidate & (
            is_homogeneous(bounds) | (level.events[node_idx] == 1)
        )
        probe_idx = probe_idx[is_resolved]
        node_idx = node_idx[is_resolved]
        flat_idx = probe_idx * num_bins + np.digitize(
            bounds.min_lag_ms[is_resolved], lag_edges
        )
        np.minimum.at(min_event_idx, flat_idx, level.first[node_idx])
        np.add.at(counts, flat_idx, level.events[node_idx])
        if mean_fn:
            mean, *central_moments = level.moments.take(node_idx, 1)
            np.add.at(
                totals,
                flat_idx,
                level.events[node_idx]
                * mean_fn(mean - probes[_TIME, probe_idx], *central_moments),
            )
        return is_candidate & ~is_resolved

    _traverse_tree(probes, events, fan_out, visit)
    nonzero_idx = np.flatnonzero(counts)
    return (
        nonzero_idx // num_bins,
        min_event_idx[nonzero_idx],
        counts[nonzero_idx],
        totals[nonzero_idx],
    )


def accumulate_predecessor_counts(
    counts: np.ndarray,
    probes: np.ndarray,
    events: np.ndarray,
    max_chord: float,
    window_ms: int,
    bin_fn: BinFunction,
) -> None:
    """Add earlier in-range events to each probe's histogram in ``counts``. Expects probes in :func:`kd_tree_order`."""
    bounds = _compute_pair_bounds(
        probes.min(1, keepdims=True), probes.max(1, keepdims=True), events, events
    )
    is_candidate = (
        (bounds.max_lag_ms > 0)
        & (bounds.min_lag_ms <= window_ms)
        & (bounds.min_chord <= max_chord)
    )
    in_range_idx = np.flatnonzero(
        (bounds.min_lag_ms > 0)
        & (bounds.max_lag_ms <= window_ms)
        & (bounds.max_chord <= max_chord)
    )
    min_bins = bin_fn(
        bounds.min_magnitude[in_range_idx],
        bounds.min_lag_ms[in_range_idx],
        bounds.min_chord[in_range_idx],
    )
    is_same_bin = min_bins == bin_fn(
        bounds.max_magnitude[in_range_idx],
        bounds.max_lag_ms[in_range_idx],
        bounds.max_chord[in_range_idx],
    )
    if is_same_bin.any():
        counts += np.bincount(min_bins[is_same_bin], minlength=counts.shape[1]).astype(
            counts.dtype
        )
        is_candidate[in_range_idx[is_same_bin]] = False
    events = events.compress(is_candidate, 1)
    if len(counts) > _PROBES_PER_BLOCK and events.size:
        split = 2 ** (len(counts) - 1).bit_length() // 2
        for part in (slice(split), slice(split, None)):
            accumulate_predecessor_counts(
                counts[part], probes[:, part], events, max_chord, window_ms, bin_fn
            )
        return
    row_offsets = np.arange(0, counts.size, counts.shape[1])[:, None]
    batch_size = _MAX_PAIRS_PER_BATCH // len(counts) + 1
    for start in range(0, events.shape[1], batch_size):
        batch = events[:, start : start + batch_size]
        lag = probes[_TIME, :, None] - batch[_TIME]
        chord = _length(probes[:_TIME, :, None] - batch[:_TIME, None])
        flat_idx = row_offsets + bin_fn(batch[_MAGNITUDE], lag, chord)
        np.add.at(
            counts.reshape(-1),
            flat_idx[(lag > 0) & (lag <= window_ms) & (chord <= max_chord)],
            counts.dtype.type(1),
        )


def encode_sparse_counts(counts: np.ndarray) -> dict[str, pa.Array]:
    """Encode each row's non-empty ``bins`` and their ``counts`` as binary columns."""
    nonzero_idx = np.flatnonzero(counts != 0)
    row_offsets = np.searchsorted(
        nonzero_idx, np.arange(len(counts) + 1) * counts.shape[1]
    ).astype(np.int32)

    def to_binary_array(values: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(row_offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(counts), buffers)

    bins = nonzero_idx % counts.shape[1]
    bin_counts = counts.take(nonzero_idx)
    return {
        "bins": to_binary_array(bins.astype("<u2")),
        "counts": to_binary_array(bin_counts.astype("<u4")),
    }


def decode_sparse_counts(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, bin and count of every entry encoded by :func:`encode_sparse_counts`."""
    bins, counts = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("bins", "counts")
    )
    row_idx = np.repeat(np.arange(len(batch)), np.fromiter(map(len, bins), int) // 2)
    return (
        row_idx,
        np.frombuffer(b"".join(bins), "<u2").astype(int),
        np.frombuffer(b"".join(counts), "<u4"),
    )


def kd_tree_order(points: np.ndarray) -> np.ndarray:
    """Return a permutation that keeps power-of-two blocks compact by splitting each along its widest dimension."""
    order = positions = np.arange(points.shape[1])
    scaled = points[:_MAGNITUDE] * _KM_PER_UNIT
    for bits in range((len(order) - 1).bit_length(), 1, -1):
        ordered = scaled.take(order, 1)
        starts = positions[:: 2**bits]
        block_idx = positions >> bits
        low = np.minimum.reduceat(ordered, starts, 1)
        extents = np.maximum.reduceat(ordered, starts, 1) - low
        axis = extents.argmax(0)[block_idx]
        order = order[
            np.argsort(
                block_idx
                + (ordered[axis, positions] - low[axis, block_idx])
                / (2 * extents[axis, block_idx] + 1e-9)
            )
        ]
    return order


def _traverse_tree(
    probes: np.ndarray,
    events: np.ndarray,
    fan_out: int,
    visit: Callable[..., np.ndarray],
) -> None:
    """Traverse the event tree from the root for each probe, descending into nodes for which ``visit`` returns true."""
    levels = _build_tree_levels(events, fan_out)
    stack = [
        (len(levels) - 1, np.arange(probes.shape[1]), np.zeros(probes.shape[1], int))
    ]
    while stack:
        height, probe_idx, node_idx = stack.pop()
        if len(probe_idx) > _MAX_PAIRS_PER_BATCH:
            stack += [
                (height, *half)
                for half in zip(
                    np.array_split(probe_idx, 2), np.array_split(node_idx, 2)
                )
            ]
            continue
        level = levels[height]
        probe_points = probes.take(probe_idx, 1)
        should_descend = visit(
            level,
            probe_idx,
            node_idx,
            _compute_pair_bounds(
                probe_points,
                probe_points,
                level.low.take(node_idx, 1),
                level.high.take(node_idx, 1),
            ),
        )
        if height and should_descend.any():
            child_idx = (
                node_idx[should_descend, None] * fan_out + np.arange(fan_out)
            ).ravel()
            exists = child_idx < len(levels[height - 1].events)
            stack.append(
                (
                    height - 1,
                    probe_idx[should_descend].repeat(fan_out)[exists],
                    child_idx[exists],
                )
            )


def _build_tree_levels(events: np.ndarray, fan_out: int) -> list[_TreeLevel]:
    order = kd_tree_order(events)
    magnitude_order = np.argsort(-events[_MAGNITUDE], kind="stable")
    ordered = events.take(order, 1)
    ranks = np.argsort(magnitude_order)[order]
    levels = []
    while not levels or len(levels[-1].events) > 1:
        starts = np.arange(0, len(order), fan_out ** len(levels))
        sizes = np.diff(starts, append=len(order))
        mean = np.add.reduceat(ordered[_TIME], starts) / sizes
        powers = np.cumprod([ordered[_TIME] - mean.repeat(sizes)] * 4, 0)[1:]
        moments = np.vstack([mean, np.add.reduceat(powers, starts, 1) / sizes])
        low = np.minimum.reduceat(ordered, starts, 1)
        high = np.maximum.reduceat(ordered, starts, 1)
        min_event_idx = np.minimum.reduceat(order, starts)
        strongest_idx = magnitude_order[np.minimum.reduceat(ranks, starts)]
        levels.append(
            _TreeLevel(low, high, min_event_idx, strongest_idx, sizes, moments)
        )
    return levels


def _compute_pair_bounds(
    probe_low: np.ndarray, probe_high: np.ndarray, low: np.ndarray, high: np.ndarray
) -> PairBounds:
    min_delta = probe_low[:_MAGNITUDE] - high[:_MAGNITUDE]
    max_delta = probe_high[:_MAGNITUDE] - low[:_MAGNITUDE]
    nearest = np.maximum(min_delta[:_TIME], np.minimum(max_delta[:_TIME], 0))
    farthest = np.maximum(max_delta[:_TIME], -min_delta[:_TIME])
    magnitudes = low[_MAGNITUDE], high[_MAGNITUDE], probe_low[_MAGNITUDE]
    return PairBounds(
        _length(nearest),
        _length(farthest),
        min_delta[_TIME],
        max_delta[_TIME],
        *magnitudes
    )


def _length(vectors: np.ndarray) -> np.ndarray:
    x, y, z = vectors
    return np.sqrt(x * x + y * y + z * z)
