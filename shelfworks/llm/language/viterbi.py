"""Batched Viterbi decoding with a constant penalty for each label transition.

The Viterbi recurrence is sequential, and a single text may have millions of words. However, it
quickly becomes independent of its initial state, since no label can trail the best by more than the
penalty. The steps are therefore split into lanes that run in parallel from a speculative state, and
each lane is recomputed until its initial state matches the previous lane's final state. The result
is exact. See Maleki, Musuvathi and Mytkowicz, "Parallelizing Dynamic Programming Through Rank
Convergence" (2014).
"""

import numpy as np

LANE_STEPS = 128


def decode_best_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the label spans on each sequence's best path as sorted (start, stop, label) rows.

    ``scores`` is an integer matrix of shape (steps, labels), and ``offsets`` holds the sequence
    boundaries. Ties prefer the current label, then the lowest label index.
    """
    non_empty = np.diff(offsets) > 0
    seq_starts = offsets[:-1][non_empty]
    stops = offsets[1:][non_empty]
    states = _run_forward_pass(scores, seq_starts, penalty)

    # Backpointers: for each step and label, the step where the best path switched to that label.
    backpointers = np.zeros(states.shape, np.int32)
    backpointers[1:] = (states[:-1] < -penalty) * np.arange(
        1, len(states), dtype=np.int32
    )[:, None]
    backpointers[seq_starts] = seq_starts[:, None]
    np.maximum.accumulate(backpointers, axis=0, out=backpointers)

    spans = [np.empty((0, 3), np.int64)]
    while len(stops):
        labels = states[stops - 1].argmax(axis=1)
        starts = backpointers[stops - 1, labels]
        spans.append(np.column_stack([starts, stops, labels]))
        stops = starts[starts > seq_starts]
        seq_starts = seq_starts[starts > seq_starts]
    all_spans = np.concatenate(spans)
    return all_spans[np.argsort(all_spans[:, 0])]


def _run_forward_pass(
    scores: np.ndarray, seq_starts: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the best path score for each step and label, relative to that step's maximum."""
    num_steps, num_labels = scores.shape
    num_lanes = -(-num_steps // LANE_STEPS)
    padding = num_lanes * LANE_STEPS - num_steps
    floors = np.full(num_steps + padding, -penalty, np.int32)
    floors[seq_starts] = 0
    floors = floors.reshape(num_lanes, LANE_STEPS).T
    emissions = np.pad(scores, ((0, padding), (0, 0))).reshape(
        num_lanes, LANE_STEPS, num_labels
    )
    emissions = np.ascontiguousarray(emissions.transpose(1, 2, 0), np.int32)

    # Valid states are never positive, so every lane counts as changed on the first pass.
    states = np.ones_like(emissions)
    initial_states = np.zeros((num_labels, num_lanes), np.int32)
    stale = np.arange(num_lanes)
    while len(stale):
        state = initial_states[:, stale]
        for step in range(LANE_STEPS):
            active = stale if len(stale) < num_lanes else slice(None)
            state = np.maximum(state, floors[step, active]) + emissions[step][:, active]
            state -= state.max(axis=0)
            changed = (state != states[step][:, active]).any(axis=0)
            states[step][:, active] = state
            if not changed.all():
                stale, state = stale[changed], state[:, changed]
            if not len(stale):
                break
        stale = 1 + np.flatnonzero(
            (initial_states[:, 1:] != states[-1][:, :-1]).any(axis=0)
        )
        initial_states[:, stale] = states[-1][:, stale - 1]
    return states.transpose(2, 0, 1).reshape(-1, num_labels)[:num_steps]
