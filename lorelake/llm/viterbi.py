"""Batched Viterbi decoding with a constant penalty for switching labels."""

import numpy as np

_LANE_LENGTH = 128


def find_best_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span starts and labels, in position order, that maximize total score minus switch penalties.

    ``scores`` is an integer matrix with one row per position and one column per label. Sequence ``i``
    covers positions ``offsets[i]:offsets[i + 1]``. Ties are broken by the lowest label.
    """
    non_empty = np.diff(offsets) > 0
    seq_starts = offsets[:-1][non_empty]
    ends = offsets[1:][non_empty]
    relative_scores = _forward_pass(scores, seq_starts, penalty)

    # The best path to a label starts a new span wherever that label trailed the best by more than the penalty.
    is_span_start = np.zeros(relative_scores.shape, bool)
    is_span_start[:, 1:] = relative_scores[:, :-1] < -penalty
    is_span_start[:, seq_starts] = True
    last_span_start = np.maximum.accumulate(
        is_span_start * np.arange(len(scores), dtype=np.int32), axis=1
    )

    spans = [(np.empty(0, int), np.empty(0, int))]
    while len(ends):
        labels = relative_scores[:, ends - 1].argmax(axis=0)
        starts = last_span_start[labels, ends - 1]
        spans.append((starts, labels))
        seq_starts, ends = seq_starts[starts > seq_starts], starts[starts > seq_starts]
    starts, labels = map(np.concatenate, zip(*spans))
    order = starts.argsort()
    return starts[order], labels[order]


def _forward_pass(
    scores: np.ndarray, seq_starts: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the best path score for each label and position, relative to the best label at that position.

    Positions are split into lanes that run in parallel, each from an assumed initial state. A lane is
    recomputed until its initial state matches the previous lane's final state. Paths converge quickly, so
    two passes usually suffice (Maleki, Musuvathi and Mytkowicz, 2014), and the result is always exact.
    """
    num_positions, num_labels = scores.shape
    num_lanes = -(-num_positions // _LANE_LENGTH)
    emissions = np.zeros((num_lanes * _LANE_LENGTH, num_labels), np.int16)
    emissions[:num_positions] = scores
    floors = np.full(num_lanes * _LANE_LENGTH, -penalty, np.int16)
    floors[seq_starts] = 0
    emissions = emissions.reshape(num_lanes, _LANE_LENGTH, num_labels).transpose(
        1, 2, 0
    )
    floors = floors.reshape(num_lanes, _LANE_LENGTH).T

    relative_scores = np.empty(emissions.shape, np.int16)
    initial_states = np.zeros((num_labels, num_lanes), np.int16)
    stale_lanes = np.arange(num_lanes)
    while len(stale_lanes):
        state = initial_states[:, stale_lanes]
        lane_scores = emissions.take(stale_lanes, axis=2)
        for step_scores, floor in zip(lane_scores, floors.take(stale_lanes, axis=1)):
            step_scores += np.maximum(state, floor)
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        relative_scores[:, :, stale_lanes] = lane_scores
        stale_lanes = 1 + np.flatnonzero(
            (relative_scores[-1, :, :-1] != initial_states[:, 1:]).any(axis=0)
        )
        initial_states[:, stale_lanes] = relative_scores[-1][:, stale_lanes - 1]
    return relative_scores.transpose(1, 2, 0).reshape(
        num_labels, num_lanes * _LANE_LENGTH
    )[:, :num_positions]
