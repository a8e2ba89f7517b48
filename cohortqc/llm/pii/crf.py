"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments.

A labelling splits the tokens into bounded-length entities and single non-entity tokens. An entity's
score is the sum of its feature weights for its kind, plus a transition weight if another entity
ends immediately before it. Non-entity tokens score 0.
"""

from dataclasses import dataclass

import numpy as np

_LOG_ZERO = -1e4


@dataclass(frozen=True)
class SegmentModel:
    """The parameters of a trained semi-Markov CRF.

    ``weights`` has one row per entry of the sorted ``features``, and ``transitions`` one per kind.
    ``outlines`` lists the (length, outline) pairs of segments that are scored even without a cue.
    """

    kinds: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    outlines: tuple[tuple[int, int], ...] = ()

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the score of each segment for each entity kind, ignoring unknown features."""
        scores = np.zeros((len(features), len(self.kinds)))
        for column in features.T if len(self.features) else ():
            rows = np.minimum(
                np.searchsorted(self.features, column), len(self.features) - 1
            )
            is_known = self.features[rows] == column
            scores[is_known] += self.weights[rows[is_known]]
        return scores

    def can_win(self, scores: np.ndarray) -> np.ndarray:
        """Return a pruning mask: False where no transitions could make an entity score above 0."""
        max_transition_gain = self.transitions.max(
            axis=0, initial=0
        ) + self.transitions.max(axis=1, initial=0)
        return scores + max_transition_gain > 0

    def best_path(self, entities: list[tuple[int, int, int, float]]) -> list[int]:
        """Return the indices of the (start, end, kind, score) entities on the Viterbi path."""
        by_end = sorted(
            range(len(entities)), key=lambda idx: entities[idx][1], reverse=True
        )
        path_scores = {None: 0.0}
        backpointers = {}
        ending_at = {}
        best_nonadjacent = None
        for idx in sorted(range(len(entities)), key=entities.__getitem__):
            start, end, kind, score = entities[idx]
            while entities[by_end[-1]][1] < start:
                best_nonadjacent = max(
                    best_nonadjacent, by_end.pop(), key=path_scores.get
                )
            predecessor_scores = {best_nonadjacent: path_scores[best_nonadjacent]}
            for prev_idx in ending_at.get(start, ()):
                predecessor_scores[prev_idx] = (
                    path_scores[prev_idx]
                    + self.transitions[entities[prev_idx][2], kind]
                )
            backpointers[idx] = max(predecessor_scores, key=predecessor_scores.get)
            path_scores[idx] = predecessor_scores[backpointers[idx]] + score
            ending_at.setdefault(end, []).append(idx)
        path = [max(path_scores, key=path_scores.get)]
        while path[-1] is not None:
            path.append(backpointers[path[-1]])
        return path[-2::-1]


def forward_backward(
    segments: tuple[np.ndarray, np.ndarray, np.ndarray],
    scores: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's marginal probability per kind and the expected transition counts.

    ``segments`` holds each segment's sequence index, start token in that sequence, and length.
    """
    sequence_ids, starts, lengths = segments
    n_sequences = sequence_ids.max() + 1
    n_tokens = (starts + lengths).max()
    max_length = lengths.max()
    padded_transitions = np.pad(transitions, (1, 0))
    lattice = np.full(
        (n_tokens, max_length, n_sequences, len(padded_transitions)), _LOG_ZERO
    )
    lattice[:, 0, :, 0] = 0
    lattice[starts, lengths - 1, sequence_ids, 1:] = scores

    # Forward (alpha) and backward (beta) log scores at each boundary, by the label that ends there.
    alpha, beta = np.full(
        (2, n_tokens + max_length, n_sequences, len(padded_transitions)), _LOG_ZERO
    )
    alpha[0, :, 0] = beta[n_tokens] = 0
    alpha_start, beta_start = np.empty(
        (2, n_tokens, n_sequences, len(padded_transitions))
    )
    for pos in range(n_tokens):
        segment_ends = slice(pos + 1, pos + 1 + max_length)
        alpha_start[pos] = _logsumexp(
            alpha[pos][:, :, None] + padded_transitions, axis=1
        )
        alpha[segment_ends] = np.logaddexp(
            alpha[segment_ends], alpha_start[pos] + lattice[pos]
        )
    for pos in reversed(range(n_tokens)):
        beta_start[pos] = _logsumexp(
            lattice[pos] + beta[pos + 1 : pos + 1 + max_length], axis=0
        )
        beta[pos] = _logsumexp(beta_start[pos][:, None, :] + padded_transitions, axis=2)

    log_partition = beta[0, :, :1]
    context_scores = (
        alpha_start[starts, sequence_ids] + beta[starts + lengths, sequence_ids]
    )
    marginals = np.exp(context_scores[:, 1:] + scores - log_partition[sequence_ids])
    transition_log_probs = (
        (alpha[:n_tokens] - log_partition)[..., None]
        + padded_transitions
        + beta_start[:, :, None, :]
    )
    return marginals, np.exp(transition_log_probs).sum(axis=(0, 1))[1:, 1:]


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_value = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - max_value).sum(axis=axis)) + max_value.squeeze(axis)
