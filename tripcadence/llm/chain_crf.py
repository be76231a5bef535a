"""A linear-chain conditional random field (CRF) with two tags: inside and outside a span.

The score of a tag sequence is the sum of the weights of its inside tokens, plus a transition weight for
each pair of adjacent inside tokens. With two tags and a chain that begins and ends outside, all other
transition weights can be absorbed into these parameters.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_MAX_WEIGHT = 40


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters: one weight per token feature, plus the inside-to-inside transition weight."""

    weights: np.ndarray
    transition: float

    def marginals(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward and return, for each token, P(inside) and P(it and the next token are both inside)."""
        # Separate the sequences with zero-odds tokens, which are always outside, to process them as a single chain.
        odds = np.insert(np.exp(self.weights)[features], offsets, 0)
        is_token = np.ones(len(odds), bool)
        is_token[offsets + np.arange(len(offsets))] = False
        transition_factor = math.exp(self.transition)
        backward_messages = _forward_messages(odds[::-1], transition_factor)[::-1]
        forward = odds * _forward_messages(odds, transition_factor)
        backward = np.roll(odds * backward_messages, -1)
        inside_odds = forward * backward_messages
        pair_odds = transition_factor * forward * backward
        return (inside_odds / (1 + inside_odds))[is_token], (
            pair_odds / (1 + forward + backward + pair_odds)
        )[is_token]


def fit_chain_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    num_features: int,
    *,
    penalty: float = 1e-3,
    steps: int = 40,
) -> ChainCrf:
    """Fit the CRF by maximising the L2-regularised conditional log-likelihood with resilient backpropagation (Rprop).

    `features` holds each token's feature index, in `[0, num_features)`. The transition weight has a fixed penalty of 1.
    """
    is_inside_pair = np.append(tags[:-1] & tags[1:], False)
    is_inside_pair[offsets[offsets > 0] - 1] = False
    penalties = np.append(np.full(num_features, penalty), 1)
    params = np.zeros(num_features + 1)
    step_sizes = np.full(num_features + 1, 0.5)
    prev_direction = np.zeros(num_features + 1)
    for _ in range(steps):
        inside_probs, pair_probs = ChainCrf(params[:-1], params[-1]).marginals(
            features, offsets
        )
        gradient = np.append(
            np.bincount(features, tags - inside_probs, num_features),
            is_inside_pair.sum() - pair_probs.sum(),
        )
        direction = np.sign(gradient - penalties * params)
        sign_agreement = direction * prev_direction
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
            2,
        )
        prev_direction = direction * (sign_agreement >= 0)
        params = (params + prev_direction * step_sizes).clip(-_MAX_WEIGHT, _MAX_WEIGHT)
    return ChainCrf(params[:-1], float(params[-1]))


def _forward_messages(odds: np.ndarray, transition_factor: float) -> np.ndarray:
    """Return the forward messages: the factor by which all earlier tokens multiply each token's odds of being inside.

    This is a blocked scan, vectorised across chunks of the chain. The first pass computes each chunk's transfer
    matrix, a short loop propagates messages between chunks, and the second pass computes the per-token messages.
    """
    chunk_size = math.isqrt(len(odds)) // 4 + 1
    rows = (
        np.append(odds, np.zeros(-len(odds) % chunk_size))
        .reshape(-1, chunk_size)
        .T.copy()
    )
    outside, inside = np.repeat(np.eye(2)[:, :, None], rows.shape[1], axis=2)
    for row in rows:
        inside = inside * row
        outside, inside = outside + inside, outside + transition_factor * inside
        scale = 1 / (outside[0] + outside[1])
        outside, inside = outside * scale, inside * scale

    incoming_messages = [1.0]
    for out_out, out_in, in_out, in_in in np.vstack([outside, inside]).T[:-1].tolist():
        incoming_messages.append(
            (in_out + in_in * incoming_messages[-1])
            / (out_out + out_in * incoming_messages[-1])
        )

    messages = np.array(incoming_messages)
    for row in rows:
        weighted_odds, row[:] = row * messages, messages
        messages = (1 + transition_factor * weighted_odds) / (1 + weighted_odds)
    return rows.T.ravel()[: len(odds)]
