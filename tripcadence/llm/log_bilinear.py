"""A log-bilinear language model over a small set of units, trained with noise-contrastive estimation (NCE).

The embeddings of the preceding units are multiplied by position-specific matrices and summed into a
predicted vector. A unit's score is the inner product of that prediction with the unit's target
embedding, plus its log prior. Training only needs to distinguish observed units from noise sampled
from the prior; scoring normalises over all units.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tripcadence.llm import arrays

# The end-of-text unit. It also pads the context before a text's first unit.
END_UNIT = 0

_BATCH_SIZE = 2048
# Examples in a group share their noise samples, so the noise terms can be computed as matrix products.
_GROUP_SIZE = 32
_NOISE_SAMPLES = 8
_SCORING_BATCH_SIZE = 256
_MAX_LOGIT = 60


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model. `parameters` stacks the context embeddings, target embeddings and position matrices."""

    prior: np.ndarray
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, prior: np.ndarray, context_size: int, embedding_dim: int, seed: int
    ) -> LogBilinear:
        """Initialise a model that predicts the prior in every context."""
        rng = np.random.default_rng(seed)
        embeddings = rng.normal(0, 0.3, (len(prior), embedding_dim))
        position_matrices = rng.normal(
            0,
            (context_size * embedding_dim) ** -0.5,
            (context_size * embedding_dim, embedding_dim),
        )
        return cls(
            prior,
            np.vstack(
                [embeddings, np.zeros_like(embeddings), position_matrices]
            ).astype(np.float32),
        )

    def tables(self) -> list[np.ndarray]:
        """Return views of the context embeddings, the target embeddings and the stacked position matrices."""
        return np.split(self.parameters, [len(self.prior), 2 * len(self.prior)])

    def contexts(self, units: np.ndarray) -> np.ndarray:
        """Return each unit's context window, most recent first. Expects concatenated texts that each end with `END_UNIT`."""
        position_matrices = self.tables()[2]
        columns = [np.append(units.dtype.type(END_UNIT), units)[:-1]]
        while len(columns) * position_matrices.shape[1] < len(position_matrices):
            columns.append(
                np.where(columns[0] == END_UNIT, columns[0], np.roll(columns[-1], 1))
            )
        return np.column_stack(columns)

    def predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings and the predicted vectors, whose last component is 1 for the bias term."""
        context_embeddings, _, position_matrices = self.tables()
        inputs = context_embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = inputs @ position_matrices
        predicted[:, -1] = 1
        return inputs, predicted

    def log_probabilities(self, units: np.ndarray) -> np.ndarray:
        """Return the natural log of each unit's normalised probability given its context."""
        contexts = self.contexts(units)
        target_embeddings = self.tables()[1].T.copy()
        prior = self.prior.astype(np.float32)
        log_probs = np.log(self.prior)[units]
        for batch in arrays.iter_slices(len(units), _SCORING_BATCH_SIZE):
            scores = self.predict(contexts[batch])[1] @ target_embeddings
            np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
            log_probs[batch] += np.log(
                scores[np.arange(len(scores)), units[batch]]
            ) - np.log(scores @ prior)
        return log_probs


class Trainer:
    """Trains a copy of a model with AdaGrad."""

    def __init__(self, model: LogBilinear, learning_rate: float, seed: int) -> None:
        self.model = LogBilinear(model.prior, model.parameters.copy())
        self._rate = learning_rate
        self._random = np.random.default_rng(seed)
        self._squares = np.full_like(model.parameters, _BATCH_SIZE / len(model.prior))
        self._cells = np.arange(model.parameters.size).reshape(model.parameters.shape)

    def train(self, units: np.ndarray) -> None:
        """Train for one epoch over `units`, in random order."""
        contexts = self.model.contexts(units)
        prior = self.model.prior
        num_groups = -(-len(units) // _GROUP_SIZE)
        shuffled_indices = np.resize(
            self._random.permutation(len(units)), (num_groups, _GROUP_SIZE)
        )
        noise = self._random.choice(len(prior), (num_groups, _NOISE_SAMPLES), p=prior)
        for batch in arrays.iter_slices(num_groups, _BATCH_SIZE // _GROUP_SIZE):
            batch_indices = shuffled_indices[batch].ravel()
            gradient = self.gradient(
                contexts.take(batch_indices, axis=0), units[batch_indices], noise[batch]
            )
            self._squares += gradient**2
            self.model.parameters[:] += self._rate * gradient / np.sqrt(self._squares)

    def gradient(
        self, contexts: np.ndarray, units: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the NCE log-likelihood, contrasting each unit with its group's row of noise samples."""
        _, target_embeddings, position_matrices = self.model.tables()
        (num_groups, num_noise_samples), embedding_dim = (
            noise.shape,
            target_embeddings.shape[1],
        )
        inputs, predicted = self.model.predict(contexts)
        grouped_predictions = predicted.reshape(num_groups, -1, embedding_dim)
        true_embeddings = target_embeddings.take(units, 0)
        noise_embeddings = target_embeddings.take(noise, 0)
        true_error = (
            1
            - _nce_posterior(
                np.einsum("ij,ij->i", predicted, true_embeddings), num_noise_samples
            )[:, None]
        )
        noise_error = _nce_posterior(
            grouped_predictions @ noise_embeddings.transpose(0, 2, 1), num_noise_samples
        )

        grad_predicted = true_error * true_embeddings - (
            noise_error @ noise_embeddings
        ).reshape(-1, embedding_dim)
        grad_predicted[:, -1] = 0
        gradient = self._scatter(contexts, grad_predicted @ position_matrices.T)
        gradient += self._scatter(
            len(target_embeddings) + units, true_error * predicted
        )
        gradient -= self._scatter(
            len(target_embeddings) + noise,
            noise_error.transpose(0, 2, 1) @ grouped_predictions,
        )
        gradient[2 * len(target_embeddings) :] = inputs.T @ grad_predicted
        return gradient.astype(np.float32)

    def _scatter(self, row_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        flat_indices = self._cells.take(row_indices, axis=0).ravel()
        return np.bincount(flat_indices, values.ravel(), self._cells.size).reshape(
            self._cells.shape
        )


def _nce_posterior(scores: np.ndarray, num_noise_samples: int) -> np.ndarray:
    return 1 / (1 + num_noise_samples * np.exp(np.minimum(-scores, _MAX_LOGIT)))
