"""A linear-chain conditional random field over categorical features (Lafferty, McCallum and Pereira, 2001).

Tokens are passed as one flat stream. Each feature template assigns one value to every token and has a weight
table indexed by value and tag. Separator tokens, flagged by `is_separator`, always have tag 0, which makes the
sequences between them independent of each other.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

FORBIDDEN_SCORE = -1e4
EPOCHS = 8
SEQUENCES_PER_STEP = 128
LEARNING_RATE = 0.4
WEIGHT_DECAY = 0.002

Values = Sequence[np.ndarray]


@dataclass(frozen=True)
class Chain:
    tables: list[np.ndarray]
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Values,
        cardinalities: Sequence[int],
        is_separator: np.ndarray,
        tags: np.ndarray,
        n_tags: int,
    ) -> "Chain":
        """Maximize the conditional likelihood of `tags` with AdaGrad. The stream must end with a separator."""
        model = cls(
            [np.zeros((size, n_tags), np.float32) for size in cardinalities],
            np.zeros((n_tags, n_tags)),
        )
        weights = [*model.tables, model.transitions]
        squared_grad_sums = [np.ones_like(table) for table in weights]
        ends = np.flatnonzero(is_separator)
        starts = np.append(0, ends[:-1] + 1)
        rng = np.random.default_rng(0)
        for _ in range(EPOCHS):
            order = rng.permutation(np.flatnonzero(starts < ends))
            for batch_start in range(0, len(order), SEQUENCES_PER_STEP):
                batch = order[batch_start : batch_start + SEQUENCES_PER_STEP]
                # Pad shorter sequences with their trailing separator. Its tag is fixed, so it adds no gradient.
                steps = np.arange(-1, (ends[batch] - starts[batch]).max() + 1)
                indices = np.minimum(starts[batch] + steps[:, None], ends[batch])
                gradients = model.gradients(
                    [v[indices] for v in features], is_separator[indices], tags[indices]
                )
                for table, squared_grad_sum, gradient in zip(
                    weights, squared_grad_sums, gradients
                ):
                    squared_grad_sum += gradient**2
                    table += (
                        LEARNING_RATE
                        * (gradient - WEIGHT_DECAY * table)
                        / np.sqrt(squared_grad_sum)
                    )
        return model

    def emissions(
        self, features: Iterable[np.ndarray], is_separator: np.ndarray
    ) -> np.ndarray:
        scores = np.zeros((*is_separator.shape, len(self.transitions)), np.float32)
        for table, feature in zip(self.tables, features):
            scores += table.take(feature, axis=0)
        scores[is_separator, 1:] = FORBIDDEN_SCORE
        return scores

    def gradients(
        self, features: Values, is_separator: np.ndarray, tags: np.ndarray
    ) -> list[np.ndarray]:
        """Return observed minus expected counts for each weight table, then for the transitions.

        Input arrays are indexed by [step, sequence].
        """
        observed = np.eye(len(self.transitions))[tags]
        expected, expected_transitions = forward_backward(
            self.emissions(features, is_separator), self.transitions
        )
        errors = (observed - expected)[~is_separator].T
        table_grads = [
            np.column_stack(
                [
                    np.bincount(feature[~is_separator], error, len(table))
                    for error in errors
                ]
            )
            for table, feature in zip(self.tables, features)
        ]
        return [
            *table_grads,
            np.tensordot(observed[:-1], observed[1:], ((0, 1), (0, 1)))
            - expected_transitions,
        ]

    def decode(
        self, features: Iterable[np.ndarray], is_separator: np.ndarray
    ) -> np.ndarray:
        return viterbi(self.emissions(features, is_separator), self.transitions)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return marginal probabilities indexed by [step, sequence, tag], and expected transition counts."""
    potentials = np.exp(emissions - emissions.max(axis=2, keepdims=True), dtype=float)
    exp_transitions = np.exp(transitions)
    forward = np.empty_like(potentials)
    backward = np.ones_like(potentials)
    for step in range(len(potentials)):
        incoming = forward[step - 1] @ exp_transitions if step else 1
        potentials[step] /= (incoming * potentials[step]).sum(axis=1, keepdims=True)
        forward[step] = incoming * potentials[step]
    for step in reversed(range(1, len(potentials))):
        backward[step - 1] = (backward[step] * potentials[step]) @ exp_transitions.T
    return forward * backward, exp_transitions * np.tensordot(
        forward[:-1], (backward * potentials)[1:], ((0, 1), (0, 1))
    )


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the most likely tags for a stream of [token, tag] scores, assuming tag 0 before and after it.

    The stream is split into blocks that are scored in parallel, once for each possible preceding tag. A short
    pass over the blocks then selects the tags at their boundaries. The result is exact, and n tokens take about
    sqrt(n) vectorized steps, regardless of how they are divided into sequences.
    """
    n_tokens, n_tags = emissions.shape
    block_size = math.isqrt(n_tokens) + 1
    n_blocks = n_tokens // block_size + 1
    separator_scores = np.where(np.arange(n_tags), FORBIDDEN_SCORE, 0).astype(
        emissions.dtype
    )
    padded = np.concatenate(
        [emissions, np.tile(separator_scores, (n_blocks * block_size - n_tokens, 1))]
    )
    block_emissions = (
        padded.reshape(n_blocks, block_size, n_tags).transpose(1, 2, 0).copy()
    )

    # Best path scores, indexed by [step, tag preceding the block, tag, block].
    scores = np.empty((block_size, n_tags, n_tags, n_blocks))
    scores[0] = transitions[:, :, None] + block_emissions[0]
    for step in range(1, block_size):
        scores[step] = (scores[step - 1][:, :, None] + transitions[:, :, None]).max(
            axis=1
        ) + block_emissions[step]

    boundary_scores = [separator_scores]
    for block in range(n_blocks - 1):
        boundary_scores.append(
            (boundary_scores[-1][:, None] + scores[-1, :, :, block]).max(axis=0)
        )
    boundary_tags = np.zeros(n_blocks + 1, np.intp)
    for block in reversed(range(n_blocks)):
        boundary_tags[block] = (
            boundary_scores[block] + scores[-1, :, boundary_tags[block + 1], block]
        ).argmax()

    tags = np.empty((block_size, n_blocks), np.intp)
    block_ids = np.arange(n_blocks)
    tags[-1] = boundary_tags[1:]
    for step in reversed(range(block_size - 1)):
        tags[step] = (
            scores[step, boundary_tags[:-1], :, block_ids]
            + transitions.T[tags[step + 1]]
        ).argmax(axis=1)
    return tags.T.ravel()[:n_tokens]
