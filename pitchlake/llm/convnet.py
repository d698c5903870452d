"""A small convolutional text classifier in NumPy (based on Kim, 2014)."""

from collections.abc import Sequence

import numpy as np

from pitchlake.llm.shingles import (
    HASH_MULTIPLIER,
    tokenize_without_punctuation,
    hash_words,
)

# Each hash maps to three embedding rows, so a single collision cannot make two words indistinguishable.
BUCKET_BITS = 19
BUCKET_SHIFTS = np.array([3, 24, 45], np.uint64).reshape(-1, 1, 1)
STEM_BYTES = 4
HASHES_PER_WORD = 2
WORDS_AT_ONCE = 2**16
POOLING_TOP_K = 4

BATCH_SIZE = 32
LEARNING_RATE = 0.02
EMBEDDING_LEARNING_RATE = 0.02


def hash_word_features(text: str) -> np.ndarray:
    """Build the network input by hashing each word and its prefix. Prefixes generalise to unseen word forms."""
    words = tokenize_without_punctuation(text)
    stems = (
        np.array(words, f"S{STEM_BYTES}").astype("S8").view(np.uint64) * HASH_MULTIPLIER
    )
    return np.column_stack([hash_words(words), (stems ^ stems >> 32) * HASH_MULTIPLIER])


class ConvNet:
    """Text CNN with hashed word embeddings, multiple filter widths, global k-max pooling and a logistic output.

    Pooling keeps each filter's `POOLING_TOP_K` largest activations (Kalchbrenner et al., 2014). The maximum alone
    cannot distinguish a consistently abusive text from a long one that happens to contain a single abusive word.

    Gradients flow through only a few windows per filter, so a randomly initialised network would seldom learn rare
    predictive words. The first embedding channel is therefore static and holds a score derived from the word's
    per-label document frequencies in the training set; the other channels are learned.
    """

    def __init__(
        self,
        channels: int = 4,
        widths: Sequence[int] = (1, 2, 3),
        filters: int = 8,
        seed: int = 0,
    ):
        self._random = np.random.default_rng(seed)
        self._reach = max(widths)
        self._embeddings = 0.02 * self._random.standard_normal(
            (2**BUCKET_BITS, channels), np.float32
        )
        # All filters share one weight matrix; positions beyond a filter's width are masked to zero.
        self._taps = np.repeat(widths, filters)[:, None] > np.repeat(
            np.arange(self._reach), HASHES_PER_WORD * channels
        )
        self._kernels = (
            0.3
            * self._random.standard_normal(self._taps.shape, np.float32)
            * self._taps
        )
        self._kernels[:, : HASHES_PER_WORD * channels : channels] += 0.5
        self._biases = np.zeros(len(self._taps), np.float32)
        self._weights = np.zeros((len(self._taps), POOLING_TOP_K), np.float32)
        self._intercept = np.full(1, -1, np.float32)

    def score(self, text: str) -> float:
        """Return the predicted probability of label 1."""
        return float(self._output(self._pool(hash_word_features(text))[0]))

    def fit(
        self,
        negatives: Sequence[np.ndarray],
        positives: Sequence[np.ndarray],
        steps: int,
        prior: float | None = None,
    ) -> None:
        """Train on `hash_word_features` outputs, minimising log loss with Adam over `steps` class-balanced batches.

        `prior` is the positive rate of the population the examples were sampled from. It defaults to the sample's rate.
        """
        examples = (negatives, positives)
        doc_counts = [self._texts_per_bucket(texts) for texts in examples]
        base_rate = (len(positives) + 1) / (len(positives) + len(negatives) + 2)
        # Use leave-one-out counts; otherwise a word unique to one training text would leak that text's label.
        leave_one_out_scores = (
            _wilson_bucket_scores(
                np.maximum(doc_counts[0] - 1, 0), doc_counts[1], base_rate
            ),
            _wilson_bucket_scores(
                doc_counts[0], np.maximum(doc_counts[1] - 1, 0), base_rate
            ),
        )
        labels = [label for label in (0, 1) if examples[label]] * (BATCH_SIZE // 2)
        parameters = (self._kernels, self._biases, self._weights, self._intercept)
        moments = [
            np.zeros((2, *parameter.shape), np.float32) for parameter in parameters
        ]
        for step in range(1, steps + 1 if labels else 0):
            batch = [
                (examples[label][self._random.integers(len(examples[label]))], label)
                for label in labels
            ]
            gradients = [
                self._backpropagate(words, label, leave_one_out_scores[label])
                for words, label in batch
            ]
            for parameter, (first_moment, second_moment), example_grads in zip(
                parameters, moments, zip(*gradients)
            ):
                gradient = np.mean(example_grads, axis=0)
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                direction = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-6)
                )
                parameter -= LEARNING_RATE * (1 - step / steps) * direction
        self._embeddings[:, 0] = _wilson_bucket_scores(*doc_counts, base_rate)
        # Correct for the class prior: training batches are balanced, but inference data is not.
        prior = base_rate if prior is None else prior
        self._intercept += np.log(prior / (1 - prior))

    def _texts_per_bucket(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        counts = np.zeros(len(self._embeddings), np.float32)
        for words in texts:
            counts[_buckets(words)] += 1
        return counts

    def _vectors(
        self, words: np.ndarray, bucket_scores: np.ndarray | None
    ) -> np.ndarray:
        """Return the concatenated hash embeddings for each word.

        The static channel uses the median of the three rows, making it robust to one collision with a predictive word.
        """
        buckets = _buckets(words)
        rows = self._embeddings.take(buckets, axis=0)
        first, second, third = (
            rows[..., 0] if bucket_scores is None else bucket_scores.take(buckets)
        )
        vectors = rows.sum(axis=0)
        vectors[..., 0] = len(rows) * third.clip(
            np.minimum(first, second), np.maximum(first, second)
        )
        return vectors.reshape(-1, self._kernels.shape[1] // self._reach)

    def _windows(
        self, words: np.ndarray, bucket_scores: np.ndarray | None
    ) -> np.ndarray:
        """Return one sliding window of vectors per word, sized for the widest filter and zero-padded at the end."""
        vectors = self._vectors(words, bucket_scores)
        padded = np.concatenate(
            [vectors, np.zeros((self._reach, vectors.shape[1]), np.float32)]
        )
        return np.concatenate(
            [padded[offset : offset + len(words)] for offset in range(self._reach)],
            axis=1,
        )

    def _pool(
        self, words: np.ndarray, bucket_scores: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top-k ReLU activations in descending order, along with their window positions."""
        pooled = np.zeros_like(self._weights)
        positions = np.zeros(self._weights.shape, int)
        filter_ids = np.arange(len(pooled))
        for start in range(0, len(words), WORDS_AT_ONCE):
            windows = self._windows(
                words[start : start + WORDS_AT_ONCE + self._reach], bucket_scores
            )[:WORDS_AT_ONCE]
            activations = np.concatenate(
                [pooled, self._kernels @ windows.T + self._biases[:, None]], axis=1
            )
            columns = np.empty_like(positions)
            for rank in range(POOLING_TOP_K):
                columns[:, rank] = max_idx = activations.argmax(axis=1)
                pooled[:, rank], activations[filter_ids, max_idx] = (
                    activations[filter_ids, max_idx],
                    -np.inf,
                )
            prev_positions = positions[filter_ids[:, None], columns % POOLING_TOP_K]
            positions = np.where(
                columns < POOLING_TOP_K, prev_positions, start + columns - POOLING_TOP_K
            )
        return pooled, positions

    def _output(self, pooled: np.ndarray) -> float:
        return 0.5 + 0.5 * np.tanh(
            0.5 * float(np.vdot(pooled, self._weights) + self._intercept[0])
        )

    def _backpropagate(
        self, words: np.ndarray, label: int, bucket_scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Update the embeddings of the pooled windows in place and return the gradients of the other parameters."""
        pooled, positions = self._pool(words, bucket_scores)
        error = self._output(pooled) - label
        pooled_grad = error * self._weights * (pooled > 0)
        word_indices = (positions[:, :, None] + np.arange(self._reach)).ravel()
        in_bounds = word_indices < len(words)
        window_vectors = np.zeros(
            (len(word_indices), self._kernels.shape[1] // self._reach), np.float32
        )
        window_vectors[in_bounds] = self._vectors(
            words[word_indices[in_bounds]], bucket_scores
        )
        kernel_grad = np.einsum(
            "fp,fpc->fc", pooled_grad, window_vectors.reshape(*pooled.shape, -1)
        )
        word_grad = (pooled_grad[:, :, None] * self._kernels[:, None]).reshape(
            len(word_indices), HASHES_PER_WORD, -1
        )
        embedding_update = (EMBEDDING_LEARNING_RATE * word_grad[in_bounds]).astype(
            np.float32
        )
        np.subtract.at(
            self._embeddings, _buckets(words[word_indices[in_bounds]]), embedding_update
        )
        return kernel_grad, pooled_grad.sum(axis=1), error * pooled, np.array([error])


def _buckets(words: np.ndarray) -> np.ndarray:
    return ((words >> BUCKET_SHIFTS) & np.uint64(2**BUCKET_BITS - 1)).view(np.int64)


def _wilson_bucket_scores(
    negatives: np.ndarray, positives: np.ndarray, base_rate: float
) -> np.ndarray:
    """Score each bucket from 0 to 1 by how far the Wilson lower bound of its positive rate exceeds the base rate."""
    z = 2.5
    total = negatives + positives
    margin = z * np.sqrt(positives * negatives / np.maximum(total, 1) + z**2 / 4)
    lower_bound = (positives + z**2 / 2 - margin) / (total + z**2)
    return np.maximum(0, (lower_bound - base_rate) / (1 - base_rate))
