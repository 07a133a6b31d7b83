"""A gap-weighted subsequence kernel for words (Lodhi et al., 2002) and a support vector machine solver."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rainfare.llm.core.arrays import (
    concat_ranges,
    find_runs,
    iter_row_slices,
    stable_argsort,
    unpack_binary_column,
)

_WORD_BATCH_BYTES = 4096
_MAX_NEWTON_STEPS = 200


@dataclass(frozen=True)
class SubsequenceKernel:
    """Similarity of space-padded words, based on shared subsequences of ``order`` bytes (2 to 4).

    An occurrence may skip up to ``max_gap`` bytes, and its weight is multiplied by ``decay`` for each one. The kernel is
    the cosine similarity of the weighted counts raised to ``power``, which suppresses words that share only a syllable.
    """

    order: int = 3
    max_gap: int = 2
    decay: float = 0.6
    power: int = 3

    def subsequences(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the words' L2-normalized vectors in sparse COO format: word indices, subsequence codes and weights."""
        data, offsets = unpack_binary_column(
            pc.binary_join_element_wise(b" ", words, b" ", b"")
        )
        word_indices = np.repeat(np.arange(len(words)), np.diff(offsets))
        remaining_bytes = offsets[1:][word_indices] - np.arange(len(data))
        data = data.astype(np.int64)
        keys = []
        for byte_offsets in combinations(
            range(1, self.order + self.max_gap), self.order - 1
        ):
            starts = np.flatnonzero(remaining_bytes > byte_offsets[-1])
            codes = data[starts]
            for byte_offset in byte_offsets:
                codes = codes << 8 | data[starts + byte_offset]
            keys.append(
                word_indices[starts] << 36
                | codes << 4
                | byte_offsets[-1] - self.order + 1
            )
        keys = np.sort(np.concatenate(keys))
        run_starts, _ = find_runs(keys >> 4)
        weights = np.add.reduceat((self.decay ** np.arange(16))[keys & 15], run_starts)
        word_indices = keys[run_starts] >> 36
        codes = keys[run_starts] >> 4 & 2**32 - 1
        return (
            word_indices,
            codes,
            weights / np.sqrt(np.bincount(word_indices, weights**2))[word_indices],
        )

    def times(
        self, words: pa.Array, landmarks: pa.Array, weights: np.ndarray
    ) -> np.ndarray:
        """Multiply the word-by-landmark kernel matrix by ``weights`` in batches, without materializing the full matrix."""
        weights = weights.astype(np.float32)
        return np.concatenate(
            [weights[:0], *(rows @ weights for rows in self._rows(words, landmarks))]
        )

    def _rows(self, words: pa.Array, landmarks: pa.Array) -> Iterator[np.ndarray]:
        landmark_indices, landmark_codes, landmark_weights = self.subsequences(
            landmarks
        )
        sort_order = stable_argsort(landmark_codes)
        starts, lengths = find_runs(landmark_codes[sort_order])
        unique_codes = pa.array(landmark_codes[sort_order[starts]])
        landmark_indices = landmark_indices[sort_order]
        landmark_weights = landmark_weights[sort_order]
        for batch in iter_row_slices(unpack_binary_column(words)[1], _WORD_BATCH_BYTES):
            word_indices, codes, weights = self.subsequences(words[batch])
            code_indices = pc.index_in(codes, unique_codes).fill_null(-1).to_numpy()
            matched = np.flatnonzero(code_indices >= 0)
            counts = lengths[code_indices[matched]]
            postings = concat_ranges(starts[code_indices[matched]], counts)
            flat_indices = (
                np.repeat(word_indices[matched] * len(landmarks), counts)
                + landmark_indices[postings]
            )
            shape = (batch.stop - batch.start, len(landmarks))
            products = np.repeat(weights[matched], counts) * landmark_weights[postings]
            cosines = np.bincount(flat_indices, products, shape[0] * shape[1])
            kernel_values = cosines = cosines.astype(np.float32).reshape(shape)
            for _ in range(self.power - 1):
                kernel_values = kernel_values * cosines
            yield kernel_values

    def nystroem_map(self, landmarks: pa.Array) -> np.ndarray:
        """Return the projection from landmark kernel values to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.times(landmarks, landmarks, np.eye(len(landmarks))).astype(float)
        )
        return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )


def fit_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized linear SVM with cost-weighted squared hinge loss, and return its weights and bias.

    ``labels`` are -1 or 1. Newton's method is exact once the set of rows inside the margin stops changing (Keerthi and
    DeCoste, 2005).
    """
    penalty = np.append(np.ones(features.shape[1]), 1e-6)

    def slack(solution: np.ndarray) -> np.ndarray:
        return np.maximum(
            0,
            1
            - labels * (features @ solution[:-1].astype(features.dtype) + solution[-1]),
        )

    def objective(solution: np.ndarray) -> float:
        return penalty @ solution**2 / 2 + costs @ slack(solution) ** 2

    solution = np.zeros(len(penalty))
    for _ in range(_MAX_NEWTON_STEPS):
        hessian = np.diag(penalty)
        rhs = np.zeros(len(penalty))
        active_set = np.flatnonzero(slack(solution))
        for rows in np.array_split(active_set, 1 + len(active_set) // 1024):
            scales = np.sqrt(2 * costs[rows])
            scaled = np.column_stack([features[rows] * scales[:, None], scales])
            hessian += scaled.T @ scaled
            rhs += scaled.T @ (scales * labels[rows])
        step = np.linalg.solve(hessian, rhs) - solution
        previous_loss = objective(solution)
        while objective(solution + step) > previous_loss and np.abs(step).max() > 1e-9:
            step /= 2
        solution += step
        if previous_loss - objective(solution) <= 1e-5 * previous_loss:
            return solution[:-1], float(solution[-1])
    raise ArithmeticError("The support vector machine did not converge")
