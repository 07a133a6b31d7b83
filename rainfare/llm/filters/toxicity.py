"""Score toxicity with a sentence-level support vector machine and a subsequence string kernel.

The kernel of two sentences is the sum of the word kernel over all their word pairs, so an insult still matches when
letters are inserted or deleted. Adjacent words that concatenate to a learned insult or abusive phrase are added as an
extra word, so its subsequences cross word boundaries. The Nystroem landmarks are also such words. A sentence's margin is
therefore a sum of word margins, which each task caches. A document is scored by its two most toxic sentences.
"""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from rainfare.functions.expressions import quoted
from rainfare.llm.core.arrays import distinct, release_memory, segment_sum_rows
from rainfare.llm.core.groups import select_id_and_text
from rainfare.llm.core.sampling import collect_labelled_sample
from rainfare.llm.core.words import map_texts
from rainfare.llm.filters.sentences import Sentences, is_in, find_toxic_cues
from rainfare.llm.filters.string_kernel import SubsequenceKernel, fit_svm

TOXICITY_THRESHOLD = 0.7

# Size limits for the model's labelled training sample.
SAMPLE_DOCUMENTS = 6000
SAMPLE_BYTES = 10 * 1024**2

_SENTENCES_PER_FIT = 4000
_SENTENCE_BATCH_SIZE = 1000
_N_FITS = 3
_SVM_COST = 4.0
_WORD_CACHE_SIZE = 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """Kernel SVM. A sentence's margin is ``bias`` plus the dot product of its ``landmarks`` kernel values and ``weights``.

    ``cues`` are the words and phrases that are matched as a single word even when split by spaces.
    """

    kernel: SubsequenceKernel
    landmarks: pa.Array
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0
    cues: pa.Array = field(default_factory=lambda: pa.array([], pa.binary()))

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
        sample_documents: int = SAMPLE_DOCUMENTS,
        sample_bytes: int = SAMPLE_BYTES,
    ) -> "ToxicityModel":
        """Train on a size-limited sample of the documents or sentences labelled 1 (toxic) or 0 in ``labels``.

        Other labels and null texts are ignored. Unless both classes are present, all texts get the same score.
        """
        labels_df = labels.selectExpr(
            f"bigint({quoted(id_column)}) AS id",
            f"int({quoted(label_column)}) AS label",
        )
        texts_df = select_id_and_text(docs, id_column, text_column)
        sample = collect_labelled_sample(
            texts_df,
            labels_df.filter("label IN (0, 1)"),
            sample_documents,
            sample_bytes,
        )
        model = cls.fit_texts(
            sample["text"].combine_chunks(), sample["label"].to_numpy() == 1
        )
        release_memory()
        return model

    @classmethod
    def fit_texts(
        cls,
        texts: pa.Array,
        is_toxic: np.ndarray,
        kernel: SubsequenceKernel = SubsequenceKernel(),
        n_landmarks: int = 600,
    ) -> "ToxicityModel":
        """Infer sentence labels and train on them. Each refit adds the top-scoring clean sentences as hard negatives."""
        cues = find_toxic_cues(texts, is_toxic)
        sentences = Sentences.of(texts, cues)
        rng = np.random.default_rng(1)
        is_cue = is_in(sentences.vocabulary, cues)
        release_memory()
        positive_indices = np.flatnonzero(
            is_toxic[sentences.owners] & (sentences.sums(is_cue) > 0)
        )
        clean_indices = np.flatnonzero(~is_toxic[sentences.owners])
        model = cls(kernel, sentences.vocabulary[:0], np.zeros(0), -1.0)
        margins = np.full(len(sentences.owners), model.bias)

        if len(positive_indices) and len(clean_indices):
            positive_indices, negative_indices = (
                rng.permutation(pool)[:_SENTENCES_PER_FIT]
                for pool in (positive_indices, clean_indices)
            )
            words_by_frequency = np.argsort(
                -np.bincount(sentences.codes), kind="stable"
            )
            landmarks = words_by_frequency[is_cue[words_by_frequency]][
                : n_landmarks // 2
            ]
            in_clean_text = (
                np.bincount(
                    sentences.codes,
                    np.repeat(~is_toxic[sentences.owners], sentences.lengths),
                )
                > 0
            )
            augmented = replace(
                sentences,
                vocabulary=_insert_random_letters(sentences.vocabulary, is_cue, rng),
            )
            positives = [
                sentences.select(positive_indices),
                augmented.select(positive_indices),
            ]
            for _ in range(_N_FITS):
                negatives = sentences.select(negative_indices)
                model = _fit_sentence_model(
                    kernel, sentences.vocabulary.take(landmarks), positives, negatives
                )
                word_margins = model.word_margins(sentences.vocabulary)
                margins = model.bias + sentences.sums(word_margins)
                negative_indices = distinct(
                    np.append(
                        negative_indices,
                        clean_indices[
                            np.argsort(-margins[clean_indices])[:_SENTENCES_PER_FIT]
                        ],
                    )
                )
                hard_negative_words = np.argsort(-word_margins * in_clean_text)[
                    : n_landmarks // (2 * _N_FITS - 2)
                ]
                landmarks = distinct(np.append(landmarks, hard_negative_words))
        return replace(model, cues=cues)._calibrated(
            sentences.highest(margins, len(is_toxic), model.bias), is_toxic
        )

    def word_margins(self, words: pa.Array) -> np.ndarray:
        return self.kernel.times(words, self.landmarks, self.weights)

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return (1 + np.tanh((self.slope * margins + self.intercept) / 2)) / 2

    def _calibrated(self, margins: np.ndarray, is_toxic: np.ndarray) -> "ToxicityModel":
        """Calibrate with Platt scaling (Platt, 1999): fit a logistic curve from margins to smoothed labels."""
        targets = np.where(
            is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
        )
        inputs = np.column_stack([np.clip(margins, -1, 1), np.ones(len(margins))])
        model = replace(self, slope=0.0)
        for _ in range(30):
            coefficients = np.array([model.slope, model.intercept])
            fitted = model.probabilities(inputs[:, 0])
            hessian = inputs.T * (fitted * (1 - fitted)) @ inputs + 0.1 * np.eye(2)
            slope, intercept = coefficients - np.linalg.solve(
                hessian, inputs.T @ (fitted - targets) + 0.1 * coefficients
            )
            model = replace(self, slope=slope, intercept=intercept)
        return model

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that a text is toxic. Null texts and texts with no words score as an empty sentence."""
        return map_texts(_ToxicityScorer(self), text_column, "double")


class _ToxicityScorer:
    """Scores batches of texts, caching word margins across batches."""

    def __init__(self, model: ToxicityModel) -> None:
        self._model = model
        self._words = pa.array([], pa.binary())
        self._margins = np.zeros(0, np.float32)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if len(self._words) > _WORD_CACHE_SIZE:
            self._words, self._margins = (
                self._words[: _WORD_CACHE_SIZE // 2],
                self._margins[: _WORD_CACHE_SIZE // 2],
            )
        sentences = Sentences.of(texts, self._model.cues)
        model = self._model
        cache_indices = (
            pc.index_in(sentences.vocabulary, self._words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        uncached_words = sentences.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._margins = np.append(self._margins, model.word_margins(uncached_words))
        margins = model.bias + sentences.highest(
            sentences.sums(self._margins[cache_indices]), len(texts), 0.0
        )
        return pa.array(model.probabilities(margins))


def _insert_random_letters(
    words: pa.Array, mask: np.ndarray, rng: np.random.Generator
) -> pa.Array:
    """Insert a random letter into each word selected by ``mask``, as data augmentation against that obfuscation."""
    augmented_words = []
    for word in words.filter(mask).to_pylist():
        position = rng.integers(1, max(len(word), 2))
        augmented_words.append(
            word[:position]
            + bytes([rng.integers(ord("a"), ord("z") + 1)])
            + word[position:]
        )
    return pc.replace_with_mask(words, mask, pa.array(augmented_words, pa.binary()))


def _fit_sentence_model(
    kernel: SubsequenceKernel,
    landmarks: pa.Array,
    positives: list[Sentences],
    negatives: Sentences,
) -> ToxicityModel:
    projection = kernel.nystroem_map(landmarks)
    release_memory()
    features = np.empty(
        (
            sum(len(sentences.lengths) for sentences in (negatives, *positives)),
            projection.shape[1],
        ),
        np.float32,
    )
    offset = 0
    for sentences in (negatives, *positives):
        for indices in np.array_split(
            np.arange(len(sentences.lengths)),
            1 + len(sentences.lengths) // _SENTENCE_BATCH_SIZE,
        ):
            batch = sentences.select(indices)
            word_features = kernel.times(batch.vocabulary, landmarks, projection)
            features[offset : offset + len(indices)] = segment_sum_rows(
                word_features, batch.codes, batch.lengths
            )
            offset += len(indices)
    release_memory()
    labels = np.where(np.arange(len(features)) < len(negatives.lengths), -1.0, 1.0)
    weights, bias = fit_svm(features, labels, np.full(len(labels), _SVM_COST))
    return ToxicityModel(kernel, landmarks, projection @ weights, bias)


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add each text's toxicity probability. Texts are scored independently and are not truncated.

    Null and empty texts get the low score of an empty sentence. All rows are preserved, including duplicates. An
    existing ``score_column`` is overwritten.
    """
    return docs.withColumn(score_column, model.score(text_column))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with the schema unchanged."""
    return docs.filter(model.score(text_column) < threshold)
