"""Sentence-level SVM toxicity classifier and the text-level score derived from it.

The kernel between two sentences is the sum of the subsequence kernel over all their word pairs. It
is approximated with landmark words (Williams and Seeger, "Using the Nystroem Method to Speed Up
Kernel Machines", 2001), so a sentence's margin is a sum of per-word contributions. When an insult
is split by a space, the two words are also scored as a single word.

All sentences in a clean text are clean, but a toxic text may contain only one toxic sentence.
Training therefore alternates between inferring sentence labels and fitting the SVM (Andrews et al.,
"Support Vector Machines for Multiple-Instance Learning", 2002). Single-sentence texts keep their
labels.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carryover.llm.arrays import iter_batch_spans, lengths_to_offsets, owners
from carryover.llm.sentences import MAX_WORDS, split_sentences
from carryover.llm.string_kernel import Landmarks, SubsequenceKernel
from carryover.llm.texts import ArrayFunction, WordCache, iter_chunks
from carryover.llm.whole_words import WholeWordMatcher

_STEM_LENGTHS = (4, 6)
# Sentences are initially labelled toxic if a word's lift (observed / expected count) reaches this.
_MIN_INFORMATIVE_LIFT = 5
_RELABEL_ROUNDS = 3
# Fraction of clean sentences that contribute nothing, so noise does not accumulate in long texts.
_HARMLESS_SHARE = 0.9
_WORD_BATCH_SIZE = 4096
_NEWTON_STEPS = 40
_CALIBRATION_COST = 30.0
# Sliding window sizes, in sentences. A text is scored on its most toxic window of each size.
WINDOW_SIZES = (1, 4, 16, 64)
# Rounding to multiples of this step makes floating-point sums independent of summation order.
_QUANTIZATION_STEP = 2.0**-32

Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TrainingOptions:
    """Sampling limits and hyperparameters for training the SVM.

    Attributes:
        texts_per_label: Maximum number of texts sampled for each of the two labels.
        bytes_per_label: Maximum bytes of text sampled per label. Texts are never truncated; a text
            that exceeds this limit on its own is excluded from training.
        sentences_per_kind: Maximum number of sentences per fit from each category: random
            negatives, hard negatives and predicted positives. The highest-scoring sentence of
            every toxic text is always included.
        disguises: Maximum number of obfuscated insults added to each fit as data augmentation.
        sentence_words: Maximum words per sentence. Longer sentences are split during training and
            scoring, so that unpunctuated text is scored like any other.
        landmarks: Maximum number of landmark words. More landmarks increase scoring time.
        kernel: Kernel that measures word similarity.
        cost: Weight of the loss relative to the L2 penalty (the SVM's C parameter).
        seed: Random seed for sampling.
    """

    texts_per_label: int = 4000
    bytes_per_label: int = 6 << 20
    sentences_per_kind: int = 4000
    disguises: int = 2000
    sentence_words: int = MAX_WORDS
    landmarks: int = 384
    kernel: SubsequenceKernel = SubsequenceKernel()
    cost: float = 0.5
    seed: int = 0


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge loss and its first and second derivatives."""
    slack = (1 - margins).clip(0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first and second derivatives."""
    error_prob = _sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def fit_linear(
    features: np.ndarray, is_positive: np.ndarray, loss: Loss, costs: np.ndarray | float
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised linear model with Newton's method and return its weights and bias."""
    signed_features = np.column_stack([features, np.ones(len(features))])
    signed_features[~is_positive] *= -1
    penalty = np.append(np.ones(features.shape[1]), 1e-3)
    weights = np.zeros(signed_features.shape[1])

    def objective(trial_weights: np.ndarray) -> float:
        return (
            costs * loss(signed_features @ trial_weights)[0]
        ).sum() + penalty @ trial_weights**2 / 2

    for _ in range(_NEWTON_STEPS):
        _, slope, curvature = loss(signed_features @ weights)
        gradient = signed_features.T @ (costs * slope) + penalty * weights
        active_rows = signed_features[curvature > 0]
        active_rows *= np.sqrt(costs * curvature)[curvature > 0, None]
        step = np.linalg.solve(active_rows.T @ active_rows + np.diag(penalty), gradient)
        current_objective = objective(weights)
        if step @ gradient < 1e-4 * current_objective:
            break
        while objective(weights - step) > current_objective:
            step /= 2
        weights -= step
    return weights[:-1], float(weights[-1])


def fit_nonnegative_logistic(
    features: np.ndarray, is_positive: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression, dropping features one at a time until no weight is negative."""
    weights = np.zeros(features.shape[1])
    active = np.arange(features.shape[1])
    while True:
        active_weights, bias = fit_linear(
            features[:, active], is_positive, logistic, _CALIBRATION_COST
        )
        if (active_weights >= 0).all():
            weights[active] = active_weights
            return weights, bias
        active = np.delete(active, active_weights.argmin())


def _rank_sentences(margins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return sentence indices sorted by text, then by descending margin."""
    return np.lexsort((-margins, owners(np.diff(offsets))))


def _max_window_sums(excess_margins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return log1p of the largest sum of positive excess margins, per text and window size."""
    text_ids = owners(np.diff(offsets))
    prefix_sums = lengths_to_offsets(
        np.rint(excess_margins.clip(0) / _QUANTIZATION_STEP).astype(np.int64)
    )
    ends = np.arange(len(excess_margins)) + 1
    max_sums = np.zeros((len(WINDOW_SIZES), len(offsets) - 1))
    for max_per_text, window_size in zip(max_sums, WINDOW_SIZES):
        window_sums = (
            prefix_sums[ends]
            - prefix_sums[np.maximum(ends - window_size, offsets[text_ids])]
        )
        np.maximum.at(max_per_text, text_ids, window_sums * _QUANTIZATION_STEP)
    return np.log1p(max_sums.T)


@dataclass(frozen=True)
class SentenceSVM:
    """Kernel SVM that scores individual sentences.

    A sentence's margin is ``bias`` plus its words' kernel expansions over the ``landmarks``. Only
    the excess over the ``harmless`` threshold contributes to the text's score.
    """

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float
    sentence_words: int
    harmless: float = -1.0

    def word_margins(self, words: pa.Array) -> pa.Array:
        """Return each word's contribution to its sentence's margin."""
        expansions = self.landmarks.expansion(words, self.coefficients)
        return pa.array(np.rint(expansions / _QUANTIZATION_STEP) * _QUANTIZATION_STEP)

    @property
    def insults(self) -> list[str]:
        """The landmark words that are classified as toxic on their own."""
        words = pa.array(self.landmarks.words, pa.string())
        return words.filter(
            self.word_margins(words).to_numpy() + self.bias > 0
        ).to_pylist()

    @cached_property
    def _bridged(self) -> WholeWordMatcher:
        return WholeWordMatcher(self.insults, self.landmarks.kernel.max_gaps)

    def evidence(self, texts: pa.Array, word_margins: ArrayFunction) -> np.ndarray:
        """Return each text's top score per window size, or NaN for a text without words."""
        sentences = split_sentences(texts, self.sentence_words, self._bridged)
        margins = (
            sentences.sums(word_margins(sentences.vocabulary).to_numpy()) + self.bias
        )
        window_scores = _max_window_sums(
            margins - self.harmless, sentences.text_offsets
        )
        return np.where(
            np.diff(sentences.text_offsets)[:, None] > 0, window_scores, np.nan
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Text-level logistic model over the SVM's window scores, with non-negative weights."""

    machine: SentenceSVM
    text_weights: np.ndarray
    text_bias: float

    def scorer(self) -> ArrayFunction:
        """Return a function that scores non-null texts. A text without words scores 0."""
        margin_cache = WordCache(self.machine.word_margins)

        def score(texts: pa.Array) -> pa.Array:
            weighted = self.machine.evidence(texts, margin_cache) * self.text_weights
            return pa.array(np.nan_to_num(_sigmoid(weighted.sum(1) + self.text_bias)))

        return score


def _top_k_indices(values: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]


class _TrainingSet:
    """Deduplicated sentences from labelled texts.

    ``clean`` indexes sentences that occur in at least one clean text. ``doubtful`` indexes the
    candidate positives, which occur only in toxic texts.
    """

    def __init__(self, texts: pa.Array, is_toxic: np.ndarray, options: TrainingOptions):
        self.sentences = sentences = split_sentences(texts, options.sentence_words)
        self._random = rng = np.random.default_rng(options.seed)
        self._options = options
        self._in_toxic = np.repeat(is_toxic, np.diff(sentences.text_offsets))
        hashes = sentences.sums(rng.integers(2**63, size=len(sentences.vocabulary)))
        _, first_indices, group_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        in_clean_text = np.bincount(group_ids, ~self._in_toxic, len(first_indices)) > 0
        self.clean = first_indices[in_clean_text]
        self.doubtful = first_indices[~in_clean_text]
        self._first_alike = np.where(in_clean_text, -1, first_indices)[group_ids]
        self._clean_counts = self._word_counts(self.clean)

    def _word_counts(self, sentence_ids: np.ndarray) -> np.ndarray:
        word_ids, _ = self.sentences.words_of(sentence_ids)
        return np.bincount(word_ids, minlength=len(self.sentences.vocabulary))

    def suspicion(self) -> np.ndarray:
        """Return each word's lift in candidate positives, boosted by the lift of its stems."""
        observed = self._word_counts(self.doubtful)
        expected = self._clean_counts * observed.sum() / self._clean_counts.sum()
        stem_lifts = []
        for length in _STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(self.sentences.vocabulary, 0, length)
            stem_ids = stems.dictionary_encode().indices.to_numpy()
            stem_lifts.append(
                (
                    np.bincount(stem_ids, observed)
                    / (np.bincount(stem_ids, expected) + 1)
                )[stem_ids]
            )
        word_lift = observed / (expected + 1)
        return np.sqrt(word_lift * np.maximum.reduce([word_lift, *stem_lifts]))

    def landmarks(
        self, kernel: SubsequenceKernel, lift: np.ndarray, count: int
    ) -> Landmarks:
        """Select landmarks, split evenly between the highest-lift words and similar clean words."""
        vocabulary = self.sentences.vocabulary
        high_lift_ids = _top_k_indices(lift, np.flatnonzero(lift), -(-count // 2))
        clean_ids = np.setdiff1d(np.flatnonzero(self._clean_counts), high_lift_ids)
        similarity = np.zeros(len(vocabulary))
        high_lift_landmarks = Landmarks(
            kernel, vocabulary.take(high_lift_ids).to_pylist()
        )
        weights = np.log1p(lift[high_lift_ids]) ** 2
        similarity[clean_ids] = high_lift_landmarks.expansion(
            vocabulary.take(clean_ids), weights
        )
        similar_ids = _top_k_indices(
            similarity * np.log1p(self._clean_counts), clean_ids, count // 2
        )
        return Landmarks(
            kernel, vocabulary.take(np.append(high_lift_ids, similar_ids)).to_pylist()
        )

    def some(self, sentence_ids: np.ndarray) -> np.ndarray:
        """Sample up to ``sentences_per_kind`` sentences without replacement."""
        return self._random.permutation(sentence_ids)[
            : self._options.sentences_per_kind
        ]

    def witnesses(self, margins: np.ndarray) -> np.ndarray:
        """Return the candidate positive with the highest margin in each toxic text."""
        offsets = self.sentences.text_offsets
        ranked = _rank_sentences(
            np.where(self._first_alike >= 0, margins, -np.inf), offsets
        )
        top_ids = self._first_alike[ranked[offsets[:-1][np.diff(offsets) > 0]]]
        return np.unique(top_ids[top_ids >= 0])

    def disguises(self, is_insult: np.ndarray) -> pa.Array:
        """Obfuscate insults from the candidate positives by inserting random letters or spaces."""
        vocabulary = self.sentences.vocabulary
        rng = self._random
        options = self._options
        word_ids, _ = self.sentences.words_of(self.doubtful)
        insult_ids = rng.permutation(word_ids[is_insult[word_ids]])[: options.disguises]
        noise_words = vocabulary.take(rng.choice(word_ids, len(insult_ids))).to_pylist()
        insert_counts = (
            rng.integers(max(options.kernel.max_gaps, 1), size=len(insult_ids)) + 1
        )
        obfuscated = []
        for insult, noise_word, count in zip(
            vocabulary.take(insult_ids).to_pylist(), noise_words, insert_counts
        ):
            letters = list(insult)
            for char_index in rng.integers(len(noise_word) + 1, size=count):
                letters.insert(
                    rng.integers(1, max(len(letters), 2)), f"{noise_word} "[char_index]
                )
            obfuscated.append("".join(letters))
        obfuscated = pa.array(obfuscated, vocabulary.type)
        return obfuscated.filter(pc.invert(pc.is_in(obfuscated, vocabulary)))

    def kernel_rows(self, landmarks: Landmarks, sentence_ids: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between the given sentences and the landmarks."""
        word_ids, offsets = self.sentences.words_of(sentence_ids)
        rows = []
        for start, stop in iter_batch_spans(offsets, _WORD_BATCH_SIZE):
            unique_ids, inverse = np.unique(
                word_ids[offsets[start] : offsets[stop]], return_inverse=True
            )
            similarities = landmarks.similarities(
                self.sentences.vocabulary.take(unique_ids)
            )
            starts = offsets[start:stop] - offsets[start]
            rows.append(
                np.add.reduceat(similarities.astype(np.float32)[inverse], starts)
            )
        return np.concatenate(rows)


def compute_nystroem_map(landmarks: Landmarks) -> np.ndarray:
    """Compute the map from kernel rows to features whose inner products approximate the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        landmarks.similarities(pa.array(landmarks.words))
    )
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])


def fit_model(
    texts: pa.Array, is_toxic: np.ndarray, options: TrainingOptions
) -> ToxicityModel:
    """Fit a toxicity model to labelled, non-null texts.

    If no sentence distinguishes the labels, the model predicts the smoothed toxic class prior.
    """
    training_set = _TrainingSet(texts, is_toxic, options)
    sentences = training_set.sentences
    kernel = options.kernel
    if not len(training_set.clean) or not len(training_set.doubtful):
        log_odds = np.log((is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 1))
        untrained_svm = SentenceSVM(
            Landmarks(kernel, []), np.zeros(0), -1.0, options.sentence_words
        )
        return ToxicityModel(untrained_svm, np.zeros(len(WINDOW_SIZES)), log_odds)
    lift = training_set.suspicion()
    landmarks = training_set.landmarks(kernel, lift, options.landmarks)
    feature_map = compute_nystroem_map(landmarks).astype(np.float32)
    word_margins = (lift / _MIN_INFORMATIVE_LIFT) ** 4
    bias = -1.0
    margins = sentences.sums(word_margins) + bias
    negatives = training_set.clean
    for _ in range(_RELABEL_ROUNDS):
        predicted_positives = training_set.some(
            training_set.doubtful[margins[training_set.doubtful] > 0]
        )
        positives = np.union1d(training_set.witnesses(margins), predicted_positives)
        hard_negatives = _top_k_indices(
            margins, training_set.clean, options.sentences_per_kind
        )
        negatives = np.union1d(training_set.some(negatives), hard_negatives)
        rows = [
            training_set.kernel_rows(landmarks, np.append(negatives, positives)),
            landmarks.similarities(
                training_set.disguises(word_margins + bias > 0)
            ).astype(np.float32),
        ]
        features = np.concatenate(rows) @ feature_map
        is_positive = np.arange(len(features)) >= len(negatives)
        weights, bias = fit_linear(features, is_positive, squared_hinge, options.cost)
        svm = SentenceSVM(
            landmarks, feature_map @ weights, bias, options.sentence_words
        )
        margin_cache = WordCache(svm.word_margins)
        word_margins = margin_cache(sentences.vocabulary).to_numpy()
        margins = sentences.sums(word_margins) + bias
    svm = replace(
        svm, harmless=np.quantile(margins[training_set.clean], _HARMLESS_SHARE)
    )
    window_scores = np.concatenate(
        [svm.evidence(texts[chunk], margin_cache) for chunk in iter_chunks(texts)]
    )
    # Short texts, such as single sentences, cannot show how much noise accumulates in long windows.
    window_mask = np.median(np.diff(sentences.text_offsets)) > np.array(
        [-1, *WINDOW_SIZES[:-1]]
    )
    return ToxicityModel(
        svm,
        *fit_nonnegative_logistic(np.nan_to_num(window_scores) * window_mask, is_toxic),
    )
