"""Tests for the string kernel and the toxicity model. The insulting texts are synthetic."""

import math
import random
import re
import string
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from carryover.llm import toxicity
from carryover.llm.frames import read_table
from carryover.llm.kernel_svm import (
    WINDOW_SIZES,
    fit_linear,
    compute_nystroem_map,
    squared_hinge,
)
from carryover.llm.queries import fit_toxicity_model, toxicity_scores
from carryover.llm.sentences import MAX_WORDS, split_sentences
from carryover.llm.string_kernel import Landmarks, SubsequenceKernel
from carryover.llm.toxicity import (
    TrainingOptions,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from carryover.llm.whole_words import LEGIBLE_LETTERS
from tests.comparison import sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    get_physical_plan,
    generate_text,
)

KERNEL = SubsequenceKernel()
LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["nitwit", "dunderhead", "blockhead", "numbskull"]
words = st.lists(
    st.text("abcé", min_size=1, max_size=9), min_size=1, max_size=5, unique=True
)


def reference_whole_match_weight(word, landmark):
    """Return the weight of a gapped whole-word match against a landmark, or 0 if none."""
    deletions = {landmark[:n] + landmark[n + 1 :] for n in range(1, len(landmark) - 1)}
    if len(landmark) >= LEGIBLE_LETTERS and word in deletions:
        return KERNEL.whole_decay
    gaps = len(word) - len(landmark)
    subsequence_match = gaps <= KERNEL.max_gaps and re.search(".*".join(landmark), word)
    same_ends = (word[0], word[-1]) == (landmark[0], landmark[-1])
    return KERNEL.whole_decay**gaps if subsequence_match and same_ends else 0


def reference_kernel(left, right, landmarks):
    def featurise(word):
        padded, weights = f"<{word}>", Counter()
        for indices in combinations(range(len(padded)), KERNEL.order):
            if (gaps := indices[-1] - indices[0] + 1 - KERNEL.order) <= KERNEL.max_gaps:
                weights[tuple(padded[i] for i in indices)] += KERNEL.decay**gaps
        return weights

    def dot(a, b):
        return sum(weight * b[subsequence] for subsequence, weight in a.items())

    a, b = featurise(left), featurise(right)
    cosine = dot(a, b) / np.sqrt(dot(a, a) * dot(b, b))
    whole_word_term = sum(
        reference_whole_match_weight(left, landmark)
        * reference_whole_match_weight(right, landmark)
        for landmark in landmarks
    )
    return cosine**KERNEL.degree + KERNEL.whole_weight * whole_word_term


def reference_score(model, sentences):
    svm = model.machine
    insults = model.machine.insults
    landmarks = svm.landmarks.words

    def compute_margin(word):
        matched = [
            landmark
            for landmark in landmarks
            if reference_whole_match_weight(word, landmark)
        ]
        return svm.coefficients @ [
            reference_kernel(word, landmark, matched) for landmark in landmarks
        ]

    def score_sentence(sentence):
        bigrams = map(" ".join, pairwise(sentence))
        split_insults = [
            bigram
            for bigram in bigrams
            if any(reference_whole_match_weight(bigram, insult) for insult in insults)
        ]
        return max(
            0,
            svm.bias
            - svm.harmless
            + sum(map(compute_margin, {*sentence, *split_insults})),
        )

    scores = list(map(score_sentence, sentences))
    max_window_sums = [
        max(sum(scores[n : n + size]) for n in range(len(scores)))
        for size in WINDOW_SIZES
    ]
    return 1 / (
        1 + math.exp(-model.text_bias - model.text_weights @ np.log1p(max_window_sums))
    )


@given(words, words)
def test_kernel_matches_reference(query_words, landmarks):
    actual = Landmarks(KERNEL, landmarks).similarities(pa.array(query_words))
    assert np.allclose(
        actual,
        [[reference_kernel(a, b, landmarks) for b in landmarks] for a in query_words],
    )


@given(words)
def test_nystroem_features_reproduce_landmark_gram_matrix(landmark_words):
    landmarks = Landmarks(KERNEL, landmark_words)
    gram = landmarks.similarities(pa.array(landmark_words))
    features = gram @ compute_nystroem_map(landmarks)
    assert np.allclose(features @ features.T, gram, atol=1e-5)


def test_svm_finds_maximum_margin():
    points = np.array([[-5.0], [1.0], [3.0], [20.0]])
    is_positive = np.array([0, 0, 1, 1], bool)
    weights, bias = fit_linear(points, is_positive, squared_hinge, 1e4)
    assert (weights[0], bias) == pytest.approx((1, -2), abs=0.01)


def test_split_sentences_removes_obfuscation_and_limits_length():
    long_sentence = " ".join(f"w{n}" for n in range(2 * MAX_WORDS + 1))
    texts = ["N.i-t*WIT!! No no ... so n i t w i t, yes?", "", "?", long_sentence]
    sentences = split_sentences(pa.array(texts))
    tokens = sentences.vocabulary.take(sentences.words).to_pylist()
    assert [
        set(part)
        for part in np.split(np.array(tokens), sentences.word_offsets[1:4])[:3]
    ] == [
        {"nitwit"},
        {"no"},
        {"so", "nitwit", "yes"},
    ]
    assert sentences.text_offsets.tolist() == [0, 3, 3, 3, 6]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on labelled single sentences; some negatives contain the stem of an insult."""
    rng = random.Random(15)
    texts = [
        generate_text(rng, rng.randint(3, 12)).replace(".", "") for _ in range(900)
    ]
    texts[::3] = [f"{text} {rng.choice(INSULTS)}" for text in texts[::3]]
    texts[1::30] = [f"{text} block" for text in texts[1::30]]
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(len(texts))]
    return train_toxicity(
        create_df(spark, enumerate(texts)), create_df(spark, labels, LABELS_SCHEMA)
    )


def test_detects_insults_with_inserted_or_deleted_characters(model):
    obfuscated = ["NITWIT", "nitwiit", "dunderxhead", "numskull"]
    obfuscated += [
        "b.l.o.c.k.head",
        "n u m b s k u l l",
        "nixtwqit",
        "ni twit",
        "du nderhexad",
    ]
    benign = ["bakeli", "network", "headline", "numbers", "block"]
    texts = pa.array([f"moli {word} resito" for word in obfuscated + benign])
    is_toxic = model.scorer()(texts).to_numpy() >= 0.5
    assert is_toxic.tolist() == [True] * len(obfuscated) + [False] * len(benign)


def test_scores_match_reference(model):
    rng = random.Random(19)
    words = [
        *generate_text(rng, 12).replace(".", "").split(),
        "nit wit",
        "nitxwiit",
        "block",
    ]
    texts = [
        [" ".join(rng.choices(words, k=3)) for _ in range(count)]
        for count in (1, 2, 5, 9)
    ]
    scores = model.scorer()(pa.array(map(". ".join, texts))).to_pylist()
    expected = [reference_score(model, map(str.split, text)) for text in texts]
    assert scores == pytest.approx(expected, rel=1e-6)


def test_detects_insult_at_end_of_long_text(model):
    text = generate_text(random.Random(16), 50_000)
    texts = pa.array([text, "You nitwit.", f"{text}. You nitwit."])
    clean_score, insult_score, combined_score = model.scorer()(texts).to_pylist()
    assert 10 * clean_score < 0.5 <= insult_score <= combined_score


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "bakeli"), (None, "bakeli")]
    documents_df = create_df(spark, [*clean_rows, (99, "a nitwit")]).selectExpr(
        "*", "1 score", "2 record"
    )
    assert rows(drop_toxic(documents_df, model)) == sort_rows(
        (*row, 1, 2) for row in clean_rows
    )
    scored_df = score_toxicity(documents_df, model)
    assert rows(scored_df.where("doc_id < 4"), "score") == [(0.0,)] * 4
    assert score_toxicity(create_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0), (3, None), (None, 1)], [(0, 1), (1, 0)]]
)
def test_flags_nothing_without_usable_positive_examples(spark, labels):
    documents_df = create_df(spark, [(0, ""), (1, "one"), (2, None), (3, "three")])
    fallback_model = train_toxicity(
        documents_df, create_df(spark, labels, LABELS_SCHEMA)
    )
    assert drop_toxic(documents_df, fallback_model).count() == 4


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_model", lambda texts, is_toxic, *_: Counter(is_toxic)
    )
    documents_df = create_df(
        spark, [(doc_id, "x" * (99 if doc_id % 2 else 4)) for doc_id in range(200)] * 3
    )
    labels_df = create_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(200)] * 2, LABELS_SCHEMA
    )
    options = TrainingOptions(texts_per_label=20, bytes_per_label=500)
    assert train_toxicity(documents_df, labels_df, options) == {True: 5, False: 20}


def test_held_out_accuracy(spark, data_root):
    scores_df = toxicity_scores(spark, data_root / "sf0.1")
    assert (
        "Exchange" not in get_physical_plan(scores_df)
        and get_physical_plan(scores_df).count("over_texts(") == 1
    )
    labels_df = read_table(spark, data_root / "sf0.1", "labels")
    held_out_df = scores_df.where("held_out").join(labels_df, "doc_id")
    confusion_matrix = Counter(rows(held_out_df, "toxic", "predicted"))
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_detects_obfuscated_held_out_documents(spark, data_root):
    sample_dir = data_root / "sf0.1"
    rng = random.Random(20)
    fitted_model = fit_toxicity_model(spark, sample_dir)
    toxic_df = read_table(spark, sample_dir, "labels").where(
        "toxic = 1 AND crc32(string(doc_id)) % 5 = 0"
    )
    texts = pa.array(
        read_table(spark, sample_dir, "documents")
        .join(toxic_df, "doc_id")
        .toArrow()["text"]
    )
    true_positives = sorted(
        texts.filter(fitted_model.scorer()(texts).to_numpy() >= 0.5).to_pylist()
    )
    vocabulary = pa.array(set(re.findall(r"\w\w+", " ".join(true_positives).lower())))
    is_insult = (
        fitted_model.machine.word_margins(vocabulary).to_numpy()
        + fitted_model.machine.bias
        > 0
    )
    insults = set(vocabulary.filter(is_insult).to_pylist())

    def compute_detection_rate(noise_chars, num_insertions):
        def obfuscate(match):
            letters = list(match[0])
            for char in rng.choices(
                noise_chars, k=num_insertions * (match[0].lower() in insults)
            ):
                letters.insert(rng.randrange(1, len(letters)), char)
            return "".join(letters)

        obfuscated = pa.array(
            [re.sub(r"\w+", obfuscate, text) for text in true_positives]
        )
        return (fitted_model.scorer()(obfuscated).to_numpy() >= 0.5).mean()

    assert compute_detection_rate(string.ascii_lowercase, 2) >= 0.9
    assert compute_detection_rate(" ", 1) >= 0.9


def test_held_out_labels_and_metadata_do_not_affect_scores(spark, data_root, tmp_path):
    sample_dir = data_root / "sf0.001"
    flip_label_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df = read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", flip_label_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    documents_df = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(toxicity_scores(spark, tmp_path)) == rows(
        toxicity_scores(spark, sample_dir)
    )
