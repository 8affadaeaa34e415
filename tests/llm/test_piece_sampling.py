"""Test segmentation sampling against exhaustive enumeration and the SentencePiece decoder."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from carryover.llm.frames import get_tokenizer_path
from carryover.llm.piece_lattice import Vocabulary
from carryover.llm.piece_sampling import decode_pieces, sample_segmentations
from carryover.llm.queries import PIECE_VOCABULARY, sampled_segmentations
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    get_physical_plan,
    generate_text,
    load_sample_texts,
)

ALPHA = 0.1


@pytest.fixture(scope="module")
def model():
    return get_tokenizer_path(PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def chances(model, library):
    """Return a function that maps every segmentation of a text to its probability."""
    log_weights = Vocabulary(Path(model).read_bytes()).log_weights

    def enumerate_segmentations(text):
        splits = [
            (library.piece_to_id(text[:n]), text[n:]) for n in range(1, len(text) + 1)
        ]
        paths = [
            (head, *tail)
            for head, suffix in splits
            if head
            for tail in enumerate_segmentations(suffix)
        ]
        return paths if text else [()]

    def compute_probabilities(text):
        paths = enumerate_segmentations(library.normalize(text))
        weights = np.exp([ALPHA * log_weights[list(path)].sum() for path in paths])
        return dict(zip(paths, weights / weights.sum()))

    return compute_probabilities


def test_large_sample_returns_each_segmentation_once(spark, model, chances):
    expected = chances("the  cat")
    actual = rows(
        sample_segmentations(create_df(spark, [(1, "the  cat")]), model, 500, ALPHA)
    )
    assert len(actual) == len(expected) > 50
    assert {tuple(row[2]): np.exp(row[3]) for row in actual} == pytest.approx(expected)
    assert (np.diff([row[4] for row in actual]) < 0).all()
    assert {row[5:] for row in actual} == {(0.0, True)}


def test_samples_without_replacement_with_unbiased_estimates(spark, model, chances):
    trials, expected = 6000, chances("at on")
    documents_df = create_df(spark, [(doc_id, "at on") for doc_id in range(trials)])
    frequencies, estimates = Counter(), Counter()
    for row in (
        sample_segmentations(documents_df, model, 3, ALPHA).toArrow().to_pylist()
    ):
        path = tuple(row["piece_ids"])
        frequencies[row["sample"], path] += 1 / trials
        estimates[path] += (
            np.exp(row["log_probability"] - row["log_inclusion"]) / trials
        )
    for path, prob in expected.items():
        second_draw_prob = sum(
            p * prob / (1 - p) for other, p in expected.items() if other != path
        )
        tolerance = 4.5 * np.sqrt(prob / trials)
        assert frequencies[1, path] == pytest.approx(prob, abs=tolerance)
        assert frequencies[2, path] == pytest.approx(second_draw_prob, abs=tolerance)
        assert estimates[path] == pytest.approx(prob, abs=tolerance)


def test_job_returns_distinct_encodings_that_sentencepiece_decodes(
    spark, data_root, library
):
    result_df = sampled_segmentations(spark, data_root / "sf0.001")
    texts = load_sample_texts(data_root)
    actual = rows(result_df, "doc_id", "piece_ids", "round_trips")
    assert len({(doc_id, *ids) for doc_id, ids, _ in actual}) == 2 * len(texts)
    assert all(
        round_trips and library.decode(ids) == texts[doc_id]
        for doc_id, ids, round_trips in actual
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_edge_case_texts_round_trip_regardless_of_partitioning(spark, model, library):
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(random.Random(14), 30_000)),
        (4, "one"),
    ]
    conflicting_df = create_df(spark, documents).selectExpr(
        "*", "1 AS seed", "2 AS key", "3 AS sample"
    )
    encoded_df = sample_segmentations(conflicting_df, model, 3)
    decoded = rows(encoded_df.withColumn("text", decode_pieces("piece_ids", model)))
    for doc_id, _, ids, *_, round_trips, text in decoded:
        assert round_trips and text == library.decode(ids) == (
            dict(documents)[doc_id] or ""
        )
    assert [row[1:4] for row in decoded if row[0] in (0, 1)] == [(1, [], 0.0)] * 2
    assert rows(sample_segmentations(conflicting_df.coalesce(1), model, 3)) == rows(
        encoded_df
    )
    assert rows(sample_segmentations(conflicting_df, model, 3, seed=1)) != rows(
        encoded_df
    )


def test_flags_lossy_normalisation(spark, model):
    encoded_df = sample_segmentations(create_df(spark, [(1, "a▁b")]), model, 1)
    assert rows(encoded_df, "round_trips") == [(False,)]


def test_decode_handles_nulls_special_tokens_and_invalid_utf8(spark, model, library):
    word_ids = library.encode("word")
    invalid_byte_id = library.piece_to_id("<0xE6>")
    id_lists = [
        None,
        [],
        [library.bos_id(), *word_ids, None, library.eos_id()],
        [*word_ids, invalid_byte_id],
    ]
    df = create_df(spark, enumerate(id_lists), "n int, ids array<int>")
    actual = rows(df.select("n", decode_pieces("ids", model)))
    assert [text for _, text in actual] == [None, "", "word", "word\ufffd"]


def test_handles_empty_input_and_null_text(spark, model):
    assert sample_segmentations(create_df(spark, []), model).isEmpty()
    assert rows(
        sample_segmentations(create_df(spark, [(1, None)]), model), "piece_ids"
    ) == [([],)]
