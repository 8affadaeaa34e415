"""Tests for tokenization, planning and sequence packing against the reference tokenizer and lower bounds."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carryover.llm import texts as text_helpers
from carryover.llm.byte_pairs import Encoder, TokenizerFile
from carryover.llm.frames import get_tokenizer_path
from carryover.llm.linear_grouping import (
    pack_best_fit,
    split_into_equal_groups,
    solve_configuration_lp,
    plan_sequences,
)
from carryover.llm.packing import (
    assemble_sequences,
    tokenize_and_split_documents,
    pack_pieces,
)
from carryover.llm.queries import BYTE_PAIR_VOCABULARY, packed_documents
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    get_physical_plan,
    generate_text,
    load_sample_texts,
)


def load_reference_encoder(name=BYTE_PAIR_VOCABULARY):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def count_sequences(plan):
    return sum(pattern.sequences for pattern in plan)


def assert_plan_matches_counts(plan, counts):
    planned_counts = np.zeros_like(counts)
    for pattern in plan:
        assert pattern.sequences > 0 and 0 < pattern.tokens < len(counts)
        for length, piece_count in pattern.runs:
            planned_counts[length] += piece_count * pattern.sequences
    assert planned_counts.tolist() == counts.tolist()


@pytest.mark.parametrize("name", [BYTE_PAIR_VOCABULARY, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(text_helpers, "REMEMBERED_BYTES", 100_000)
    rng = random.Random(11)
    fragments = [
        *"ab sdt'.,1é日\n\n  \t\r\x1f\x85\u00a0\u2003\u3000—",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    encoder = Encoder(TokenizerFile(get_tokenizer_path(name)))
    reference_encode = load_reference_encoder(name)
    for _ in range(8):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)
        ]
        texts += EDGE_CASE_TEXTS[1:]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == list(map(reference_encode, texts))


def test_encodes_special_tokens_as_plain_text_only_when_enabled():
    tokenizer_file = TokenizerFile(get_tokenizer_path(BYTE_PAIR_VOCABULARY))
    text = "a <|endoftext|> b"
    assert Encoder(tokenizer_file).encode(pa.array([text]))[
        0
    ].tolist() == load_reference_encoder()(text)
    assert (
        len(
            Encoder(tokenizer_file, spell_special_tokens=True).encode(pa.array([text]))[
                0
            ]
        )
        == 9
    )


def test_groups_have_equal_cardinality_and_round_up():
    groups = split_into_equal_groups(np.array([0, 1, 4, 0, 2, 2]), 3)
    assert {size: group.tolist() for size, group in groups.items()} == {
        2: [0, 1, 2, 0, 0, 0],
        4: [0, 0, 2, 0, 1, 0],
        5: [0, 0, 0, 0, 1, 2],
    }


def test_configuration_lp_reaches_known_optimum():
    sizes = np.array([45, 36, 31, 14])
    demands = np.array([97, 610, 395, 211])
    configurations, multiplicities = solve_configuration_lp(sizes, demands, 100)
    assert (configurations @ sizes <= 100).all()
    assert multiplicities @ configurations == pytest.approx(demands, abs=0.01)
    assert multiplicities.sum() == pytest.approx(452.25, abs=0.1)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**9]), min_size=1, max_size=40),
    st.integers(1, 12),
    st.sampled_from([0, 0.1, 0.3, 1]),
)
def test_plan_assigns_every_piece_exactly_once(counts, groups, small_share):
    counts = np.array([0, *counts])
    assert_plan_matches_counts(plan_sequences(counts, groups, small_share), counts)


@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max([load for load in bin_loads if load + length <= 20], default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    plan = pack_best_fit([], np.bincount(np.array(lengths, int), minlength=21), 20)
    assert sorted(p.tokens for p in plan for _ in range(p.sequences)) == sorted(
        bin_loads
    )


def test_configuration_lp_uses_fewer_sequences_than_best_fit():
    counts = np.zeros(101, np.int64)
    counts[[38, 31]] = 3000, 6000
    assert count_sequences(pack_best_fit([], counts, 100)) == 3500
    assert count_sequences(plan_sequences(counts, 384, 0.3)) == 3000


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    lengths = (
        np.random.default_rng(12).lognormal(6.4, 1, 200_000).astype(int) % 2048 + 1
    )
    counts = np.bincount(lengths, minlength=2049) * 250_001
    plan = plan_sequences(counts, 384, 0.3)
    assert_plan_matches_counts(plan, counts)
    assert len(plan) < 10_000
    assert count_sequences(plan) < 1.002 * (counts @ np.arange(2049)) / 2048


def test_job_packs_reference_token_ids_without_gaps(spark, data_root):
    encode, expected = load_reference_encoder(), []
    for doc_id, text in load_sample_texts(data_root, "sf0.01").items():
        ids = np.array([*encode(text), 0], "<u4")
        ends = range(len(ids), 0, -2048)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    actual = rows(packed_documents(spark, data_root / "sf0.01"))
    assert [row[:5] for row in actual] == sorted(expected)
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        (row[5], row[6], row[3]) for row in actual
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 2048
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths.values()) / 2048 + 1


def test_edge_case_documents_round_trip_through_packing(spark):
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(random.Random(13), 5000)),
    ]
    pieces_df = tokenize_and_split_documents(
        create_df(spark, documents), get_tokenizer_path(BYTE_PAIR_VOCABULARY), 16, 7, 2
    )
    pieces_by_doc = defaultdict(dict)
    for _, token_ids, spans in assemble_sequences(pack_pieces(pieces_df, 16)).collect():
        ids = np.frombuffer(token_ids, "<u2").tolist()
        assert len(ids) <= 16
        for span in spans:
            pieces_by_doc[span.doc_id][span.piece] = ids[
                span.offset : span.offset + span.length
            ]
    encode = load_reference_encoder()
    for doc_id, text in documents:
        assert [n for _, ids in sorted(pieces_by_doc[doc_id].items()) for n in ids] == [
            *encode(text),
            7,
        ]


def test_token_ids_are_not_shuffled(spark, session_conf):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pieces_df = spark.range(0, 3000, numPartitions=20).selectExpr(
        "id AS doc_id", "id % 15 + 1 AS length", "binary('ids') AS token_ids"
    )
    packed_df = pack_pieces(pieces_df, 16)
    plan_above_scan, scan_marker, _ = get_physical_plan(packed_df).partition("FileScan")
    assert (
        scan_marker
        and "Exchange" not in plan_above_scan
        and "ShuffledHashJoin" in plan_above_scan
    )
    spans = rows(packed_df, "sequence_id", "offset", "length")
    assert (
        len(
            {
                (sequence_id, offset + n)
                for sequence_id, offset, length in spans
                for n in range(length)
            }
        )
        == 24_000
    )


def test_handles_duplicates_column_name_collisions_and_invalid_lengths(spark):
    pieces_df = create_df(
        spark, [(1, 2, 9, 9)] * 4, "doc_id int, length int, row int, offset int"
    )
    assert rows(pack_pieces(pieces_df, 4), "row", "sequence_id", "offset") == [
        (9, sequence_id, offset) for sequence_id in (0, 1) for offset in (0, 2)
    ]
    with pytest.raises(ValueError, match="4 pieces"):
        pack_pieces(pieces_df, 1)


def test_handles_empty_input(spark):
    pieces_df = tokenize_and_split_documents(
        create_df(spark, []), get_tokenizer_path(BYTE_PAIR_VOCABULARY)
    )
    assert pack_pieces(pieces_df).isEmpty()
