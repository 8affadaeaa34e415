"""End-to-end tests from documents to token sequences. The corpus and its insults are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.comparison import rows
from tests.llm.corpus import create_df, generate_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMNS = (
    "1 AS score",
    "2 AS lines_removed",
    "3 AS record",
    "4 AS component_id",
    "5 AS length",
)
FOOTER = "Subscribe to our letter"


def write_corpus(spark, data_dir, texts, toxic_ids=()):
    documents = [
        (doc_id, text, "xx", f"site {doc_id % 12}", len(text or ""))
        for doc_id, text in texts
    ]
    documents_df = create_df(spark, documents, DOCUMENTS_SCHEMA).selectExpr(
        "*", *CONFLICTING_COLUMNS
    )
    documents_df.write.parquet(str(data_dir / "documents.parquet"))
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id, _ in texts if doc_id % 4]
    create_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return documents_df.dtypes


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(17)
    clean = {
        doc_id: generate_text(rng, rng.choice([40, 150, 1500])) for doc_id in range(80)
    }
    toxic = {
        doc_id: " ".join(f"{generate_text(rng, 15)} nitwit" for _ in range(4))
        for doc_id in range(100, 130)
    }
    texts = [
        (doc_id, f"{text}\n{FOOTER}" if doc_id < 30 else text)
        for doc_id, text in clean.items()
    ]
    texts += [*toxic.items(), texts[40], (200, clean[3].upper())]
    texts += [(201, None), (202, ""), (203, FOOTER)]
    input_dtypes = write_corpus(spark, tmp_path, texts, toxic)
    pieces_df = corpus_pipeline.run(spark, tmp_path, str(tmp_path / "out"))
    stage_paths = [f"{tmp_path}/out/{name}" for name, _ in corpus_pipeline.STAGES]
    filtered_dfs = [spark.read.parquet(path) for path in stage_paths[:-1]]
    assert [df.dtypes for df in filtered_dfs] == [input_dtypes] * 3
    assert rows(filtered_dfs[0], "doc_id") == sorted(
        (doc_id,) for doc_id, _ in texts if doc_id not in toxic
    )
    assert filtered_dfs[1].count() == filtered_dfs[0].count()
    assert rows(filtered_dfs[2], "doc_id", "text", "n_chars", "lines_removed") == [
        *[(doc_id, text, len(text), 2) for doc_id, text in clean.items()],
        (201, None, 0, 2),
    ]
    assert rows(pieces_df.where("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id in [*clean, 201]
    ]
    assert pieces_df.where(
        "length(token_ids) != 2 * length OR offset + length > 2048"
    ).isEmpty()


def test_keeps_one_copy_of_duplicated_article_and_preserves_long_text(spark, tmp_path):
    rng = random.Random(18)
    article = "\n".join(generate_text(rng, 40) for _ in range(5))
    expected = {doc_id: generate_text(rng, 60) for doc_id in range(24)} | {
        24: generate_text(rng, 150_000),
        30: article,
    }
    texts = [*expected.items(), *[(doc_id, article) for doc_id in range(31, 50)]]
    write_corpus(
        spark, tmp_path, [(doc_id, f"{text}\n{FOOTER}") for doc_id, text in texts]
    )
    pieces_df = corpus_pipeline.run(spark, tmp_path, str(tmp_path / "out"))
    deduplicated_df = spark.read.parquet(f"{tmp_path}/out/simhash_near_dedup")
    assert rows(deduplicated_df, "doc_id", "text") == list(expected.items())
    assert pieces_df.where("doc_id = 24").count() > 150_000 / 2048


@pytest.mark.parametrize("texts", [[], [(1, None)]], ids=["no rows", "no text"])
def test_handles_empty_corpus(spark, tmp_path, texts):
    write_corpus(spark, tmp_path, texts)
    assert rows(corpus_pipeline.run(spark, tmp_path), "length") == [(1,)] * len(texts)
