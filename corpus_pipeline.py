"""Pipeline that converts raw documents into packed training sequences.

The stages filter toxic documents, remove boilerplate lines, drop near-duplicates, then tokenize and
pack the remaining text. Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the
directory of input tables, and its output is written to Parquet before the next stage reads it.

Every stage processes texts of any length without truncation, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from carryover.llm.frames import (
    pack_record,
    read_table,
    get_tokenizer_path,
    unpack_record,
)
from carryover.llm.line_dedup import remove_boilerplate
from carryover.llm.packing import tokenize_and_split_documents, pack_pieces
from carryover.llm.queries import BYTE_PAIR_VOCABULARY, fit_toxicity_model
from carryover.llm.simhash import drop_near_duplicates
from carryover.llm.toxicity import drop_toxic
from carryover.scratch import discarding_intermediates, new_scratch_path


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``.

    Null and empty texts, duplicate non-toxic rows and all columns, regardless of name, are
    preserved. Long texts are scored without truncation. Empty input produces empty output.
    """
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute ``n_chars`` for modified texts.

    A document with exact or near-duplicates in many sources keeps its body, so that the next stage
    can retain one copy. All rows are preserved, even if their text becomes empty, as are all
    columns, regardless of name. Null texts remain null and long texts are cleaned in full.
    Empty input produces empty output.
    """
    pages = docs.select(pack_record(docs), "doc_id", "source", "text")
    cleaned = remove_boilerplate(pages, copy_share=0.5)
    n_chars = expr("if(lines_removed > 0, length(text), record.n_chars)")
    return unpack_record(cleaned, {"text": col("text"), "n_chars": n_chars})


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 2), keeping the smallest ``doc_id`` per group.

    Null and empty texts form one group, duplicate rows are kept once, and rows with a null ID are
    retained. All columns are preserved, regardless of name. Long texts are fingerprinted without
    truncation. Empty input produces empty output.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its 16-bit ``token_ids`` and sequence position.

    A null or empty text yields one chunk containing only the end-of-document token, and long texts
    are split into multiple chunks. Duplicate rows are packed separately and other columns are
    dropped. Empty input produces empty output.
    """
    return pack_pieces(
        tokenize_and_split_documents(
            docs, get_tokenizer_path(BYTE_PAIR_VOCABULARY), id_bytes=2
        )
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to a new ``output_dir/<stage>``."""
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with discarding_intermediates():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
