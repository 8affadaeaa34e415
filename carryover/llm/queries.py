"""Jobs that run the corpus operators with production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``. Vocabularies are
read from ``tokenizer_dir``, which defaults to ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lower, lpad

from carryover.llm.embedding_dedup import find_near_duplicate_vectors
from carryover.llm.frames import read_table, get_tokenizer_path
from carryover.llm.kernel_svm import ToxicityModel
from carryover.llm.licenses import scan_licenses
from carryover.llm.line_dedup import remove_boilerplate
from carryover.llm.line_quality import (
    clean_lines,
    get_removed_lines,
    with_text_statistics,
)
from carryover.llm.merkle import (
    Manifest,
    build_manifest,
    diff_manifest,
    prove_rows,
    verify_leaves,
)
from carryover.llm.neighbours import find_nearest_neighbours
from carryover.llm.packing import tokenize_and_split_documents, pack_pieces
from carryover.llm.piece_sampling import sample_segmentations
from carryover.llm.sharding import write_shards
from carryover.llm.simhash import near_duplicate_groups
from carryover.llm.spelling import (
    count_words,
    group_spellings,
    extract_word_occurrences,
)
from carryover.llm.toxicity import score_toxicity, train_toxicity
from carryover.llm.url_filter import flag_blocked_captures
from carryover.scratch import new_scratch_path

BYTE_PAIR_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SHARDS = 24
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = find_nearest_neighbours(
        embeddings, embeddings.where("vec_id % 100 = 0"), k=10
    )
    return neighbours.toDF("query_id", "rank", "vec_id", "score")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out 20% for testing."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out of training."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(documents, fit_toxicity_model(spark, data_dir))
    predicted = expr("int(score >= 0.5) AS predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with the matching passages."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(documents).drop("text")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return remove_boilerplate(documents)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group at cosine similarity >= 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    tokenizer_path = get_tokenizer_path(BYTE_PAIR_VOCABULARY, tokenizer_dir)
    pieces = tokenize_and_split_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def capture_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag captures that were blocked by the URL lists as of their fetch time.

    Reads two additional tables: ``captures`` (url, fetched_at) and ``url_lists`` (list_name,
    pattern, action, effective_at, and optionally expires_at).
    """
    url_list_changes = read_table(spark, data_dir, "url_lists")
    return flag_blocked_captures(
        read_table(spark, data_dir, "captures"), url_list_changes
    )


def sharded_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write shuffled documents to 24 shards balanced by row count and return the assignments."""
    output_path = output_dir or new_scratch_path(spark, "shards")
    return write_shards(
        read_table(spark, data_dir, "documents"), output_path, SHARDS
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document, with a round-trip check."""
    tokenizer_path = get_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    return sample_segmentations(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint documents using three-word shingles and group them at Hamming distance <= 2."""
    documents = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(documents, shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, line removal metrics and ``kept`` flag.

    A document always fails if it has fewer than 50 words or more than half of them are repeated.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    failure_condition = "n_words < 50 OR 2 * n_repeat_words > n_words"
    return clean_lines(with_text_statistics(documents)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{failure_condition} AS base_failed",
        f"kept AND NOT ({failure_condition}) AS kept",
        "lines_removed",
        "lost_share",
    )


def lines_failing_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line removed by the quality rules, with its position and the rule it failed."""
    return get_removed_lines(read_table(spark, data_dir, "documents"))


def document_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Merkle manifest of the documents and return its root and per-language subroots."""
    manifest = build_manifest(read_table(spark, data_dir, "documents"), MANIFEST_FIELDS)
    return manifest.save(output_dir or new_scratch_path(spark, "manifest")).summary()


def verified_documents(
    spark: SparkSession, data_dir: str, manifest_dir: str
) -> DataFrame:
    """Return each leaf of a saved manifest with its proof and whether its document is unchanged."""
    documents = read_table(spark, data_dir, "documents")
    return verify_leaves(Manifest.load(spark, manifest_dir), documents)


def excerpt_proofs(spark: SparkSession, data_dir: str, manifest_dir: str) -> DataFrame:
    """Build Merkle proofs for a subset of documents from the saved manifest of the full corpus."""
    return prove_rows(
        Manifest.load(spark, manifest_dir), read_table(spark, data_dir, "documents")
    )


def changed_documents(
    spark: SparkSession, data_dir: str, manifest_dir: str
) -> DataFrame:
    """Return the documents added, removed or altered since the manifest was written."""
    documents = read_table(spark, data_dir, "documents")
    diff_by_id = diff_manifest(Manifest.load(spark, manifest_dir), documents).groupBy(
        expr("key doc_id")
    )
    change_type = """CASE WHEN every(found > listed) THEN 'added'
        WHEN every(found < listed) THEN 'removed' ELSE 'altered' END"""
    return diff_by_id.agg(expr(change_type).alias("change"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each frequent word of six or more letters to its canonical spelling."""
    return group_spellings(
        count_words(extract_word_occurrences(read_table(spark, data_dir, "documents")))
    )
