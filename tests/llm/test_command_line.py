"""Tests for the corpus job CLI. All texts, hosts and URL lists are synthetic."""

import os
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from carryover.llm.__main__ import main
from tests.comparison import rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, create_df


def test_job_saves_result_without_overwriting_and_cleans_up_intermediates(
    spark, tmp_path
):
    captures = [
        ("https://www.ads.example/a", datetime(2024, month, 1)) for month in (1, 3)
    ]
    list_changes = [("ads", "ads.example", "block", datetime(2024, 2, 1))]
    schema = (
        "list_name string, pattern string, action string, effective_at timestamp_ntz"
    )
    create_df(spark, list_changes, schema).write.parquet(
        f"{tmp_path}/url_lists.parquet"
    )
    schema = "url string, fetched_at timestamp_ntz"
    create_df(spark, captures, schema).write.parquet(f"{tmp_path}/captures.parquet")
    scratch_dir = spark.conf.get("spark.checkpoint.dir")
    initial_entries = set(os.listdir(scratch_dir))
    arguments = [
        "capture_verdicts",
        "--data",
        str(tmp_path),
        "--save",
        f"{tmp_path}/verdicts",
    ]
    main(arguments)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(arguments)
    saved = spark.read.parquet(f"{tmp_path}/verdicts").selectExpr(
        "month(fetched_at) m", "blocked"
    )
    assert rows(saved, "m", "blocked") == [(1, False), (3, True)]
    assert set(os.listdir(scratch_dir)) == initial_entries


def test_sharding_requires_output_directory(spark, tmp_path):
    documents = [(doc_id, f"text {doc_id}") for doc_id in range(3)]
    create_df(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    arguments = [
        "sharded_documents",
        "--data",
        str(tmp_path),
        "--save",
        f"{tmp_path}/index",
    ]
    with pytest.raises(SystemExit):
        main(arguments)
    main([*arguments, "--output", f"{tmp_path}/shards"])
    assert rows(spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "text") == documents
    assert rows(spark.read.parquet(f"{tmp_path}/index"), "shard") == [(0,), (1,), (2,)]
