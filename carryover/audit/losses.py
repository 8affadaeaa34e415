"""Pre-migration checks for data that would be silently dropped or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count, expr

from carryover.operators.aggregate import weighted_counts
from carryover.operators.conform import union_all
from carryover.operators.joins import flag_matching
from carryover.operators.reshape import LIST_SEPARATOR
from carryover.sources.layouts import STAGED_TABLES
from carryover.sources.source import Source

# Per staged table, maps each driving list (which determines the row count) to its parallel lists.
SIBLING_LISTS = {
    "accounts": {"status_history": ["status_times"]},
    "parties": {
        "phone_numbers": ["phone_types", "phone_rep_flags", "phone_preferred_flags"],
        "other_police_reports": ["other_police_stations"],
    },
    "invoices": {
        "amount_list": ["number_list", "date_list", "paid_list", "balance_list"]
    },
    "arrangements": {"instalment_amounts": ["instalment_dates"]},
}


def check_sibling_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows where a list and its driving list differ in length, per client and list.

    Missing items migrate as null, and surplus items do not migrate at all.
    """
    source = Source(spark, data_dir)

    def list_length_sql(column: str) -> str:
        return f"coalesce(array_size(split({column}, r'{LIST_SEPARATOR}')), 0)"

    def get_list_lengths(table: str) -> DataFrame:
        structs_sql = ", ".join(
            f"struct('{sibling}' list_name, {list_length_sql(driving_list)} wanted, {list_length_sql(sibling)} found)"
            for driving_list, siblings in SIBLING_LISTS[table].items()
            for sibling in siblings
        )
        return source.staged(table).selectExpr(
            "client_code", f"inline(array({structs_sql}))"
        )

    return (
        union_all(map(get_list_lengths, SIBLING_LISTS))
        .where("wanted + found > 0")
        .groupBy("client_code", "list_name")
        .agg(
            count("*").alias("row_count"),
            expr("count_if(found < wanted) AS short_rows"),
            expr("count_if(found > wanted) AS long_rows"),
            expr("sum(greatest(wanted - found, 0)) AS missing_items"),
            expr("sum(greatest(found - wanted, 0)) AS surplus_items"),
        )
    )


def find_misfiled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose debt has no account under the same client, per client and table.

    A load links rows only within one client, so these rows are not migrated. ``misfiled_rows`` have
    an account under another client; ``orphan_rows`` have no account under any client.
    """
    source = Source(spark, data_dir)
    join_keys = ["client_code", "debt_code"]
    accounts_df = source.staged("accounts", *join_keys)
    counts_df = union_all(
        source.counted(table, *join_keys)
        for table in STAGED_TABLES
        if table != "accounts"
    )
    flagged_df = flag_matching(
        flag_matching(counts_df, accounts_df, join_keys, "own"),
        accounts_df,
        join_keys[1:],
        "known",
    )
    conditions = {
        "staged_rows": "true",
        "misfiled_rows": "known AND NOT own",
        "orphan_rows": "NOT known",
    }
    return flagged_df.groupBy("client_code", "table_name").agg(
        *weighted_counts("row_count", conditions)
    )


def check_file_sequences(
    spark: SparkSession, data_dir: str, drop_folder: str | None = None
) -> DataFrame:
    """Find gaps in file sequence numbers and duplicate files, per client and table.

    Staging double-counts the rows of a duplicate file. Files with no records are not duplicates.
    """
    group_keys = ("client_code", "keyword")
    files_df = Source(spark, data_dir).extracts(drop_folder).inventory()
    files_df = files_df.selectExpr(
        *group_keys,
        "sequence_no",
        "IF(record_count > 0, xxhash64(header, records_hash), NULL) digest",
    )
    # Sequence numbers have four digits, which bounds the size of the collected set.
    summary_df = files_df.groupBy(*group_keys).agg(
        count("*").alias("files"),
        expr("count(digest) - count(DISTINCT digest) AS repeated_files"),
        collect_set("sequence_no").alias("parts"),
    )
    missing_parts_sql = (
        "array_except(sequence(0, array_max(parts)), array_append(parts, 0))"
    )
    return summary_df.selectExpr(
        *group_keys,
        "files",
        "repeated_files",
        "array_max(parts) AS last_part",
        f"size({missing_parts_sql}) AS missing_parts",
        f"array_min({missing_parts_sql}) AS first_missing_part",
    )
