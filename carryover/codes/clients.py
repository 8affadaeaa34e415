"""Resolve each client to its entity in the target system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from carryover.codes.codebook import Codebook, index_first_by, upper
from carryover.operators.joins import lookup
from carryover.sources.source import Source


def resolve_clients(accounts_df: DataFrame, codes: Codebook) -> DataFrame:
    """Return one row per client, with the entity matching its code and group, if any.

    If a client's accounts reference several groups, the first matching group in sort order is
    used, with ties broken by the lowest entity ID. ``workflow_id`` is the entity's default
    workflow.
    """
    names = {entity.label_id: upper(entity.label) for entity in codes.labels("entity")}
    clients = [
        entity
        for entity in codes.labels("entity")
        if entity.label and names.get(entity.parent_id)
    ]
    entities_by_key = index_first_by(
        clients, lambda entity: (names[entity.label_id], names[entity.parent_id])
    )
    candidates_df = lookup(
        accounts_df.groupBy(
            "client_code", F.upper("client_group").alias("group")
        ).count(),
        [F.upper("client_code"), col("group")],
        {
            key: (key[1], entity.label_id, entity.ref_id)
            for key, entity in entities_by_key.items()
        },
        "client_group string, entity_id bigint, workflow_id bigint",
    )
    best_match = expr(
        "min_by(struct(client_group, entity_id, workflow_id), client_group) AS entity"
    )
    return (
        candidates_df.groupBy("client_code")
        .agg(F.sum("count").alias("account_rows"), best_match)
        .selectExpr(
            "client_code", "account_rows", "entity.*", "entity IS NOT NULL AS resolved"
        )
    )


def validate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which clients resolve to a target entity, without writing any output."""
    source = Source(spark, data_dir)
    accounts_df = source.staged("accounts", "client_code", "client_group")
    return resolve_clients(accounts_df, source.codes).drop("workflow_id")
