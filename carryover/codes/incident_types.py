"""Classify the free-text cause of an insurance debt into an incident type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, upper

from carryover.codes.codebook import Codebook
from carryover.functions.text import classify_by_keyword
from carryover.operators.joins import lookup
from carryover.sources.source import Source

# (keyword, incident type) pairs, highest priority first.
INCIDENT_RULES = (
    ("THEFT", "Theft"),
    ("FIRE", "Fire"),
    ("WATER", "Flood"),
    ("DAMAGE", "Damage"),
)
DEFAULT_INCIDENT_TYPE = "Property"


def with_incident_type(
    df: DataFrame,
    codes: Codebook,
    rules: Sequence[tuple[str, str]] = INCIDENT_RULES,
    default: str = DEFAULT_INCIDENT_TYPE,
) -> DataFrame:
    """Add the incident type of ``cause_description``: try keywords, labels, then the default."""
    labels = {
        key: (label.label,) for key, label in codes.by_text("incident_type").items()
    }
    labeled_df = lookup(
        df, [upper("cause_description")], labels, "incident_type string"
    )
    incident_type = coalesce(
        classify_by_keyword("cause_description", rules), "incident_type", lit(default)
    )
    classified_df = labeled_df.withColumn("incident_type", incident_type)
    return codes.look_up(
        classified_df, "incident_type", "incident_type", "incident_type_id"
    )


def classify_incident_types(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str]] = INCIDENT_RULES,
    default: str = DEFAULT_INCIDENT_TYPE,
) -> DataFrame:
    """Return the incident type that the migration would assign to each account row."""
    source = Source(spark, data_dir)
    causes_df = source.staged("accounts").select("debt_code", "cause_description")
    return with_incident_type(causes_df, source.codes, rules, default)
