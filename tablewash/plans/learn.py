"""Learned suggestions for merge decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.operators.suggest import suggest_decisions
from tablewash.sources.tables import contacts, read_table
from tablewash.workspace import spread


def suggest_group_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """A suggested action and its confidence for every duplicate email group,
    learned from the reviewers' latest decisions (those with an id divisible by
    5 are held out of training)."""
    out, _ = suggest_decisions(spread(contacts(spark, base_dir)), read_table(spark, base_dir, "merge_decisions"))
    return out.select("email", "action", "confidence")
