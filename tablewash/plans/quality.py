"""Data-quality and profiling jobs over ``contact_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.currency import parses
from tablewash.functions.phones import normalize_phone, phone_digits
from tablewash.functions.text import strip_ws
from tablewash.operators.dedup import remove_duplicates
from tablewash.operators.link import component_sizes, link_components
from tablewash.operators.profile import approx_distinct, frequent_values
from tablewash.plans.dedup import PROVENANCE
from tablewash.sources.tables import contacts
from tablewash.workspace import spread

PROFILED = ["name", "phone", "amount", "city", "email", "company", "status", "tags", "note"]
KEY_CANDIDATES = ["email", "city", "company", "status"]


def source_file_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export file: rows, blank names, phone errors, unparsable amounts and
    rows that keep-first dedup over the whole table drops."""
    df = spread(contacts(spark, base_dir))
    amount = F.col("amount")
    # What a file repeats is what it loses: the kept rows need one row per task and content only.
    kept = remove_duplicates(df, exclude=PROVENANCE, order_by="row_id").groupBy("source_file").agg(F.count(F.lit(1)).alias("_kept"))
    files = df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("name").isNull() | (strip_ws("name") == "")).alias("blank_names"),
        F.count_if(normalize_phone("phone", "digits_only")["error"]).alias("phone_errors"),
        F.count_if(amount.isNotNull() & (amount != "") & ~parses(amount)).alias("bad_amounts"),
    )
    return files.join(kept, "source_file", "left").withColumn("repeats", F.col("n_rows") - F.coalesce("_kept", F.lit(0))).drop("_kept")


def approx_distinct_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct(contacts(spark, base_dir), PROFILED)


def approx_frequent_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return frequent_values(contacts(spark, base_dir), KEY_CANDIDATES)


def link_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entities of rows sharing a normalised email or valid phone digits, transitively."""
    df = spread(contacts(spark, base_dir))
    # Keys are computed in a projection first: an explode does not share
    # repeated subexpressions, a projection does.
    staged = df.select("row_id", F.lower(strip_ws("email")).alias("_e"), phone_digits("phone").alias("_d"))
    e, d = F.col("_e"), F.col("_d")
    keys = F.array(
        F.when(e.isNotNull() & (e != ""), F.concat(F.lit("e:"), e)),
        F.when(d.isNotNull(), F.concat(F.lit("d:"), d)),
    )
    memberships = staged.select("row_id", F.explode(keys).alias("key"))
    comps = link_components(df.select("row_id"), memberships, "row_id", "key")
    return component_sizes(comps).select("row_id", F.col("component").alias("entity_id"), F.col("size").alias("entity_size"))
