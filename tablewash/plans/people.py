"""Jobs on the people behind contact rows: mailing lists, and requests to be forgotten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.phones import normalize_phone, phone_digits
from tablewash.functions.split import split_parts
from tablewash.functions.text import WS_CLASS, strip_ws
from tablewash.operators.link import link_components
from tablewash.operators.squash import squash
from tablewash.plans.cleaning import TAG_SEPARATORS
from tablewash.plans.steps import clean_contacts_chain, cleaned_session
from tablewash.sources.csv_files import WRITE_OPTIONS
from tablewash.sources.tables import contacts, partners
from tablewash.workspace import work_dir

#: Added to partners' numbers, so that they follow all contact rows.
AFTER_CONTACTS = 1 << 60


def mailing_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """One mailing list per tag of the cleaned contacts, each address once, written as CSV files.

    An address stands on a list with the name in its first row. A tag's files lie in a folder of its own."""
    clean = clean_contacts_chain(spark, base_dir)
    tags = F.array_distinct(F.transform(split_parts("tags", [*TAG_SEPARATORS, " / "]), F.lower))
    rows = clean.select("row_id", "email", F.coalesce("name", F.lit("")).alias("name"), F.explode(tags).alias("tag")).where("tag <> ''")
    first = F.min(F.struct("row_id", "name")).alias("first")
    lists = rows.groupBy("tag", "email").agg(first, F.count(F.lit(1)).alias("n_rows")).select("tag", "email", "first.name", "first.row_id", "n_rows")
    path = work_dir(spark, "mailing-lists")
    # Spark splits a list that is too long for one task.
    lists.withColumn("list", F.col("tag")).hint("rebalance", F.col("list")).write.partitionBy("list").options(**WRITE_OPTIONS).csv(path)
    read = spark.read.options(header="true", quote='"', escape='"', multiLine="true", enforceSchema="true")
    written = read.schema("tag string, email string, name string, row_id long, n_rows long, list string").csv(path).drop("list")
    return written.withColumn("name", F.coalesce("name", F.lit("")))


def forget_people(spark: SparkSession, base_dir: str, requests: DataFrame) -> DataFrame:
    """A cleaned session without the people whose addresses are in ``requests`` (column email).

    They are erased from the current table, every earlier step and every side output. Returns what
    is left, by step. The log tells how many rows went, not whose."""
    asked = requests.select(F.lower(strip_ws("email")).alias("_asked")).where("_asked <> ''").distinct()
    store = cleaned_session(spark, base_dir)
    store.erase(lambda table: table.join(asked, F.lower(strip_ws("email")) == F.col("_asked"), "left_anti"), "Forget People")
    steps = [
        spark.read.parquet(store.path(name)).select(F.lit(i).alias("step"), "row_id", "name", "email")
        for i, name in enumerate([*store.history(), store.current_name], 1)
    ]
    left = steps[0]
    for step in steps[1:]:
        left = left.unionByName(step)
    return left


def merge_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per person over both contact sources, even where an address or phone changed.

    Rows of one name are linked by a shared address or phone, directly or through others of that
    name, so an address that many people share doesn't join them. The person of every row and the
    original rows of merged persons are written beside the result."""
    folder = work_dir(spark, "people")
    columns = ["name", "phone", "city", "email"]
    second = partners(spark, base_dir).select((F.col("rec_no") + AFTER_CONTACTS).alias("row"), "name", F.col("phone").cast("string").alias("phone"), F.col("town").alias("city"), "email")
    rows = contacts(spark, base_dir).select(F.col("row_id").alias("row"), *columns).unionByName(second)
    # Keys are worked out in a projection of their own, which an explode wouldn't share.
    words = F.array_join(F.filter(F.split(F.lower(strip_ws("name")), rf"[{WS_CLASS}]+"), lambda w: w != ""), " ")
    staged = rows.select("row", words.alias("n"), F.lower(strip_ws("email")).alias("e"), phone_digits("phone").alias("d")).where("n <> ''")
    keys = F.array(*[F.when(F.col(c) != "", F.to_json(F.array(F.lit(c), "n", c))) for c in ("e", "d")])
    linked = link_components(rows.select("row"), staged.select("row", F.explode(keys).alias("key")), "row", "key")
    # Written with the rows' own columns, so that later steps needn't join them again.
    rows.join(linked.withColumnRenamed("component", "person"), "row").write.parquet(f"{folder}/persons")
    persons = spark.read.parquet(f"{folder}/persons")

    def filled(value):
        return F.when(strip_ws(value) != "", value)

    clean = {"name": strip_ws("name"), "phone": normalize_phone("phone", "dashes")["value"], "city": strip_ws("city"), "email": F.lower(strip_ws("email"))}
    cleaned = persons.select("row", "person", *[v.alias(c) for c, v in clean.items()])
    cleaned = cleaned.select("row", "person", *[filled(F.col(c)).alias(c) for c in columns])
    merged = squash(cleaned, ["person"], dict.fromkeys(columns, "majority"), order_by="row")
    merged.write.parquet(f"{folder}/merged")
    merged = spark.read.parquet(f"{folder}/merged")
    persons.join(merged.where("n_rows > 1").select("person"), "person").write.parquet(f"{folder}/originals")
    partner = F.col("person") >= AFTER_CONTACTS
    return merged.select(
        F.when(partner, "partner").otherwise("contact").alias("first_source"), F.when(partner, F.col("person") - AFTER_CONTACTS).otherwise(F.col("person")).alias("first_id"),
        "n_rows", *[F.coalesce(c, F.lit("")).alias(c) for c in columns],
    ).select("first_source", "first_id", "n_rows", "name", "phone", "city", "email")
