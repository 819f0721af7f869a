"""Merge ("squash") jobs over ``contact_rows``, keyed by email unless noted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.text import strip_ws
from tablewash.operators.squash import (
    Strategy,
    differing_columns as differing_op,
    duplicate_groups as duplicate_groups_op,
    squash,
    squash_originals as originals_op,
    squash_report as report_op,
)
from tablewash.sources.tables import contacts, partners

KEY = ["email"]


def squash_majority(spark: SparkSession, base_dir: str) -> DataFrame:
    out = squash(contacts(spark, base_dir), KEY, {c: "majority" for c in ["name", "city", "status"]})
    return out.select("row_id", "email", "n_rows", "name", "city", "status")


SQUASH_MAJORITY_SQL = """
with g as (select email, min(row_id) as row_id, count(*) as n_rows from contact_rows where email is not null group by email),
m as (
  select email, col, v from (
    select email, col, v, row_number() over (partition by email, col order by count(*) desc, v) as rn
    from (unpivot (select email, name, city, status from contact_rows where email is not null)
          on name, city, status into name col value v)
    where v <> '' group by email, col, v) where rn = 1),
p as (pivot m on col in ('name', 'city', 'status') using first(v) group by email)
select g.row_id, g.email, g.n_rows,
  case when g.n_rows > 1 then coalesce(p.name, '') else s.name end as name,
  case when g.n_rows > 1 then coalesce(p.city, '') else s.city end as city,
  case when g.n_rows > 1 then coalesce(p.status, '') else s.status end as status
from g left join p using (email) join contact_rows s on s.row_id = g.row_id
union all
select row_id, email, 1, name, city, status from contact_rows where email is null
"""


def squash_first_last(spark: SparkSession, base_dir: str) -> DataFrame:
    out = squash(contacts(spark, base_dir), KEY, {"phone": "first", "amount": "last"})
    return out.select("row_id", "email", "n_rows", "phone", "amount")


SQUASH_FIRST_LAST_SQL = """
with g as (select email, count(*) as n_rows, min(row_id) as row_id, max(row_id) as last_id
           from contact_rows where email is not null group by email)
select g.row_id, g.email, g.n_rows,
  case when g.n_rows > 1 then coalesce(f.phone, '') else f.phone end as phone,
  case when g.n_rows > 1 then coalesce(l.amount, '') else l.amount end as amount
from g join contact_rows f on f.row_id = g.row_id join contact_rows l on l.row_id = g.last_id
union all select row_id, email, 1, phone, amount from contact_rows where email is null
"""


def squash_concat(spark: SparkSession, base_dir: str) -> DataFrame:
    out = squash(contacts(spark, base_dir), KEY, {"tags": Strategy("concatenate", ", ")})
    return out.select("row_id", "email", "n_rows", "tags")


SQUASH_CONCAT_SQL = """
with g as (select email, count(*) as n_rows, min(row_id) as row_id,
             string_agg(tags, ', ' order by row_id) filter (where tags <> '') as c
           from contact_rows where email is not null group by email)
select g.row_id, g.email, g.n_rows, case when g.n_rows > 1 then coalesce(g.c, '') else s.tags end as tags
from g join contact_rows s on s.row_id = g.row_id
union all select row_id, email, 1, tags from contact_rows where email is null
"""


def squash_concat_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    out = squash(contacts(spark, base_dir), KEY, {"city": Strategy("concatenate", "; ", deduplicate=True)})
    return out.select("row_id", "email", "n_rows", "city")


SQUASH_CONCAT_DEDUP_SQL = """
with d as (select email, city, min(row_id) as k from contact_rows where email is not null and city <> '' group by email, city),
c as (select email, string_agg(city, '; ' order by k) as c from d group by email),
g as (select email, count(*) as n_rows, min(row_id) as row_id from contact_rows where email is not null group by email)
select g.row_id, g.email, g.n_rows, case when g.n_rows > 1 then coalesce(c.c, '') else s.city end as city
from g left join c using (email) join contact_rows s on s.row_id = g.row_id
union all select row_id, email, 1, city from contact_rows where email is null
"""


def squash_mixed(spark: SparkSession, base_dir: str) -> DataFrame:
    df = contacts(spark, base_dir).select("row_id", "email", "name", "phone", "amount", "city", "company", "status", "note")
    strategies = {
        "name": "majority",
        "phone": "first",
        "amount": "last",
        "city": Strategy("concatenate", " | ", deduplicate=True),
        "firm": "majority",
        "status": "majority",
        "note": "remove",
    }
    out = squash(df, KEY, strategies, renames={"company": "firm"})
    return out.select("row_id", "email", "n_rows", "name", "phone", "amount", "city", "firm", "status")


def squash_null_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge on (company, city) in both null-key modes, told apart by ``mode``."""
    df = contacts(spark, base_dir).select("row_id", "company", "city", "name")
    keys = ["company", "city"]
    merged = squash(df, keys, {"name": "majority"}, null_keys="keep")
    # Dropping null keys gives the same groups without those rows, so one merge serves both modes.
    whole = F.col("company").isNotNull() & F.col("city").isNotNull()
    modes = F.when(whole, F.array(F.lit("keep"), F.lit("drop"))).otherwise(F.array(F.lit("keep")))
    return merged.select(F.explode(modes).alias("mode"), "row_id", "company", "city", "n_rows", "name")


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    out = duplicate_groups_op(contacts(spark, base_dir), KEY)
    return out.select("group_num", "email", "n_rows", "first_row_id")


DUPLICATE_GROUPS_SQL = """
select row_number() over (order by first_row_id) as group_num, email, n_rows, first_row_id from (
  select email, count(*) as n_rows, min(row_id) as first_row_id from contact_rows
  where email is not null group by email having count(*) > 1)
"""

DIFFERING_CHECKED = ["name", "phone", "amount", "city", "company", "status", "tags", "note"]


def differing_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return differing_op(contacts(spark, base_dir), KEY, DIFFERING_CHECKED)


def squash_originals(spark: SparkSession, base_dir: str) -> DataFrame:
    return originals_op(contacts(spark, base_dir), KEY)


SQUASH_ORIGINALS_SQL = """
select * from contact_rows where email in (
  select email from contact_rows where email is not null group by email having count(*) > 1)
"""


def squash_report(spark: SparkSession, base_dir: str) -> DataFrame:
    out = report_op(contacts(spark, base_dir), KEY, name_col="name")
    return out.select("group_num", "id_desc", "n_rows", "row_ids", "merged_name")


def union_squash_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both contact sources stacked by name and merged per normalised email."""
    c = contacts(spark, base_dir).select(
        F.struct(F.lit(0).alias("s"), F.col("row_id").alias("i")).alias("_ord"),
        "name", "phone", "city", "email",
    )
    p = partners(spark, base_dir).select(
        F.struct(F.lit(1).alias("s"), F.col("rec_no").alias("i")).alias("_ord"),
        "name", F.col("phone").cast("string").alias("phone"), F.col("town").alias("city"), "email",
    )
    both = c.unionByName(p).withColumn("e", F.lower(strip_ws("email")))
    lone = F.col("e").isNull() | (F.col("e") == "")
    strategies = {"name": "majority", "phone": "first", "city": Strategy("concatenate", "; ", deduplicate=True)}
    # The group's smallest order key (source, id) names its first row.
    out = squash(both, ["e"], strategies, order_by="_ord", never_merge=lone)
    return out.select(
        F.when(F.col("_ord.s") == 0, F.lit("contact")).otherwise(F.lit("partner")).alias("first_source"),
        F.col("_ord.i").cast("bigint").alias("first_id"), F.col("e").alias("email"),
        "n_rows", "name", "phone", "city",
    )


DECISION_COLUMNS = ["name", "phone", "amount", "city", "company", "status", "tags"]


def _decided_merge(spark: SparkSession, base_dir: str):
    """Merge contacts under the reviewers' latest decisions: (result, side outputs read back).

    Originals of merged and of removed groups and the report are written beside the
    session's steps. The result is saved as a step unless no group was merged or removed."""
    from tablewash.operators.decisions import decided_groups, decision_originals, decision_report, squash_with_decisions, with_fates
    from tablewash.plans.steps import start
    from tablewash.sources.tables import read_table

    store = start(spark, base_dir)
    df = store.current()
    decisions = read_table(spark, base_dir, "merge_decisions")
    groups = decided_groups(df, decisions, "email")
    fated = with_fates(df, groups, "email", ["row_id", "email", *DECISION_COLUMNS])
    out = squash_with_decisions(df, decisions, "email", DECISION_COLUMNS, extra_columns=["region"], groups=groups, fated=fated)
    out = out.select("row_id", "origin", F.col("seq").cast("int").alias("seq"), "email", *DECISION_COLUMNS, "region")
    counts = {r["effective"]: r["count"] for r in groups.groupBy("effective").count().collect()}
    merged, removed = counts.get("merge", 0), counts.get("remove", 0)
    sides = {f"{name}_originals": decision_originals(fated, fate) for name, fate in (("merged", "merge"), ("removed", "remove"))}
    if merged or removed:
        out = store.save(out, "Squash Decisions", {"key": "email", "strategy": "majority"}, {"groups_merged": merged, "groups_removed": removed})
    return out, store.write_sides(sides | {"decision_report": decision_report(out, groups, "email")})


def squash_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicate email groups merged under the reviewers' latest decisions."""
    return _decided_merge(spark, base_dir)[0]


def squash_decisions_originals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The contact rows that a merge under decisions replaced or removed, as they were."""
    sides = _decided_merge(spark, base_dir)[1]
    merged, removed = (sides[f"{o}_originals"].withColumn("outcome", F.lit(o)) for o in ("merged", "removed"))
    both = merged.unionByName(removed)
    return both.select("group_num", "outcome", *[c for c in both.columns if c not in ("group_num", "outcome")])


def squash_decisions_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each group merged under decisions: its size, merged values and number of added rows."""
    return _decided_merge(spark, base_dir)[1]["decision_report"]


def squash_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What merging contact rows by email does: rows before and after, groups
    merged and the rows they held (one aggregation over the group sizes)."""
    from tablewash.operators.squash import group_sizes

    df = contacts(spark, base_dir)
    sizes = group_sizes(df, KEY)
    nulls = df.where(F.col("email").isNull()).agg(F.count(F.lit(1))).scalar()
    out = sizes.agg(
        F.sum("n_rows").alias("_keyed"),
        F.count(F.lit(1)).alias("_groups"),
        F.count_if(F.col("n_rows") > 1).alias("groups_merged"),
        F.coalesce(F.sum(F.when(F.col("n_rows") > 1, F.col("n_rows"))), F.lit(0)).alias("rows_merged"),
    )
    return out.select(
        (F.coalesce(F.col("_keyed"), F.lit(0)) + nulls).alias("rows_before"),
        (F.col("_groups") + nulls).alias("rows_after"),
        "groups_merged",
        F.col("rows_merged").cast("bigint").alias("rows_merged"),
    )


SQUASH_STATS_SQL = """
with g as (select email, count(*) as n from contact_rows where email is not null group by email),
z as (select count(*) as n from contact_rows where email is null)
select (select coalesce(sum(n), 0) from g) + z.n as rows_before, (select count(*) from g) + z.n as rows_after,
  (select count(*) from g where n > 1) as groups_merged, (select coalesce(sum(n), 0) from g where n > 1)::bigint as rows_merged
from z
"""
