"""Row predicates, removal and search over ``contact_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.text import word_count
from tablewash.operators.predicates import And, Condition, Not, Or, compile_condition, word_count_test
from tablewash.operators.rows import removal_counts, remove_rows, search_rows as search_rows_op
from tablewash.plans._sql import v
from tablewash.sources.tables import contacts
from tablewash.workspace import spread


def _matched(spark, base_dir, condition) -> DataFrame:
    df = contacts(spark, base_dir)
    return df.select("row_id", compile_condition(condition, df).alias("matched"))


def pred_not_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    return _matched(spark, base_dir, Condition("company", "not_empty"))


def pred_equals(spark: SparkSession, base_dir: str) -> DataFrame:
    return _matched(spark, base_dir, Condition("status", "equals", "active"))


def pred_not_equals(spark: SparkSession, base_dir: str) -> DataFrame:
    return _matched(spark, base_dir, Condition("status", "not_equals", "inactive"))


def pred_contains(spark: SparkSession, base_dir: str) -> DataFrame:
    return _matched(spark, base_dir, Condition("note", "contains", "refund"))


def pred_alpha_only(spark: SparkSession, base_dir: str) -> DataFrame:
    return _matched(spark, base_dir, Condition("name", "alpha_only"))


def pred_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of note and the 'gt:20', 'lt:5', 'eq:2' tests, counted once per row."""
    words = spread(contacts(spark, base_dir)).select("row_id", word_count("note").cast("int").alias("words"))
    w = F.col("words")
    return words.select(
        "row_id", "words",
        word_count_test(w, "gt:20").alias("gt20"),
        word_count_test(w, "lt:5").alias("lt5"),
        word_count_test(w, "eq:2").alias("eq2"),
    )


NESTED_TREE = And(
    Or(Condition("status", "equals", "active"), Condition("status", "equals", "Active")),
    Not(Condition("email", "contains", "kestrelharbor")),
    Condition("name", "word_count", "eq:2"),
)


def pred_nested_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    return _matched(spark, base_dir, NESTED_TREE)


EMPTY_GROUPS_TREE = And(
    Or(),
    Not(And()),
    Condition("city", "not_empty"),
    Not(Or(Condition("tags", "contains", "vip"))),
)


def pred_empty_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return _matched(spark, base_dir, EMPTY_GROUPS_TREE)


PRED_NOT_EMPTY_SQL = f"select row_id, {v('company')} <> '' as matched from contact_rows"
PRED_EQUALS_SQL = f"select row_id, {v('status')} = 'active' as matched from contact_rows"
PRED_NOT_EQUALS_SQL = f"select row_id, {v('status')} <> 'inactive' as matched from contact_rows"
PRED_CONTAINS_SQL = f"select row_id, contains({v('note')}, 'refund') as matched from contact_rows"
PRED_EMPTY_GROUPS_SQL = (
    f"select row_id, {v('city')} <> '' and not contains({v('tags')}, 'vip') as matched from contact_rows"
)

MISSING_CONTACT = Or(Condition("phone", "equals", ""), Condition("email", "equals", ""))


def remove_rows_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The removed side of removing rows with an empty phone or email."""
    return remove_rows(contacts(spark, base_dir), MISSING_CONTACT).removed


REMOVE_ROWS_REMOVED_SQL = f"select * from contact_rows where {v('phone')} = '' or {v('email')} = ''"


def remove_rows_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows before, after and removed per export file and in total."""
    out = removal_counts(contacts(spark, base_dir), MISSING_CONTACT, by="source_file")
    return out.select("source_file", "rows_before", "rows_after", "rows_removed")


REMOVE_ROWS_COUNTS_SQL = f"""
select source_file, count(*) as rows_before,
  count(*) filter (where not ({v('phone')} = '' or {v('email')} = '')) as rows_after,
  count(*) filter (where {v('phone')} = '' or {v('email')} = '') as rows_removed
from contact_rows group by rollup (source_file)
"""


def search_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose name contains 'Thorn', with their row number in the whole table."""
    out = search_rows_op(contacts(spark, base_dir), Condition("name", "contains", "Thorn"), "row_id", "row_num")
    return out.select("row_id", "row_num", "name")


SEARCH_ROWS_SQL = f"""
select row_id, row_num, name from (
  select row_id, row_number() over (order by row_id) as row_num, name from contact_rows)
where contains({v('name')}, 'Thorn')
"""
