"""Column layout, union, order and templating jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.operators.columns import conform, insert_columns as insert_op, remove_columns as remove_op
from tablewash.operators.columns import rename_columns as rename_op, select_columns as select_op
from tablewash.operators.order import preview, sorted_positions, with_position
from tablewash.operators.predicates import Condition
from tablewash.operators.templates import Template, split_join
from tablewash.operators.union import union_tables
from tablewash.plans._sql import v
from tablewash.sources.tables import contacts, partners


def select_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return select_op(contacts(spark, base_dir), ["email", "name", "nickname", "city"])


def remove_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return remove_op(contacts(spark, base_dir), ["note", "tags", "source_file"])


def rename_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return rename_op(partners(spark, base_dir), {"town": "city", "joined_on": "joined"})


def insert_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return insert_op(contacts(spark, base_dir), "name", ["first_name", "last_name"])


def conform_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform(partners(spark, base_dir), ["name", "phone", "amount", "city", "email", "status"])


SELECT_COLUMNS_SQL = "select email, name, city from contact_rows"
REMOVE_COLUMNS_SQL = "select * exclude (note, tags, source_file) from contact_rows"
CONFORM_COLUMNS_SQL = "select name, phone, amount, '' as city, email, '' as status from partner_rows"


def union_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts and partners stacked by column name, as text, gaps and nulls ''."""
    c = contacts(spark, base_dir).select("name", "phone", "city", "email")
    p = partners(spark, base_dir).select("name", "phone", "town", "email", "region")
    return union_tables([c, p])


UNION_BY_NAME_SQL = """
select coalesce(name, '') as name, coalesce(phone, '') as phone, coalesce(city, '') as city,
  coalesce(email, '') as email, coalesce(town, '') as town, coalesce(region, '') as region from (
  select name, phone, city, email, null::varchar as town, null::varchar as region from contact_rows
  union all select name, phone::varchar, null, email, town, region from partner_rows)
"""


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    out = preview(contacts(spark, base_dir), "row_id", n=5)
    return out.select(F.col("pos").cast("int").alias("pos"), "row_id", "name", "email", "total_rows", "more")


PREVIEW_ROWS_SQL = """
select row_number() over (order by row_id)::int as pos, row_id, name, email,
  (select count(*) from contact_rows) as total_rows, (select count(*) from contact_rows) > 5 as more
from (select * from contact_rows order by row_id limit 5)
"""


def preview_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preview in another order: the first five contact rows by city, descending by
    code point with nulls last, ties by row_id; with the total count."""
    order = [F.col("city").desc_nulls_last(), F.col("row_id").asc()]
    out = preview(contacts(spark, base_dir), order, n=5)
    return out.select(F.col("pos").cast("int").alias("pos"), "row_id", "city", "total_rows", "more")


PREVIEW_BY_CITY_SQL = """
select row_number() over (order by encode(city) desc nulls last, row_id)::int as pos, row_id, city,
  (select count(*) from contact_rows) as total_rows, (select count(*) from contact_rows) > 5 as more
from (select * from contact_rows order by encode(city) desc nulls last, row_id limit 5)
"""


def row_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_position(contacts(spark, base_dir).select("row_id"), "row_id", "pos")


ROW_POSITIONS_SQL = "select row_id, row_number() over (order by row_id) as pos from contact_rows"


def sort_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    df = contacts(spark, base_dir).select("row_id", "city")
    return sorted_positions(df, "city", ascending=False, order_by="row_id").select("row_id", "pos", "city")


SORT_ROWS_SQL = """
select row_id, row_number() over (order by encode(city) desc nulls last, row_id) as pos, city from contact_rows
"""


def sort_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    df = partners(spark, base_dir).select("rec_no", "amount")
    return sorted_positions(df, "amount", ascending=True, order_by="rec_no").select("rec_no", "pos", "amount")


SORT_NUMERIC_SQL = "select rec_no, row_number() over (order by amount asc nulls last, rec_no) as pos, amount from partner_rows"


def split_join_all_common(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_join(
        contacts(spark, base_dir), ["person", "phone_no"], {"person": "name", "phone_no": "phone"},
        [Template()], keep=["row_id"], template_col=None,
    )


SPLIT_JOIN_ALL_COMMON_SQL = "select row_id, coalesce(name, '') as person, coalesce(phone, '') as phone_no from contact_rows"

CHANNEL_TEMPLATES = [
    Template({"cell_value": "phone"}, (Condition("status", "equals", "active"),)),
    Template(
        {"cell_value": "email"},
        (Condition("email", "not_equals", ""), Condition("email", "not_equals", "office@kestrelharbor.example")),
    ),
    Template({"cell_value": "company"}),
]


def split_join_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    df = contacts(spark, base_dir).withColumn("_key", F.col("row_id").cast("string"))
    return split_join(
        df, ["contact_key", "person", "cell_value"], {"contact_key": "_key", "person": "name"},
        CHANNEL_TEMPLATES, keep=["row_id"],
    )


SPLIT_JOIN_CONDITIONS_SQL = f"""
select row_id, 1 as template, row_id::varchar as contact_key, coalesce(name, '') as person, coalesce(phone, '') as cell_value
  from contact_rows where {v('status')} = 'active'
union all
select row_id, 2, row_id::varchar, coalesce(name, ''), coalesce(email, '')
  from contact_rows where {v('email')} <> '' and {v('email')} <> 'office@kestrelharbor.example'
union all
select row_id, 3, row_id::varchar, coalesce(name, ''), coalesce(company, '') from contact_rows
"""
