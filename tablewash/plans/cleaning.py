"""Row-local cleaning jobs over ``contact_rows``: text, currency, phones,
find-and-replace and splitting. Each keeps one row per contact row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.currency import parses, plain_number, round_2dp, strip_symbols
from tablewash.functions.phones import normalize_phone
from tablewash.functions.replace import SearchTerm, replace_terms
from tablewash.functions.split import split_parts as split_expr
from tablewash.functions.text import normalize_text_expr, strip_ws
from tablewash.operators.normalize import changed_counts, split_column as split_column_op
from tablewash.plans._sql import strip
from tablewash.sources.tables import contacts, partners
from tablewash.workspace import spread

TAG_SEPARATORS = [" - ", "--", ";", "|", ","]


def _text_job(spark, base_dir, column, mode) -> DataFrame:
    return contacts(spark, base_dir).select("row_id", normalize_text_expr(column, mode).alias(column))


def norm_lower(spark: SparkSession, base_dir: str) -> DataFrame:
    """email in lower case (full Unicode mapping)."""
    return _text_job(spark, base_dir, "email", "lowercase")


def norm_upper(spark: SparkSession, base_dir: str) -> DataFrame:
    """name in upper case (full Unicode mapping: 'ß' -> 'SS')."""
    return _text_job(spark, base_dir, "name", "uppercase")


def norm_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """name in title case: every run of letters starts upper-case."""
    return _text_job(spark, base_dir, "name", "title")


def norm_strip(spark: SparkSession, base_dir: str) -> DataFrame:
    """company stripped of Unicode white space at both ends."""
    return _text_job(spark, base_dir, "company", "strip")


def norm_underscores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ASCII space of city becomes '_'."""
    return _text_job(spark, base_dir, "city", "underscores")


NORM_LOWER_SQL = "select row_id, lower(email) as email from contact_rows"
NORM_STRIP_SQL = f"select row_id, {strip('company')} as company from contact_rows"
NORM_UNDERSCORES_SQL = "select row_id, replace(city, ' ', '_') as city from contact_rows"


def cells_changed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells changed per column by stripping name, city and company, plus a total row."""
    cols = ["name", "city", "company"]
    pairs = {c: (F.col(c), strip_ws(c)) for c in cols}
    return changed_counts(contacts(spark, base_dir), pairs, total=True)


CELLS_CHANGED_SQL = f"""
with c as (select * from contact_rows),
per as (
  select 'name' as col_name, count(*) filter (where name is distinct from {strip('name')}) as changed from c
  union all select 'city', count(*) filter (where city is distinct from {strip('city')}) from c
  union all select 'company', count(*) filter (where company is distinct from {strip('company')}) from c)
select col_name, changed from per union all select null, sum(changed)::bigint from per
"""


def currency_strip(spark: SparkSession, base_dir: str) -> DataFrame:
    return contacts(spark, base_dir).select("row_id", strip_symbols("amount").alias("amount"))


def currency_round(spark: SparkSession, base_dir: str) -> DataFrame:
    return contacts(spark, base_dir).select("row_id", round_2dp("amount").alias("amount"))


def currency_number(spark: SparkSession, base_dir: str) -> DataFrame:
    return contacts(spark, base_dir).select("row_id", plain_number("amount").alias("amount"))


CURRENCY_STRIP_SQL = r"""
select row_id, case when amount is null or amount = '' then amount
  when regexp_replace(amount, '[^0-9.,-]', '', 'g') = '' then amount
  else regexp_replace(amount, '[^0-9.,-]', '', 'g') end as amount
from contact_rows
"""

_PARSED = r"""replace(case when amount is null or amount = '' then amount
  when regexp_replace(amount, '[^0-9.,-]', '', 'g') = '' then amount
  else regexp_replace(amount, '[^0-9.,-]', '', 'g') end, ',', '')"""

CURRENCY_ROUND_SQL = rf"""
with s as (select row_id, amount, {_PARSED} as s from contact_rows)
select row_id, case when amount is null or amount = '' then amount
  when regexp_full_match(s, '-?[0-9]*(\.[0-9]*)?') and regexp_matches(s, '[0-9]')
    then printf('%.2f', round(s::decimal(38,10), 2))
  else amount end as amount
from s
"""


def currency_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What round_2dp does to amount: rows, empty cells, unparsable cells, changed cells."""
    df = contacts(spark, base_dir)
    a = F.col("amount")
    after = round_2dp(a)
    empty = a.isNull() | (a == "")
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(empty).alias("empty"),
        F.count_if(~empty & ~parses(a)).alias("unparsable"),
        F.count_if(~a.eqNullSafe(after)).alias("changed"),
    )


def _phone_job(spark, base_dir, mode) -> DataFrame:
    r = normalize_phone("phone", mode)
    return contacts(spark, base_dir).select("row_id", r["value"].alias("phone"), r["error"].alias("error"))


def phone_digits(spark: SparkSession, base_dir: str) -> DataFrame:
    return _phone_job(spark, base_dir, "digits_only")


def phone_parens(spark: SparkSession, base_dir: str) -> DataFrame:
    return _phone_job(spark, base_dir, "parens")


def phone_dashes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _phone_job(spark, base_dir, "dashes")


def phone_e164(spark: SparkSession, base_dir: str) -> DataFrame:
    return _phone_job(spark, base_dir, "e164")


def phone_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export file: rows, phone errors and changed cells of the dashes form."""
    df = contacts(spark, base_dir)
    r = normalize_phone("phone", "dashes")
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(r["error"]).alias("errors"),
        F.count_if(~F.col("phone").eqNullSafe(r["value"])).alias("changed"),
    )


def partner_phone_dashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partner phones stored as integers, formatted through their decimal digits."""
    r = normalize_phone(F.col("phone").cast("string"), "dashes")
    return partners(spark, base_dir).select(
        "rec_no", r["value"].alias("phone"), F.coalesce(r["error"], F.lit(False)).alias("error")
    )


PARTNER_PHONE_DASHES_SQL = """
with p as (select rec_no, phone::varchar as p from partner_rows),
d as (select rec_no, p, case when length(p) = 11 and p like '1%' then substr(p, 2) else p end as d from p)
select rec_no,
  case when p is null then null when length(d) < 10 then p
       else substr(d, 1, 3) || '-' || substr(d, 4, 3) || '-' || substr(d, 7) end as phone,
  coalesce(length(d) < 10, false) as error
from d
"""


def phones_from_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phones written as '+1 (AAA) BBB-CCCC' inside notes, each in the dashes form."""
    pattern = r"\+1 \(([0-9]{3})\) ([0-9]{3})-([0-9]{4})"
    df = spread(contacts(spark, base_dir)).where(F.col("note").rlike(pattern))
    found = df.select("row_id", F.posexplode(F.regexp_extract_all("note", F.lit("(" + pattern + ")"), 1)).alias("pos", "raw"))
    return found.select(
        "row_id",
        (F.col("pos") + 1).cast("int").alias("pos"),
        "raw",
        F.regexp_replace("raw", pattern, "$1-$2-$3").alias("phone"),
    )


PHONES_FROM_NOTES_SQL = r"""
with m as (select row_id, unnest(regexp_extract_all(note, '\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}')) as raw,
  generate_subscripts(regexp_extract_all(note, '\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}'), 1) as pos
  from contact_rows where note is not null)
select row_id, pos::int as pos, raw,
  regexp_replace(raw, '\+1 \(([0-9]{3})\) ([0-9]{3})-([0-9]{4})', '\1-\2-\3') as phone from m
"""


def replace_substring_cs(spark: SparkSession, base_dir: str) -> DataFrame:
    expr = replace_terms("company", [SearchTerm("Co.", case_sensitive=True)], "Company")
    return contacts(spark, base_dir).select("row_id", expr.alias("company"))


def replace_substring_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    expr = replace_terms("note", [SearchTerm("q3", case_sensitive=False)], "third quarter $1")
    return contacts(spark, base_dir).select("row_id", expr.alias("note"))


def replace_whole_cs(spark: SparkSession, base_dir: str) -> DataFrame:
    expr = replace_terms("status", [SearchTerm("NULL", case_sensitive=True, full_match=True)], "")
    return contacts(spark, base_dir).select("row_id", expr.alias("status"))


def replace_whole_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    expr = replace_terms("status", [SearchTerm("n/a", case_sensitive=False, full_match=True)], "unknown")
    return contacts(spark, base_dir).select("row_id", expr.alias("status"))


REPLACE_SUBSTRING_CS_SQL = "select row_id, replace(company, 'Co.', 'Company') as company from contact_rows"
REPLACE_SUBSTRING_CI_SQL = "select row_id, regexp_replace(note, '[qQ]3', 'third quarter $1', 'g') as note from contact_rows"
REPLACE_WHOLE_CS_SQL = "select row_id, case when status = 'NULL' then '' else status end as status from contact_rows"
REPLACE_WHOLE_CI_SQL = "select row_id, case when lower(status) = 'n/a' then 'unknown' else status end as status from contact_rows"

# Which column each rule set of the rules table applies to.
RULE_SET_COLUMNS = {
    "meta_chars": "name",
    "city_fix": "city",
    "status_map": "status",
    "company_fix": "company",
    "tag_seps": "tags",
    "notes_scrub": "note",
}


def replace_rule_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered find-and-replace rule sets from the rules table, each on its column.

    The rules table is configuration (a few dozen rows): it is read once to build
    one folded expression per column."""
    from tablewash.sources.tables import read_table

    rules_df = read_table(spark, base_dir, "replace_rules")
    rules = rules_df.orderBy("rule_set", "rule_order", "rule_id").collect()
    df = spread(contacts(spark, base_dir))
    exprs = {}
    for rule_set, column in RULE_SET_COLUMNS.items():
        terms = [
            SearchTerm(r["term"], bool(r["case_sensitive"]), bool(r["full_match"]), r["replacement"])
            for r in rules
            if r["rule_set"] == rule_set
        ]
        exprs[column] = replace_terms(column, terms)
    return df.select("row_id", *[exprs[c].alias(c) for c in ["name", "city", "status", "company", "tags", "note"]])


def split_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """tags split into stripped parts by the tag separators, empty parts kept."""
    parts = split_expr("tags", TAG_SEPARATORS)
    return contacts(spark, base_dir).select(
        "row_id", parts.alias("parts"), F.when(parts.isNotNull(), F.size(parts)).cast("int").alias("n_parts")
    )


def split_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """tags split into tag1..tag3 right after it; rows with more parts stay untouched."""
    out = split_column_op(contacts(spark, base_dir), "tags", TAG_SEPARATORS, ["tag1", "tag2", "tag3"], flag="split")
    return out.select("row_id", "tags", "tag1", "tag2", "tag3", "split")


def split_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    out = split_column_op(contacts(spark, base_dir), "tags", TAG_SEPARATORS, ["tag1", "tag2", "tag3"], flag="split")
    return out.agg(F.count_if(F.col("split")).alias("rows_split"), F.count_if(~F.col("split")).alias("rows_skipped"))
