"""CSV files held as text in a table column, parsed with native Spark expressions.

Each file is one row (its whole text in a cell), so parsing is row-local and runs
in parallel over files; records and cells come out through ``explode``.

Parsing rules:
  * one leading byte-order mark (U+FEFF) is dropped;
  * records end at LF or CRLF outside quotes; blank lines are skipped;
  * a field starting with '"' is quoted: it may hold commas, line breaks and
    doubled quotes (one quote); text after the closing quote is appended;
  * the first record is the header. An empty name at 0-based position i becomes
    'Unnamed: i'; a repeated name gets '.1', '.2', ... in order;
  * a record with more fields than the header is quarantined; a shorter one gets
    nulls for the missing fields;
  * a cell that is '' or one of ``NA_TOKENS`` is null; other text is kept exactly.

The regexes use possessive, unrolled loops so a long quoted field costs no
regex recursion per character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell texts read as missing (the default NA set of pandas' CSV reader).
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_REC_FIELD = rf"(?:{_QUOTED}[^,\r\n]*+|[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+)"
_REC_BODY = rf"{_REC_FIELD}(?:,{_REC_FIELD})*+"
RECORD_RE = rf"(?s)({_REC_BODY})(?:\r?\n|\z)"
HEADER_RE = rf"(?s)\A(?:\r?\n)*+({_REC_BODY})"
FIELD_RE = rf"(?s)(?:^|(?<=,))({_QUOTED}[^,]*+|[^,]*+)(?:,|\z)"
_UNQUOTE_RE = r'(?s)\A"([^"]*+(?:""[^"]*+)*+)"(.*)\z'


def strip_bom(content: Column) -> Column:
    return F.regexp_replace(content, "^\ufeff", "")


def records(text: Column) -> Column:
    """Non-blank raw records of a file text, in file order."""
    return F.filter(F.regexp_extract_all(text, F.lit(RECORD_RE), 1), lambda r: r != "")


def unquote(raw: Column) -> Column:
    inner = F.regexp_extract(raw, _UNQUOTE_RE, 1)
    rest = F.regexp_extract(raw, _UNQUOTE_RE, 2)
    return F.when(raw.rlike(_UNQUOTE_RE), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(raw)


def fields(record: Column) -> Column:
    """Field texts of one raw record (quotes removed, NA not applied)."""
    return F.transform(F.regexp_extract_all(record, F.lit(FIELD_RE), 1), unquote)


def field_count(record: Column) -> Column:
    return F.size(F.regexp_extract_all(record, F.lit(FIELD_RE), 1))


def fix_header(names: Column) -> Column:
    """'Unnamed: i' for empty names, then '.1', '.2' suffixes for repeats."""
    named = F.transform(names, lambda x, i: F.when(x == "", F.concat(F.lit("Unnamed: "), i.cast("string"))).otherwise(x))

    def mangle(x, i):
        before = F.size(F.filter(F.slice(named, 1, i), lambda y: y == x))
        return F.when((i == 0) | (before == 0), x).otherwise(F.concat(x, F.lit("."), before.cast("string")))

    return F.transform(named, mangle)


def na_to_null(cell: Column) -> Column:
    return F.when(cell.isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(cell)


def is_csv_name(name: Column) -> Column:
    return F.lower(name).endswith(".csv")


def file_status(df: DataFrame, content: str = "content", name: str = "file_name") -> Column:
    """'not_csv', 'unreadable', 'empty' or 'ok', the first that applies."""
    text = strip_bom(F.col(content))
    header = F.regexp_extract(text, HEADER_RE, 1)
    return (
        F.when(~is_csv_name(F.col(name)), F.lit("not_csv"))
        .when(F.col(content).isNull(), F.lit("unreadable"))
        .when(header == "", F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def headers(files: DataFrame, keep=("file_id",), content: str = "content", name: str = "file_name") -> DataFrame:
    """Fixed header list of every parsable file (only the header is scanned)."""
    text = strip_bom(F.col(content))
    ok = files.where(file_status(files, content, name) == "ok")
    return ok.select(*keep, fix_header(fields(F.regexp_extract(text, HEADER_RE, 1))).alias("columns"))


def parsed_files(files: DataFrame, keep=("file_id",), content: str = "content", name: str = "file_name") -> DataFrame:
    """One row per parsable file: ``keep…, columns`` (fixed header) and ``records``,
    an array of ``struct(row_no, values, is_long)`` in file order."""
    text = strip_bom(F.col(content))
    ok = files.where(file_status(files, content, name) == "ok")
    recs = ok.select(*keep, records(text).alias("_recs"))
    header = fix_header(fields(F.get(F.col("_recs"), 0)))
    data = F.slice(F.col("_recs"), 2, F.greatest(F.size("_recs") - 1, F.lit(0)))
    with_header = recs.select(*keep, header.alias("columns"), data.alias("_data"))
    rows = F.transform(
        "_data",
        lambda r, i: F.struct((i + 1).cast("bigint").alias("row_no"), fields(r).alias("values")),
    )
    flagged = F.transform(rows, lambda x: F.struct(x["row_no"].alias("row_no"), x["values"].alias("values"), (F.size(x["values"]) > F.size("columns")).alias("is_long")))
    return with_header.select(*keep, "columns", flagged.alias("records"))


def each_record(parsed: DataFrame, keep=("file_id",)) -> DataFrame:
    """One row per record of ``parsed_files``, with the record as ``_r``.

    The outer form of explode keeps Spark from first testing whether ``records`` is empty,
    for which it would parse each file again, and its header once a record."""
    return parsed.select(*keep, "columns", F.explode_outer("records").alias("_r")).where("_r is not null")


def parse_records(files: DataFrame, keep=("file_id",), content: str = "content", name: str = "file_name") -> DataFrame:
    """One row per data record of every parsable file:
    ``keep…, columns (fixed header), row_no, values (array), is_long``."""
    rows = each_record(parsed_files(files, keep, content, name), keep)
    return rows.select(*keep, "columns", "_r.row_no", "_r.values", "_r.is_long")


def kept_records(parsed: DataFrame, keep=("file_id",)) -> DataFrame:
    """Records that are not long, with ``kept_no``: their 1-based index among the
    file's kept records (computed inside the file's row, no shuffle)."""
    kept = F.filter("records", lambda x: ~x["is_long"])
    rows = parsed.select(*keep, "columns", F.posexplode(kept).alias("_k", "_r"))
    return rows.select(*keep, "columns", (F.col("_k") + 1).cast("bigint").alias("kept_no"), "_r.row_no", "_r.values")
