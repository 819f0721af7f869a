"""Jobs over the inbox listing ``csv_files``: checks, ingest, per-folder unions, types."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.functions.currency import round_2dp
from tablewash.functions.phones import normalize_phone
from tablewash.functions.text import strip_ws, title_case
from tablewash.operators.recognise import learn_fields, recognise
from tablewash.sources import csv_text
from tablewash.sources.csv_folder import read_csv_folder
from tablewash.sources.steps import StepStore
from tablewash.sources.tables import contacts, read_table, table_path
from tablewash.streaming.ingest import cells_of, ingest_rows, quarantine_of, skipped_of
from tablewash.workspace import checkpoint_root, spread, work_dir

FILE_KEYS = ("file_id", "folder", "file_name")


def inbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inbox listing, spread over all cores for parsing (one row per file)."""
    return spread(read_table(spark, base_dir, "csv_files"))


def check_files(files: DataFrame) -> DataFrame:
    """Per listed file: status and, for readable CSV files, header and record counts.

    Records and the header are computed once per file in a projection; the long
    record count then only reads those columns."""
    text = csv_text.strip_bom(F.col("content"))
    staged = files.select(
        "file_id", "folder", "file_name", csv_text.file_status(files).alias("status"), csv_text.records(text).alias("_recs")
    ).select(
        "file_id", "folder", "file_name", "status",
        csv_text.fix_header(csv_text.fields(F.get(F.col("_recs"), 0))).alias("_header"),
        F.slice(F.col("_recs"), 2, F.greatest(F.size("_recs") - 1, F.lit(0))).alias("_data"),
    ).select(
        "file_id", "folder", "file_name", "status", "_header", "_data", F.size("_header").alias("_width")
    )
    n_long = F.size(F.filter("_data", lambda r: csv_text.field_count(r) > F.col("_width")))
    ok = F.col("status") == "ok"
    return staged.select(
        "file_id", "folder", "file_name", "status",
        F.when(ok, F.col("_header")).alias("columns"),
        F.when(ok, F.col("_width")).cast("int").alias("n_columns"),
        F.when(ok, F.size("_data")).cast("bigint").alias("n_records"),
        F.when(ok, n_long).cast("bigint").alias("n_long"),
    )


def csv_file_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_files(inbox(spark, base_dir))


class Ingest(NamedTuple):
    cells: DataFrame
    quarantine: DataFrame
    skipped: DataFrame


def ingest_files(files: DataFrame) -> Ingest:
    """Parse every readable CSV file into the long cell table.

    Long records go to ``quarantine`` (file_id, row_no, values) and files that are
    not parsed to ``skipped`` (with the reason)."""
    table = ingest_rows(files)
    return Ingest(cells_of(table), quarantine_of(table), skipped_of(table))


def ingest_csv_folder(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inbox as the first step of a new session; returns its cells.

    Cells, long records and skipped files are kinds of rows of one table, so each file is
    parsed once. ``file_id``, ``row_no`` and ``col_pos`` keep the order."""
    rows = ingest_rows(inbox(spark, base_dir))
    store = StepStore.create(rows, work_dir(spark, "sessions"), "Inbox", table_path(base_dir, "csv_files"), "csv_files")
    return cells_of(store.current())


#: Output column: lower-cased header names that mean it.
CONTACT_HEADERS = {
    "name": ("name", "full name"), "phone": ("phone", "mobile"), "amount": ("amount", "total"),
    "city": ("city", "town"), "email": ("email",),
}


def contact_records(records: DataFrame) -> DataFrame:
    """Records of files with differing headers as contacts: per column the leftmost cell that isn't null."""
    cells = F.transform("columns", lambda name, i: F.struct(F.lower(name).alias("name"), csv_text.na_to_null(F.get("values", i)).alias("value")))

    def leftmost(names):
        return F.get(F.filter("_cells", lambda c: c["name"].isin(*names) & c["value"].isNotNull()), F.lit(0))["value"]

    staged = records.select("file_id", "row_no", cells.alias("_cells"))
    return staged.select("file_id", "row_no", *[leftmost(names).alias(c) for c, names in CONTACT_HEADERS.items()])


def consolidate_inbox_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All inbox files as one clean contact table without copies, for import into a contact list.

    A session keeps the parsed files (long records included), the files left out with the
    reason, and the clean table as its second step."""
    files = inbox(spark, base_dir)
    parsed = csv_text.parse_records(files)
    store = StepStore.create(parsed, work_dir(spark, "sessions"), "Inbox Contacts", table_path(base_dir, "csv_files"), "csv_files")
    records = store.current()
    status = csv_text.file_status(files)
    store.write_sides({
        "long_records": records.where("is_long").select("file_id", "row_no", "values"),
        "skipped_files": files.where(status != "ok").select("file_id", "folder", "file_name", status.alias("reason")),
    })
    contact = contact_records(records.where("not is_long"))
    clean = {
        "name": title_case(strip_ws("name")), "phone": normalize_phone("phone", "dashes")["value"], "amount": round_2dp("amount"),
        "city": title_case(strip_ws("city")), "email": F.lower(strip_ws("email")),
    }
    clean = contact.select("file_id", "row_no", *[F.nullif(e, F.lit("")).alias(c) for c, e in clean.items()])
    first = F.min(F.struct("file_id", "row_no")).alias("_first")
    merged = clean.dropna("all", subset=list(CONTACT_HEADERS)).groupBy(*CONTACT_HEADERS).agg(first, F.count(F.lit(1)).alias("n_copies"))
    return store.save(merged.select("_first.file_id", "_first.row_no", *CONTACT_HEADERS, "n_copies"), "Consolidate")


def _file_order(files: DataFrame) -> DataFrame:
    """1-based rank of each parsable file inside its folder (lower-cased name, then name).

    Ranks come from a window over the small listing columns only (no content)."""
    ok = files.where(csv_text.file_status(files) == "ok").select(*FILE_KEYS)
    w = Window.partitionBy("folder").orderBy(F.lower("file_name"), "file_name", "file_id")
    return ok.withColumn("file_rank", F.row_number().over(w))


def folder_columns(files: DataFrame) -> DataFrame:
    """Per folder: union column names in first-seen order over its files.

    Rows: folder, col_pos (1-based), col_name, first_file, n_files."""
    order = _file_order(files)
    hdr = csv_text.headers(files, keep=("file_id",))
    named = order.join(hdr, "file_id").select(
        "folder", "file_name", "file_rank", F.posexplode("columns").alias("_pos", "col_name")
    )
    firsts = named.groupBy("folder", "col_name").agg(
        F.min(F.struct("file_rank", "_pos", "file_name")).alias("_first"),
        F.count_distinct("file_rank").alias("n_files"),
        F.max(F.when(F.col("file_rank") == 1, F.lit(True)).otherwise(F.lit(False))).alias("in_first"),
        F.max(F.when(F.col("file_rank") > 1, F.lit(True)).otherwise(F.lit(False))).alias("in_later"),
    )
    w = Window.partitionBy("folder").orderBy(F.col("_first.file_rank"), F.col("_first._pos"))
    return firsts.select(
        "folder",
        F.row_number().over(w).cast("int").alias("col_pos"),
        "col_name",
        F.col("_first.file_name").alias("first_file"),
        "n_files",
        "in_first",
        "in_later",
    )


def union_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return folder_columns(inbox(spark, base_dir)).select("folder", "col_pos", "col_name", "first_file")


def union_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = folder_columns(inbox(spark, base_dir))
    membership = (
        F.when(F.col("in_first") & F.col("in_later"), F.lit("all files"))
        .when(F.col("in_first"), F.lit("current only"))
        .otherwise(F.lit("queued only"))
    )
    return cols.select("folder", "col_pos", "col_name", membership.alias("membership"), F.col("n_files").cast("bigint"))


def union_folder_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per folder, all its CSV files stacked by column name, one row per cell.

    ``seq`` numbers the folder's kept records: a file's offset (records of the
    folder's earlier files, from a small per-file table) plus the record's index
    among the file's kept records, so no task ever holds a whole folder."""
    files = inbox(spark, base_dir)
    order = _file_order(files)
    cols = folder_columns(files)
    parsed = csv_text.parsed_files(files, keep=("file_id",))
    counts = parsed.select("file_id", F.size(F.filter("records", lambda x: ~x["is_long"])).alias("n_kept"))
    per_file = order.join(counts, "file_id", "left").fillna(0, ["n_kept"])
    w = Window.partitionBy("folder").orderBy("file_rank").rowsBetween(Window.unboundedPreceding, -1)
    per_file = per_file.withColumn("offset", F.coalesce(F.sum("n_kept").over(w), F.lit(0)))
    numbered = csv_text.kept_records(parsed).withColumn("_k", F.col("kept_no"))
    folder_list = cols.groupBy("folder").agg(F.array_sort(F.collect_list(F.struct("col_pos", "col_name"))).alias("fcols"))
    meta = per_file.join(folder_list, "folder")
    joined = numbered.join(meta, "file_id")
    cells = joined.select(
        "folder", "file_name", (F.col("offset") + F.col("_k")).cast("bigint").alias("seq"),
        F.explode(
            F.transform(
                "fcols",
                lambda fc: F.struct(
                    fc["col_pos"].alias("col_pos"),
                    fc["col_name"].alias("col_name"),
                    F.coalesce(
                        csv_text.na_to_null(F.get(F.col("values"), F.array_position(F.col("columns"), fc["col_name"]).cast("int") - 1)),
                        F.lit(""),
                    ).alias("cell_value"),
                ),
            )
        ).alias("_c"),
    )
    return cells.select("folder", "seq", "_c.col_pos", "_c.col_name", "file_name", "_c.cell_value")


def union_summary_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per inbox folder, each parsed file in stacking order with the records it adds
    (long records excluded) and the width of its fixed header."""
    files = inbox(spark, base_dir)
    parsed = csv_text.parsed_files(files, keep=("file_id",)).select(
        "file_id",
        F.size(F.filter("records", lambda x: ~x["is_long"])).cast("bigint").alias("n_rows"),
        F.size("columns").cast("int").alias("n_columns"),
    )
    return _file_order(files).join(parsed, "file_id").select(
        "folder", F.col("file_rank").cast("int").alias("file_rank"), "file_name", "n_rows", "n_columns"
    )


def infer_column_types(cells: DataFrame, keys=("file_id", "col_pos", "col_name")) -> DataFrame:
    """'bigint', 'double', 'boolean' or 'string' per column over its non-null cells,
    as the whole column allows; no non-null cell gives 'double'. No trimming."""
    v = F.col("cell_value")
    is_int = v.rlike(r"\A[+-]?[0-9]+\z")
    is_dbl = v.rlike(r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z")
    is_bool = v.isin("True", "False", "TRUE", "FALSE", "true", "false")
    g = cells.groupBy(*keys).agg(
        F.count(v).alias("_n"),
        F.count_if(v.isNotNull() & ~is_int).alias("_not_int"),
        F.count_if(v.isNotNull() & ~is_dbl).alias("_not_dbl"),
        F.count_if(v.isNotNull() & ~is_bool).alias("_not_bool"),
    )
    t = (
        F.when(F.col("_n") == 0, F.lit("double"))
        .when(F.col("_not_int") == 0, F.lit("bigint"))
        .when(F.col("_not_dbl") == 0, F.lit("double"))
        .when(F.col("_not_bool") == 0, F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return g.select(*keys, t.alias("inferred_type"))


def header_columns(files: DataFrame) -> DataFrame:
    """(file_id, col_pos, col_name) of every parsed file, also of columns without a cell."""
    headers = csv_text.parsed_files(files, keep=("file_id",)).select("file_id", F.posexplode("columns").alias("_p", "col_name"))
    return headers.select("file_id", (F.col("_p") + 1).cast("int").alias("col_pos"), "col_name")


def infer_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """A type for every header column of every parsed file; columns without a cell are 'double'."""
    files = inbox(spark, base_dir)
    types = infer_column_types(ingest_files(files).cells)
    return header_columns(files).join(types, ["file_id", "col_pos", "col_name"], "left").fillna("double", ["inferred_type"])


#: What a column of a contact file may hold; each is learned from the contact table's column of that name.
CONTACT_FIELDS = ["name", "phone", "amount", "city", "email", "company", "status", "tags", "note"]


def recognise_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each column of the inbox files holds, judged by its cells, so that files with unknown headers can be joined.

    Columns without a cell hold nothing known, with confidence 0."""
    checkpoint_root(spark)
    files = inbox(spark, base_dir)
    learned = learn_fields(contacts(spark, base_dir), CONTACT_FIELDS)
    found = recognise(ingest_files(files).cells, learned, ["file_id", "col_pos"])
    return header_columns(files).join(found, ["file_id", "col_pos"], "left").fillna(0.0, ["confidence"])


def join_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of CSV files with differing headers joined into one table, as a step of a session.

    The session starts with the first file; the skipped files are listed beside the joined table."""
    files, rows, columns = read_csv_folder(spark, folder)
    joined = files.where("status = 'ok'").orderBy("first_row")
    first = joined.first()
    if first is None:
        raise ValueError(f"{folder}: no CSV file with rows")
    own = rows.where(F.col("_file") == first["file_name"]).select("_seq", *[F.col(f"`{c}`") for c in first["columns"]])
    store = StepStore.create(own, work_dir(spark, "sessions"), "Joined CSV Files", f"{folder}/{first['file_name']}")
    store.write_side(files.where("status <> 'ok'").select("file_name", "status"), "skipped_files")
    obs = Observation("joined")
    out = rows.drop("_file").observe(obs, F.count(F.lit(1)).alias("rows"))
    names = {"first_file": first["file_name"], "columns": ", ".join(columns)}
    return store.save(out, "Join CSVs", names, lambda: {"files_joined": joined.count(), "total_rows": obs.get["rows"], "total_columns": len(columns)})
