"""A folder of CSV files with differing headers as one table.

All files are read by one scan, whatever their number, as records without a schema. A small table
with a row for each file tells its header, its number of records and where its rows stand in the
whole. Records are placed by a join with that table and never sorted: Spark reads a file from
start to end, so a record's number in it is known.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.sources.csv_files import ODD_RECORD, READ_OPTIONS
from tablewash.sources.csv_text import NA_TOKENS, fields, fix_header, is_csv_name, strip_bom
from tablewash.workspace import checkpoint_root


class CsvFolder(NamedTuple):
    """``files``: name, status, columns (header), n_rows and first_row of every CSV file.
    ``rows``: _file, _seq (from 1, over all joined files) and every column as text. Names that differ
    only by case need a session with ``spark.sql.caseSensitive``."""

    files: DataFrame
    rows: DataFrame
    columns: list[str]


def _records(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, pos, values) of every record, headers included; ``pos`` counts up inside a file."""
    # One column is asked for, so the source hands over every record with more as its raw text.
    reader = spark.read.options(**READ_OPTIONS | {"header": "false"}).options(columnNameOfCorruptRecord=ODD_RECORD, pathGlobFilter="*.[cC][sS][vV]")
    raw = reader.schema(f"only string, `{ODD_RECORD}` string").csv(folder)
    record = F.rtrim(F.col(ODD_RECORD), F.lit("\r\n"))
    values = F.when(F.col(ODD_RECORD).isNull(), F.array(F.coalesce("only", F.lit("")))).otherwise(fields(strip_bom(record)))
    return raw.select(F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("pos"), values.alias("values"))


def read_csv_folder(spark: SparkSession, folder: str) -> CsvFolder:
    """Every '*.csv' file (any case) of ``folder``, joined by column name in order of the lower-cased file names.

    Columns stand in the order in which the files first name them. Cells that a file lacks, empty
    ones and NA tokens are ''. Left out are files without records ('empty'), with only a header
    ('no_rows'), and with a record longer than the header ('long_record'), whose cells can't be placed."""
    checkpoint_root(spark)
    records = _records(spark, folder).checkpoint()
    read = records.groupBy("file_name").agg(
        F.min(F.struct("pos", "values")).alias("first"), F.count(F.lit(1)).alias("n"), F.max(F.size("values")).alias("widest")
    )
    # Only names and sizes are looked at here, not the files' content.
    listed = spark.read.format("binaryFile").load(folder).select(F.element_at(F.split("path", "/"), -1).alias("file_name")).where(is_csv_name(F.col("file_name")))
    status = F.when(F.col("n").isNull(), "empty").when(F.col("n") == 1, "no_rows").when(F.col("widest") > F.size("first.values"), "long_record").otherwise("ok")
    files = listed.join(read, "file_name", "left").select(
        "file_name", status.alias("status"), F.col("first.pos").alias("header_pos"), fix_header(F.col("first.values")).alias("columns"), (F.col("n") - 1).alias("n_rows")
    )
    # One row for each file: a single task can put them in order.
    earlier = Window.orderBy(F.lower("file_name"), "file_name")
    before = F.coalesce(F.sum("n_rows").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    joined = files.where("status = 'ok'").select("*", F.row_number().over(earlier).alias("number"), before.alias("before")).checkpoint()
    named = joined.select("number", F.posexplode("columns").alias("place", "name")).groupBy("name").agg(F.min(F.struct("number", "place")).alias("first"))
    columns = [r["name"] for r in named.orderBy("first").collect()]
    places = F.transform(F.array(*[F.lit(c) for c in columns]), lambda c: (F.array_position("columns", c) - 1).cast("int")) if columns else F.array()
    cells = records.join(joined.select("file_name", "header_pos", "before", places.alias("places")), "file_name").where("pos > header_pos")

    def cell(i: int):
        value = F.get("values", F.get("places", F.lit(i)))
        return F.when(value.isNull() | value.isin(NA_TOKENS), "").otherwise(value)

    rows = cells.select(F.col("file_name").alias("_file"), (F.col("before") + F.col("pos") - F.col("header_pos")).alias("_seq"), *[cell(i).alias(c) for i, c in enumerate(columns)])
    listing = files.drop("header_pos").join(joined.select("file_name", (F.col("before") + 1).alias("first_row")), "file_name", "left")
    return CsvFolder(listing, rows, columns)
