"""CSV files on storage: writing step tables as CSV and reading them back.

Writing keeps every cell exactly: no trimming of leading or trailing white
space, double-quote quoting with doubled quotes for fields holding the
delimiter, quotes or line breaks, and a header line. Null and '' are both
written as an empty field (the one empty token of CSV) and read back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablewash.sources.csv_text import NA_TOKENS, field_count, fix_header, strip_bom

#: Column that takes the text of records with more or fewer fields than the header.
ODD_RECORD = "__odd_record"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write every column as text into a CSV folder (one file per partition)."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    text.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, columns=None, na_tokens=None, multiline: bool = True) -> DataFrame:
    """Read CSV as all-text columns; cells equal to an NA token become null.

    ``columns`` gives the schema (all strings) when known, avoiding a header scan.
    A multi-line file cannot be split, so pass ``multiline=False`` for large
    files known to hold no quoted line breaks."""
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multiline).lower())
    if columns:
        reader = reader.schema(", ".join(f"`{c}` string" for c in columns))
    df = reader.csv(path)
    tokens = NA_TOKENS if na_tokens is None else na_tokens
    return df.select(*[F.when(F.col(c).isin(tokens), F.lit(None)).otherwise(F.col(c)).alias(c) for c in df.columns])


def _header_names(spark: SparkSession, path: str, multiline: bool) -> list[str]:
    """The fixed header of a CSV file, from its first record: blank lines before it are
    skipped, quoted names may hold line breaks, empty names become 'Unnamed: i' and
    repeated names get '.1', '.2'."""
    options = READ_OPTIONS | {"header": "false", "multiLine": str(multiline).lower()}
    first = spark.read.options(**options).csv(path).limit(1)
    if not first.columns:
        return []
    names = F.array(*[F.coalesce(F.col(c), F.lit("")) for c in first.columns])
    row = first.select(fix_header(F.transform(names, lambda n, i: F.when(i == 0, strip_bom(n)).otherwise(n))).alias("h")).first()
    return list(row["h"]) if row else []


def read_csv_records(spark: SparkSession, path: str, position: str = "_row_id", na_tokens=None, multiline: bool = True) -> tuple[DataFrame, DataFrame]:
    """One CSV file, or a folder of files sharing a header, as (rows, long records).

    Rows have the fixed header names as all-text columns, NA tokens as null and null for missing
    fields. Records with more fields than the header come back apart, as raw text.
    ``position`` names an order key ``struct(file path, split start, position)``, which follows
    the file order; it should be saved with the table (later filters then push down again).
    Line endings are detected from the first record; a file mixing both is read by ``csv_text``."""
    names = _header_names(spark, path, multiline)
    if not names:
        raise ValueError(f"{path}: no header line")
    reader = spark.read.options(**READ_OPTIONS).options(multiLine=str(multiline).lower(), enforceSchema="true", columnNameOfCorruptRecord=ODD_RECORD)
    df = reader.schema(StructType([StructField(n, StringType()) for n in [*names, ODD_RECORD]])).csv(path)
    key = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("pos"),
    )
    tokens = NA_TOKENS if na_tokens is None else na_tokens
    cells = [F.when(F.col(f"`{c}`").isin(tokens), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c) for c in names]
    # Spark marks records of another length than the header; only longer ones can't be placed.
    record = F.rtrim(F.col(ODD_RECORD), F.lit("\r\n"))
    # The condition names a column as well, since Spark refuses to read the odd records' text alone.
    odd = F.col(ODD_RECORD).isNotNull() | F.col(f"`{names[0]}`").isNull()
    is_long = F.coalesce(F.when(odd, field_count(record) > len(names)), F.lit(False))
    return df.where(~is_long).select(key.alias(position), *cells), df.where(is_long).select(key.alias(position), record.alias("record"))


def read_csv_table(spark: SparkSession, path: str, na_tokens=None, multiline: bool = True, row_id: str | None = "_row_id") -> DataFrame:
    """The rows of ``read_csv_records``; without ``row_id`` they have no order key.

    A record with more fields than the header fails the read, as its cells can't be placed."""
    position = row_id or "_row_id"
    rows, long_records = read_csv_records(spark, path, position, na_tokens, multiline)
    first = long_records.first()
    if first:
        raise ValueError(f"{path}: more fields than the header in the record {first['record'][:200]!r}")
    return rows if row_id else rows.drop(position)


def check_csv_path(spark: SparkSession, path: str) -> None:
    """Refuse a path that does not exist, is not named '*.csv' (any case), or is empty."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        raise FileNotFoundError(path)
    if not path.lower().endswith(".csv"):
        raise ValueError(f"{path}: not a .csv file")
    if fs.getFileStatus(p).getLen() == 0:
        raise ValueError(f"{path}: empty file")


def read_csv_checked(spark: SparkSession, path: str, **options) -> DataFrame:
    """``read_csv_table`` after the checks of ``check_csv_path``; a file with a
    header and no rows is refused as empty too."""
    check_csv_path(spark, path)
    df = read_csv_table(spark, path, **options)
    if df.isEmpty():
        raise ValueError(f"{path}: no data rows")
    return df


def read_csv_dir(spark: SparkSession, folder: str, exclude=(), **options) -> list[tuple[str, DataFrame]]:
    """Every '*.csv' file (any case) of a folder but ``exclude``, in lower-cased name
    order, each as its own table (headers may differ; stack them with
    ``union_tables``). Empty or unreadable files are skipped with a warning."""
    import warnings

    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(base) if st.isFile()),
        key=lambda n: (n.lower(), n),
    )
    skip = {e.rsplit("/", 1)[-1] for e in exclude}
    out = []
    for name in names:
        if not name.lower().endswith(".csv") or name in skip:
            continue
        path = f"{folder.rstrip('/')}/{name}"
        try:
            out.append((name, read_csv_checked(spark, path, **options)))
        except (ValueError, FileNotFoundError) as e:
            warnings.warn(f"skipped {name}: {e}")
        except Exception as e:
            warnings.warn(f"skipped unreadable {name}: {e}")
    return out


INT_RE = r"\A[+-]?[0-9]+\z"
DOUBLE_RE = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
BOOL_TEXTS = ["True", "False", "TRUE", "FALSE", "true", "false"]


def infer_types(df: DataFrame, columns=None) -> tuple[DataFrame, dict]:
    """Type each text column as 'bigint', 'double', 'boolean' or 'string' — the
    narrowest the whole column allows (no trimming; a column of nulls is
    'double') — in one aggregation pass, then cast. Returns (typed table, types)."""
    cols = [c for c in (columns or df.columns) if dict(df.dtypes)[c] == "string"]
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count_if(v.isNotNull() & ~v.rlike(INT_RE)).alias(f"i{i}"),
            F.count_if(v.isNotNull() & ~v.rlike(DOUBLE_RE)).alias(f"d{i}"),
            F.count_if(v.isNotNull() & ~v.isin(BOOL_TEXTS)).alias(f"b{i}"),
        ]
    if not aggs:
        return df, {}
    # one row of counts: a handful of numbers per column
    r = df.agg(*aggs).first()
    types = {}
    for i, c in enumerate(cols):
        if r[f"n{i}"] == 0:
            types[c] = "double"
        elif r[f"i{i}"] == 0:
            types[c] = "bigint"
        elif r[f"d{i}"] == 0:
            types[c] = "double"
        elif r[f"b{i}"] == 0:
            types[c] = "boolean"
        else:
            types[c] = "string"
    out = df.select(*[
        (F.lower(F.col(f"`{c}`")) == "true").alias(c) if types.get(c) == "boolean"
        else F.col(f"`{c}`").cast(types[c]).alias(c) if c in types else F.col(f"`{c}`")
        for c in df.columns
    ])
    return out, types
