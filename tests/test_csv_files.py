import pytest

from tablewash.sources.csv_files import infer_types, read_csv_checked, read_csv_dir, read_csv_table


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_read_csv_header_fix_na_and_quotes(spark, tmp_path):
    # Made-up file with repeated and empty header names, quoting and NA tokens.
    p = str(tmp_path / "a.csv")
    _write(p, 'Name,,Name,Code\r\n"x, ""y""",NA,nan,007\r\n"multi\nline",,NAN,1\r\n')
    df = read_csv_table(spark, p)
    assert df.columns == ["_row_id", "Name", "Unnamed: 1", "Name.1", "Code"]
    rows = [tuple(r)[1:] for r in df.orderBy("_row_id").collect()]
    assert rows == [('x, "y"', None, None, "007"), ("multi\nline", None, "NAN", "1")]


def test_read_csv_checks(spark, tmp_path):
    _write(str(tmp_path / "empty.csv"), "")
    _write(str(tmp_path / "head.csv"), "a,b\n")
    _write(str(tmp_path / "x.txt"), "a,b\n1,2\n")
    with pytest.raises(FileNotFoundError):
        read_csv_checked(spark, str(tmp_path / "none.csv"))
    with pytest.raises(ValueError):
        read_csv_checked(spark, str(tmp_path / "x.txt"))
    with pytest.raises(ValueError):
        read_csv_checked(spark, str(tmp_path / "empty.csv"))
    with pytest.raises(ValueError):
        read_csv_checked(spark, str(tmp_path / "head.csv"))


def test_read_csv_dir_order_and_skips(spark, tmp_path):
    _write(str(tmp_path / "b.CSV"), "x\n2\n")
    _write(str(tmp_path / "A.csv"), "x\n1\n")
    _write(str(tmp_path / "c.csv"), "")
    _write(str(tmp_path / "d.txt"), "x\n3\n")
    with pytest.warns(UserWarning):
        got = read_csv_dir(spark, str(tmp_path), exclude=["zzz.csv"])
    assert [n for n, _ in got] == ["A.csv", "b.CSV"]


def test_infer_types(spark):
    df = spark.createDataFrame(
        [("007", "1.5", "True", " 7", None), ("-3", "2e3", "false", "x", None)],
        "i string, d string, b string, s string, n string",
    )
    typed, types = infer_types(df)
    assert types == {"i": "bigint", "d": "double", "b": "boolean", "s": "string", "n": "double"}
    assert [tuple(r) for r in typed.collect()] == [(7, 1.5, True, " 7", None), (-3, 2000.0, False, "x", None)]
