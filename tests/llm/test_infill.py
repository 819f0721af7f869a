"""Fill-in-the-middle texts against a plain version, and exact restoration."""

import hashlib
import os
import re

from pyspark.sql import functions as F

from tablewash.llm import infill

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _plain_version(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    n = len(units)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_equals_the_plain_version(spark):
    # Made-up texts, some of them odd on purpose.
    odd = [None, "", " ", "\n\t", "a", " a ", "ä € b  c\r\n", "x <P> y", "<M>", "<S", "𝔘 𝔫 𝔦", "nul\x00 b", "word " * 30_000, "long" * 50_000, "one two three four five"]
    rows = [(i, odd[i % len(odd)], "clash") for i in range(150)] + [(None, "a b c d", "x"), (7, "another text of row seven", "x"), (7, "another text of row seven", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = infill.digests(infill.output_pieces(df)).collect()
    got = sorted((str(r.id), r.n, r.form, r.prefix_chars, r.middle_chars, r.output_sha256, r.restored_sha256) for r in found)
    want = []
    for i, text, _ in rows:
        *facts, output = _plain_version(i, text)
        want.append((str(i), *facts, _sha(output), _sha(text or "")))
    key = lambda r: tuple(map(str, r))
    assert sorted(got, key=key) == sorted(want, key=key)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    texts = sorted((str(r.doc_id), r.form, r.text) for r in infill.infilled(df).collect())
    assert texts == sorted((str(i), _plain_version(i, t)[1], _plain_version(i, t)[4]) for i, t, _ in rows)


def test_small_pieces_of_text_ids_and_empty_tables(spark, monkeypatch):
    df = spark.createDataFrame([(f"d{i}", "a bc  def g hij k. " * i) for i in range(40)], "name string, body string")
    whole = {r.id: r[1:] for r in infill.digests(infill.output_pieces(df, "name", "body", plain=0)).drop("row").collect()}
    monkeypatch.setattr(infill, "PIECE", 2)
    monkeypatch.setattr(infill, "HANDED_ON", 10)
    assert {r.id: r[1:] for r in infill.digests(infill.output_pieces(df, "name", "body", plain=0)).drop("row").collect()} == whole
    assert all(r[-1] == _sha("a bc  def g hij k. " * int(i[1:])) for i, r in whole.items())
    assert infill.digests(infill.output_pieces(df.limit(0), "name", "body")).collect() == []


def test_query_over_documents(spark, sf_tiny):
    got = {r.doc_id: tuple(r)[1:] for r in infill.document_infills(spark, sf_tiny).collect()}
    docs = spark.read.parquet(os.path.join(sf_tiny, "documents.parquet")).select("doc_id", F.col("text")).collect()
    assert len(got) == len(docs)
    for i, text in docs:
        *facts, output = _plain_version(i, text)
        assert got[i] == (*facts, _sha(output), _sha(text or ""))
