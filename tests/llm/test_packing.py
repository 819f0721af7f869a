"""Packing by its laws and against the plain tokenizer."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablewash.llm import packing, word_ids
from tablewash.llm.packing import Room

ODD = ["", "  ", "a  b\n\tc", "Σας ΣΑΣ İx I'S it's 'sword don't²½ 12 x_y <|endoftext|>z", "é ́x ǅ ß", "\xa0x y \x1c z\x1d", "日本 語。x", "word " * 3000, "long" * 9000]


def _ids(texts):
    tokenizer = Tokenizer.from_str(packing.word_tokenizer())
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


def _check(rows, ids_of, room=Room()):
    """Pieces give back their documents, and lie gapless in sequences within their room."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for doc, piece, start, length, crc, seq, offset in rows:
        documents[doc].append((piece, start, length, crc))
        sequences[seq].append((offset, length))
    assert set(documents) == set(ids_of)
    for doc, found in documents.items():
        ids = np.array(ids_of[doc], "<u4")
        want = [(i, s, len(ids[s : s + room.tokens]), zlib.crc32(ids[s : s + room.tokens].tobytes())) for i, s in enumerate(range(0, len(ids), room.tokens))]
        assert sorted(found) == want
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= room.tokens and len(parts) <= room.documents
    return len(sequences)


@pytest.mark.parametrize("block, remembered", [(1 << 23, 600_000), (50, 5)])
def test_word_ids_equal_the_tokenizer(monkeypatch, block, remembered):
    monkeypatch.setattr(word_ids, "BLOCK", block)
    monkeypatch.setattr(word_ids, "REMEMBERED", remembered)
    encoder = word_ids.WordIds(packing.word_tokenizer())
    assert encoder.parts is not None
    assert [[*x.tolist(), 1] for x in encoder.encode(pa.array(ODD))] == _ids(ODD)


def test_best_fit_keeps_every_limit():
    rng = np.random.default_rng(5)
    lengths = np.minimum(rng.geometric(0.02, 3000), 100)
    for room in (Room(100, 100, 10**4), Room(100, 3, 10**4), Room(100, 100, 3000)):
        for by_product in (False, True):
            sequence, offset = packing.best_fit(lengths, room, by_product=by_product)
            tokens, documents = np.bincount(sequence, lengths), np.bincount(sequence)
            cost = np.bincount(sequence, lengths.astype(float) ** 2)
            assert tokens.max() <= room.tokens and documents.max() <= room.documents
            assert ((cost <= room.cost) | (documents == 1)).all()
            assert len(set(zip(sequence, offset))) == len(lengths)
            if room == Room(100, 100, 10**4):
                assert len(tokens) <= 1.02 * lengths.sum() / 100 + 1
    assert len(packing.best_fit(lengths[:0])[0]) == 0


def test_sequences_hold_the_ids(spark):
    # Made-up texts; ids are text here, and one column has a clashing name.
    rng = random.Random(2)
    texts = ODD + [None] + [" ".join(rng.choices(["ab", "cde", "f, g"], k=rng.randint(1, 60))) for _ in range(200)]
    df = spark.createDataFrame([(f"d{i}", t, 0) for i, t in enumerate(texts)], "name string, body string, length int")
    want = {f"d{i}": ids for i, ids in enumerate(_ids(texts))}
    room = Room(tokens=500)
    found = defaultdict(dict)
    for row in packing.sequences(df, packing.word_tokenizer(), "name", "body", room).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) <= 500
        for part in row.documents:
            found[part.id][part.piece], ids = ids[: part.length], ids[part.length :]
    assert {d: [i for _, p in sorted(parts.items()) for i in p] for d, parts in found.items()} == want
    assert packing.packed(packing.pieces(df.limit(0), packing.word_tokenizer(), "name", "body")).collect() == []


def test_query_over_documents(spark, sf_tiny):
    docs = spark.read.parquet(os.path.join(sf_tiny, "documents.parquet")).select("doc_id", "text").collect()
    ids = dict(zip([d.doc_id for d in docs], _ids([d.text for d in docs]), strict=True))
    used = _check([tuple(r) for r in packing.packed_documents(spark, sf_tiny).collect()], ids)
    assert used <= 1.01 * sum(map(len, ids.values())) / 4096 + 1
