"""Learned filters on held-out rows; mixing and token output by their laws."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewash.llm import mixing, quality, simple8b, tokens, toxicity


def _labelled(spark, seed=4):
    # Made-up words; toxic documents hold made-up insults with changing endings.
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(["ba", "ko", "li", "mu", "te", "ra"], k=rng.randint(1, 4)))
    docs, labels = [], []
    for i in range(600):
        toxic, junk = i % 4 == 0, i % 3 == 0
        words = [f"zwurg{word()}" if toxic and rng.random() < 0.05 or toxic and k == 3 else word() for k in range(rng.randint(20, 80))]
        docs.append((i, " ".join(w + "###" for w in words) if junk else " ".join(words)))
        labels.append((i, int(not junk), int(toxic)))
    docs += [(900, None), (901, ""), (902, "zwurgxyz " * 20_000), (None, "ba ko")]
    return spark.createDataFrame([(*d, 0.5) for d in docs], "doc_id long, text string, score double"), spark.createDataFrame(labels + [(5000, 1, 1), (None, 0, 0)], "doc_id long, quality int, toxic int")


def test_toxicity_on_held_out_rows(spark):
    docs, labels = _labelled(spark)
    model = toxicity.fit(docs, labels.where("doc_id % 5 != 0"))
    scores = {r[0]: r[1] for r in docs.select("doc_id", model.score()).collect()}
    held = [r for r in labels.where("doc_id % 5 = 0 and doc_id < 600").collect()]
    right = np.mean([(scores[r["doc_id"]] >= 0.5) == bool(r["toxic"]) for r in held])
    assert right > 0.95 and scores[902] > 0.5 and 0 <= scores[900] == scores[901] < 0.5
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.where("doc_id >= 900 or doc_id is null").count() == 3
    assert toxicity.without_toxic(docs.limit(0), labels).collect() == []
    assert toxicity.without_toxic(docs, labels.where("toxic = 0")).count() == docs.count()


def test_quality_on_held_out_rows(spark):
    docs, labels = _labelled(spark)
    model = quality.fit(docs, labels.where("doc_id % 5 != 0"))
    scored = quality.with_statistics(docs).select("row.doc_id", model.score())
    scores = {r[0]: r[1] for r in scored.collect()}
    held = labels.where("doc_id % 5 = 0 and doc_id < 600").collect()
    assert np.mean([(scores[r["doc_id"]] >= 0.5) == bool(r["quality"]) for r in held]) > 0.95
    assert len(scores) == 604 and all(0 <= s <= 1 for s in scores.values()) and model.describe()
    assert quality.fit(docs, labels.limit(0)).rules == []


def test_mix_meets_targets(spark):
    rng = random.Random(9)
    rows = [(i, " ".join("w" * rng.choice((1, 1, 30, 900))) if i % 50 else None, rng.choice(["a", "b", "b", "b", "c", "d", None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    taken = {r["doc_id"]: r for r in mixing.take(df).collect()}
    size, got, target = {}, {}, {}
    for i, text, source in rows:
        r = taken[i]
        assert r["size"] == len((text or "").split()) and 0 <= r["taken"] <= 2 * r["size"]
        size[source], got[source], target[source] = size.get(source, 0) + r["size"], got.get(source, 0) + r["taken"], r["target"]
    weights = dict(zip(["a", "b", "c", "d", None], (5, 2, 1, 5, 2), strict=True))
    full, left = set(), 1.5 * sum(size.values())
    while True:  # plain water filling
        level = (left - sum(2 * size[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        over = {s for s in weights if s not in full and level * weights[s] > 2 * size[s]}
        if not over:
            break
        full |= over
    for s, w in weights.items():
        assert target[s] == pytest.approx(2 * size[s] if s in full else level * w) and abs(got[s] - target[s]) <= 1
    assert {r["doc_id"]: r for r in mixing.take(df.repartition(7)).collect()} == taken
    mixed = mixing.mixed(df)
    assert mixed.columns == df.columns and mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    words, longest = {}, {}
    for r in mixed.collect():
        words[r["source"]] = words.get(r["source"], 0) + len(r["text"].split())
    for _, text, source in rows:
        longest[source] = max(longest.get(source, 0), len((text or "").split()))
    assert all(abs(words.get(s, 0) - target[s]) <= longest[s] for s in target)
    assert mixing.take(df.limit(0)).collect() == [] == mixing.mixed(df.limit(0)).collect()


def test_mix_keeps_rows_apart_that_share_an_id_or_have_none(spark):
    # Sources b and c are far too small for their share and so are taken twice; a gives what is left.
    rows = [(None, f"w{i} x", "b") for i in range(20)] + [(7, f"v{i} y z", "c") for i in range(20)] + [(i, "a " * (i % 9 + 1), "a") for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixed(df).groupBy("source", "text").count().where("source <> 'a'").collect()
    assert {(r["source"], r["text"]): r["count"] for r in got} == {(s, t): 2 for _, t, s in rows if s != "a"}


@pytest.mark.parametrize("top", [1, 2, 9, 50_000, 1 << 40, 1 << 63])
@pytest.mark.parametrize("n", [0, 1, simple8b.BLOCK, 5 * simple8b.BLOCK + 3])
def test_packed_numbers_come_back(n, top):
    values = np.random.default_rng(n).integers(0, top, n, dtype=np.uint64)
    words, offsets = simple8b.encode(values)
    assert (simple8b.decode(words, offsets, n) == values).all() and len(offsets) == -(-n // simple8b.BLOCK)


def test_token_table_holds_what_the_tokenizer_gives(spark):
    texts = ["a  b", " a", "it's  \n x \n\ny ", "a<|endoftext|>b c", "tab\t z\t", "é ü\n Z", "a \nb", "\n \nq", "", None, "  ", "x " * 50_000, "don't 12ab3 _x_ 　 q 😀 👍🏽"]
    rows = [(i * 3 % 13, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    encoder, start = Tokenizer.from_str(tokens.default_tokenizer()), 0
    got = tokens.tokenized(df, tokens.default_tokenizer()).orderBy("doc_id").collect()
    for r, (doc, text) in zip(got, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(r) == (doc, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert tokens.tokenized(df.limit(0), tokens.default_tokenizer()).collect() == []


def test_words_are_laid_out_in_little_memory():
    import tracemalloc

    import pyarrow as pa

    from tablewash.llm.tokens import default_tokenizer
    from tablewash.llm.word_ids import WordIds

    encoder, texts = WordIds(default_tokenizer()), pa.array(["a b c d " * 12_500] * 120)
    tracemalloc.start()
    assert {len(ids) for ids in encoder.encode(texts)} == {50_001}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20, peak


def test_each_word_is_remembered_once():
    import itertools
    import tracemalloc

    import pyarrow as pa

    from tablewash.llm.tokens import default_tokenizer
    from tablewash.llm.word_ids import WordIds

    # Made-up words, each of them new.
    encoder, texts = WordIds(default_tokenizer()), pa.array([" ".join(map("".join, itertools.product("aeioukrstn", repeat=5)))])
    tracemalloc.start()
    assert sum(len(ids) for ids in encoder.encode(texts)) >= 100_000
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 18 << 20, held


def test_new_words_are_tokenised_together():
    import itertools

    import pyarrow as pa

    from tablewash.llm.tokens import default_tokenizer
    from tablewash.llm.word_ids import WordIds

    class Counted:
        def __init__(self, model):
            self.model, self.calls = model, 0

        def tokenize(self, text):
            self.calls += 1
            return self.model.tokenize(text)

    # Made-up words, each of them new, some with signs and letters of several bytes.
    text = " ".join(a + b + c + d for a, b, c, d in itertools.product("aeiouéß", "krstn", ["an", "ol", "'s", "1"], ["", ".", "ö", "😀"]))
    encoder = WordIds(default_tokenizer())
    counted = encoder.known_parts.model = Counted(encoder.known_parts.model)
    assert next(encoder.encode(pa.array([text]))).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert 0 < counted.calls < 20


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_unusual_characters_give_the_ids_of_the_tokenizer(name):
    import os
    from pathlib import Path

    import pyarrow as pa

    from tablewash.llm.word_ids import WordIds

    definition = (Path(os.environ["TOKENIZER_DIR"]) / f"{name}.json").read_text(encoding="utf-8")
    texts = ["a\0b c", "x\n y\0 \0", "\0", "½ Ⅷ² a1½", "ΟΔΟΣ Σ aΣ, é", "a\x1cb <|endoftext|>c\0", "it's ß's I'LL\n\n z  ", "a\x7f \x01b"]
    plain = Tokenizer.from_str(definition)
    assert [ids.tolist() for ids in WordIds(definition).encode(pa.array(texts))] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
