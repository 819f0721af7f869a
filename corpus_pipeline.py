"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix, encode.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step
before kept, and the folder of the input tables. ``run`` applies them to the whole
``documents`` table, writing each result before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.llm.contamination import without_contamination
from tablewash.llm.mixing import mixed
from tablewash.llm.simhash import keep_one_of_each
from tablewash.llm.tables import kept, read_table
from tablewash.llm.tokens import default_tokenizer, tokenized
from tablewash.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones doesn't call toxic."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source meets its target."""
    return mixed(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, number and checksum of each document's token ids in the written token table."""
    return tokenized(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
