"""Suggesting a merge decision per duplicate group from past reviewer decisions.

Features describe how a group's rows differ: its size, and per column the
number of distinct non-missing texts, the number of distinct texts once case
and padding are ignored, and the share of missing cells. A random forest
(Spark ML, trained where the data lives) learns the reviewers' actions; each
group gets the most likely action and its probability as confidence.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.text import strip_ws
from tablewash.operators.decisions import latest_decisions
from tablewash.workspace import checkpoint_root

FEATURE_COLUMNS = ["name", "phone", "amount", "city", "company", "status", "tags", "note"]


def group_features(df: DataFrame, key: str = "email", columns=FEATURE_COLUMNS) -> DataFrame:
    """One row per group of two or more rows with numeric features.

    Distinct counts come from a long (group, column, value) table aggregated twice
    (one distinct per aggregation), so rows are never expanded once per column."""
    keyed = df.where(F.col(key).isNotNull())
    base = keyed.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(F.when(F.col(c).isNotNull() & (F.col(c) != ""), 0.0).otherwise(1.0)).alias(f"{c}_missing") for c in columns],
    ).where(F.col("n_rows") > 1)
    # Values are told apart by 64-bit hashes (of the text and of its case-folded,
    # stripped form), computed before the explode: long notes are not shuffled.
    present = {c: F.col(c).isNotNull() & (F.col(c) != "") for c in columns}
    hashed = keyed.select(key, *[
        x for i, c in enumerate(columns) for x in (
            F.when(present[c], F.xxhash64(c)).alias(f"_h{i}"),
            F.when(present[c], F.xxhash64(F.lower(strip_ws(c)))).alias(f"_f{i}"),
        )
    ])
    entries = F.explode(F.array(*[
        F.struct(F.lit(i).alias("c"), F.col(f"_h{i}").alias("h"), F.col(f"_f{i}").alias("f")) for i in range(len(columns))
    ]))
    long = hashed.select(key, entries.alias("_e")).where(F.col("_e.h").isNotNull())
    values = long.groupBy(key, F.col("_e.c").alias("c"), F.col("_e.h").alias("h")).agg(F.first("_e.f").alias("f"))
    per_col = values.groupBy(key, "c").agg(F.count(F.lit(1)).alias("_distinct"), F.count_distinct("f").alias("_folded"))
    wide = per_col.groupBy(key).agg(*[
        x for i, c in enumerate(columns) for x in (
            F.max(F.when(F.col("c") == i, F.col("_distinct"))).alias(f"{c}_distinct"),
            F.max(F.when(F.col("c") == i, F.col("_folded"))).alias(f"{c}_folded"),
        )
    ])
    g = base.join(wide, key, "left").fillna(0, [f"{c}_{k}" for c in columns for k in ("distinct", "folded")])
    return g.select("*", *[(F.col(f"{c}_distinct") / F.col("n_rows")).alias(f"{c}_share") for c in columns])


def feature_names(columns=FEATURE_COLUMNS) -> list[str]:
    names = ["n_rows"]
    for c in columns:
        names += [f"{c}_distinct", f"{c}_folded", f"{c}_missing", f"{c}_share"]
    return names


def labelled_groups(df: DataFrame, decisions: DataFrame, key: str = "email") -> DataFrame:
    """Group features with the latest decision (``label``, ``decision_id``) where one exists."""
    latest = latest_decisions(decisions, key).select(key, "decision_id", F.col("action").alias("label"))
    return group_features(df, key).join(latest, key, "left")


def suggest_decisions(
    df: DataFrame,
    decisions: DataFrame,
    key: str = "email",
    holdout=lambda decision_id: (decision_id % 5) == 0,
    seed: int = 7,
) -> tuple[DataFrame, object]:
    """(suggestions per group: key, action, confidence; the fitted model)."""
    # One row per duplicate group: small, and read twice (training, scoring).
    checkpoint_root(df.sparkSession)
    groups = labelled_groups(df, decisions, key).checkpoint()
    train = groups.where(F.col("label").isNotNull() & ~holdout(F.col("decision_id")))
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=feature_names(), outputCol="features")
    forest = RandomForestClassifier(labelCol="label_idx", featuresCol="features", numTrees=30, maxDepth=6, seed=seed)
    model = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    labels = model.stages[0].labels
    # Score every group, labelled or not: only the feature and forest stages.
    scored = model.stages[2].transform(model.stages[1].transform(groups))
    to_text = IndexToString(inputCol="prediction", outputCol="action", labels=labels)
    out = to_text.transform(scored).select(
        key, "action", F.array_max(vector_to_array("probability")).alias("confidence")
    )
    return out, model
