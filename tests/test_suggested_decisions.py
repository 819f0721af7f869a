from pyspark.sql import functions as F

from tablewash.operators.decisions import latest_decisions
from tablewash.plans.learn import suggest_group_decisions
from tablewash.sources.tables import read_table


def test_suggestions_on_held_out_groups(spark, sf_small):
    latest = latest_decisions(read_table(spark, sf_small, "merge_decisions"), "email").select("email", "decision_id", F.col("action").alias("decided"))
    rows = suggest_group_decisions(spark, sf_small).join(latest, "email").collect()
    held_out = [r for r in rows if r["decision_id"] % 5 == 0]
    training = [r["decided"] for r in rows if r["decision_id"] % 5]
    accuracy = sum(r["action"] == r["decided"] for r in held_out) / len(held_out)
    most_frequent = max(training.count(a) for a in set(training)) / len(training)
    assert accuracy >= 0.6 and accuracy >= most_frequent + 0.1
    assert all(0 <= r["confidence"] <= 1 for r in rows)
