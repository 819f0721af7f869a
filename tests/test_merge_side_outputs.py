"""What merges write beside their result: together with the result it accounts for every contact row."""

from pyspark.sql import functions as F

from tablewash.plans import merge, steps


def test_decided_merge_accounts_for_every_row(spark, sf_tiny):
    contacts = spark.read.parquet(f"{sf_tiny}/contact_rows.parquet")
    result = merge.squash_decisions(spark, sf_tiny).cache()
    originals = merge.squash_decisions_originals(spark, sf_tiny).cache()
    report = merge.squash_decisions_report(spark, sf_tiny).cache()
    stayed = result.where(F.col("origin").isin("untouched", "skipped")).select("row_id")
    every = sorted(r[0] for r in stayed.union(originals.select("row_id")).collect())
    assert every == sorted(r[0] for r in contacts.select("row_id").collect())
    assert originals.select(contacts.columns).exceptAll(contacts).isEmpty()
    assert report.count() == result.where("origin = 'merged'").count() > 0
    assert (report.agg(F.sum("n_added")).first()[0] or 0) == result.where("origin = 'added'").count()
    assert report.agg(F.sum("n_rows")).first()[0] == originals.where("outcome = 'merged'").count()


def test_merge_step_originals(spark, sf_tiny):
    result = steps.squash_contacts_step(spark, sf_tiny).where("n_rows > 1").select("email", "n_rows")
    originals = steps.squash_contacts_originals(spark, sf_tiny)
    assert sorted(result.collect()) == sorted(originals.groupBy("email").agg(F.count("*").alias("n_rows")).collect())


def test_decided_merge_joins_the_rows_to_their_groups_once(spark, sf_tiny, monkeypatch):
    from tablewash.operators import decisions

    calls, join = [], decisions.with_fates
    monkeypatch.setattr(decisions, "with_fates", lambda *args: calls.append(args) or join(*args))
    assert merge.squash_decisions_report(spark, sf_tiny).count() > 0
    assert len(calls) == 1


def _decided(spark):
    from tablewash.operators import decisions

    rows = spark.createDataFrame([(i, f"k{i // 2}", v) for i, v in enumerate("abbbcd")], "row_id long, email string, name string")
    pairs = "array<struct<field:string,new_value:string>>"
    given = spark.createDataFrame([(1, "k1", "remove", 1, None, None)], f"decision_id long, email string, action string, decided_at long, overrides {pairs}, new_rows array<{pairs}>")
    groups = decisions.decided_groups(rows, given, "email")
    return decisions, rows, given, groups


def test_originals_need_no_further_join(spark):
    decisions, rows, _, groups = _decided(spark)
    originals = decisions.decision_originals(decisions.with_fates(rows, groups, "email"), "remove")
    assert sorted(map(tuple, originals.collect())) == [(2, 2, "k1", "b"), (2, 3, "k1", "b")]
    assert "Join" not in originals._jdf.queryExecution().executedPlan().toString()


def test_only_merged_rows_are_joined_to_their_decisions(spark):
    decisions, rows, given, groups = _decided(spark)
    merged = decisions.squash_with_decisions(rows, given, "email", ["name"], groups=groups)
    assert sorted((r.row_id, r.origin, r.name) for r in merged.collect()) == [(0, "merged", "a"), (4, "merged", "c")]
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


def test_rows_that_stay_are_written_without_columns_that_only_originals_need(spark):
    decisions, rows, _, groups = _decided(spark)
    rows = rows.union(spark.createDataFrame([(9, None, "z")], rows.schema))
    fated = decisions.with_fates(rows, groups.where("email <> 'k2'"), "email", ["row_id", "email"])
    assert {r["row_id"]: r["name"] for r in fated.collect()} == {0: "a", 1: "b", 2: "b", 3: "b", 4: None, 5: None, 9: None}


def test_groups_are_counted_once_to_be_numbered(spark):
    from tablewash.operators.squash import duplicate_groups

    rows = spark.createDataFrame([(i, f"k{i // 2}") for i in range(6)] + [(7, "k9"), (8, None)], "row_id long, email string")
    groups = duplicate_groups(rows, ["email"])
    assert sorted(map(tuple, groups.select("group_num", "email", "n_rows").collect())) == [(1, "k0", 2), (2, "k1", 2), (3, "k2", 2)]
    # What is left to do only adds up the sizes of the ranges of numbers.
    assert groups._jdf.queryExecution().optimizedPlan().toString().count("Aggregate ") == 1
