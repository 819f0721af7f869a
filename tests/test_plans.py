"""Plan shapes: no Python on the data path, partial aggregation before shuffles,
filters reaching the Parquet scan, no single-partition exchange over data rows."""

import os

import pytest

from conftest import data_root
from tablewash.plans import cleaning, layout, merge, rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("job", [
    cleaning.norm_title, cleaning.currency_round, cleaning.phone_dashes, cleaning.replace_rule_sets,
    cleaning.split_column, rows.pred_nested_tree, merge.squash_mixed, merge.squash_decisions,
])
def test_no_python_on_data_path(spark, base, job):
    plan = _plan(job(spark, base))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_squash_aggregates_map_side(spark, base):
    plan = _plan(merge.squash_majority(spark, base))
    assert "partial_" in plan


def test_filter_reaches_scan(spark, base):
    from tablewash.operators.predicates import Condition, compile_condition
    from tablewash.sources.tables import contacts

    df = contacts(spark, base)
    out = df.where(compile_condition(Condition("note", "contains", "refund"), df)).select("row_id")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(note,refund)" in plan
    assert "ReadSchema: struct<row_id:bigint,note:string>" in plan


def test_positions_single_partition_only_over_range_sizes(spark, base):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for job in (layout.row_positions, layout.sort_rows):
            lines = _plan(job(spark, base)).split("\n")
            for i, line in enumerate(lines):
                if "Exchange SinglePartition" in line:
                    # the only rows gathered into one task are one count per range
                    assert "HashAggregate(keys=[_bucket" in lines[i + 1] or "HashAggregate(keys=[_pid" in lines[i + 1], lines[i + 1]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
