"""Every job that has an SQL statement beside it returns the same rows as that SQL
run by DuckDB over the same tables."""

import importlib
import os

import pytest

import oracle
from conftest import data_root

MODULES = ["cleaning", "rows", "layout", "dedup", "merge"]


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tablewash.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL"):
                fn = getattr(mod, name[: -len("_SQL")].lower(), None)
                if fn is not None:
                    out.append((m, fn.__name__))
    return out


@pytest.mark.parametrize("module,name", _pairs())
def test_job_equals_its_sql(spark, module, name):
    mod = importlib.import_module(f"tablewash.plans.{module}")
    base = os.path.join(data_root(), "sf0.01")
    ok, msg = oracle.compare(getattr(mod, name)(spark, base), base, getattr(mod, name.upper() + "_SQL"))
    assert ok, msg
