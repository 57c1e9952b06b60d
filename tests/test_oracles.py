"""Every job with a DuckDB statement gives the statement's rows, on the regular and odd tables."""

import importlib

import pytest

from oracle import assert_same

PLAN_MODULES = ["frequency", "words", "counters", "folds", "messages", "videos"]


def _cases():
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"tallyflow.plans.{mod_name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and attr.isupper():
                name = attr[:-4].lower()
                if callable(getattr(mod, name, None)):
                    yield pytest.param(mod_name, name, attr, id=name)


@pytest.mark.parametrize("mod_name,name,sql_attr", list(_cases()))
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_sql(spark, request, dataset, mod_name, name, sql_attr):
    data_dir = request.getfixturevalue(dataset)
    mod = importlib.import_module(f"tallyflow.plans.{mod_name}")
    result = getattr(mod, name)(spark, data_dir)
    assert_same(result, data_dir, getattr(mod, sql_attr), ordered=name.endswith("_ranking"))
