"""Test that every named query with reference SQL matches its results and has a scalable physical plan."""

import re
from pathlib import Path

import pytest

from fareflow.analytics import queries as analytics
from fareflow.operators import queries as operators
from fareflow.plans import queries as plans
from fareflow.quality import queries as quality
from fareflow.sqltext import load_sql
from tests.compare import assert_matches_sql, physical_plan

SQL_QUERY_CASES = [
    pytest.param(module, path.stem, id=path.stem)
    for module in (plans, operators, quality, analytics)
    for path in sorted(Path(module.__file__).with_name("sql").glob("*.sql"))
    if hasattr(module, path.stem)
]


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "barren_data"])
@pytest.mark.parametrize(("module", "name"), SQL_QUERY_CASES)
def test_query_matches_reference_sql(spark, request, module, name, data):
    data_dir = request.getfixturevalue(data)
    result_df = getattr(module, name)(spark, data_dir)
    assert_plan_scales(physical_plan(result_df))
    assert_matches_sql(result_df, data_dir, load_sql(module, name))


def assert_plan_scales(plan: str) -> None:
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", plan
    ), "joins every row with every other"
    assert not re.search("EvalPython|InPandas|InArrow", plan), "leaves the JVM"
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert (
            "Aggregate(keys=[]" in child_node
        ), "brings more than a row per task to a single task"
