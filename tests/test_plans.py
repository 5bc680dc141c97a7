"""Compare exact-result plans with the brute-force model on the sample lake plus edge cases."""

from importlib.resources import files

import pytest

from lakeward.plans import equivalent_sql
from lakeward.plans.__main__ import PLANS
from tests.helpers import assert_same_rows, collect_rows, submit_selected_tests, run_sql
from tests.model import expected

EXACT_RESULT_PLANS = [name for name in PLANS if hasattr(expected, name)]
SQL_PLANS = {
    file.name.removesuffix(".sql")
    for file in (files("lakeward.plans") / "sql").iterdir()
}


def run(spark, plan_name, folder):
    json_columns = (
        ["payload"] if plan_name.endswith("_sink") else ["payload_out", "letter"]
    )
    return collect_rows(PLANS[plan_name](spark, folder), json_columns)


@pytest.fixture(scope="module")
def results(request, spark, lake):
    yield from submit_selected_tests(
        request, lambda name: run(spark, name, lake.folder)
    )


@pytest.mark.parametrize("name", EXACT_RESULT_PLANS)
def test_plan_matches_reference_model(name, results, lake):
    rows = results[name].result()
    assert rows
    assert_same_rows(rows, getattr(expected, name)(lake))
    if name in SQL_PLANS:
        assert_same_rows(rows, run_sql(equivalent_sql(name), lake.folder))
