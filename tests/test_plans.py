"""Test the query plan properties that jobs need to scale to large datasets."""

import re

import pytest

from coverhouse.cli import discover_jobs
from coverhouse.operators.history import build_scd2_versions
from coverhouse.operators.keys import add_surrogate_keys
from coverhouse.plans.dimensions import POLICY
from coverhouse.sources.catalog import open_sources
from tests.made_up import EXTRACT_DATES

REPORTS = {
    name: job for name, job in discover_jobs().items() if ".reports." in job.__module__
}


@pytest.fixture
def plan_of(spark, awkward, capsys):
    def explain(name):
        REPORTS[name](spark, awkward).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_report_avoids_cross_joins_python_udfs_and_unpartitioned_windows(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("kpi_complaint_mix")
    assert "EqualTo(interaction_type,Keluhan)" in plan
    assert "description" not in plan
    assert "EqualTo(resulted_in_sale,true)" in plan_of("kpi_revenue_per_salesperson")


def test_scd2_versioning_and_surrogate_keys_each_add_one_shuffle(
    spark, awkward, capsys
):
    versions_df = build_scd2_versions(
        open_sources(spark, awkward).read("policies"), POLICY.tracking
    )
    versions_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and "partial_collect_set" in plan
    add_surrogate_keys(
        versions_df, POLICY.key, POLICY.business_key, EXTRACT_DATES, above=0
    ).explain()
    assert capsys.readouterr().out.count("Exchange ") == 2
