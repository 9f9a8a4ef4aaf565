"""Test that readers still see the last valid state when a load exceeds the rejection limit."""

from dataclasses import replace

import pytest

from coverhouse.cli import main
from coverhouse.plans.facts import CLAIM, TooManyRejectedError, accepted_rows, load_fact
from coverhouse.plans.incremental import upsert_fact
from coverhouse.sources.catalog import open_sources
from tests.compare import values
from tests.made_up import APRIL, TODAY

CLAIM_WITH_REJECTION_LIMIT = replace(CLAIM, max_rejected_pct=25)


def make_claims(policy_ids: str, first: int = 0) -> list[dict]:
    numbered_ids = enumerate(policy_ids, first)
    return [
        dict(claim_id=f"C{n}", policy_id=key, claim_date=APRIL)
        for n, key in numbered_ids
    ]


@pytest.mark.parametrize("load", [load_fact, upsert_fact])
def test_load_succeeds_at_limit_and_commits_nothing_above_it(
    spark, tables, one_policy, load
):
    def load_claims(claims):
        load(
            one_policy,
            open_sources(spark, tables(claims=claims)),
            CLAIM_WITH_REJECTION_LIMIT,
            TODAY,
        )

    table = one_policy.table(CLAIM.layout)
    with pytest.raises(TooManyRejectedError):
        load_claims(make_claims("X"))
    assert not table.exists()
    load_claims(make_claims("PPPX" * 10))
    version_before = table.version()
    with pytest.raises(
        TooManyRejectedError, match="1 of 3 records, over 25%; 1 miss their policy"
    ):
        load_claims(make_claims("PPX", first=100))
    assert table.version() == version_before
    load_claims([])
    assert accepted_rows(one_policy, CLAIM).count() == 30


def test_run_over_limit_exports_nothing_and_succeeds_once_dimension_rows_arrive(
    spark, tables, warehouse, tmp_path, capsys
):
    def run_refresh(**extra_tables):
        source_dir = tables(
            policyholders=[{"customer_id": 1}], claims=make_claims("P"), **extra_tables
        )
        path_args = f"--parquet {source_dir} --warehouse {warehouse.root} --exports {tmp_path}/out"
        run_args = f"--run-date {TODAY} --incremental --dashboards claims --max-rejected-pct 25"
        return main(f"refresh {path_args} {run_args}".split())

    with pytest.raises(SystemExit, match="2"):
        run_refresh()
    assert "fact_claim would reject 1 of 1" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
    policy = {"policy_id": "P", "customer_id": 1, "product_id": 1, "start_date": APRIL}
    assert run_refresh(policies=[policy], products=[{"product_id": 1}]) == 0
    assert values(accepted_rows(warehouse, CLAIM), "claim_id") == ["C0"]
