from pathlib import Path

import pytest

from coverhouse.cli import main, discover_jobs
from coverhouse.plans.facts import CLAIM, accepted_rows
from tests.compare import values


def run(command: str) -> int:
    return main(command.split())


def test_lists_and_runs_report_by_name(spark, tables, tmp_path, capsys):
    run("list")
    assert "kpi_claim_status_mix: How many claims" in capsys.readouterr().out
    source_dir = tables(claims=[{"claim_id": "A", "status": "Paid"}])
    run(f"run kpi_claim_status_mix --parquet {source_dir} --output {tmp_path}/mix")
    assert values(spark.read.parquet(f"{tmp_path}/mix"), "status", "share_pct") == [
        ("Paid", 100)
    ]


def test_readme_documents_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"- `{name}`: " not in readme] == []


def test_missing_source_exits_with_clear_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        run(f"run claim_coverage --parquet {tmp_path}")
    assert "Missing source table: claims" in capsys.readouterr().err
