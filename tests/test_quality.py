from datetime import date

from coverhouse.quality.completeness import check_not_null
from coverhouse.quality.integrity import check_foreign_keys
from coverhouse.quality.rules import check_sales_rules
from coverhouse.quality.volumes import monitor_source_volumes
from coverhouse.storage.generations import read_latest_generation
from tests.compare import values
from tests.made_up import APRIL


def test_any_known_employee_is_eligible_when_sales_department_is_empty(
    spark, tables, tmp_path
):
    source_dir = tables(
        employees=[
            {"employee_id": 1, "department": "Sales", "extract_date": APRIL},
            {"employee_id": 1, "department": "Finance"},
            {"employee_id": 2},
        ],
        sales_activities=[
            {"activity_id": f"A{n}", "employee_id": n} for n in (1, 2, 3, None)
        ],
    )
    assert values(
        check_sales_rules(spark, source_dir, str(tmp_path)), "activity_id"
    ) == ["A3"]
    counts_df = read_latest_generation(spark, f"{tmp_path}/quality/sales_rules/counts")
    assert dict(values(counts_df, "rule_name", "violations")) == {
        "sale_not_completed": 0,
        "future_not_planned": 0,
        "follow_up_time": 0,
        "ineligible_staff": 1,
    }


def test_empty_tables_report_zero_counts(spark, tables):
    source_dir = tables()
    orphans = values(
        check_foreign_keys(spark, source_dir), "checked", "orphans", "orphan_ids"
    )
    assert orphans == [(0, 0, 0)] * 12
    profile_df = check_not_null(spark, source_dir, ["products"])
    assert (
        values(profile_df, "row_count", "null_count", "completeness")
        == [(0, 0, None)] * 6
    )


def test_volume_baseline_is_median_of_preceding_days(spark, tables):
    claims = [
        {"claim_id": f"C{number}", "extract_date": date(2025, 7, day)}
        for day, count in {1: 4, 2: 2, 3: 7, 4: 1}.items()
        for number in range(count)
    ]
    source_dir = tables(
        claims=claims * 2, products=[dict(product_id=1, extract_date=date(2025, 7, 5))]
    )
    report_df = monitor_source_volumes(spark, source_dir, history=3)
    columns = ("day(extract_date)", "records", "new_ids", "baseline", "status")
    assert values(report_df.filter("source_name = 'claims'"), *columns) == [
        (1, 4, 4, None, "unknown"),
        (2, 2, 0, 4, "normal"),
        (3, 7, 3, 3, "high"),
        (4, 1, 0, 4, "low"),
        (5, 0, 0, 2, "missing"),
    ]
    assert values(report_df.filter("source_name != 'claims'"), "records") == [
        0,
        0,
        0,
        0,
        1,
    ]
    assert monitor_source_volumes(spark, tables()).isEmpty()
