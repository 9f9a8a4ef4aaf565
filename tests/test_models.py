import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import numpy as np
import pytest

from coverhouse.models import propensity
from coverhouse.models.complaints import complaint_category_model
from coverhouse.models.fraud import claim_fraud_scores
from coverhouse.models.registry import ModelFolder
from coverhouse.models.segments import MEASURES, assign_segments, customer_segments
from coverhouse.plain_sql import expand_sql_references
from tests.compare import assert_tables_equal, records, run_sql, values
from tests.made_up import APRIL, OCTOBER

# The rows that each model scores, with their labels.
SCORED_ROWS_SQL = {
    "sale_propensity": """
        SELECT activity_id, IF(status = 'Completed', resulted_in_sale, NULL) AS label
        FROM $distinct_activities
        WHERE status IN ('Completed', 'Scheduled') AND activity_date >= DATE '2025-01-01'""",
    "claim_rejection": """
        SELECT claim_id, IF(status IN ('Rejected', 'Approved', 'Paid'), status = 'Rejected', NULL)
                             AS label
        FROM $latest_claims WHERE claim_date >= DATE '2025-01-01'""",
    "policy_lapse": """
        SELECT policy_id, CASE WHEN status IN ('Lapsed', 'Terminated') THEN true
                               WHEN status IN ('Active', 'Matured') THEN false END AS label
        FROM $latest_policies WHERE start_date >= DATE '2024-01-01'""",
}


@pytest.fixture
def largest(data_root):
    return str(data_root / "sf0.1")


def reported(spark, root, model_name):
    return dict(
        values(
            ModelFolder.open(spark, str(root), model_name).quality(), "metric", "value"
        )
    )


@pytest.mark.parametrize("name", SCORED_ROWS_SQL)
def test_holdout_auc_meets_threshold_and_matches_reported_metric(
    spark, largest, tmp_path, name
):
    scored_df = getattr(propensity, f"{name}_model")(spark, largest, str(tmp_path))
    assert_tables_equal(
        scored_df.drop("score"),
        run_sql(expand_sql_references(SCORED_ROWS_SQL[name]), largest),
    )
    assert all(0 <= score <= 1 for score in values(scored_df, "score"))

    labelled_pdf = scored_df.where("label IS NOT NULL").toArrow().to_pandas()
    positives = labelled_pdf.label.sum()
    negatives = (~labelled_pdf.label).sum()
    auc = (
        labelled_pdf.score.rank()[labelled_pdf.label].mean() - (positives + 1) / 2
    ) / negatives
    assert auc >= 0.68
    assert reported(spark, tmp_path, name)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_scoring_avoids_label_leakage_and_handles_single_class_training_data(
    spark, tables
):
    def score_claims(status):
        claims = [
            {
                "claim_id": "past",
                "claim_date": OCTOBER,
                "status": "Paid",
                "claim_type": "Theft",
            },
            {"claim_id": "blank", "claim_date": APRIL, "status": status},
            {
                "claim_id": "odd",
                "claim_date": APRIL,
                "claim_type": "?",
                "claim_amount": -1,
            },
        ]
        scored_df = propensity.claim_rejection_model(spark, tables(claims=claims))
        return dict(values(scored_df, "claim_id", "score"))

    scores_if_rejected = score_claims("Rejected")
    assert all(0 < scores_if_rejected[claim_id] < 1 for claim_id in ("blank", "odd"))
    assert score_claims("Paid") == pytest.approx(scores_if_rejected)


def test_high_cardinality_employee_ids_are_encoded_without_extra_features(
    spark, tables, tmp_path
):
    def make_activity(activity_id, employee_id, day):
        outcome = {
            "status": "Completed",
            "resulted_in_sale": bool((employee_id or 0) % 2),
        }
        return dict(
            activity_id=activity_id,
            employee_id=employee_id,
            activity_date=day,
            **outcome,
        )

    train = [make_activity(f"A{i}", i % 5_000, OCTOBER) for i in range(20_000)]
    cases = {"sells": 4_999, "fails": 4_998, "new": 5_001, "nobody": None}
    source_dir = tables(
        sales_activities=train + [make_activity(*c, APRIL) for c in cases.items()]
    )
    scored_df = propensity.sale_propensity_model(spark, source_dir, str(tmp_path))
    scores = dict(values(scored_df, "activity_id", "score"))
    assert (
        scores["fails"] + 0.03
        < scores["new"]
        == scores["nobody"]
        < scores["sells"] - 0.03
    )
    model_folder = ModelFolder.open(spark, str(tmp_path), "sale_propensity")
    assert model_folder.load().stages[-1].numFeatures == propensity.HASHED_FEATURES
    assert (
        model_folder.load_part("employee").where("employee IS NOT NULL").count()
        == 5_000
    )


def test_complaint_classifier_meets_holdout_accuracy_threshold(
    spark, largest, tmp_path
):
    scored_df = complaint_category_model(spark, largest, str(tmp_path))
    expected_sql = """
        SELECT service_id, nullif(complaint_category, '') AS label FROM $distinct_interactions
        WHERE interaction_type = 'Keluhan'
          AND (label IS NOT NULL AND interaction_date < DATE '2025-01-01') IS NOT TRUE"""
    assert_tables_equal(
        scored_df.drop("predicted_category"),
        run_sql(expand_sql_references(expected_sql), largest),
    )
    accuracy = np.mean(
        values(scored_df.where("label IS NOT NULL"), "label = predicted_category")
    )
    assert accuracy >= 0.75
    assert reported(spark, tmp_path, "complaint_category")["accuracy"] == pytest.approx(
        accuracy
    )


def test_complaint_classifier_ignores_case_and_handles_null_text(spark, tables):
    def complaint(text, category=None):
        attrs = {
            "complaint_category": category,
            "interaction_date": datetime(2024, 5, 1),
        }
        return dict(
            service_id=str(text), interaction_type="Keluhan", description=text, **attrs
        )

    def predict(*rows):
        scored_df = complaint_category_model(
            spark, tables(service_interactions=list(rows))
        )
        return dict(values(scored_df, "service_id", "predicted_category"))

    # These complaints are synthetic test data.
    train = [complaint("fee too high", "Harga"), complaint("rude visit", "Agent")]
    predictions = predict(
        *train, complaint("RUDE 123"), complaint("Fee"), complaint(None)
    )
    assert (predictions["RUDE 123"], predictions["Fee"]) == ("Agent", "Harga")
    assert predictions["None"] in ("Agent", "Harga")
    assert predict(train[0], complaint("rude")) == {"rude": "Harga"}
    assert predict(complaint("rude")) == {"rude": None}


def test_complaint_classifier_supports_many_categories(spark, tables):
    categories = ["".join(letters) for letters in product("abcdefghijk", repeat=3)]
    complaints = [
        {
            "service_id": f"{category} {year}",
            "interaction_type": "Keluhan",
            "interaction_date": datetime(year, 5, 1),
            "complaint_category": category,
            "description": category,
        }
        for category in categories
        for year in (2024, 2025)
    ]
    scored_df = complaint_category_model(spark, tables(service_interactions=complaints))
    assert values(scored_df, "label", "predicted_category") == [
        *zip(categories, categories)
    ]


def test_segmentation_converges_to_compact_clusters_and_model_is_reusable(
    spark, largest, tmp_path
):
    segments_df = customer_segments(spark, largest, str(tmp_path))
    expected_sql = f"SELECT customer_id, {', '.join(MEASURES)} FROM $customer_profile"
    assert_tables_equal(
        segments_df.drop("segment"),
        run_sql(expand_sql_references(expected_sql), largest),
    )

    customers_pdf = segments_df.toArrow().to_pandas()
    labels = customers_pdf.segment.to_numpy()
    features = np.log1p(np.maximum(customers_pdf[list(MEASURES)].to_numpy(float), 0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.99
    assert ((features - centroids[labels]) ** 2).sum() <= 0.2 * (features**2).sum()

    model_folder = ModelFolder.open(spark, str(tmp_path), "customer_segments")
    claimants_df = segments_df.where("claim_count > 0")
    assert_tables_equal(
        assign_segments(claimants_df.drop("segment"), model_folder), claimants_df
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_customers_with_identical_features_share_one_segment(spark, tables, count):
    source_dir = tables(policyholders=[{"customer_id": i} for i in range(count)])
    segments = values(customer_segments(spark, source_dir), "segment")
    assert (len(segments), len(set(segments))) == (count, min(count, 1))


def test_injected_anomalies_get_highest_fraud_scores(spark, tables):
    start = date(2022, 1, 1)
    default_date = date(2024, 1, 1)

    def claim(claim_id, policy, day=default_date, amount=100):
        return dict(
            claim_id=claim_id,
            policy_id=str(policy),
            claim_date=day,
            claim_amount=amount,
        )

    coverage = {
        "start_date": start,
        "end_date": date(2024, 6, 1),
        "sum_assured": Decimal(1000),
    }
    claims = [claim(f"usual {i}", i) for i in range(94)]
    claims += [
        claim("huge", 94, amount=990),
        claim("early", 95, start),
        claim("late", 96, APRIL),
    ]
    claims += [
        claim("first", 97),
        claim("again", 97, default_date + timedelta(days=90)),
    ]
    source_dir = tables(
        policyholders=[{"customer_id": i} for i in range(98)],
        policies=[
            {"policy_id": str(i), "customer_id": i, **coverage} for i in range(98)
        ],
        claims=[*claims, *claims[:5], {"claim_id": "blank"}],
    )
    ranked = records(claim_fraud_scores(spark, source_dir).orderBy("fraud_rank"))
    assert [row["fraud_rank"] for row in ranked] == list(range(1, 101))
    assert [
        (row["claim_id"], row["main_reason"]) for row in ranked[:4] + ranked[-1:]
    ] == [
        ("huge", "share_of_cover"),
        ("again", "repeated_claims"),
        ("early", "soon_after_start"),
        ("late", "after_cover"),
        ("blank", None),
    ]
    assert ranked[4]["fraud_score"] < 0.1
    assert ranked[0]["amount_score"] == pytest.approx(2 * math.log(99))


def test_outliers_rank_highest_regardless_of_claim_type_case_or_frequency(
    spark, tables
):
    baseline = {
        "policy_id": "P",
        "claim_type": "Theft",
        "claim_date": APRIL,
        "claim_amount": 100,
    }
    outlier = {**baseline, "claim_date": OCTOBER, "claim_amount": 99_000}
    claims = [{**baseline, "claim_id": str(i)} for i in range(97)]
    claims += [
        dict(outlier, claim_id=kind, claim_type=kind)
        for kind in ("Theft", "theft", "?")
    ]
    policies = [{"policy_id": "P", "start_date": OCTOBER, "sum_assured": Decimal(1000)}]
    ranked_df = claim_fraud_scores(spark, tables(policies=policies, claims=claims))
    assert values(ranked_df.where("fraud_rank <= 3"), "claim_id") == [
        "?",
        "Theft",
        "theft",
    ]
