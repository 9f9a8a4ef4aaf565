"""Shared insurance business rules and constants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    datediff,
    floor,
    lit,
    try_element_at,
    when,
)

from coverhouse.functions import ColumnOrName, as_column

# Codes from the operational system. Comparisons are case- and whitespace-sensitive.
IN_FORCE_POLICY_STATUSES = ("Active", "Matured")
DISCONTINUED_POLICY_STATUSES = ("Lapsed", "Terminated")
ACCEPTED_CLAIM_STATUSES = ("Approved", "Paid")
PLANNED_ACTIVITY_STATUSES = ("Scheduled", "Postponed")
COMPLAINT = "Keluhan"

# Claim types covered by each product type.
CLAIM_TYPES_BY_PRODUCT_TYPE = {
    "Asuransi Jiwa": (
        "Death Benefit",
        "Terminal Illness",
        "Critical Illness",
        "Disability",
    ),
    "Asuransi Kesehatan": (
        "Medical Reimbursement",
        "Surgery",
        "Hospital Cash",
        "Outpatient Treatment",
    ),
    "Asuransi Pendidikan": ("Education Fund", "Scholarship", "Education Protection"),
    "Asuransi Properti": (
        "Fire Damage",
        "Natural Disaster",
        "Theft",
        "Property Damage",
    ),
    "Asuransi Kendaraan": ("Accident", "Theft", "Third Party Liability", "Total Loss"),
}
DEFAULT_PRODUCT_TYPE = "Asuransi Jiwa"

# Advertised risk level of each fund.
RISK_LEVEL_BY_FUND = {
    "Money Market Fund": "Low",
    "Fixed Income Fund": "Low-Medium",
    "Balanced Fund": "Medium",
    "Equity Fund": "High",
    "Sharia Fund": "Medium",
}

# Minimum base premiums (inclusive) for the Medium and High tiers.
MEDIUM_TIER_MIN_PREMIUM = 500_000
HIGH_TIER_MIN_PREMIUM = 2_000_000

DAYS_PER_YEAR = 365

# SLA limits for claim decisions, sales follow-ups and customer contact resolution.
CLAIM_DECISION_LIMIT_DAYS = 30
FOLLOW_UP_LIMIT_DAYS = 30
RESOLUTION_LIMIT_HOURS = 120


def premium_tier(base_premium: ColumnOrName) -> Column:
    premium = as_column(base_premium)
    return (
        when(premium < MEDIUM_TIER_MIN_PREMIUM, "Low")
        .when(premium < HIGH_TIER_MIN_PREMIUM, "Medium")
        .when(premium.isNotNull(), "High")
        .otherwise("Unknown")
    )


def _period_status(as_of_date: ColumnOrName, before: str, after: str) -> Column:
    date_col = as_column(as_of_date)
    start = col("start_date")
    end = col("end_date")
    return (
        when(date_col < start, before)
        .when(date_col.between(start, end), "Active")
        .when(date_col > end, after)
        .otherwise("Unknown")
    )


def policy_status(as_of_date: ColumnOrName) -> Column:
    """Return the policy status as of a date, based on `start_date` and `end_date` (inclusive)."""
    return _period_status(as_of_date, before="Future", after="Expired")


def program_status(as_of_date: ColumnOrName) -> Column:
    """Return the marketing program status, using the same date logic as `policy_status`."""
    return _period_status(as_of_date, before="Planned", after="Completed")


def investment_status(age_in_days: ColumnOrName) -> Column:
    """Return 'Aktif' (active) in an investment's first year, then 'Jatuh Tempo' (matured)."""
    return when(as_column(age_in_days) >= DAYS_PER_YEAR, "Jatuh Tempo").otherwise(
        "Aktif"
    )


def term_in_years() -> Column:
    """Return the term rounded to whole years, or null if `end_date` precedes `start_date`."""
    days = datediff("end_date", "start_date")
    return when(days >= 0, F.round(days / DAYS_PER_YEAR).cast("int"))


def processing_days() -> Column:
    """Return the signed number of days from claim submission to decision."""
    return datediff("decision_date", "claim_date")


def claim_outcome() -> dict[str, Column]:
    """Return claim processing time and outcome flags. Both flags are false for a null status."""
    status = col("status")
    return {
        "processing_days": processing_days(),
        "rejection_flag": status.eqNullSafe("Rejected"),
        "paid_flag": status.eqNullSafe("Paid"),
    }


def is_complaint() -> Column:
    return col("interaction_type") == COMPLAINT


def age_group(age: ColumnOrName) -> Column:
    """Return the lower bound of the 10-year age bucket."""
    return (floor(as_column(age) / 10) * 10).cast("int")


def fund_risk_level(fund: ColumnOrName) -> Column:
    """Look up a fund's risk level, returning null for unknown funds."""
    risk_map = create_map(
        *[lit(item) for pair in RISK_LEVEL_BY_FUND.items() for item in pair]
    )
    return try_element_at(risk_map, as_column(fund))


def is_claim_type_covered(
    claim_type: ColumnOrName, product_type: ColumnOrName
) -> Column:
    """Check whether a product type covers a claim type. Unknown product types use the default."""
    claim = as_column(claim_type)
    product = as_column(product_type)
    is_covered = when(claim.isNull(), None)
    for name, covered_types in CLAIM_TYPES_BY_PRODUCT_TYPE.items():
        is_covered = is_covered.when(product == name, claim.isin(*covered_types))
    return is_covered.otherwise(
        claim.isin(*CLAIM_TYPES_BY_PRODUCT_TYPE[DEFAULT_PRODUCT_TYPE])
    )
