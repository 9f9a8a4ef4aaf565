"""Source table schemas. All readers use these instead of schema inference."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import Enum

from coverhouse.storage.table import to_ddl


class DeliveryMode(Enum):
    """How to interpret multiple rows with the same id."""

    VERSIONS = "each extract may bring a new state of the id; within an extract, rows are copies"
    COPIES = "rows with the same id are copies"
    ONCE = "no id occurs twice"


@dataclass(frozen=True)
class SourceTable:
    """A source table definition. The first column is the id."""

    name: str
    delivery: DeliveryMode
    columns: Mapping[str, str]

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))

    @property
    def key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a delivered record."""
        if self.delivery is DeliveryMode.VERSIONS:
            return self.id_column, "extract_date"
        return (self.id_column,)

    @property
    def ddl(self) -> str:
        return to_ddl(self.columns)

    def types_of(self, *names: str) -> dict[str, str]:
        return {name: self.columns[name] for name in names}


POLICYHOLDERS = SourceTable(
    "policyholders",
    DeliveryMode.VERSIONS,
    {
        "customer_id": "bigint",
        "customer_name": "string",
        "birth_date": "date",
        "address": "string",
        "referral_code": "string",
        "signup_date": "date",
        "extract_date": "date",
    },
)

PRODUCTS = SourceTable(
    "products",
    DeliveryMode.VERSIONS,
    {
        "product_id": "bigint",
        "product_name": "string",
        "product_type": "string",
        "benefits": "string",
        "base_premium": "decimal(12,2)",
        "extract_date": "date",
    },
)

EMPLOYEES = SourceTable(
    "employees",
    DeliveryMode.VERSIONS,
    {
        "employee_id": "bigint",
        "employee_name": "string",
        "birth_date": "date",
        "address": "string",
        "job_title": "string",
        "department": "string",
        "hire_date": "date",
        "extract_date": "date",
    },
)

MARKETING_PROGRAMS = SourceTable(
    "marketing_programs",
    DeliveryMode.VERSIONS,
    {
        "program_id": "bigint",
        "program_name": "string",
        "start_date": "date",
        "end_date": "date",
        "target_amount": "decimal(15,2)",
        "description": "string",
        "program_type": "string",
        "budget": "decimal(15,2)",
        "extract_date": "date",
    },
)

POLICIES = SourceTable(
    "policies",
    DeliveryMode.VERSIONS,
    {
        "policy_id": "string",
        "customer_id": "bigint",
        "product_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "status": "string",
        "premium": "decimal(12,2)",
        "payment_frequency": "string",
        "payment_method": "string",
        "sum_assured": "decimal(15,2)",
        "extract_date": "date",
    },
)

CLAIMS = SourceTable(
    "claims",
    DeliveryMode.VERSIONS,
    {
        "claim_id": "string",
        "policy_id": "string",
        "claim_date": "date",
        "claim_type": "string",
        "claim_description": "string",
        "claim_amount": "decimal(15,2)",
        "status": "string",
        "decision_date": "date",
        "approved_amount": "decimal(15,2)",
        "rejection_reason": "string",
        "extract_date": "date",
    },
)

SALES_ACTIVITIES = SourceTable(
    "sales_activities",
    DeliveryMode.COPIES,
    {
        "activity_id": "string",
        "employee_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "program_id": "bigint",
        "activity_date": "date",
        "activity_type": "string",
        "activity_channel": "string",
        "duration_minutes": "int",
        "status": "string",
        "notes": "string",
        "resulted_in_sale": "boolean",
        "follow_up_date": "date",
        "extract_date": "date",
    },
)

SERVICE_INTERACTIONS = SourceTable(
    "service_interactions",
    DeliveryMode.COPIES,
    {
        "service_id": "string",
        "customer_id": "bigint",
        "employee_id": "bigint",
        "policy_id": "string",
        "interaction_date": "timestamp_ntz",
        "interaction_type": "string",
        "channel": "string",
        "complaint_category": "string",
        "description": "string",
        "duration_minutes": "int",
        "status": "string",
        "resolution_time": "timestamp_ntz",
        "satisfaction_rating": "int",
        "follow_up_required": "boolean",
        "extract_date": "date",
    },
)

INVESTMENTS = SourceTable(
    "investments",
    DeliveryMode.ONCE,
    {
        "investment_id": "string",
        "policy_id": "string",
        "investment_type": "string",
        "risk_level": "string",
        "investment_date": "date",
        "amount": "decimal(15,2)",
        "fund_manager": "string",
        "initial_nav": "decimal(12,2)",
        "units_purchased": "decimal(15,4)",
    },
)

INVESTMENT_RETURNS = SourceTable(
    "investment_returns",
    DeliveryMode.COPIES,
    {
        "return_id": "string",
        "investment_id": "string",
        "return_date": "date",
        "return_percentage": "decimal(5,2)",
        "extract_date": "date",
    },
)

ACTIVITY_BACKUP_LINES = SourceTable(
    "activity_backup_lines",
    DeliveryMode.ONCE,
    {"line_id": "bigint", "file_name": "string", "line_text": "string"},
)

LEGACY_CUSTOMER_DIM = SourceTable(
    "legacy_customer_dim",
    DeliveryMode.ONCE,
    {
        "customer_key": "bigint",
        "customer_id": "bigint",
        "customer_name": "string",
        "birth_date": "date",
        "address": "string",
        "referral_code": "string",
        "signup_date": "date",
        "valid_from": "date",
        "valid_to": "date",
        "is_current": "boolean",
    },
)

# Corrected customer extracts, each delivered later on the same day as the original.
POLICYHOLDER_REDELIVERIES = replace(POLICYHOLDERS, name="policyholder_redeliveries")

# Tables that are delivered as full extracts and feed the dimensions.
MASTER_TABLES = (POLICYHOLDERS, PRODUCTS, EMPLOYEES, MARKETING_PROGRAMS, POLICIES)

# Tables delivered nightly by the operational system.
NIGHTLY_TABLES = (
    *MASTER_TABLES,
    CLAIMS,
    SALES_ACTIVITIES,
    SERVICE_INTERACTIONS,
    INVESTMENTS,
    INVESTMENT_RETURNS,
)

_OCCASIONAL_TABLES = (
    ACTIVITY_BACKUP_LINES,
    LEGACY_CUSTOMER_DIM,
    POLICYHOLDER_REDELIVERIES,
)

SOURCE_TABLES = {table.name: table for table in (*NIGHTLY_TABLES, *_OCCASIONAL_TABLES)}
