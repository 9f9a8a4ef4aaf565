"""Definitions, transformations and full reloads for the five fact tables.

Each fact table is partitioned by event month. Rows that fail a required lookup go to a quarantine
partition with a reject reason. Accepted and rejected rows are therefore computed in a single pass
and committed atomically, and every row lands in exactly one of the two sets.

Each load collects row counts during the write and commits the updated metrics with the data.
The same counts are used to fail a load that exceeds the rejection threshold before readers see it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from coverhouse.functions.dates import calendar_years_between, whole_day_hours
from coverhouse.functions.insurance import claim_outcome, investment_status
from coverhouse.functions.text import blank_to_null
from coverhouse.operators.lookups import lookup
from coverhouse.operators.tallies import WriteMetrics
from coverhouse.plans.batches import FACT_HOUR, BatchStamp
from coverhouse.plans.calendar import CALENDAR
from coverhouse.plans.dimensions import (
    CUSTOMER,
    EMPLOYEE,
    POLICY,
    PRODUCT,
    PROGRAM,
    Dimension,
    get_key_map,
    keys_through,
    loaded_through,
)
from coverhouse.session import run_concurrently
from coverhouse.sources import schemas
from coverhouse.sources.catalog import LINEAGE_COLUMNS, DeduplicationMode, Sources
from coverhouse.sources.views import investment_growth
from coverhouse.storage.table import TableSpec, Metadata, Warehouse

log = logging.getLogger(__name__)

# The `event_month` partition value for rejected rows.
REJECTED = 0


class TooManyRejectedError(ValueError):
    """Raised when a load exceeds the fact's rejection threshold. Nothing is committed."""

    def __init__(self, message: str, counts: Mapping):
        super().__init__(message)
        self.counts = counts


@dataclass(frozen=True)
class DimensionKeys:
    """Looks up surrogate keys in the current dimension versions, or as of `valid_on` if set."""

    warehouse: Warehouse
    valid_on: date | None = None

    def of(self, dimension: Dimension, *columns: str) -> DataFrame:
        return get_key_map(self.warehouse, dimension, *columns, day=self.valid_on)

    def attach(self, rows: DataFrame, *dimensions: Dimension) -> DataFrame:
        for dimension in dimensions:
            rows = lookup(rows, self.of(dimension), dimension.business_key)
        return rows

    def attach_policy_and_holder(self, rows: DataFrame) -> DataFrame:
        return lookup(rows, self.of(POLICY, "customer_id", "customer_key"), "policy_id")

    def attach_days(self, rows: DataFrame, **date_cols_by_key: str) -> DataFrame:
        """Join the calendar dimension once per date role. Out-of-range dates get a null key."""
        calendar_df = self.warehouse.table(CALENDAR).read()
        for key_col, date_col in date_cols_by_key.items():
            date_keys_df = calendar_df.selectExpr(
                f"date_actual AS {date_col}", f"time_key AS {key_col}"
            )
            rows = lookup(rows, date_keys_df, date_col)
        return rows


@dataclass(frozen=True, eq=False)
class Fact:
    """Definition of a fact table: its schema, sources and dimension lookups.

    `records` returns one row per `grain` value, and `link` adds the foreign keys, which are null
    when unmatched. `required` maps each mandatory lookup to its key column; its 'date' entry
    determines the month partition. `optional` maps each column whose lookup may fail to its key
    column. Unmatched values move to `unresolved_<name>` so the lookup can be retried later.
    """

    name: str
    key: str
    grain: str
    stamp: BatchStamp
    reads: tuple[schemas.SourceTable, ...]
    dimensions: tuple[Dimension, ...]
    records: Callable[[Sources, date], DataFrame]
    link: Callable[[DataFrame, DimensionKeys], DataFrame]
    required: Mapping[str, str]
    columns: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)
    # Maps each column that `link` copies from a dimension to that dimension.
    inherited: Mapping[str, Dimension] = field(default_factory=dict)
    # For immutable events, the source column that holds the event date.
    fixed_day: str | None = None
    # A load fails if more than this percentage of the records it writes are rejected.
    max_rejected_pct: float = 100

    @property
    def holds_events(self) -> bool:
        """Whether each row derives from a single source record and can therefore be upserted."""
        return len(self.reads) == 1

    @property
    def outcomes(self) -> dict[str, Column]:
        """Boolean columns flagging accepted rows, rejected rows and each failed required lookup."""
        missing_key_flags = {
            f"no_{name}": isnull(key_col) for name, key_col in self.required.items()
        }
        is_accepted = isnull("reject_reason")
        return {"kept": is_accepted, "rejected": ~is_accepted, **missing_key_flags}

    @property
    def foreign_keys(self) -> list[str]:
        return [
            name for name in self.columns if name.endswith("_key") or "time_key" in name
        ]

    @property
    def time_key(self) -> str:
        return self.required["date"]

    @property
    def key_sql(self) -> str:
        return f"unhex(md5({self.grain}))"

    @property
    def layout(self) -> TableSpec:
        columns = {
            self.key: "binary",
            **self.columns,
            **{f"unresolved_{name}": self.columns[name] for name in self.optional},
            **LINEAGE_COLUMNS,
            "batch_id": "string",
            "created_at": "timestamp_ntz",
            "reject_reason": "string",
            "event_month": "int",
        }
        return TableSpec(
            self.name,
            columns,
            "event_month",
            rebalance=True,
            sort_by=self.grain if self.holds_events else None,
            rare=tuple(f"unresolved_{name}" for name in self.optional),
            quarantine=REJECTED,
            generated={self.key: self.key_sql},
            compression="zstd",
        )


# Columns the registration fact reads from each extract, in addition to its ID column.
REGISTRATION_INPUTS = {
    "policies": (
        "customer_id",
        "product_id",
        "start_date",
        "end_date",
        "premium",
        "sum_assured",
    ),
    "policyholders": ("referral_code",),
}


def _read_registrations(sources: Sources, run_date: date) -> DataFrame:
    """Read the run date's policy extract. Policyholders must also be in that date's extract."""
    policies_df = sources.extract(
        "policies", run_date, *REGISTRATION_INPUTS["policies"], *LINEAGE_COLUMNS
    )
    holders_df = sources.extract(
        "policyholders", run_date, *REGISTRATION_INPUTS["policyholders"]
    )
    holders_df = holders_df.selectExpr(
        "customer_id", "referral_code IS NOT NULL AS referral_flag"
    )
    return lookup(policies_df, holders_df, "customer_id").withColumns(
        {
            "premium_amount": col("premium"),
            "policy_term": calendar_years_between("start_date", "end_date"),
        }
    )


def _link_registrations(rows: DataFrame, keys: DimensionKeys) -> DataFrame:
    joined_df = keys.attach_days(
        keys.attach(rows, CUSTOMER, POLICY, PRODUCT), time_key="start_date"
    )
    is_in_extract = isnotnull("referral_flag")
    return joined_df.withColumn(
        "customer_key", when(is_in_extract, col("customer_key"))
    )


REGISTRATION = Fact(
    name="fact_registration",
    key="registration_key",
    grain="policy_id",
    stamp=BatchStamp("REG_FACT", FACT_HOUR),
    reads=(schemas.POLICIES, schemas.POLICYHOLDERS),
    dimensions=(CUSTOMER, PRODUCT, POLICY),
    records=_read_registrations,
    link=_link_registrations,
    required={
        "customer": "customer_key",
        "product": "product_key",
        "date": "time_key",
        "policy": "policy_key",
    },
    columns={
        "policy_id": "string",
        "customer_id": "bigint",
        "product_id": "bigint",
        "start_date": "date",
        "policy_key": "bigint",
        "customer_key": "bigint",
        "product_key": "bigint",
        "time_key": "int",
        "premium_amount": "decimal(12,2)",
        "sum_assured": "decimal(15,2)",
        "policy_term": "int",
        "referral_flag": "boolean",
    },
)


def _read_claims(sources: Sources, run_date: date) -> DataFrame:
    return sources.records(
        "claims",
        "policy_id",
        "claim_date",
        "decision_date",
        "claim_type",
        "claim_amount",
        "approved_amount",
        "status",
        *LINEAGE_COLUMNS,
    ).withColumns(claim_outcome())


def _link_claims(rows: DataFrame, keys: DimensionKeys) -> DataFrame:
    return keys.attach_days(
        keys.attach_policy_and_holder(rows),
        time_key_submitted="claim_date",
        time_key_decision="decision_date",
    )


CLAIM = Fact(
    name="fact_claim",
    key="claim_key",
    grain="claim_id",
    stamp=BatchStamp("CLAIM_FACT", FACT_HOUR),
    reads=(schemas.CLAIMS,),
    dimensions=(POLICY, CUSTOMER),
    records=_read_claims,
    link=_link_claims,
    optional={"decision_date": "time_key_decision"},
    inherited={"customer_id": POLICY},
    required={
        "policy": "policy_key",
        "customer": "customer_key",
        "date": "time_key_submitted",
    },
    columns={
        "claim_id": "string",
        "policy_id": "string",
        "customer_id": "bigint",
        "claim_date": "date",
        "decision_date": "date",
        "policy_key": "bigint",
        "customer_key": "bigint",
        "time_key_submitted": "int",
        "time_key_decision": "int",
        "claim_type": "string",
        "claim_amount": "decimal(15,2)",
        "approved_amount": "decimal(15,2)",
        "status": "string",
        "processing_days": "int",
        "rejection_flag": "boolean",
        "paid_flag": "boolean",
    },
)


def _read_sales_activities(sources: Sources, run_date: date) -> DataFrame:
    activities_df = sources.records(
        "sales_activities",
        "employee_id",
        "customer_id",
        "product_id",
        "program_id",
        "activity_date",
        "activity_type",
        "activity_channel",
        "duration_minutes",
        "status",
        "resulted_in_sale",
        "follow_up_date",
        *LINEAGE_COLUMNS,
    )
    return activities_df.withColumns(
        {
            "follow_up_scheduled": isnotnull("follow_up_date"),
            "snapshot_date": lit(run_date),
        }
    )


def _link_sales_activities(rows: DataFrame, keys: DimensionKeys) -> DataFrame:
    """Add dimension keys and default a null `resulted_in_sale` to false, on accepted rows only."""
    joined_df = keys.attach(rows, CUSTOMER, EMPLOYEE, PRODUCT, PROGRAM)
    is_accepted = " AND ".join(
        f"{key_col} IS NOT NULL" for key_col in SALES_ACTIVITY.required.values()
    )
    resulted_in_sale = expr(
        f"IF({is_accepted}, resulted_in_sale IS TRUE, resulted_in_sale)"
    )
    with_time_key_df = keys.attach_days(joined_df, time_key="activity_date")
    return with_time_key_df.withColumn("resulted_in_sale", resulted_in_sale)


SALES_ACTIVITY = Fact(
    name="fact_sales_activity",
    key="activity_key",
    grain="activity_id",
    stamp=BatchStamp("SALES_FACT", FACT_HOUR),
    reads=(schemas.SALES_ACTIVITIES,),
    dimensions=(EMPLOYEE, CUSTOMER, PRODUCT, PROGRAM),
    records=_read_sales_activities,
    link=_link_sales_activities,
    fixed_day="activity_date",
    optional={"program_id": "program_key"},
    required={
        "employee": "employee_key",
        "customer": "customer_key",
        "product": "product_key",
        "date": "time_key",
    },
    columns={
        "activity_id": "string",
        "employee_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "program_id": "bigint",
        "activity_date": "date",
        "employee_key": "bigint",
        "customer_key": "bigint",
        "product_key": "bigint",
        "program_key": "bigint",
        "time_key": "int",
        "activity_type": "string",
        "activity_channel": "string",
        "duration_minutes": "int",
        "status": "string",
        "resulted_in_sale": "boolean",
        "follow_up_scheduled": "boolean",
        "snapshot_date": "date",
    },
)


def _read_investments(sources: Sources, run_date: date) -> DataFrame:
    growth_df = investment_growth(sources).select("investment_id", "growth")
    investments_df = sources.traced("investments").join(
        growth_df, "investment_id", "left"
    )
    age_days = datediff(lit(run_date), "investment_date")
    return investments_df.withColumns(
        {
            "return_percentage": expr("100 * (growth - 1)"),
            "days_since_investment": age_days,
            "investment_status": investment_status(age_days),
        }
    )


def _link_investments(rows: DataFrame, keys: DimensionKeys) -> DataFrame:
    joined_df = keys.attach_policy_and_holder(rows)
    return keys.attach_days(joined_df, time_key_investment="investment_date")


INVESTMENT = Fact(
    name="fact_investment",
    key="investment_key",
    grain="investment_id",
    stamp=BatchStamp("INVEST_FACT", FACT_HOUR),
    reads=(schemas.INVESTMENTS, schemas.INVESTMENT_RETURNS),
    dimensions=(POLICY, CUSTOMER),
    records=_read_investments,
    link=_link_investments,
    inherited={"customer_id": POLICY},
    required={
        "policy": "policy_key",
        "customer": "customer_key",
        "date": "time_key_investment",
    },
    columns={
        "investment_id": "string",
        "policy_id": "string",
        "customer_id": "bigint",
        "investment_date": "date",
        "policy_key": "bigint",
        "customer_key": "bigint",
        "time_key_investment": "int",
        "investment_type": "string",
        "risk_level": "string",
        "fund_manager": "string",
        "initial_nav": "decimal(12,2)",
        "units_purchased": "decimal(15,4)",
        "amount": "decimal(15,2)",
        "return_percentage": "double",
        "days_since_investment": "int",
        "investment_status": "string",
    },
)


def _read_service_interactions(sources: Sources, run_date: date) -> DataFrame:
    interactions_df = sources.records(
        "service_interactions",
        "customer_id",
        "employee_id",
        "policy_id",
        "interaction_date",
        "resolution_time",
        "interaction_type",
        "channel",
        "complaint_category",
        "duration_minutes",
        "status",
        "satisfaction_rating",
        "follow_up_required",
        *LINEAGE_COLUMNS,
    ).withColumns(
        {
            "interaction_day": to_date("interaction_date"),
            "resolution_day": to_date("resolution_time"),
        }
    )
    return interactions_df.withColumns(
        {
            "resolution_time_hours": whole_day_hours(
                "interaction_day", "resolution_day"
            ),
            "complaint_category": blank_to_null("complaint_category"),
            "follow_up_required": expr("follow_up_required IS TRUE"),
        }
    )


def _link_service_interactions(rows: DataFrame, keys: DimensionKeys) -> DataFrame:
    return keys.attach_days(
        keys.attach(rows, CUSTOMER, POLICY, EMPLOYEE),
        time_key_interaction="interaction_day",
        time_key_resolution="resolution_day",
    )


CUSTOMER_SERVICE = Fact(
    name="fact_customer_service",
    key="service_key",
    grain="service_id",
    stamp=BatchStamp("CS_FACT", FACT_HOUR),
    reads=(schemas.SERVICE_INTERACTIONS,),
    dimensions=(CUSTOMER, EMPLOYEE, POLICY),
    records=_read_service_interactions,
    link=_link_service_interactions,
    fixed_day="interaction_date",
    optional={"policy_id": "policy_key", "resolution_day": "time_key_resolution"},
    required={
        "customer": "customer_key",
        "employee": "employee_key",
        "date": "time_key_interaction",
    },
    columns={
        "service_id": "string",
        "customer_id": "bigint",
        "employee_id": "bigint",
        "policy_id": "string",
        "interaction_day": "date",
        "resolution_day": "date",
        "customer_key": "bigint",
        "employee_key": "bigint",
        "policy_key": "bigint",
        "time_key_interaction": "int",
        "time_key_resolution": "int",
        "interaction_type": "string",
        "channel": "string",
        "complaint_category": "string",
        "duration_minutes": "int",
        "status": "string",
        "satisfaction_rating": "int",
        "follow_up_required": "boolean",
        "resolution_time_hours": "int",
    },
)

FACTS = (REGISTRATION, CLAIM, SALES_ACTIVITY, INVESTMENT, CUSTOMER_SERVICE)


def build_fact_rows(
    fact: Fact, sources: Sources, keys: DimensionKeys, run_date: date
) -> DataFrame:
    """Build a fact row for every source record, whether accepted or rejected."""
    return link_records(fact, fact.records(sources, run_date), keys, run_date)


def link_records(
    fact: Fact, records_df: DataFrame, keys: DimensionKeys, run_date: date
) -> DataFrame:
    """Add keys, the reject reason, and partition and audit columns to a fact's records.

    The surrogate key is a 128-bit hash of the business key. It needs no shuffle or sequence,
    and is stable across reloads, upserts and streaming loads.
    """
    reject_cases = " ".join(
        f"WHEN {key_col} IS NULL THEN '{name}'"
        for name, key_col in fact.required.items()
    )
    run_date_col = lit(run_date)
    derived_cols = {
        fact.key: expr(fact.key_sql),
        "batch_id": fact.stamp.batch_id(run_date_col),
        "created_at": fact.stamp.time(run_date_col),
        "event_month": expr(
            f"int(IF(reject_reason IS NULL, {fact.time_key} DIV 100, {REJECTED}))"
        ),
    }
    for name, key_col in fact.optional.items():
        derived_cols[name] = expr(f"IF({key_col} IS NULL, NULL, {name})")
        derived_cols[f"unresolved_{name}"] = expr(
            f"IF({key_col} IS NULL, {name}, NULL)"
        )
    joined_df = fact.link(records_df, keys)
    return joined_df.withColumn(
        "reject_reason", expr(f"CASE {reject_cases} END")
    ).withColumns(derived_cols)


def build_load_metadata(warehouse: Warehouse, fact: Fact, run_date: date) -> Metadata:
    """Build the metadata for a reload or upsert: run date, dimension versions and watermarks."""
    lookup_tables = [CALENDAR, *(dimension.layout for dimension in fact.dimensions)]
    return {
        "loaded_for": run_date.isoformat(),
        "linked_versions": {
            t.name: warehouse.table(t).version().number for t in lookup_tables
        },
        "linked_through": {
            d.name: str(loaded_through(warehouse, d)) for d in fact.dimensions
        },
        "linked_keys": {d.name: keys_through(warehouse, d) for d in fact.dimensions},
        "kept_old_rows": False,
    }


def loaded_for(warehouse: Warehouse, fact: Fact) -> date:
    """Return the run date of the last reload or upsert, or `date.min` if there is none."""
    last_run_date = warehouse.table(fact.layout).notes().get("loaded_for")
    return date.fromisoformat(last_run_date) if last_run_date else date.min


def validate_run_date(warehouse: Warehouse, fact: Fact, run_date: date) -> None:
    """Raise if `run_date` precedes the last load, as loading it would silently revert newer data."""
    if run_date < (last_run_date := loaded_for(warehouse, fact)):
        raise ValueError(
            f"{fact.name} is loaded for {last_run_date}; rebuild {run_date} in a new warehouse"
        )


def enforce_rejection_threshold(fact: Fact, counts: Mapping) -> None:
    """Raise if too many rows are rejected, so a missing parent extract cannot empty dashboards."""
    rejected_count = counts["rejected"]
    total_count = counts["kept"] + counts["rejected"]
    if 100 * rejected_count > fact.max_rejected_pct * total_count:
        most_failed_lookup = max(fact.required, key=lambda name: counts[f"no_{name}"])
        raise TooManyRejectedError(
            f"{fact.name} would reject {rejected_count} of {total_count} records, over"
            f" {fact.max_rejected_pct:g}%; {counts[f'no_{most_failed_lookup}']} miss their {most_failed_lookup}",
            counts,
        )


def load_fact(
    warehouse: Warehouse, sources: Sources, fact: Fact, run_date: date
) -> None:
    """Overwrite a fact table. If no rows are accepted, overwrite only the quarantine partition."""
    validate_run_date(warehouse, fact, run_date)
    table = warehouse.table(fact.layout)
    base_version = table.version()
    metadata = build_load_metadata(warehouse, fact, run_date)
    metrics = WriteMetrics(fact.grain, fact.outcomes)
    sources = replace(sources, copies=DeduplicationMode.SCREENED)
    load = table.write(
        build_fact_rows(fact, sources, DimensionKeys(warehouse), run_date),
        metrics.watch,
    )
    enforce_rejection_threshold(fact, metrics.added_to({}))
    if load.partitions - {str(REJECTED)}:
        reload_metadata = {
            "tally": metrics.added_to({}),
            "reloaded": [sources.run_number, base_version.number + 1],
        }
        table.publish(
            load, table.partitions(), {**metadata, **reload_metadata}, base_version
        )
        log.info("%s is reloaded for %s", fact.name, run_date)
    else:
        stored_metrics = get_stored_metrics(warehouse, fact)
        totals = metrics.added_to(
            {name: stored_metrics[name] for name in ("kept", "greatest")}
        )
        table.publish(
            load, [REJECTED], {"kept_old_rows": True, "tally": totals}, base_version
        )
        log.warning(
            "%s keeps its old rows: no record was accepted on %s", fact.name, run_date
        )


def is_reloaded(
    warehouse: Warehouse, fact: Fact, run_date: date, run_number: int
) -> bool:
    """Return whether the run reloaded the fact and it and its dimensions are unchanged since."""
    version = warehouse.table(fact.layout).version()
    expected = {
        **build_load_metadata(warehouse, fact, run_date),
        "reloaded": [run_number, version.number],
    }
    return all(version.notes.get(name) == value for name, value in expected.items())


def load_facts(
    warehouse: Warehouse,
    sources: Sources,
    run_date: date,
    facts: Iterable[Fact] = FACTS,
) -> None:
    tasks = [partial(load_fact, warehouse, sources, fact, run_date) for fact in facts]
    run_concurrently(warehouse.spark, tasks)


def accepted_rows(
    warehouse: Warehouse, fact: Fact, since: date | None = None
) -> DataFrame:
    """Read accepted rows, optionally from `since`. Earlier months are pruned before file listing."""
    table = warehouse.table(fact.layout)
    if since is None:
        return table.read()
    min_time_key = int(f"{since:%Y%m%d}")
    recent_df = table.read(
        month for month in table.partitions() if int(month) >= min_time_key // 100
    )
    return recent_df.filter(col(fact.time_key) >= min_time_key)


def read_fact_with_rejects(warehouse: Warehouse, fact: Fact) -> DataFrame:
    """Read the fact table, including its quarantine partition."""
    table = warehouse.table(fact.layout)
    return table.read(table.partitions())


def kept_old_rows(warehouse: Warehouse, fact: Fact) -> bool:
    """Return whether the last load accepted no records and so retained the existing accepted rows."""
    return warehouse.table(fact.layout).notes().get("kept_old_rows", False)


def get_stored_metrics(warehouse: Warehouse, fact: Fact) -> Mapping:
    """Return the row count for each of the fact's `outcomes`, and the maximum ID as `greatest`.

    The table is scanned only if it has data but no metrics in its metadata.
    """
    version = warehouse.table(fact.layout).version()
    if "tally" in version.notes:
        return version.notes["tally"]
    if not version.loads_by_partition:
        return dict.fromkeys(fact.outcomes, 0) | {"greatest": None}
    count_exprs = [count_if(flag).alias(name) for name, flag in fact.outcomes.items()]
    totals_df = read_fact_with_rejects(warehouse, fact).agg(
        F.max(fact.grain).alias("greatest"), *count_exprs
    )
    return totals_df.first().asDict()


def rejected_rows(warehouse: Warehouse, fact: Fact) -> DataFrame:
    """Read the quarantine partition. `reject_reason` names the first failed required lookup."""
    return warehouse.table(fact.layout).read([REJECTED])
