"""Defaults shared by the jobs.

Jobs take the business date as an argument and never use the system clock, so runs are reproducible.
"""

from datetime import date

DEFAULT_RUN_DATE = date(2025, 7, 9)

# Last extract date (inclusive) of each backfill batch. A final batch covers all later dates.
DEFAULT_CUTOFFS = (date(2025, 1, 1), date(2025, 4, 1))

# Start date for historical reports that cover the whole book of business.
DEFAULT_REPORTING_START = date(2020, 1, 1)
