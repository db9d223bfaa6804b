"""Column expressions shared by the operators; all are native Spark
expressions, so they stay inside whole-stage code generation."""

from careerlens.functions.dates import month_start, start_year, started_in_years
from careerlens.functions.ordering import first_per_key, job_order, person_key
from careerlens.functions.text import is_blank, normalize_title

__all__ = [
    "first_per_key",
    "is_blank",
    "job_order",
    "month_start",
    "normalize_title",
    "person_key",
    "start_year",
    "started_in_years",
]
