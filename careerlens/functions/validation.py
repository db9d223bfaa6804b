"""Strict check of one intake line against the declared profile schema.

A small per-line helper run inside an Arrow-batched pandas UDF: it needs the
JSON token types (a number versus a quoted number), which Spark's
schema-driven parser deliberately coerces away.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Reasons, in the order the checks are applied.
MALFORMED = "malformed"
MISSING_REQUIRED = "missing_required"
BAD_TYPE = "bad_type"
BAD_DATE = "bad_date"

_DATE_TEXT = re.compile(r"\d{4}-\d{2}-\d{2}")
_LONG_MIN, _LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _whole_number(digits: str) -> int:
    """A JSON integer; one of too many digits for 64 bits only keeps being too large."""
    return int(digits) if len(digits) <= 20 else _LONG_MAX + 1


def _real_day(text: str) -> bool:
    if not _DATE_TEXT.fullmatch(text):
        return False
    try:
        dt.date.fromisoformat(text)
    except ValueError:
        return False
    return True


def line_reason(text: str) -> str | None:
    """None for a valid line, else the first failing check's reason."""
    try:
        record = json.loads(text, parse_constant=_reject_constant, parse_int=_whole_number)
    except (ValueError, RecursionError):
        return MALFORMED
    if not isinstance(record, dict):
        return MALFORMED
    profile = record.get("profile")
    if record.get("id") is None or not isinstance(profile, dict):
        return MISSING_REQUIRED
    history = profile.get("jobHistory")
    if profile.get("firstName") is None or profile.get("lastName") is None or history is None:
        return MISSING_REQUIRED
    if not isinstance(history, list):
        return BAD_TYPE
    if any(job is None for job in history):
        return MISSING_REQUIRED
    bad_date = False
    for job in history:
        if not isinstance(job, dict):
            return BAD_TYPE
        for field in ("title", "location"):
            value = job.get(field)
            if value is not None and not isinstance(value, str):
                return BAD_TYPE
        salary = job.get("salary")
        if salary is not None and (
            isinstance(salary, bool) or not isinstance(salary, int) or not _LONG_MIN <= salary <= _LONG_MAX
        ):
            return BAD_TYPE
        for field in ("fromDate", "toDate"):
            value = job.get(field)
            if value is None:
                continue
            if not isinstance(value, str):
                return BAD_TYPE
            if not _real_day(value):
                bad_date = True
    return BAD_DATE if bad_date else None


@F.pandas_udf(T.StringType())
def line_reason_udf(lines: pd.Series) -> pd.Series:
    """Vectorised :func:`line_reason` over a batch of lines."""
    return lines.map(line_reason)
