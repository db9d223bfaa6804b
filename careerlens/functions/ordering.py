"""Total orders for choosing one job among ties, and first-row-per-key.

Where a question leaves ties open, the operators still return a
deterministic answer by appending tie-breakers after the question's own
order.  The appended order prefers the more recent job, then the open one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tie-breakers appended after an operator's own order keys.
_TAIL = (
    ("fromDate", "desc_nulls_last"),
    ("toDate", "desc_nulls_first"),
    ("salary", "desc_nulls_last"),
    ("title", "asc_nulls_first"),
    ("location", "asc_nulls_first"),
    ("id", "asc_nulls_first"),
    ("lastName", "asc_nulls_first"),
    ("firstName", "asc_nulls_first"),
)


def person_key() -> Column:
    """The person key.  Records sharing an id are one person and all null
    ids together are one person, which is how grouping treats null."""
    return F.col("id")


def job_order(df: DataFrame, leading: Sequence[Column] = (),
              used: Sequence[str] = ()) -> list[Column]:
    """``leading`` followed by the tie-breakers the frame has columns for.

    Columns named in ``used`` (already ordered by the caller) are skipped.
    """
    present = set(df.columns)
    order = list(leading)
    for name, direction in _TAIL:
        if name in present and name not in used:
            order.append(getattr(F.col(name), direction)())
    return order


def first_per_key(df: DataFrame, keys: Sequence[str],
                  order: Sequence[Column]) -> DataFrame:
    """Exactly one row per key: the first by ``order``.

    Planned as ``row_number() == 1``, which Spark turns into a
    WindowGroupLimit applied before and after the shuffle, so even a key
    holding a third of all rows sends only one row per map partition
    across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__rn"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)
