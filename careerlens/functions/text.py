"""Text expressions for titles and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression flag that makes \s match every Unicode white space
# character, not only the ASCII ones.
_UNICODE_SPACE = "(?U)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """Non-null text that is empty or only white space (Unicode aware)."""
    c = _col(c)
    return c.isNotNull() & c.rlike(_UNICODE_SPACE + r"^\s*$")


def tidy_title(c: str | Column = "title") -> Column:
    """Title without leading and trailing white space and with each inner run
    of it made one space.  Null stays null."""
    collapsed = F.regexp_replace(_col(c), _UNICODE_SPACE + r"\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def normalize_title(c: str | Column = "title") -> Column:
    """Title folded for variant detection: tidied, then lower-cased.  Null stays null."""
    return F.lower(tidy_title(c))
