"""JSON Lines profile records: reading files, parsing intake lines, writing.

Reading is permissive, as Spark's JSON reader is by default: blank lines are
skipped, a line that is not a JSON object becomes a record with every field
null, a value of the wrong type (salary ``1.5`` or ``"7"``) or an unparsable
date nulls only that field, and unknown fields are ignored.  The schema is
always the fixed profile schema; it is never inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.schema import PROFILE_SCHEMA

# Reader options: permissive mode, stated explicitly.  The date format is
# left at Spark's default (yyyy-MM-dd with its lenient fallback), exactly as
# a plain schema-driven read behaves.
_READ_OPTIONS = {"mode": "PERMISSIVE"}


def read_profiles_json(spark: SparkSession, path: str | list[str],
                       options: dict[str, str] | None = None) -> DataFrame:
    """Read a JSON Lines file or a folder of them as profile records.

    ``options`` are passed to the reader, so a caller can choose
    ``{"mode": "FAILFAST"}`` to stop on the first bad line instead.
    """
    return spark.read.schema(PROFILE_SCHEMA).options(**{**_READ_OPTIONS, **(options or {})}).json(path)


def non_blank(line: str | Column = "line") -> Column:
    """The line holds something besides white space."""
    c = F.col(line) if isinstance(line, str) else line
    return c.isNotNull() & ~c.rlike(r"^\s*$")


def parse_profile_lines(lines: DataFrame, line_col: str = "line",
                        keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Parse intake lines into profile records, one per non-blank line.

    Uses ``from_json`` with the fixed schema and the reader's permissive
    rules, so a line parses exactly as the file reader would parse it.
    Columns in ``keep`` are carried through in front of ``id`` and
    ``profile``.
    """
    parsed = F.from_json(F.col(line_col), PROFILE_SCHEMA, _READ_OPTIONS)
    return (
        lines.filter(non_blank(line_col))
        .select(*keep, parsed.alias("__rec"))
        .select(*keep, F.col("__rec.id").alias("id"), F.col("__rec.profile").alias("profile"))
    )


def write_profiles_json(profiles: DataFrame, path: str, compression: str | None = None) -> None:
    """Write profile records as UTF-8 JSON Lines in the input format.

    Dates are written as ``yyyy-MM-dd`` and null fields are omitted, so an
    open job has no ``toDate``; empty histories stay empty lists and null
    array elements stay ``null``.  Fails if ``path`` exists.
    """
    writer = profiles.select("id", "profile").write.mode("errorifexists").option(
        "dateFormat", "yyyy-MM-dd").option("encoding", "UTF-8").option("ignoreNullFields", "true")
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)
