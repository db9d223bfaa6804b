"""Column expressions: year ranges, title normalisation, blank text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from careerlens.functions import is_blank, month_start, normalize_title, start_year, started_in_years
from careerlens.functions.validation import line_reason


def test_year_ranges(spark):
    df = spark.createDataFrame(
        [(dt.date(y, m, d),) for y, m, d in [(2017, 12, 31), (2018, 1, 1), (2019, 6, 1), (2020, 12, 31),
                                             (2021, 1, 1), (2023, 5, 5)]] + [(None,)], "fromDate date")
    def kept(years):
        return sorted(str(r[0]) for r in df.filter(started_in_years(years)).collect())
    assert kept([2018, 2019, 2020]) == ["2018-01-01", "2019-06-01", "2020-12-31"]
    assert kept([2023, 2018]) == ["2018-01-01", "2023-05-05"]
    assert kept(2017) == ["2017-12-31"]
    assert kept([]) == []
    assert len(kept(None)) == 7
    row = df.select(start_year().alias("y"), month_start().alias("m")).first()
    assert (row.y, row.m) == (2017, dt.date(2017, 12, 1))


def test_title_normalisation_and_blanks(spark):
    # Made-up titles with odd spacing and case.
    titles = ["  Data  Engineer ", "data engineer", "DATA\tENGINEER", "", "   ", "　", None, "Émile"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = [r[0] for r in df.select(normalize_title("title")).collect()]
    assert got[:3] == ["data engineer"] * 3
    assert got[3] == "" and got[6] is None and got[7] == "émile"
    blanks = [r[0] for r in df.select(is_blank("title")).collect()]
    assert blanks == [False, False, False, True, True, True, False, False]
    assert df.filter(F.col("title").isNull()).count() == 1


def test_too_long_salaries_are_a_wrong_type():
    line = '{"id": "1", "profile": {"firstName": "A", "lastName": "B", "jobHistory": [{"salary": %s}]}}'
    assert line_reason(line % ("9" * 5000)) == line_reason(line % 2 ** 63) == "bad_type"
    assert line_reason(line % (2 ** 63 - 1)) is None
