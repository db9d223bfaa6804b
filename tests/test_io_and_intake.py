"""Reading, validating, merging and writing profile records."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from careerlens.functions.validation import line_reason
from careerlens.schema import LINES_SCHEMA
from careerlens.sources import read_by_year, read_profiles_json, write_by_year, write_profiles_json
from careerlens.sources.json_lines import parse_profile_lines
from tests.compare import multiset
from tests.rows import job, profiles_df

# Made-up intake lines, including deliberately broken ones.
GOOD = '{"id": "a", "profile": {"firstName": "Al", "lastName": "Bo", "jobHistory": [{"title": "Cook", "salary": 5, "fromDate": "2019-03-01"}]}}'
LINES = [
    GOOD,
    "   ",
    '{"id": "b", "profile": {"firstName": "Cy"',
    '{"id": "c", "profile": {"firstName": "Di", "lastName": "Ek", "jobHistory": [{"salary": "7", "fromDate": "2019-02-30"}]}, "middleName": "x"}',
    '{"id": "d", "profile": {"firstName": "Fa", "lastName": "Go", "jobHistory": [{"salary": 1.5, "fromDate": "15/03/2019"}]}}',
    '{"profile": {"firstName": "Ha", "lastName": "Io", "jobHistory": []}}',
    '{"id": "e", "profile": {"firstName": "Ju", "lastName": "Ka", "jobHistory": [{"toDate": "2019-13-45"}]}}',
    '[1, 2]',
]


def test_line_reasons():
    assert [line_reason(x) for x in LINES if x.strip()] == [
        None, "malformed", "bad_type", "bad_type", "missing_required", "bad_date", "malformed"]
    assert line_reason('{"id": "x", "profile": {"firstName": "a", "lastName": "b", "jobHistory": [null]}}') \
        == "missing_required"
    assert line_reason('{"id": "x", "profile": {"firstName": "a", "lastName": "b", "jobHistory": '
                       '[{"salary": 99999999999999999999}]}}') == "bad_type"
    assert line_reason('{"id": "x", "profile": {"firstName": "a", "lastName": "b", "jobHistory": '
                       '[{"salary": true}]}}') == "bad_type"


def test_file_reader_and_line_parser_agree(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(LINES) + "\n")
    from_files = read_profiles_json(spark, folder)
    lines = spark.createDataFrame([(i, x) for i, x in enumerate(LINES)], "line_id long, line string")
    from_lines = parse_profile_lines(lines).drop("line_id")
    assert multiset(from_files.collect()) == multiset(from_lines.collect())
    rows = {r.id: r for r in from_lines.collect()}
    assert rows["c"].profile.jobHistory[0].salary is None
    assert rows["c"].profile.jobHistory[0].fromDate is None
    assert rows["a"].profile.jobHistory[0].fromDate == dt.date(2019, 3, 1)
    assert from_lines.count() == 7


def test_json_round_trip_keeps_everything(spark, scratch):
    profiles = profiles_df(spark, [
        ("p1", "Åsa", "Łuk", [job("Cook", salary=1, start="2019-01-01"), None, job(None)]),
        ("p2", "B", None, []),
        ("p3", "C", "D", None),
        ("p4", None),
        (None, None),
    ])
    path = os.path.join(scratch, "json")
    write_profiles_json(profiles, path)
    assert multiset(read_profiles_json(spark, path).collect()) == multiset(profiles.collect())
    with pytest.raises(AnalysisException):
        write_profiles_json(profiles, path)


def test_year_output_partitions_and_refuses_overwrite(spark, scratch):
    rows = spark.createDataFrame(
        [("1", "A", "B", "t", "l", 5, dt.date(2019, 1, 1), None, 2019),
         ("2", "A", "B", "t", "l", 5, None, None, None)],
        "id string, firstName string, lastName string, title string, location string, salary bigint, "
        "fromDate date, toDate date, year int")
    path = os.path.join(scratch, "out")
    write_by_year(rows, path)
    folders = sorted(x for x in os.listdir(path) if x.startswith("year="))
    assert folders == ["year=2019", "year=__HIVE_DEFAULT_PARTITION__"]
    back = read_by_year(spark, path)
    assert multiset(back.collect()) == multiset(rows.collect())
    assert back.filter(F.col("year") == 2019).count() == 1
    with pytest.raises(AnalysisException):
        write_by_year(rows, path)
    empty = os.path.join(scratch, "empty")
    write_by_year(rows.limit(0), empty)
    assert read_by_year(spark, empty).count() == 0


def _lines(spark, rows):
    return spark.createDataFrame(
        [(i, f"f{i}", 1, dt.datetime(2026, 1, 1, h), dt.datetime(2026, 1, 1, h, 30), text)
         for i, (h, text) in enumerate(rows)], LINES_SCHEMA)


def _rec(pid, first, salary):
    return ('{"id": "%s", "profile": {"firstName": "%s", "lastName": "Z", "jobHistory": '
            '[{"title": "T", "salary": %d, "fromDate": "2020-01-01"}]}}' % (pid, first, salary))
