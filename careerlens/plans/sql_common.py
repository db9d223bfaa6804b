"""Shared SQL text for the DuckDB statements of the expected results.

``profiles``, ``job_rows`` and ``profile_lines`` are views over the stored
tables.  ``JOBS_CTE`` flattens the profile store the same way
:func:`careerlens.operators.flatten.flatten_jobs` does: one row per history
element, null elements giving a row of null job fields.
"""

JOBS_CTE = """WITH jobs AS (
    SELECT p.id AS id,
           p.profile.firstName AS firstName,
           p.profile.lastName AS lastName,
           u.j.title AS title,
           u.j.location AS location,
           u.j.salary AS salary,
           u.j.fromDate AS fromDate,
           u.j.toDate AS toDate
    FROM profiles p, UNNEST(p.profile.jobHistory) AS u(j)
)
"""

# Each job paired with each job of the same person on the person's next later
# distinct start date.  A record without an id, or with the placeholder id, is a
# person of its own.
NEXT_PAIRS_CTE = """WITH records AS (
    SELECT id, profile, CASE WHEN id IS NULL OR id = '00000000-0000-0000-0000-000000000000'
                             THEN row_number() OVER () ELSE 0 END AS record
    FROM profiles
), dated AS MATERIALIZED (
    SELECT r.id AS id, r.record AS record, u.j.title AS title, u.j.location AS location,
           u.j.salary AS salary, u.j.fromDate AS fromDate
    FROM records r, UNNEST(r.profile.jobHistory) AS u(j)
    WHERE u.j.fromDate IS NOT NULL
), steps AS (
    SELECT id, record, fromDate, lead(fromDate) OVER (PARTITION BY id, record ORDER BY fromDate) AS next_date
    FROM (SELECT DISTINCT id, record, fromDate FROM dated)
), pairs AS (
    SELECT a.id, a.record, a.title AS from_title, b.title AS to_title,
           a.fromDate AS from_date, b.fromDate AS to_date,
           a.salary AS from_salary, b.salary AS to_salary
    FROM dated a
    JOIN steps s ON a.id IS NOT DISTINCT FROM s.id AND a.record = s.record AND a.fromDate = s.fromDate
    JOIN dated b ON b.id IS NOT DISTINCT FROM a.id AND b.record = a.record AND b.fromDate = s.next_date
)
"""
