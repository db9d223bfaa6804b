"""Fixed schemas of the profile store, the flat jobs shape and the line intake.

Profiles are always read with this schema; it is never inferred, so a change
in the upstream export cannot silently change column types.
"""

from pyspark.sql import types as T

# The person key that the export writes when the source had no id.  Many
# different people share it, so it names no person.
PLACEHOLDER_ID = "00000000-0000-0000-0000-000000000000"

# Job fields in their stored order.
JOB_FIELDS = ("title", "location", "salary", "fromDate", "toDate")
# Person fields carried onto every flat job row.
PERSON_FIELDS = ("id", "firstName", "lastName")
# Columns of the flat jobs shape, in order.
JOB_COLUMNS = PERSON_FIELDS + JOB_FIELDS

JOB_STRUCT = T.StructType(
    [
        T.StructField("title", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("salary", T.LongType(), True),
        T.StructField("fromDate", T.DateType(), True),
        T.StructField("toDate", T.DateType(), True),
    ]
)

PROFILE_STRUCT = T.StructType(
    [
        T.StructField("firstName", T.StringType(), True),
        T.StructField("lastName", T.StringType(), True),
        T.StructField("jobHistory", T.ArrayType(JOB_STRUCT, True), True),
    ]
)

# The nested record: one person and their job history.
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("profile", PROFILE_STRUCT, True),
    ]
)

# One row per job, the shape every job-level operator consumes.
JOBS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("firstName", T.StringType(), True),
        T.StructField("lastName", T.StringType(), True),
    ]
    + list(JOB_STRUCT.fields)
)

# Flat jobs plus the start year, the shape of the year-partitioned outputs.
JOBS_WITH_YEAR_SCHEMA = T.StructType(
    list(JOBS_SCHEMA.fields) + [T.StructField("year", T.IntegerType(), True)]
)

# One row per line of the JSON Lines landing files.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("sent_at", T.TimestampType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)
