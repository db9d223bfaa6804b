"""Year-partitioned Parquet outputs (one folder ``year=Y`` per start year)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from careerlens.schema import JOBS_WITH_YEAR_SCHEMA


def write_by_year(df: DataFrame, path: str, compression: str = "snappy",
                  mode: str = "errorifexists") -> None:
    """Write rows as compressed Parquet with one folder per ``year``.

    Rows are clustered by year with the ``rebalance`` hint rather than a
    plain repartition: adaptive execution can then split a large year over
    several tasks (and files) instead of funnelling it through one.  A null
    year goes to Spark's default partition folder.  The default mode fails
    without writing when ``path`` exists.
    """
    (
        df.hint("rebalance", "year")
        .write.mode(mode)
        .partitionBy("year")
        .option("compression", compression)
        .parquet(path)
    )


def read_by_year(spark: SparkSession, path: str,
                 schema: StructType = JOBS_WITH_YEAR_SCHEMA) -> DataFrame:
    """Read a year-partitioned output back with an explicit schema.

    An explicit schema keeps the read working on an empty output and types
    an all-null ``year`` as an integer.
    """
    return spark.read.schema(schema).parquet(path)
