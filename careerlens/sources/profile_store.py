"""The profile store as a Parquet folder that is replaced whole, in one commit.

The first commit writes the folder itself.  Each later one writes a numbered
folder under ``_versions`` in it, and readers take the greatest number whose
job has finished.  A reader thus sees the old store or the new one, never a
mixture, and a commit that fails leaves the old store in place.  Earlier
versions stay until whoever runs the store deletes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careerlens.schema import PROFILE_SCHEMA
from careerlens.session import path_exists

VERSIONS = "_versions"


def _version_folders(spark: SparkSession, store_path: str) -> list[str]:
    """Folder names of all versions after the first, oldest first, unfinished ones included."""
    folder = f"{store_path.rstrip('/')}/{VERSIONS}"
    if not path_exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(f.getPath().getName() for f in files if f.isDirectory())


def commit_store(store: DataFrame, store_path: str) -> str:
    """Make ``store`` the content of the store at ``store_path``; the frame may read that store."""
    spark, path = store.sparkSession, store_path
    if path_exists(spark, store_path):
        number = max(map(int, _version_folders(spark, store_path)), default=0) + 1
        path = f"{store_path.rstrip('/')}/{VERSIONS}/{number:09d}"
    store.select("id", "profile").write.mode("errorifexists").parquet(path)
    return store_path


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The newest whole version of a store; any Parquet folder of profiles is a store."""
    base = f"{store_path.rstrip('/')}/{VERSIONS}"
    path = next((f"{base}/{name}" for name in reversed(_version_folders(spark, store_path))
                 if path_exists(spark, f"{base}/{name}/_SUCCESS")), store_path)
    return spark.read.schema(PROFILE_SCHEMA).parquet(path)
