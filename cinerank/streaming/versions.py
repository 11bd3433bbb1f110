"""Tables that are replaced as a whole, with readers that never see half a table.

Every version is written to a folder of its own and then added to a short list; readers take
the last one listed. Old versions are never removed here: delete those no longer needed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS_SCHEMA = "version long, folder string"


def save_version(table: DataFrame, folder: str, version: int) -> None:
    """Write ``table`` as a version. One that is saved again, after a failure, is listed twice."""
    name = f"table_{version}_{uuid.uuid4().hex}"
    table.write.parquet(f"{folder}/{name}")
    list_version(table.sparkSession, folder, version, name)


def list_version(spark: SparkSession, folder: str, version: int, name: str) -> None:
    """Show readers the version whose files are complete below ``folder``/``name``."""
    listed = spark.createDataFrame([(version, name)], VERSIONS_SCHEMA)
    listed.coalesce(1).write.mode("append").parquet(f"{folder}/versions")


def last_version(spark: SparkSession, folder: str) -> tuple[int, str]:
    """The number of the last version and the path of its files."""
    versions = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{folder}/versions")
    version, name = versions.orderBy(F.desc("version"), "folder").first()
    return version, f"{folder}/{name}"


def listed_versions(spark: SparkSession, folder: str) -> list[str]:
    """The paths of all versions, first to last."""
    versions = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{folder}/versions")
    found = versions.groupBy("version").agg(F.min("folder").alias("folder")).orderBy("version").collect()
    return [f"{folder}/{row.folder}" for row in found]
