"""File conversion and schema-report jobs over a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cinerank.config import export_target
from cinerank.sources import files
from cinerank.sources.tables import TABLES, table_path


def parquet_to_csv_job(
    spark: SparkSession, data_dir: str, table: str = "contact_sheet", output_dir: str | None = None
) -> DataFrame:
    """Convert one Parquet table to a headed CSV; returns the CSV read back with the source types."""
    out = export_target(spark, "parquet_to_csv", output_dir)
    return files.parquet_to_csv(spark, table_path(data_dir, table), f"{out}/{table}.csv")


def parquet_schema_job(spark: SparkSession, data_dir: str, tables: Sequence[str] = TABLES) -> DataFrame:
    """Stored column names and types of each table's Parquet file: ``(file, position, name, type)``."""
    return files.files_schema(spark, {name: table_path(data_dir, name) for name in tables})
