"""External catalog tables backed by Parquet directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelmill.sources import storage
from modelmill.sources.tables import create_local_df


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, by default in the session's warehouse directory."""
    statement = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}"
    if location is not None:
        escaped_location = (
            storage.qualify_path(spark, location)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        statement += f" LOCATION '{escaped_location}'"
    spark.sql(statement)


def register_external_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    schema: StructType | None = None,
) -> None:
    """Drop and recreate an external table over existing Parquet files. Dropping it does not delete the files.

    Column types are inferred from the files, or taken from the ``schema`` they were just written with, to
    prevent schema drift between the catalog and the data.
    """
    create_database(spark, database)
    qualified_name = _quote_identifier(database, table)
    if (
        spark.catalog.tableExists(qualified_name)
        and spark.catalog.getTable(qualified_name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{qualified_name} is not an external table; dropping it would delete its data"
        )
    spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
    spark.catalog.createTable(
        qualified_name,
        path=storage.qualify_path(spark, path),
        source="parquet",
        schema=schema,
    )


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a catalog table as a DataFrame."""
    return spark.table(_quote_identifier(database, table))


def describe_database(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per column of each table in a database, with the column's position and type."""
    tables = spark.sql(f"SHOW TABLES IN {_quote_identifier(database)}").collect()
    columns = [
        (table.tableName, field.name, position, field.dataType.simpleString())
        for table in tables
        if not table.isTemporary
        for position, field in enumerate(
            read_catalog_table(spark, database, table.tableName).schema, start=1
        )
    ]
    return create_local_df(
        spark,
        columns,
        "table_name string, column_name string, column_position int, data_type string",
    )


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
