"""Register stored tables in the catalog as external tables so that they can be queried in SQL."""

import threading
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cardscreen.storage.files import Folder

# Held while listing a table's folders and registering them, since job steps run in several threads.
CATALOG_LOCK = threading.RLock()


def quote_identifier(name: str) -> str:
    """Quote each part of a qualified name for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _location_clause(folder: Folder) -> str:
    return "LOCATION '" + folder.uri.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_database(spark: SparkSession, name: str, folder: Folder) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} {_location_clause(folder)}"
    )


def register_table(
    spark: SparkSession, name: str, schema: StructType, folder: Folder
) -> None:
    """Create a table over the Parquet files in ``folder``, or update its location if it exists."""
    table = quote_identifier(name)
    folder.make()
    if is_registered(spark, name):
        spark.sql(f"ALTER TABLE {table} SET {_location_clause(folder)}")
    else:
        definition = f"({schema.toDDL()}) USING parquet {_location_clause(folder)}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {definition}")


def register_partitioned_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    root: Folder,
    partition_col: str,
    paths: Mapping[object, str],
) -> None:
    """Create a partitioned table if it does not exist, and sync its partitions to match ``paths``.

    Every query fetches the partitions from the catalog, so changes are visible to all sessions.
    """
    table = quote_identifier(name)
    if is_registered(spark, name):
        partition_rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
        existing = {row[0].partition("=")[2] for row in partition_rows}
    else:
        root.make()
        definition = (
            f"({schema.toDDL()}) USING parquet PARTITIONED BY ({partition_col})"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} {definition} {_location_clause(root)}"
        )
        existing = set()
    paths = {str(value): path for value, path in paths.items()}

    add_partitions(
        spark,
        name,
        partition_col,
        {value: paths[value] for value in paths.keys() - existing},
    )
    for value in existing & paths.keys():
        location = _location_clause(Folder(spark, paths[value]))
        spark.sql(
            f"ALTER TABLE {table} PARTITION ({partition_col} = '{value}') SET {location}"
        )
    drop_partitions(spark, name, partition_col, existing - paths.keys())


def add_partitions(
    spark: SparkSession, name: str, partition_col: str, paths: Mapping[object, str]
) -> None:
    """Add partitions to a table. ``paths`` maps each partition value to its location."""
    partition_specs = [
        f"PARTITION ({partition_col} = '{value}') {_location_clause(Folder(spark, path))}"
        for value, path in paths.items()
    ]
    if partition_specs:
        spark.sql(
            f"ALTER TABLE {quote_identifier(name)} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )


def drop_partitions(
    spark: SparkSession, name: str, partition_col: str, values: Iterable
) -> None:
    """Drop partitions from the catalog without deleting their files."""
    if partition_specs := [
        f"PARTITION ({partition_col} = '{value}')" for value in values
    ]:
        spark.sql(
            f"ALTER TABLE {quote_identifier(name)} DROP IF EXISTS {', '.join(partition_specs)}"
        )


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a permanent view, or update its definition if it exists."""
    command = (
        "ALTER VIEW" if is_registered(spark, name) else "CREATE VIEW IF NOT EXISTS"
    )
    spark.sql(f"{command} {quote_identifier(name)} AS {query}")


def is_registered(spark: SparkSession, name: str) -> bool:
    """Return whether a table or view with this name exists in the catalog."""
    return spark.catalog.tableExists(quote_identifier(name))
