"""Snapshot source tables from a SQL database into a folder that jobs can use as input.

Most jobs scan a table multiple times, so the database is read once and the jobs read Parquet.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql.types import StructType

from tabwright.sources.catalog import (
    BUILDING_CODES,
    CUSTOMERS,
    PARCELS,
    POINT_LINES,
    SALES,
    SCHEMAS,
    Catalog,
)
from tabwright.sources.database import Database

# Lookup tables that are separate in the database but unioned into one table in the source folder.
BUILDING_LOOKUP_NAMES = (
    "architecturalstyle",
    "buildingclass",
    "story",
    "typeconstruction",
)

_PARTITION_COLUMNS = {
    PARCELS: "parcelid",
    SALES: "id",
    CUSTOMERS: "customer_id",
    POINT_LINES: "line_id",
}

# Queries for source tables that do not map directly to a database table of the same name.
_QUERIES = {
    CUSTOMERS: "SELECT * FROM customers",
    BUILDING_CODES: " UNION ALL ".join(
        f"SELECT TRIM('{name}') AS code_list, {name}typeid AS typeid, {name}desc AS typedesc FROM {name}type"
        for name in BUILDING_LOOKUP_NAMES
    ),
}


def take_snapshot(database: Database, tables: Iterable[str], folder: str) -> Catalog:
    """Copy tables to Parquet, cast to their declared schemas. Fail if a table already exists in the folder.

    Each read is partitioned by the table's key or, if it has none, by the column that varies most.
    """
    catalog = Catalog(database.spark, folder)
    for table in tables:
        column_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(SCHEMAS[table])
        }
        raw_df = replace(
            database, partition_column=_PARTITION_COLUMNS.get(table)
        ).query(_QUERIES.get(table, f"SELECT * FROM {table}"))
        typed_df = raw_df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in column_types.items()
            )
        )
        typed_df.write.parquet(catalog.path(table))
    return catalog
