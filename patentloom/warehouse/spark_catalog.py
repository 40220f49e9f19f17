"""Register stored warehouses in Spark's built-in catalog, which needs no server.

Each warehouse version becomes a database with external tables over its Parquet folders, and views that expose them
under the published names. Versions are immutable, so queries see a consistent snapshot of all tables.
Registration reads no rows and triggers no job; files are listed only when a query needs them.
"""

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from patentloom.functions.missing import literal, quoted
from patentloom.storage import files
from patentloom.storage.scratch import get_scratch_root
from patentloom.storage.store import Store
from patentloom.warehouse.schema import Relation, load_relations


def _create_table(
    spark: SparkSession, name: str, schema: StructType, folder: str
) -> None:
    columns = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    years = [
        partition.removeprefix("year=")
        for partition in files.list_names(spark, folder, "year=*")
    ]
    partition_clause = "PARTITIONED BY (year)" if years else ""
    location = literal(files.qualify_path(spark, folder))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {partition_clause} LOCATION {location}"
    )
    if years:
        partitions = (
            f"PARTITION (year = {literal(year) if year.isdigit() else 'NULL'})"
            for year in years
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}")


def _register_table(store: Store, database: str, table: Relation) -> str:
    """Register a table's folders as external tables, and return the SQL that selects its published columns."""
    sql_template, layers = store.layers(table.name)
    sources = {}
    for layer, (schema, folders) in layers.items():
        names = [
            f"{database}.{table.name}_{layer}_{index}" for index in range(len(folders))
        ]
        for name, folder in zip(names, folders, strict=True):
            _create_table(store.spark, name, schema, folder)
        sources[layer] = f"({' UNION ALL '.join(f'TABLE {name}' for name in names)})"
    columns = (
        quoted(column) for column in table.columns if column in layers["base"][0].names
    )
    return f"SELECT {', '.join(columns)} FROM ({sql_template.format(**sources)})"


def register_database(store: Store) -> str:
    """Create the database for the store's version unless it is already in the catalog, and return its name."""
    spark = store.spark
    relations = load_relations(store)
    store_key = f"{files.qualify_path(spark, store.root)} {store.identity}"
    database = f"warehouse_v{store.version}_{hashlib.sha256(store_key.encode()).hexdigest()[:12]}"
    names = {name: f"{database}.{name}" for name in relations}
    if not all(map(spark.catalog.tableExists, names.values())):
        # Dropping a database deletes its folder, so use an empty one outside the warehouse.
        folder = files.join(get_scratch_root(spark), "databases", database)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {literal(folder)}"
        )
        for name, relation in relations.items():
            query = (
                relation.view.format(**names)
                if relation.view
                else _register_table(store, database, relation)
            )
            spark.sql(f"CREATE VIEW IF NOT EXISTS {names[name]} AS {query}")
    return database


def publish(store: Store, database: str) -> None:
    """Point the views in ``database`` at the store's version. Views are replaced one at a time, not atomically.

    Any session that shares the catalog can query them without this library. Publish again to expose a later version.
    """
    versioned_database = register_database(store)
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    for name in load_relations(store):
        store.spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(database)}.{name} AS TABLE {versioned_database}.{name}"
        )
