"""Named tables that outlive the process, without a metastore database.

A warehouse is a shared folder. Each publication adds one small manifest that
names all its tables with their folders and schemas; the newest manifest is
what counts, so readers find either all tables of a publication or none.
A new process registers them in its session catalog and reads them by name.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "version bigint, name string, path string, columns string"


def read_manifests(spark: SparkSession, root: str) -> DataFrame:
    """(version, name, path, columns) of every publication; no rows before the first."""
    try:
        return spark.read.schema(MANIFEST).json(f"{root.rstrip('/')}/_manifests/*")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MANIFEST)


def publish_tables(spark: SparkSession, root: str, paths: dict[str, str]) -> None:
    """Make the Parquet folders in ``paths`` (table name to folder) the tables
    of the warehouse, in place of the earlier ones. Files of earlier publications stay."""
    version = (read_manifests(spark, root).agg(F.max("version")).first()[0] or 0) + 1
    columns = lambda path: ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema.fields)
    rows = [(version, name, path, columns(path)) for name, path in paths.items()]
    # One file, so that the manifest appears as a whole; a second publisher of the same version fails.
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.json(f"{root.rstrip('/')}/_manifests/{version:09d}")


def open_warehouse(spark: SparkSession, root: str, database: str) -> list[str]:
    """Register the newest publication's tables in ``database`` and return their
    names. Tables registered earlier are pointed at their new folders."""
    manifests = read_manifests(spark, root)
    newest = manifests.agg(F.max("version")).first()[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for t in manifests.filter(F.col("version") == F.lit(newest)).orderBy("name").collect():
        table = f"`{database}`.`{t['name']}`"
        location = t["path"].replace("'", "\\'")
        spark.sql(f"DROP TABLE IF EXISTS {table}")  # the table is external: its files stay
        spark.sql(f"CREATE TABLE {table} ({t['columns']}) USING PARQUET LOCATION '{location}'")
        names.append(t["name"])
    return names
