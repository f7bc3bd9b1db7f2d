"""Ledger tables at rest: Parquet files, landed step-partitioned history and
catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schema import LEDGER_FIELDS, LEDGER_SCHEMA


def as_ledger(df: DataFrame) -> DataFrame:
    """Select the 11 ledger columns in record order with their record types.
    Casts that are already satisfied vanish from the optimised plan."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in LEDGER_FIELDS])


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The transaction ledger from a Parquet file or folder."""
    return as_ledger(spark.read.parquet(path))


def read_history(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Every Parquet file of a landed history tree, as the ledger.

    By default the tree is read with partition discovery, so ``step`` comes
    from the ``step=<n>`` folder names (``__HIVE_DEFAULT_PARTITION__`` is a null
    step) and step filters prune folders. ``recursive`` reads every file
    below ``path`` whatever the folder names; then ``step`` must be inside
    the files, since recursive lookup turns discovery off.
    """
    reader = spark.read.schema(LEDGER_SCHEMA)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return as_ledger(reader.parquet(path))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """The ledger from a catalog table."""
    return as_ledger(spark.table(name))


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema_ddl: str,
    partition_columns: tuple[str, ...] = (),
) -> None:
    """Create the database and an external Parquet table over ``path`` when
    they are absent, then make the folder's existing partitions known.

    Running it again changes nothing and raises nothing.
    """
    if "." in name:
        database = name.split(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    partitioned = f"PARTITIONED BY ({', '.join(partition_columns)})" if partition_columns else ""
    quoted = ".".join(f"`{p}`" for p in name.split("."))
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted} ({schema_ddl}) USING PARQUET "
        f"{partitioned} LOCATION '{location}'"
    )
    if partition_columns:
        spark.sql(f"MSCK REPAIR TABLE {quoted} ADD PARTITIONS")


def table_location(spark: SparkSession, name: str) -> str | None:
    """The storage location the catalog records for table ``name``."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


def point_table_at(spark: SparkSession, name: str, path: str) -> None:
    """Make an existing external table read ``path`` if it reads elsewhere."""
    current = table_location(spark, name)
    if current is None or current.removeprefix("file:").rstrip("/") != path.removeprefix("file:").rstrip("/"):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")


LEDGER_DDL = ", ".join(f"`{n}` {t.simpleString().upper()}" for n, t in LEDGER_FIELDS)
