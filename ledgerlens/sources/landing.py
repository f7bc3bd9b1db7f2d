"""Landed history: the ledger as Parquet partitioned by ``step``.

Writers spread each step over a few tasks (a hash of the row picks one of
``buckets_per_step`` buckets), so no task holds a whole busy hour and no
step is cut into many tiny files; ``max_records_per_file`` caps file size.
Rows with a null step land in Spark's default partition folder.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.sources.tables import LEDGER_DDL, as_ledger, read_table, register_table

MAX_RECORDS_PER_FILE = 10_000
COMPACT_FILE_BYTES = 128 << 20
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def bucketed_by_step(tx: DataFrame, buckets_per_step: int | Column) -> DataFrame:
    """Hash-partition rows on (step, bucket), the bucket a deterministic hash
    of the whole row, so re-running a failed task reproduces its rows."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in LEDGER_COLUMNS]), F.lit(buckets_per_step))
    return tx.repartition("step", bucket)


def land_history(
    tx: DataFrame,
    path: str,
    buckets_per_step: int = 16,
    max_records_per_file: int = MAX_RECORDS_PER_FILE,
    mode: str = "append",
) -> None:
    """Write ledger rows under ``path/step=<n>/`` (files hold no step column).

    Each step is spread over ``buckets_per_step`` tasks, so an hour holding
    a large share of the rows is written in parallel; adaptive execution
    merges the buckets of small steps back into few tasks.
    """
    (
        bucketed_by_step(as_ledger(tx), buckets_per_step)
        .write.mode(mode)
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("step")
        .parquet(path)
    )


def register_history(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Create the database and an external table over a landed history if
    absent, make its existing step folders known, and read it back."""
    register_table(spark, table, path, LEDGER_DDL, partition_columns=("step",))
    spark.catalog.refreshTable(table)
    return read_table(spark, table)


def append_history(spark: SparkSession, table: str, tx: DataFrame, buckets_per_step: int = 16) -> None:
    """Land more ledger rows in a registered history.

    Each step's rows go to the folder that the table now reads for it, also
    after a compaction, so readers by table name see them at once. Steps that
    are new get a folder and a partition of their own.
    """
    rows = bucketed_by_step(as_ledger(tx), buckets_per_step)
    rows.select(*spark.table(table).columns).write.insertInto(table)


def _partition_spec(step: int | None) -> str:
    return f"step = {step}" if step is not None else f"step = '{NULL_PARTITION}'"


def compact_history(
    spark: SparkSession, table: str, path: str, file_bytes: int = COMPACT_FILE_BYTES, catalog_threads: int = 8
) -> DataFrame:
    """Rewrite a landed, registered history into few large files per step.

    A step gets one file for each ``file_bytes`` that it holds. Steps whose
    files are at least half that large on average, or that have one file, are
    left alone, so a periodic run touches the recently landed hours only. One
    Spark job writes a compacted copy of every other step under the hidden
    folder ``path/_compacted-<run>/step=<n>/`` (names starting with ``_`` are
    skipped by path-based readers). Then each partition of the catalog table
    is pointed at its compacted folder with ``ALTER TABLE ... SET LOCATION``,
    one metadata update per step. Readers by table name see every step
    either before or after its rewrite, never missing or doubled; the
    original files stay untouched for path-based readers and for a
    retention job to remove. Rows that arrive later are landed by table name
    (``append_history``), between runs of this job.
    """
    current = read_table(spark, table)
    files = spark.table(table).select("step", "_metadata.file_path", "_metadata.file_size").distinct()
    sizes = files.groupBy("step").agg(F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))
    crowded = sizes.filter(F.col("files") > F.greatest(F.lit(1), F.ceil(2 * F.col("bytes") / file_bytes)))
    # One row per step to rewrite, as the catalog needs one update for each.
    wanted = {r["step"]: r["n"] for r in crowded.select("step", F.ceil(F.col("bytes") / file_bytes).alias("n")).collect()}
    if not wanted:
        return current
    steps = list(wanted)
    numbered = [v for v in steps if v is not None]
    chosen = F.col("step").isin(*numbered) if numbered else F.lit(False)
    if None in steps:
        chosen = chosen | F.col("step").isNull()
    # Most steps fit one file; the others are listed with their number of files.
    parts = F.when(F.col("step").isNull(), wanted.get(None, 1))
    for n in sorted({n for n in wanted.values() if n > 1}):
        parts = parts.when(F.col("step").isin(*[v for v in numbered if wanted[v] == n]), n)
    parts = parts.otherwise(1)
    staging = f"{path.rstrip('/')}/_compacted-{uuid.uuid4().hex[:12]}"
    bucketed_by_step(current.filter(chosen), parts).write.option("maxRecordsPerFile", 0).partitionBy("step").parquet(staging)

    def repoint(step: int | None) -> None:
        folder = f"step={NULL_PARTITION if step is None else step}"
        spark.sql(
            f"ALTER TABLE {table} PARTITION ({_partition_spec(step)}) SET LOCATION '{staging}/{folder}'"
        )

    # Each ALTER is one catalog call; a few run at a time.
    with ThreadPoolExecutor(max_workers=catalog_threads) as pool:
        list(pool.map(repoint, steps))
    spark.catalog.refreshTable(table)
    return read_table(spark, table)
