"""Landing, compaction and late rows of a step-partitioned history. All rows are made up for the tests."""

import uuid

from pyspark.sql import functions as F

from ledgerlens.schema import LEDGER_FIELDS
from ledgerlens.session import work_dir
from ledgerlens.sources.landing import append_history, compact_history, land_history, register_history


def ledger(spark, rows, step):
    """``rows`` different transactions of one step."""
    known = {"step": F.lit(step), "amount": F.col("id").cast("double"), "nameOrig": F.concat(F.lit("C"), "id")}
    return spark.range(rows).select(*[known.get(n, F.lit(None)).cast(t).alias(n) for n, t in LEDGER_FIELDS])


def landed(spark, tx):
    path, table = work_dir(spark, "landing-test"), f"landing_{uuid.uuid4().hex[:8]}"
    land_history(tx, path, max_records_per_file=5_000)
    register_history(spark, table, path)
    return path, table


def files(spark, table):
    rows = spark.table(table).groupBy("step").agg(F.collect_set(F.col("_metadata.file_path")).alias("files")).collect()
    return {r.step: set(r.files) for r in rows}


def test_a_large_step_ends_in_one_file_and_stays(spark):
    path, table = landed(spark, ledger(spark, 35_000, 1).union(ledger(spark, 6_000, None)))
    assert min(map(len, files(spark, table).values())) > 1
    assert compact_history(spark, table, path).count() == 41_000
    after = files(spark, table)
    assert {k: len(v) for k, v in after.items()} == {1: 1, None: 1}
    compact_history(spark, table, path)
    assert files(spark, table) == after


def test_late_rows_appear_by_table_name(spark):
    path, table = landed(spark, ledger(spark, 12_000, 1))
    compact_history(spark, table, path)
    append_history(spark, table, ledger(spark, 100, 1).union(ledger(spark, 10, 2)).union(ledger(spark, 5, None)))
    count = lambda: {r.step: r["count"] for r in spark.table(table).groupBy("step").count().collect()}
    assert count() == {1: 12_100, 2: 10, None: 5}
    compact_history(spark, table, path)
    assert count() == {1: 12_100, 2: 10, None: 5} and len(files(spark, table)[1]) == 1


def test_a_step_larger_than_a_file_is_split_and_stays(spark):
    # Such small parts would otherwise be merged into one task.
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        check_split(spark)
    finally:
        spark.conf.set(merging, before)


def check_split(spark):
    path, table = landed(spark, ledger(spark, 40_000, 1))
    compact_history(spark, table, path, file_bytes=100_000)
    after = files(spark, table)
    assert 1 < len(after[1]) <= 8 and spark.table(table).distinct().count() == 40_000
    compact_history(spark, table, path, file_bytes=100_000)
    assert files(spark, table) == after
