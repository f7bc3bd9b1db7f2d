"""Customer profile documents exported from the profile store.

Profiles are keyed by the normalised customer id (trimmed, upper-cased).
A customer may have several versions; the latest ``updated_at`` wins (a
null time counts as oldest), ties going to the greatest ``profile_id``.
Identical re-exported copies count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.schema import PROFILE_COLUMNS

CUSTOMER_ID_PATTERN = r"^C[0-9]+$"


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalized_id(c: Column | str = "customerId") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(_trim(col))


def normalized_segment(c: Column | str = "segment") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(_trim(col))


def normalize_profiles(profiles: DataFrame) -> DataFrame:
    """Normalise ids and segments; drop documents with no usable id."""
    return (
        profiles.withColumn("customerId", normalized_id())
        .withColumn("segment", normalized_segment())
        .filter(F.col("customerId").isNotNull() & (F.col("customerId") != ""))
    )


def latest_versions(profiles: DataFrame) -> DataFrame:
    """One row per customer: the newest version by (updated_at, profile_id).

    A ``max_by`` aggregate keeps only the winning version per customer and is
    combined map-side, so no customer's versions are sorted in one task.
    """
    columns = [c for c in PROFILE_COLUMNS if c != "customerId"]
    order = F.struct(
        F.col("updated_at").isNotNull().alias("has_time"), F.col("updated_at"), F.col("profile_id")
    )
    return (
        profiles.groupBy("customerId")
        .agg(F.max_by(F.struct(*columns), order).alias("_doc"))
        .select("customerId", *[F.col(f"_doc.{c}").alias(c) for c in columns])
        .select(*PROFILE_COLUMNS)
    )


def profile_latest(profiles: DataFrame) -> DataFrame:
    return latest_versions(normalize_profiles(profiles))


def profile_rejects(profiles: DataFrame) -> DataFrame:
    """Documents that cannot identify an account or are repeated exports.

    ``missing_id``: null or blank id; ``bad_id``: the normalised id is not C
    and digits; ``duplicate_document``: every copy of a ``profile_id`` after
    the first. Copies are identical, so which one is kept does not matter.
    """
    nid = normalized_id()
    copy_no = F.row_number().over(Window.partitionBy("profile_id").orderBy(F.lit(1)))
    reason = (
        F.when(F.col("customerId").isNull() | (_trim(F.col("customerId")) == ""), F.lit("missing_id"))
        .when(~nid.rlike(CUSTOMER_ID_PATTERN), F.lit("bad_id"))
        .when(F.col("_copy") > 1, F.lit("duplicate_document"))
    )
    return (
        profiles.withColumn("_copy", copy_no)
        .select("profile_id", "customerId", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def upsert_profiles(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a batch of profile documents into a latest-version table.

    Each changed customer keeps whichever of its current row and its newest
    change is newer; new customers are inserted; untouched rows stay. Merging
    the same batch again gives the same table.
    """
    return latest_versions(target.select(*PROFILE_COLUMNS).unionByName(normalize_profiles(changes)))


_DUCK_NORM = (
    "upper(regexp_replace(customerId, '^\\s+|\\s+$', '', 'g'))"
)

PROFILE_LATEST_SQL = f"""
WITH n AS (
  SELECT * REPLACE ({_DUCK_NORM} AS customerId,
                    lower(regexp_replace(segment, '^\\s+|\\s+$', '', 'g')) AS segment)
  FROM customer_profiles
), d AS (SELECT DISTINCT * FROM n WHERE customerId IS NOT NULL AND customerId <> '')
SELECT profile_id, customerId, full_name, email, phone, birth_date, segment, country, address, products,
       credit_score, annual_income, kyc_status, opened_at, updated_at, notes
FROM (SELECT *, row_number() OVER (PARTITION BY customerId
                                   ORDER BY updated_at DESC NULLS LAST, profile_id DESC) AS rn FROM d)
WHERE rn = 1
"""

PROFILE_REJECTS_SQL = f"""
WITH r AS (
  SELECT profile_id, customerId,
         CASE WHEN customerId IS NULL OR regexp_replace(customerId, '^\\s+|\\s+$', '', 'g') = '' THEN 'missing_id'
              WHEN NOT regexp_full_match({_DUCK_NORM}, 'C[0-9]+') THEN 'bad_id'
              WHEN row_number() OVER (PARTITION BY profile_id) > 1 THEN 'duplicate_document' END AS reason
  FROM customer_profiles
)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def write_profile_table(latest: DataFrame, table: str, path: str, buckets: int = 16) -> None:
    """Save latest profiles as the external catalog table ``table`` at
    ``path``, bucketed and sorted by ``customerId`` so joins and lookups on
    the customer read co-located, pre-sorted files."""
    (
        latest.select(*PROFILE_COLUMNS)
        .write.mode("overwrite")
        .bucketBy(buckets, "customerId")
        .sortBy("customerId")
        .option("path", path)
        .saveAsTable(table)
    )


def create_profile_table(spark, table: str, root: str, latest: DataFrame) -> DataFrame:
    """Write a first version of the latest-profile table under ``root`` and
    register ``table`` over it (database created if absent)."""
    import uuid

    from ledgerlens.sources.tables import register_table

    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    latest.select(*PROFILE_COLUMNS).write.parquet(version)
    register_table(spark, table, version, _PROFILE_DDL)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def merge_profiles(spark, table: str, changes: DataFrame, root: str) -> DataFrame:
    """Upsert a batch of profile documents into ``table``.

    The merged table is written as a new version folder under ``root`` and
    the table is then pointed at it with one ``ALTER TABLE ... SET
    LOCATION``, so readers see the old or the new version, never a partial
    one, and the read of the current version never races its overwrite.
    Merging the same batch again yields the same rows.
    """
    import uuid

    merged = upsert_profiles(spark.table(table), changes)
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    merged.write.parquet(version)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _ddl() -> str:
    from ledgerlens.schema import PROFILE_SCHEMA

    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in PROFILE_SCHEMA.fields)


_PROFILE_DDL = _ddl()
