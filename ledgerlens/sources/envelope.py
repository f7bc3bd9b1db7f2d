"""The transaction topic's JSON envelope: ``{"schema": ..., "payload": ...}``.

Decoding parses each message once into a VARIANT and reads the 11 payload
members by name with an exact JSON type check: int fields need a JSON
integer within 32 bits, double fields any JSON number, string fields a JSON
string. A member that is absent, JSON null or of another type decodes to
null; a value that is null, not a JSON object or has no payload object
decodes to 11 nulls. Everything runs as built-in expressions.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schema import LEDGER_COLUMNS, LEDGER_FIELDS, WIRE_TYPES

# The constant schema descriptor that precedes every payload on the topic.
SCHEMA_DESCRIPTOR = {
    "type": "struct",
    "name": "Transaction",
    "fields": [{"type": WIRE_TYPES[t], "field": n} for n, t in LEDGER_FIELDS],
}
SCHEMA_DESCRIPTOR_JSON = json.dumps(SCHEMA_DESCRIPTOR, separators=(",", ":"))

_INT_RANGE = (-(2**31), 2**31 - 1)
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def encode_envelope(tx: DataFrame) -> DataFrame:
    """One ``value`` per row: the descriptor plus the row's 11 fields as
    ``payload`` (null fields omitted)."""
    payload = F.to_json(F.struct(*[F.col(c) for c in LEDGER_COLUMNS]))
    value = F.concat(F.lit('{"schema":' + SCHEMA_DESCRIPTOR_JSON + ',"payload":'), payload, F.lit("}"))
    return tx.select(value.alias("value"))


# The payload's members are parsed into VARIANTs, so each keeps its JSON type.
_STRICT = {"allowSingleQuotes": "false"}
PAYLOAD_SCHEMA = "payload struct<" + ", ".join(f"`{n}`: variant" for n, _ in LEDGER_FIELDS) + ">"


def one_json_text(value: Column) -> Column:
    """The message as text, or null unless it is valid UTF-8 and one JSON value.

    The JSON parser stops at the end of the first value. As an array's first
    element, followed by a second one, a value with anything after it gives
    an array of another length or none.
    """
    text = value.cast("string")
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.when(F.is_valid_utf8(text) & alone, text)


def parsed_payload(value: Column) -> Column:
    """The message value parsed once: a struct whose ``payload`` holds the
    11 members as VARIANTs. ``payload`` is null when the value is not JSON,
    is not an object, or has no payload object."""
    return F.from_json(one_json_text(value), PAYLOAD_SCHEMA, _STRICT)


def _typed_member(member: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(decoded value or null, True when present, not null and ill-typed)."""
    kind = F.schema_of_variant(member)
    if isinstance(dtype, T.IntegerType):
        as_long = F.try_variant_get(member, "$", "bigint")
        fits = (kind == "BIGINT") & as_long.between(*_INT_RANGE)
        value = F.when(fits, as_long.cast("int"))
    elif isinstance(dtype, T.DoubleType):
        fits = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
        value = F.when(fits, F.try_variant_get(member, "$", "double"))
    else:
        fits = kind == "STRING"
        value = F.when(fits, F.try_variant_get(member, "$", "string"))
    bad = member.isNotNull() & (kind != "VOID") & ~F.coalesce(fits, F.lit(False))
    return value.cast(dtype), bad


# For decoding, numeric members are parsed straight to their types (a JSON
# integer within 32 bits for ints, any JSON number for doubles; anything else
# becomes null) and only the string members go through a VARIANT, whose JSON
# type is checked, since a plain string field would accept any token as text.
DECODE_SCHEMA = "payload struct<" + ", ".join(
    f"`{n}`: {'variant' if isinstance(t, T.StringType) else t.simpleString()}" for n, t in LEDGER_FIELDS
) + ">"
_DECODE_OPTIONS = _STRICT | {"allowNonNumericNumbers": "false"}


def decode_envelope(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 11 ledger columns of each message's payload (plus ``keep``
    columns of the message), one row per message."""
    parsed = messages.select(
        *keep, F.from_json(one_json_text(F.col("value")), DECODE_SCHEMA, _DECODE_OPTIONS).alias("_j")
    )
    columns = []
    for n, t in LEDGER_FIELDS:
        member = F.col(f"_j.payload.{n}")
        if isinstance(t, T.StringType):
            member = F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))
        columns.append(member.cast(t).alias(n))
    return parsed.select(*keep, *columns)


def decode_reason(value: Column, parsed: Column) -> Column:
    """Why a message does not decode cleanly, or null when it does.

    Telling "not JSON" from "no payload" needs a strict parse of the whole
    value, which only runs for the few messages without a payload object.
    """
    payload = parsed.getField("payload")
    is_object = F.coalesce(
        F.schema_of_variant(F.try_parse_json(one_json_text(value))).startswith("OBJECT"), F.lit(False)
    )
    any_bad = F.lit(False)
    for n, t in LEDGER_FIELDS:
        any_bad = any_bad | _typed_member(payload.getField(n), t)[1]
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(payload.isNull(), F.when(is_object, F.lit("no_payload")).otherwise(F.lit("not_json")))
        .when(any_bad, F.lit("bad_field"))
    )


def decode_rejects(messages: DataFrame) -> DataFrame:
    """Messages that do not decode cleanly, with their position and reason.

    The reason comes out of a generator (one row when there is a reason,
    none otherwise) rather than a filter, so the optimizer cannot copy the
    JSON parse into a pushed-down predicate.
    """
    parsed = messages.select("partition", "offset", "timestamp", "value", parsed_payload(F.col("value")).alias("_j"))
    reason = decode_reason(F.col("value"), F.col("_j"))
    return parsed.select(
        "partition", "offset", "timestamp", F.explode(F.array_compact(F.array(reason))).alias("reason")
    )


def payload_drift(messages: DataFrame) -> DataFrame:
    """Per payload member and JSON type: messages that carry it, whether the
    record layout expects it, and when it was first and last seen.

    The payload is read as a map of VARIANTs, which keep the type of members
    that nobody has declared. Messages without a payload object don't count.
    """
    members = F.from_json(one_json_text(F.col("value")), "payload map<string, variant>", _STRICT)["payload"]
    found = messages.select("timestamp", F.explode(members).alias("field", "member"))
    kind = F.schema_of_variant("member")
    json_type = (
        F.when(F.col("member").isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")
    )
    declared = {n: "string" if isinstance(t, T.StringType) else "number" for n, t in LEDGER_FIELDS}
    known = [(F.col("field") == n) & F.col("json_type").isin("null", t) for n, t in declared.items()]
    return (
        found.groupBy("field", json_type.alias("json_type"))
        .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
        .select("field", "json_type", reduce(Column.__or__, known).alias("expected"), "messages", "first_seen", "last_seen")
    )


def message_duplicates(messages: DataFrame) -> DataFrame:
    """Values sent more than once: copies, where the earliest copy sits
    (earliest timestamp, then lowest partition, then lowest offset) and the
    span of timestamps. Nulls never repeat.

    Messages are grouped by the SHA-256 digest of their bytes, so the
    shuffle carries 32 bytes per message instead of the message; the value
    bytes are fetched afterwards only for the few repeated digests.
    """
    keyed = messages.filter(F.col("value").isNotNull()).withColumn("_digest", F.sha2(F.col("value"), 256))
    repeated = (
        keyed.groupBy("_digest")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .filter(F.col("copies") > 1)
    )
    values = (
        keyed.join(repeated.select("_digest"), "_digest", "left_semi")
        .groupBy("_digest")
        .agg(F.first("value").alias("value"))
    )
    return repeated.join(values, "_digest").select(
        "value",
        "copies",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        "first_timestamp",
        "last_timestamp",
    )


# Reference SQL (DuckDB) over a view named txn_messages, using DuckDB's own
# JSON reader and its JSON type names.

def _duck_field(name: str, dtype: T.DataType) -> str:
    path = f"'$.payload.{name}'"
    kind = f"json_type(j, {path})"
    if isinstance(dtype, T.IntegerType):
        return (
            f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, {path}) AS INTEGER) "
            f"IS NOT NULL THEN CAST(json_extract_string(j, {path}) AS INTEGER) END AS {name}"
        )
    if isinstance(dtype, T.DoubleType):
        return (
            f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract_string(j, {path}) AS DOUBLE) END AS {name}"
        )
    return f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string(j, {path}) END AS {name}"


_DUCK_PARSED = """
SELECT *, CASE WHEN json_valid(TRY(decode(value))) AND json_type(TRY(decode(value))) = 'OBJECT'
               THEN CAST(TRY(decode(value)) AS JSON) END AS j
FROM txn_messages
"""

ENVELOPE_DECODE_SQL = (
    "SELECT " + ", ".join(_duck_field(n, t) for n, t in LEDGER_FIELDS) + " FROM (" + _DUCK_PARSED + ")"
)

_DUCK_BAD = " OR ".join(
    f"(json_type(j, '$.payload.{n}') IS NOT NULL AND json_type(j, '$.payload.{n}') <> 'NULL' AND "
    + (
        f"NOT (json_type(j, '$.payload.{n}') IN ('BIGINT', 'UBIGINT') AND "
        f"TRY_CAST(json_extract_string(j, '$.payload.{n}') AS INTEGER) IS NOT NULL))"
        if isinstance(t, T.IntegerType)
        else f"json_type(j, '$.payload.{n}') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'))"
        if isinstance(t, T.DoubleType)
        else f"json_type(j, '$.payload.{n}') <> 'VARCHAR')"
    )
    for n, t in LEDGER_FIELDS
)

DECODE_REJECTS_SQL = f"""
SELECT partition, "offset", "timestamp", reason FROM (
  SELECT partition, "offset", "timestamp",
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN j IS NULL THEN 'not_json'
              WHEN coalesce(json_type(j, '$.payload') <> 'OBJECT', true) THEN 'no_payload'
              WHEN {_DUCK_BAD} THEN 'bad_field' END AS reason
  FROM ({_DUCK_PARSED}))
WHERE reason IS NOT NULL
"""

ENVELOPE_ENCODE_SQL = (
    "SELECT '{\"schema\":' || '" + SCHEMA_DESCRIPTOR_JSON + "' || ',\"payload\":' || "
    "CAST(to_json({'step': step, 'type': type, 'amount': amount, 'nameOrig': nameOrig, "
    "'oldbalanceOrg': oldbalanceOrg, 'newbalanceOrig': newbalanceOrig, 'nameDest': nameDest, "
    "'oldbalanceDest': oldbalanceDest, 'newbalanceDest': newbalanceDest, 'isFraud': isFraud, "
    "'isFlaggedFraud': isFlaggedFraud}) AS VARCHAR) || '}' AS value FROM txn_ledger"
)

MESSAGE_DUPLICATES_SQL = """
SELECT value, count(*) AS copies,
       arg_min(partition, ("timestamp", partition, "offset")) AS first_partition,
       arg_min("offset", ("timestamp", partition, "offset")) AS first_offset,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM txn_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
"""

PAYLOAD_DRIFT_SQL = f"""
WITH p AS (SELECT "timestamp", json_extract(j, '$.payload') AS payload FROM ({_DUCK_PARSED})
           WHERE json_type(j, '$.payload') = 'OBJECT'),
m AS (SELECT "timestamp", payload, unnest(json_keys(payload)) AS field FROM p),
t AS (SELECT "timestamp", field, json_type(payload, '$."' || field || '"') AS kind FROM m),
k AS (SELECT "timestamp", field,
             CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                       WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type FROM t)
SELECT field, json_type,
       (field IN {tuple(n for n, t in LEDGER_FIELDS if isinstance(t, T.StringType))} AND json_type IN ('null', 'string'))
       OR (field IN {tuple(n for n, t in LEDGER_FIELDS if not isinstance(t, T.StringType))} AND json_type IN ('null', 'number')) AS expected,
       count(*) AS messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM k GROUP BY field, json_type
"""
