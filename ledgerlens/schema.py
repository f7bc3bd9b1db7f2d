"""Record layouts shared by batch and streaming code."""

from __future__ import annotations

from pyspark.sql import types as T

# The transaction record, in wire order. Every field is nullable.
LEDGER_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("step", T.IntegerType()),
    ("type", T.StringType()),
    ("amount", T.DoubleType()),
    ("nameOrig", T.StringType()),
    ("oldbalanceOrg", T.DoubleType()),
    ("newbalanceOrig", T.DoubleType()),
    ("nameDest", T.StringType()),
    ("oldbalanceDest", T.DoubleType()),
    ("newbalanceDest", T.DoubleType()),
    ("isFraud", T.IntegerType()),
    ("isFlaggedFraud", T.IntegerType()),
)

LEDGER_COLUMNS: tuple[str, ...] = tuple(name for name, _ in LEDGER_FIELDS)

LEDGER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LEDGER_FIELDS])

INT_FIELDS = tuple(n for n, t in LEDGER_FIELDS if isinstance(t, T.IntegerType))
DOUBLE_FIELDS = tuple(n for n, t in LEDGER_FIELDS if isinstance(t, T.DoubleType))
STRING_FIELDS = tuple(n for n, t in LEDGER_FIELDS if isinstance(t, T.StringType))

# The five transaction types of the ledger.
TRANSACTION_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")

# Wire type names used by the envelope's schema descriptor.
WIRE_TYPES = {T.IntegerType(): "int32", T.StringType(): "string", T.DoubleType(): "double"}

# Columns of a message on the transaction topic (the Kafka source layout).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("profile_id", T.StringType(), True),
        T.StructField("customerId", T.StringType(), True),
        T.StructField("full_name", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("phone", T.StringType(), True),
        T.StructField("birth_date", T.DateType(), True),
        T.StructField("segment", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField(
            "address",
            T.StructType(
                [
                    T.StructField("line1", T.StringType(), True),
                    T.StructField("city", T.StringType(), True),
                    T.StructField("postcode", T.StringType(), True),
                    T.StructField("country", T.StringType(), True),
                ]
            ),
            True,
        ),
        T.StructField("products", T.ArrayType(T.StringType(), True), True),
        T.StructField("credit_score", T.IntegerType(), True),
        T.StructField("annual_income", T.DoubleType(), True),
        T.StructField("kyc_status", T.StringType(), True),
        T.StructField("opened_at", T.TimestampType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
        T.StructField("notes", T.StringType(), True),
    ]
)

PROFILE_COLUMNS = tuple(f.name for f in PROFILE_SCHEMA.fields)
