"""ledgerlens: banking-ledger analytics on Apache Spark.

The package turns one transaction ledger - read as a Parquet table, a catalog
table, headed CSV exports or a stream of JSON envelope messages - into fraud
alerts, churn alerts over sliding event-time windows, risk and lifetime-value
scores, compliance/fraud/dormancy reports, customer-360 tables and
account-graph analytics.

Layout:

- ``schema``, ``rules``: the record layout and every threshold and weight.
- ``functions``: column expressions (tiers, rates, flags, event time).
- ``sources``: readers and writers (Parquet, catalog, CSV lines, envelopes,
  landed history, profiles, sinks).
- ``operators``: ``DataFrame -> DataFrame`` transforms (reports, scores,
  churn, graph, sketches, data quality, models).
- ``plans``: runnable jobs that read the tables from a folder and chain the
  operators, one function per job.
- ``streaming``: Structured Streaming jobs over the transaction topic.

Importing the package starts nothing; every job takes a ``SparkSession``.
"""

__version__ = "0.1.0"
