"""Readers and writers: Parquet tables, the catalog, landed history, CSV
export lines, topic envelopes, customer profiles and output sinks."""
