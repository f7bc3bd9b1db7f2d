"""Structured Streaming jobs over the raw transaction topic.

Each ``start_*`` function takes the topic as a streaming DataFrame of
messages (Kafka source layout: ``key``, ``value``, ``topic``, ``partition``,
``offset``, ``timestamp``), wires the shared batch transforms, and starts a
query that resumes offsets and state from its checkpoint. The trigger is a
parameter: a processing-time interval in production, ``availableNow`` to
drain what is there and stop.
"""
