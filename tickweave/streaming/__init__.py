"""Structured Streaming jobs built from the same operators as the batch path.

Every job takes a streaming DataFrame (a broker topic, a file topic, or any
source producing the envelope columns), a sink folder and a checkpoint
folder, and returns the started :class:`StreamingQuery`.  Sinks are either
file sinks (exactly-once through their commit log) or ``foreachBatch``
writers that replace only their own ``batch_id`` partition, so a batch
replayed after a failure leaves no duplicates.
"""
