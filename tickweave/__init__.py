"""tickweave: FX quote and social-post message processing on Spark.

The package turns raw broker envelopes into typed tables, computes slow and
fast moving averages per instrument, emits BUY/SELL crossover decisions,
flattens nested posts, replays stored records into topics and writes
results through checkpointed sinks, for both historical tables and
Structured Streaming.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst plans it and the same code serves batch and,
where Spark allows, streaming inputs.
"""

__version__ = "0.1.0"
