"""Starting, draining and stopping streaming queries."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

LIVE_TRIGGER = {"processingTime": "5 seconds"}
DRAIN_TRIGGER = {"availableNow": True}


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          name: str | None = None, spark: SparkSession | None = None,
          state_partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` with a checkpoint and trigger.

    Stateful queries keep their state in as many partitions as the session's
    shuffle setting says when the checkpoint is first created; Spark records
    that number and reuses it on every restart.  ``state_partitions`` (default:
    the cluster's default parallelism) sets it for this query only, so a
    session tuned for large batch shuffles does not give a small keyed state
    hundreds of tasks per micro-batch.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or LIVE_TRIGGER))
    if name:
        w = w.queryName(name)
    if spark is None:
        return w.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        return w.start()
    finally:
        spark.conf.set(key, previous)


def drain(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a bounded run (``availableNow``) to finish; re-raise its error."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def drain_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for bounded runs that work side by side; if one fails, stop the others and raise its error."""
    try:
        for query in queries:
            drain(query)
    finally:
        for query in queries:
            query.stop()


def stop_after(query: StreamingQuery, batches: int, timeout_s: float = 600.0, poll_s: float = 0.2,
               reached: Callable[[], bool] = lambda: True) -> int:
    """Stop ``query`` once at least ``batches`` micro-batches have completed
    and ``reached`` holds, or earlier when it has consumed everything
    available and sits idle.

    Returns the id of the last completed batch.  The stop may interrupt a
    batch in flight; its work is redone from the checkpoint on restart.
    """
    deadline = time.monotonic() + timeout_s
    done = -1
    while time.monotonic() < deadline and query.isActive:
        progress = query.lastProgress
        if progress is not None:
            done = int(progress["batchId"])
            if done + 1 >= batches and reached():
                break
            status = query.status
            if not status["isDataAvailable"] and not status["isTriggerActive"] and progress["numInputRows"] == 0:
                break
        time.sleep(poll_s)
    query.stop()
    return done
