"""Writers: partitioned tables, idempotent per-batch writes, keyed merges and topics.

Nothing here deletes data.  Retries are made harmless by writing each
micro-batch into its own ``batch_id`` partition with dynamic partition
overwrite, and keyed merges write a new table *version* instead of
rewriting files that a reader may be scanning.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from tickweave.session import checkpoint_root

VERSION_COL = "version"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's shared checkpoint location.

    The cluster names that location in ``spark.checkpoint.dir``; every
    executor can reach it, unlike a machine-local temporary folder.
    """
    base = checkpoint_root(spark)
    return f"{base.rstrip('/')}/tickweave/{name}-{uuid.uuid4().hex[:12]}"


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet",
                      mode: str = "append") -> None:
    """Write ``df`` into folders by ``partition_cols``.

    Rows are clustered by the partition columns first so each task writes
    few files; adaptive execution splits a heavy partition value over as many
    tasks as its size asks for.
    """
    (df.hint("rebalance", *partition_cols)
       .write.mode(mode).format(fmt).partitionBy(*partition_cols).save(path))


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                partition_cols: Sequence[str] = ()) -> None:
    """Idempotent write of one micro-batch: replaces only its own
    ``batch_id`` partition, so a replayed batch leaves no duplicates."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .format(fmt).partitionBy("batch_id", *partition_cols).save(path))


def current_version(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    """The newest version of a versioned table and its number (0 if none)."""
    try:
        table = spark.read.parquet(path)
    except AnalysisException:
        return None, 0
    newest = table.agg(F.max(VERSION_COL)).first()[0]
    if newest is None:
        return None, 0
    return table.where(F.col(VERSION_COL) == newest).drop(VERSION_COL), int(newest)


def merge_versioned(spark: SparkSession, path: str, updates: DataFrame, key: Sequence[str],
                    order: Sequence[Column]) -> DataFrame:
    """Upsert ``updates`` into the versioned table at ``path``.

    Per key the row with the greatest ``order`` wins between the stored row
    and the candidates, so an older row never replaces a newer one and
    re-running the same updates yields the same content.  The result is
    written as a new version; earlier versions stay readable.
    """
    current, version = current_version(spark, path)
    rows = updates if current is None else current.unionByName(updates)
    others = [c for c in rows.columns if c not in key]
    merged = rows.groupBy(*key).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_row")) \
        .select(*key, *[F.col("_row")[c].alias(c) for c in others])
    merged.withColumn(VERSION_COL, F.lit(version + 1)).write.mode("append").partitionBy(VERSION_COL).parquet(path)
    newest, _ = current_version(spark, path)
    return merged if newest is None else newest


def publish(df: DataFrame, value_col: str, fmt: str = "text", path: str | None = None,
            options: dict[str, str] | None = None) -> tuple[int, bool]:
    """Publish ``value_col`` as keyless messages; return ``(sent, failed)``.

    ``fmt='kafka'`` with ``options`` (bootstrap servers, topic) sends to a
    broker; the default writes text files to ``path`` as an offline topic.
    The count is observed during the write itself, so publishing scans the
    input once; a failed send raises, which is reported as ``failed``.
    """
    obs = Observation("publish")
    out = df.select(F.col(value_col).cast("string").alias("value")).observe(obs, F.count(F.lit(1)).alias("sent"))
    writer = out.write.format(fmt).mode("append").options(**(options or {}))
    try:
        writer.save(path) if path is not None else writer.save()
    except Exception:
        logging.getLogger(__name__).exception("publishing failed")
        return 0, True
    return int(obs.get["sent"]), False
