"""Distributed global ordering helpers.

Spark has no DataFrame row index, and a window without ``partitionBy``
moves every row into one task.  These helpers number rows and compute
running values with two levels instead: per range partition (or block) in
parallel, then a prefix over the small table of per-partition totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickweave.session import checkpoint_root

_POSITION_BITS = 33


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's shared checkpoint folder.

    Pins partitioning and row order so that several passes over the result
    see the same rows in the same places, and cuts lineage so a lost
    executor does not force recomputation of the upstream plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def with_global_rank(df: DataFrame, order: Sequence[str | Column], rank_col: str = "rank") -> DataFrame:
    """Add a 0-based dense position of every row under ``order``.

    Rows are range-partitioned and sorted, checkpointed, and numbered within
    their partition (``monotonically_increasing_id`` keeps the partition id
    in its upper 31 bits and the row's position in the lower 33).  Each
    partition's offset is the running total of the sizes of the partitions
    before it; that table has one row per partition, so broadcasting it is
    bounded by the partition count, not by the data.  Rows equal in every
    ordering column may take either of their positions.
    """
    cols = list(df.columns)
    # Rows equal in every ordering column (e.g. many redelivered copies of one
    # event) would share one range; a tie-breaker lets the range partitioner
    # split such a group.  Its values only order equal rows among themselves.
    keys = [*order, "_tie"]
    tied = df.select(*cols, F.monotonically_increasing_id().alias("_tie"))
    ranged = checkpointed(tied.repartitionByRange(*keys).sortWithinPartitions(*keys)).drop("_tie")
    mid = F.monotonically_increasing_id()
    ids = ranged.select(*cols, mid.alias("_mid")).select(
        *cols,
        F.shiftright("_mid", _POSITION_BITS).alias("_part"),
        F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1).alias("_pos"),
    )
    sizes = ids.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size"))
        .alias("_offset"),
    )
    return ids.join(F.broadcast(offsets), "_part").select(*cols, (F.col("_offset") + F.col("_pos")).alias(rank_col))


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                       block: int = 4096, keys: Sequence[str] = ()) -> DataFrame:
    """For a table with one row per ``order_col`` value (a long) within each
    ``keys`` group, add the maximum of ``value_col`` over the group's rows
    with a smaller ``order_col``.

    Two levels: a running maximum inside fixed-size blocks of the ordering
    key (parallel over blocks, so a long or hot group is split) and a prefix
    over per-block maxima (one row per group and block).  Null when nothing
    precedes.
    """
    keys = list(keys)
    blk = F.floor(F.col(order_col) / block)
    t = df.select("*", blk.alias("_blk"))
    inside = Window.partitionBy(*keys, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    t = t.select("*", F.max(value_col).over(inside).alias("_in_block"))
    per_block = t.groupBy(*keys, "_blk").agg(F.max(value_col).alias("_blk_max"))
    prior = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.select(*keys, "_blk", F.max("_blk_max").over(prior).alias("_prior"))
    joined = t.join(before, [*keys, "_blk"])
    best = F.greatest(F.col("_in_block"), F.col("_prior"))
    return joined.select(*df.columns, best.alias(out_col))
