"""Queries over the post message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickweave.operators import posts, quotes
from tickweave.sinks import shared_folder, merge_versioned
from tickweave.sources import read_table

POSTS = "post_messages"


def post_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored post message table."""
    return read_table(spark, folder, POSTS)


def post_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Post, included users and matching rules per message, with arrival and processing times."""
    return posts.parse_posts(post_messages(spark, folder))


def post_users(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user included in each post message; no de-duplication."""
    return posts.post_users(post_messages(spark, folder))


def post_rules(spark: SparkSession, folder: str) -> DataFrame:
    """One row per matching rule attached to each post message."""
    return posts.post_rules(post_messages(spark, folder))


def post_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per broker event of the post table."""
    return quotes.dedup_events(post_messages(spark, folder)).select(
        "sequenceNumber", "partition", "offset", "enqueuedTime", "body")


def user_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge per-user mention totals into a user table keyed by id.

    Updates carry totals over the whole input, so merging the same input
    again yields the same table.
    """
    table = shared_folder(spark, "users")
    updates = posts.user_mentions(post_messages(spark, folder))
    return merge_versioned(spark, table, updates, ["id"], [F.col("last_seen"), F.col("mentions")])


def user_count_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct users mentioned in posts (1% standard error)."""
    return posts.distinct_user_estimate(post_messages(spark, folder))
