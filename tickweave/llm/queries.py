"""The operators applied to stored tables: each function takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.llm import (byte_bpe, centroids, cross_entropy, decontamination, labels, line_dedup, quality_classifier,
                           quality_rules, simhash, suffix_dedup, token_counts)
from tickweave.llm import toxicity as toxic_words

#: Longest text, in tokens, that a model with a context of this size reads whole.
CONTEXT_TOKENS = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labels."""
    docs = table(spark, folder, "documents")
    held_out = labels.fold("doc_id", 5) == 0
    sample = labels.labelled_texts(docs, table(spark, folder, "labels"), "toxic", ~held_out,
                                   toxic_words.MAX_TRAINING_ROWS)
    score = toxic_words.toxicity(F.col("text"), toxic_words.fit(sample))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labels."""
    docs = table(spark, folder, "documents")
    held_out = labels.fold("doc_id", 4) == 2
    sample = labels.labelled_texts(docs, table(spark, folder, "labels"), "quality", ~held_out,
                                   quality_classifier.MAX_TRAINING_ROWS)
    score = quality_classifier.quality(F.col("text"), quality_classifier.fit(sample))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the model's context."""
    docs = table(spark, folder, "documents")
    tokens = token_counts.token_count(F.col("text"), tokenizer_path("word_bpe_49k.json"))
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based quality verdict of every document, with the counts behind it."""
    return quality_rules.apply_rules(table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and of which items."""
    docs = decontamination.find_passages(table(spark, folder, "documents").select("doc_id", "text"),
                                         table(spark, folder, "benchmark"))
    hit = F.aggregate("passages.spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    items = F.array_join(F.array_sort(F.col("passages.items").cast("array<string>")), ",")
    return (docs.select("doc_id", "passages.n_words", hit.alias("n_hit"),
                        F.size("passages.items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of its token ids and of the decoded bytes."""
    vocabulary = byte_bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    coded = byte_bpe.round_trip(F.col("text"), vocabulary).alias("coded")
    ids = F.array_join(F.col("coded.token_ids").cast("array<string>"), ",")
    return (table(spark, folder, "documents").select("doc_id", coded)
            .select("doc_id", F.size("coded.token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                    F.sha2("coded.decoded", 256).alias("decoded_sha256")))


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much closer every document is to the documents labelled good than to all documents."""
    good = table(spark, folder, "labels").filter("quality = 1").select("doc_id")
    return cross_entropy.score(table(spark, folder, "documents").select("doc_id", "text"), good)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document because other documents hold them too, and a digest of what stays."""
    kept = line_dedup.drop_shared_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document because earlier text holds them in 100 others, and a digest of what stays."""
    left = suffix_dedup.drop_repeats(table(spark, folder, "documents").select("doc_id", "text"), length=100)
    return left.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster among 40, with the spread of the cluster and of all, and a digest of the centroid."""
    found, middle = centroids.cluster(table(spark, folder, "embeddings"), clusters=40, rounds=5, seed=2)
    written = [(number, ",".join(map(str, centroid))) for number, centroid in enumerate(middle.tolist())]
    digests = (spark.createDataFrame(written, "cluster int, components string")
               .select("cluster", F.sha2("components", 256).alias("centroid_sha256")))
    # One row for each cluster.
    spread = (found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
              .select("*", F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia")).join(digests, "cluster"))
    return (found.join(F.broadcast(spread), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
