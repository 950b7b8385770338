"""Training-corpus pipeline: from raw documents to token ids, in stages that each rewrite the whole table.

Every stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before it kept and ``folder`` holds the other tables.  Stages meet through
Parquet files in the shared checkpoint folder, so a lost executor or a failed
stage costs that stage only.
"""

from __future__ import annotations

import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm import byte_bpe, decontamination, labels, line_dedup, quality_classifier, simhash
from tickweave.llm.queries import table, tokenizer_path
from tickweave.session import checkpoint_root

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_QUALITY = 0.7


def documents(docs: DataFrame) -> DataFrame:
    """The columns of documents that still hold a visible character, with ``n_chars`` of the text as it is now."""
    return (docs.filter(F.col("text").rlike(r"[^\x00-\x20]"))
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier, fitted on the labelled ones, accepts.

    Without labels of both kinds there is nothing to learn, and all stay.
    """
    sample = labels.labelled_texts(docs, table(spark, folder, "labels"), "quality", F.lit(True),
                                   quality_classifier.MAX_TRAINING_ROWS)
    forest = quality_classifier.fit(sample)
    if not forest.leaf.any():
        warnings.warn("no documents of both qualities are labelled: the quality classifier keeps all", stacklevel=2)
        return docs.select(*COLUMNS)
    score = quality_classifier.quality(F.col("text"), forest)
    return docs.select(*COLUMNS).filter(score >= MIN_QUALITY)


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that three or more documents share, except from one of them, and documents without other lines."""
    return documents(line_dedup.drop_shared_lines(docs.select(*COLUMNS)))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Rows without an id stay, as no group can name them.
    """
    dropped = (simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
               .filter("doc_id != component_id").select("doc_id").distinct())
    return docs.select(*COLUMNS).join(dropped, "doc_id", "left_anti").select(*COLUMNS)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return documents(decontamination.remove_passages(docs.select(*COLUMNS), table(spark, folder, "benchmark")))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode each text as byte-level BPE, and decode it again as a check.

    Returns ``doc_id``, ``lang``, ``source``, the text as decoded, its
    ``token_ids`` and ``n_tokens``.
    """
    vocabulary = byte_bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encoded = docs.select("doc_id", "lang", "source", byte_bpe.round_trip(F.col("text"), vocabulary).alias("coded"))
    text = F.col("coded.decoded").cast("string").alias("text")
    return encoded.select("doc_id", "lang", "source", text, "coded.token_ids",
                          F.size("coded.token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", own_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the stored documents and return the last one's result."""
    place = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{place}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
