"""Documents ranked by how much better a target language model predicts them than a background model."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.llm.word_hashes import hashed_words, mix

#: Weight of the single-word estimate, in observed pairs.
SMOOTHING = 20.0
#: Words of the texts that one task counts or scores together, on average.
BLOCK_WORDS = 1 << 20


class Block(NamedTuple):
    """The words of some texts, and the distinct keys under which they and their pairs are counted."""

    text: np.ndarray
    follows: np.ndarray
    keys: np.ndarray
    word: np.ndarray
    pair: np.ndarray


def read_block(texts: pa.ChunkedArray) -> Block:
    """Find each word's text and key, the words that follow another in their text, and the keys of these pairs.

    ``keys`` is sorted, and ``word`` and ``pair`` are places in it.  Its first
    key, 0, stands for all words together.
    """
    found = [(first + np.repeat(np.arange(len(counts)), counts), hashes)
             for first, counts, hashes, _ in hashed_words(pa.concat_arrays([pa.array([], texts.type), *texts.chunks]))]
    text = np.concatenate([np.zeros(0, np.int64), *[part for part, _ in found]])
    word = np.concatenate([np.zeros(0, np.uint64), *[part for _, part in found]])
    follows = np.flatnonzero(text[1:] == text[:-1]) + 1
    pair = mix(word[follows - 1] * np.uint64(0x9E3779B97F4A7C15) + word[follows])
    keys, places = np.unique(np.concatenate([np.zeros(1, np.uint64), word, pair]), return_inverse=True)
    return Block(text, follows, keys, *np.split(places[1:], [len(word)]))


def pack(values: np.ndarray) -> bytes:
    """Integers as bytes, the first byte of all of them, then the second: shuffles compress these well."""
    return values.reshape(-1, 1).view(np.uint8).T.tobytes()


def unpack(data: bytes, kind: type[np.integer]) -> np.ndarray:
    """The integers that ``pack`` was given, in one dimension."""
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def count_block(rows: pa.Table, ranges: int) -> pa.Table:
    """Count the keys of one block in its target texts and in all its texts, a row for each range of keys."""
    block = read_block(rows["text"])
    counts = np.zeros((2, len(block.keys)), np.int32)
    for row, chosen in enumerate((in_target(rows)[block.text], np.ones(len(block.text), bool))):
        counts[row] = np.bincount(np.concatenate([block.word[chosen], block.pair[chosen[block.follows]]]),
                                  minlength=len(block.keys))
        counts[row, 0] = chosen.sum()
    spans = (block.keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(spans)) + 1
    return pa.table({
        "range": spans[np.append(0, cuts)].astype(np.int64),
        "block": pa.array([rows["block"][0].as_py()] * (len(cuts) + 1), pa.int64()),
        "keys": pa.array([pack(np.diff(part, prepend=np.uint64(0))) for part in np.split(block.keys, cuts)],
                         pa.binary()),
        "counts": pa.array([pack(part) for part in np.split(counts, cuts, axis=1)], pa.binary()),
    })


def in_target(rows: pa.Table) -> np.ndarray:
    """Whether each row's document is one of the target's, which the block's rows without text name."""
    named = rows.filter(rows["names_target"])["doc_id"]
    return pc.is_in(rows["doc_id"], value_set=named).to_numpy()


def add_counts(rows: pa.Table) -> pa.Table:
    """Add up one range of keys over all blocks, and give each block the sums of the keys it holds, in its order."""
    keys = [np.cumsum(unpack(part.as_py(), np.uint64)) for part in rows["keys"]]
    counts = np.concatenate([unpack(part.as_py(), np.int32).reshape(2, -1) for part in rows["counts"]], axis=1)
    _, places = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.stack([np.bincount(places, row)[places] for row in counts]).astype(np.int64)
    parts = np.split(sums, np.cumsum([len(part) for part in keys])[:-1], axis=1)
    return pa.table({"block": rows["block"], "range": rows["range"],
                     "sums": pa.array([pack(part) for part in parts], pa.binary())})


def own_counts(text: np.ndarray, key: np.ndarray) -> np.ndarray:
    """How often each entry's key occurs in the entry's own text."""
    _, place, counts = np.unique(text * (key.max(initial=0) + 1) + key, return_inverse=True, return_counts=True)
    return counts[place]


def score_block(rows: pa.Table, counted: pa.Table, vocabulary: int) -> pa.Table:
    """Mean losses of one block's texts under both models without the text itself, from the sums of the block's keys."""
    block = read_block(rows["text"])
    sums = np.concatenate([unpack(part.as_py(), np.int64).reshape(2, -1)
                           for part in counted.sort_by("range")["sums"]], axis=1).astype(float)
    sizes = np.bincount(block.text, minlength=len(rows))
    own_words, own_pairs = own_counts(block.text, block.word), own_counts(block.text[block.follows], block.pair)
    result, target_size = [sizes], 0
    for model, holds in zip(sums, (in_target(rows), np.ones(len(rows), bool))):
        held = holds[block.text]
        size = (model[0] - holds * sizes)[block.text]
        # Smoothing weighs the same in both models only if they stand for equally many words.
        target_size = target_size if len(result) > 1 else size
        scale = target_size / np.maximum(size, 1)
        single = (model[block.word] - held * own_words) * scale
        joint, history = np.zeros((2, len(single)))
        joint[block.follows] = (model[block.pair] - held[block.follows] * own_pairs) * scale[block.follows]
        history[block.follows] = single[block.follows - 1]
        chance = (joint + SMOOTHING * (single + 1) / (target_size + vocabulary)) / (np.maximum(history, joint) + SMOOTHING)
        result.append(np.bincount(block.text, -np.log(chance), len(rows)) / np.maximum(sizes, 1))
    scored = pa.table({"doc_id": rows["doc_id"], "n_words": result[0], "target_loss": result[1],
                       "background_loss": result[2], "difference": result[1] - result[2]})
    return scored.filter(pc.invert(rows["names_target"]))


def vocabulary(docs: DataFrame) -> DataFrame:
    """``(word, n)``: the hash of every word of the texts, and how often it occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashes for _, _, hashes, _ in hashed_words(batch.column(0))]
            words, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``(doc_id, n_words, target_loss, background_loss, difference)`` for every row of ``docs (doc_id, text)``.

    The target model counts the words and word pairs of the documents that
    ``target (doc_id)`` names, the background model those of all documents.
    Both know every word and pair of the corpus, have one order and one
    smoothing, and the background's counts are scaled to the size of the
    target's, so their losses can be compared.  Neither counts the text that
    it scores, so texts inside and outside the target are judged alike.

    Losses are means over all words of the text, in nats; ``difference`` is
    the target's loss less the background's, so low values are close to the
    target.  Texts without words have losses of 0.

    Documents are dealt into blocks by id.  A block's counts travel as packed
    arrays, one for each range of keys, are added up there, and come back as
    the sums of just the keys that the block holds: no task needs a whole
    model, whatever the corpus.
    """
    size = vocabulary(docs).agg(F.count("*").alias("distinct"), F.sum("n").alias("words")).first()
    blocks = (size.words or 0) // BLOCK_WORDS + 1

    def dealt(key: Column) -> Column:
        return F.pmod(key, F.lit(blocks)).alias("block")

    doc_id = F.col("doc_id")
    kind = docs.schema["doc_id"].dataType
    texts = docs.select(dealt(F.when(doc_id.isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))),
                        "doc_id", "text", F.lit(False).alias("names_target"))
    names = (target.select(doc_id.cast(kind)).filter(doc_id.isNotNull())
             .select(dealt(F.xxhash64("doc_id")), "doc_id", F.lit(None).cast("string").alias("text"), F.lit(True)))
    rows = texts.union(names)
    counted = (rows.groupBy("block")
               .applyInArrow(lambda rows: count_block(rows, blocks),
                             "range long, block long, keys binary, counts binary")
               .groupBy("range").applyInArrow(add_counts, "block long, range long, sums binary"))
    distinct = size.distinct
    return (rows.groupBy("block").cogroup(counted.groupBy("block"))
            .applyInArrow(lambda rows, counted: score_block(rows, counted, distinct),
                          f"doc_id {kind.simpleString()}, n_words long, target_loss double, background_loss double, "
                          "difference double"))
