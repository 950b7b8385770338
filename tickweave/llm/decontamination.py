"""Benchmark passages in training text, found with an FM-index of each shard."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.llm.fm_index import FmIndex
from tickweave.llm.word_hashes import letter_table
from tickweave.operators.ordering import checkpointed

WINDOW = 10
#: Windows searched in one pass over the texts; larger benchmarks take several passes.
PASS_WINDOWS = 500_000
#: Text indexed together.
SHARD_BYTES = 1 << 24

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()),
                                                     T.StructField("end", T.IntegerType())]))),
    T.StructField("items", T.ArrayType(T.LongType()))])


def word_bytes() -> bytes:
    """Translation that lower-cases A-Z and blanks everything but ASCII letters, digits and non-ASCII bytes."""
    return bytes(int(code) or 0x20 for code in letter_table())


class Phrases(NamedTuple):
    """Benchmark windows as word numbers (from 1), grouped by length, with the items that hold each window."""

    words: dict[bytes, int]
    windows: dict[int, np.ndarray]
    items: dict[int, list[list[int]]]


def windows(benchmark: DataFrame) -> DataFrame:
    """``(words, items)``: each distinct window of the items' texts, and the ids of items that hold it.

    A window is ``WINDOW`` consecutive words; a shorter item is one window.
    Items without words or without an id have none.
    """
    table = word_bytes()

    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array) -> pa.Array:
        found = []
        for value in texts.cast(pa.binary()):
            words = (value.as_py() or b"").translate(table).split()
            found.append(list({b" ".join(words[k:k + WINDOW])
                               for k in range(max(len(words) - WINDOW + 1, min(len(words), 1)))}))
        return pa.array(found, pa.list_(pa.binary()))

    return (benchmark.filter("item_id is not null").select("item_id", F.explode(cut("text")).alias("words"))
            .groupBy("words").agg(F.collect_set(F.col("item_id").cast("long")).alias("items")))


def passes(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark's windows as ``Phrases`` of about ``PASS_WINDOWS``, each small enough for every task."""
    found = windows(benchmark).persist()
    groups = max(1, -(-found.count() // PASS_WINDOWS))
    for group in range(groups):
        rows = found.filter(F.pmod(F.xxhash64("words"), F.lit(groups)) == group).sort("words").toArrow()
        numbers: dict[bytes, int] = {}
        lengths, items = defaultdict(list), defaultdict(list)
        for words, owners in zip(rows["words"].to_pylist(), rows["items"].to_pylist()):
            window = [numbers.setdefault(word, len(numbers) + 1) for word in words.split()]
            lengths[len(window)].append(window)
            items[len(window)].append(owners)
        yield benchmark.sparkSession.sparkContext.broadcast(
            (numbers, {n: np.array(lengths[n], np.int64) for n in lengths}, dict(items)))
    found.unpersist()


def search_shard(texts: list[bytes], before: list[dict | None], phrases: Phrases, table: bytes) -> list[dict]:
    """Index a shard of texts, find every occurrence of every window, and add them to what was found ``before``.

    Each text gives its number of words, the merged spans of hit words
    (``end`` exclusive) and the sorted ids of items with a window in it.
    Words that no window holds separate the indexed stretches, and stretches
    shorter than the shortest window are left out, as nothing can match there.
    """
    numbers = phrases.words.get
    parts, sizes = [np.zeros(1, np.int64)], []
    for text in texts:
        words = text.translate(table).split()
        parts += [np.fromiter((numbers(word, 0) for word in words), np.int64, len(words)), parts[0]]
        sizes.append(len(words))
    stream = np.concatenate(parts)
    starts = np.cumsum([1, *(size + 1 for size in sizes)])
    gaps = np.flatnonzero(stream == 0)
    long = np.flatnonzero(np.diff(gaps) > min(phrases.windows, default=len(stream)))
    marks = np.zeros(len(stream) + 1, np.int64)
    owners: dict[int, set[int]] = defaultdict(set)
    for text, earlier in enumerate(before):
        for span in earlier["spans"] if earlier else ():
            marks[starts[text] + span["start"]] += 1
            marks[starts[text] + span["end"]] -= 1
            owners[text].update(earlier["items"])
    if len(long):
        keep = np.zeros(len(stream) + 1, np.int64)
        np.add.at(keep, gaps[long], 1)
        np.add.at(keep, gaps[long + 1], -1)
        kept = np.append(np.flatnonzero(np.cumsum(keep)), gaps[-1])
        index = FmIndex(stream[kept])
        for length, windows_ in phrases.windows.items():
            low, high = index.search(windows_)
            hit = np.flatnonzero(low < high)
            counts = (high - low)[hit]
            rows = np.repeat(low[hit] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            at = kept[index.locate(rows)]
            np.add.at(marks, at, 1)
            np.add.at(marks, at + length, -1)
            pairs = np.unique(np.stack([np.searchsorted(starts, at, "right") - 1, np.repeat(hit, counts)]), axis=1)
            for text, window in pairs.T.tolist():
                owners[text].update(phrases.items[length][window])
    covered = np.cumsum(marks) > 0
    edges = np.flatnonzero(np.diff(covered, prepend=False))
    spans = defaultdict(list)
    for begin, end, text in zip(edges[::2], edges[1::2], np.searchsorted(starts, edges[::2], "right") - 1):
        spans[text].append({"start": int(begin - starts[text]), "end": int(end - starts[text])})
    return [{"n_words": size, "spans": spans[k], "items": sorted(owners[k])} for k, size in enumerate(sizes)]


def search_batch(texts: pa.Array, earlier: pa.Array, phrases: Broadcast) -> list[dict]:
    """Add the findings of one group of windows to ``earlier`` ones, shard by shard."""
    table = word_bytes()
    values = texts.fill_null("").cast(pa.binary())
    shard = np.cumsum(pc.binary_length(values).to_numpy(zero_copy_only=False), dtype=np.int64) // SHARD_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(values)]
    results = []
    for start, end in zip(cuts, cuts[1:]):
        results += search_shard(values[start:end].to_pylist(), earlier[start:end].to_pylist(),
                                Phrases(*phrases.value), table)
    return results


def add_passages(text: Column, before: Column, phrases: Broadcast) -> Column:
    """What was found ``before`` in each text, and the occurrences of one group of windows."""
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(search_batch(texts, earlier, phrases),
                        pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.int64()))]))

    return search(text, before)


def before_last_pass(docs: DataFrame, benchmark: DataFrame, column: str) -> tuple[DataFrame, Broadcast]:
    """``docs`` with what all groups of windows but the last find, as ``column``, and the last group.

    Findings are written between groups, so no task holds more than one group.
    """
    docs = docs.withColumn(column, F.lit(None).cast(FOUND))
    groups = passes(benchmark)
    phrases = next(groups)
    for following in groups:
        docs = checkpointed(docs.withColumn(column, add_passages(F.col("text"), F.col(column), phrases)))
        phrases.unpersist()
        phrases = following
    return docs, phrases


def find_passages(docs: DataFrame, benchmark: DataFrame, column: str = "passages") -> DataFrame:
    """Add to ``docs (text)`` where benchmark windows occur in each text.

    The new ``column``, which replaces one of that name, is a struct:
    ``n_words``, merged ``spans`` of hit words (``start`` to ``end``,
    exclusive) and the ids of ``items`` with a window in the text.  Words are
    runs of letters, digits and non-ASCII characters, A-Z lower-cased.  Null
    and empty texts have no words.  ``benchmark`` has ``item_id`` and
    ``text``; it is read here, and searched in as many passes as its size
    asks for.
    """
    docs, phrases = before_last_pass(docs, benchmark, column)
    return docs.withColumn(column, add_passages(F.col("text"), F.col(column), phrases))


def without_spans(text: bytes, spans: list[dict], table: bytes) -> bytes:
    """A text without the given spans of words; what stood around a span is joined by a line break."""
    places = [match.span() for match in re.finditer(rb"[^ ]+", text.translate(table))]
    cuts = [(places[span["start"]][0], places[span["end"] - 1][1]) for span in spans]
    begins, ends = [0, *(end for _, end in cuts)], [*(start for start, _ in cuts), len(text)]
    return b"\n".join(text[a:b] for a, b in zip(begins, ends))


def cut_passages(text: Column, before: Column, phrases: Broadcast) -> Column:
    """Texts without what was found ``before`` and the last group of windows; null for texts that hold neither.

    The last search and the cut share one Python process for each task.
    """
    @F.arrow_udf("string")
    def cut(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        table = word_bytes()
        found = search_batch(texts, earlier, phrases)
        return pa.array([without_spans(value.as_py(), result["spans"], table) if result["spans"] else None
                         for value, result in zip(texts.cast(pa.binary()), found)], pa.binary()).cast(pa.string())

    # Else a filter on the result would search every text a second time, in a second Python process.
    return cut.asNondeterministic()(text, before)


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``; other columns and clean texts stay as they are."""
    # Longer than every other name, so it can't be one of them.
    column = max(docs.columns, key=len) + "_"
    docs, phrases = before_last_pass(docs, benchmark, column)
    return docs.withColumn("text", F.coalesce(cut_passages(F.col("text"), F.col(column), phrases), "text")).drop(column)
