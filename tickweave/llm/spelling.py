"""Spelling variants in a corpus's vocabulary, found with bit sets of words by position and letter."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.session import checkpoint_root

WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Characters of a text that are split at once, and distinct words that a task counts before it hands them on.
PIECE_CHARS = 1 << 20
COUNTED_WORDS = 200_000
#: Letters of the words compared in one index, and words looked up at once.
INDEX_LETTERS = 1 << 16
LOOKED_UP = 512
#: Words that share half their letters and are indexed together; larger groups are dealt to several tasks.
GROUP_WORDS = 1 << 15


def pieces(text: str) -> Iterator[str]:
    """A text cut into pieces of bounded size, never inside a word."""
    start = 0
    while start < len(text):
        cut = start + PIECE_CHARS
        if word := WORD.match(text, cut):
            cut = word.end()
        yield text[start:cut]
        start = cut


def word_counts(docs: DataFrame, min_length: int) -> DataFrame:
    """``(word, n)``: runs of Latin letters in ``docs (text)``, A-Z lower-cased, of ``min_length`` letters or more."""
    def rows(counts: Counter[str]) -> pa.RecordBatch:
        found = [word for word in counts if len(word) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array(found, pa.string()),
                                           pa.array([counts[word] for word in found], pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                for piece in pieces((value.as_py() or b"").lower().decode()):
                    counts.update(WORD.findall(piece))
                if len(counts) > COUNTED_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(letters: np.ndarray, lengths: np.ndarray, indexed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(looked up, indexed)`` of words, as rows of ``letters``, that differ by one letter.

    Indexed words have all but the last column of letters; looked-up words may
    be one letter longer.  For each position and letter, a bit set holds the
    indexed words with that letter there.  Going through a word's letters, one
    set holds the words equal so far, one those with one letter replaced, and
    one those that match when one letter is left out, so that later letters
    are looked up one position lower.
    """
    size = letters.shape[1] - 1
    symbols, codes = np.unique(letters, return_inverse=True)
    codes = codes.reshape(letters.shape)
    members = np.flatnonzero(indexed)
    holders = np.zeros((size, len(symbols), -(-len(members) // 64) * 64), bool)
    holders[np.arange(size)[:, None], codes[members, :size].T, np.arange(len(members))] = True
    sets = np.packbits(holders, axis=2).view(np.uint64)
    pairs = []
    for start in range(0, len(letters), LOOKED_UP):
        block = codes[start:start + LOOKED_UP]
        equal = np.full((len(block), sets.shape[2]), ~np.uint64(0))
        replaced, left_out = np.zeros((2, *equal.shape), np.uint64)
        for place in range(size):
            here, next_ = sets[place, block[:, place]], sets[place, block[:, place + 1]]
            replaced = (replaced & here) | (equal & ~here)
            left_out = (left_out | equal) & next_
            equal &= here
        longer = (lengths[start:start + LOOKED_UP] > size)[:, None]
        near = np.where(longer, left_out | equal, replaced)
        hit = np.flatnonzero(near.any(axis=1))
        row, bit = np.nonzero(np.unpackbits(near[hit].view(np.uint8), axis=1)[:, :len(members)])
        pairs.append((start + hit[row], members[bit]))
    found, others = (np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*pairs))
    return found, others


def compare_words(rows: pa.Table) -> pa.RecordBatch:
    """``(word, near, near_n)`` both ways for near words of the same half, where this half is the first they share.

    The rows have one ``size`` and one ``side``: shorter words have ``size``
    letters, and the half is taken from their start or their end.
    """
    size, ending = rows["size"][0].as_py(), rows["ending"][0].as_py()
    words = rows["word"].to_pylist()
    letters = np.array(words, f"<U{size + 1}").view(np.uint32).reshape(len(words), -1)
    lengths = np.array([len(word) for word in words])
    group = np.unique(np.array(rows["half"].to_pylist()), return_inverse=True)[1]
    found, others = near_words(letters, lengths, rows["indexed"].to_numpy() & (lengths == size))
    keep = group[found] == group[others]
    if ending:
        start = letters[:, :size // 2]
        keep &= (start[found] != start[others]).any(axis=1)
    found, others = found[keep], others[keep]
    # Words of equal length are looked up from both sides.
    back = lengths[found] > size
    found, others = np.concatenate([found, others[back]]), np.concatenate([others, found[back]])
    return pa.RecordBatch.from_arrays([rows["word"].take(found).combine_chunks().cast(pa.string()),
                                       rows["word"].take(others).combine_chunks().cast(pa.string()),
                                       rows["n"].take(others).combine_chunks()], names=["word", "near", "near_n"])


def near_pairs(words: DataFrame, min_length: int) -> DataFrame:
    """``(word, near, near_n)`` for all words of ``words (word, n)`` that differ by one letter, both ways.

    Of two such words, the shorter one's first half starts the other, or its
    second half ends it.  So words meet under their halves: as the shorter
    word, and as one that is a letter longer than another.
    """
    length = F.length("word")
    halves = []
    for size in (length, length - 1):
        start = (size / 2).cast("int")
        halves += [F.struct(size.alias("size"), F.lit(False).alias("ending"), F.left("word", start).alias("half")),
                   F.struct(size.alias("size"), F.lit(True).alias("ending"), F.right("word", size - start).alias("half"))]
    key = ["size", "ending", "half"]
    met = words.select("word", "n", F.explode(F.array(*halves)).alias("key")).select("word", "n", "key.*")
    met = met.filter(F.col("size") >= min_length)
    crowded = (met.groupBy(key).agg(F.count("*").alias("met")).filter(F.col("met") > GROUP_WORDS)
               .select(*key, (F.col("met") / GROUP_WORDS).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(0))
    dealt = (met.join(crowded, key, "left").select("*", F.explode(F.sequence(F.lit(0), parts)).alias("part"))
             .select("word", "n", *key, "part",
                     (F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(0)) + 1) == F.col("part")).alias("indexed")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*waiting, batch])
            keys = list(zip(*(table[name].to_pylist() for name in (*key, "part"))))
            begin = 0
            for row in range(1, len(keys)):
                if keys[row] != keys[row - 1] and (keys[row][:2] != keys[row - 1][:2]
                                                   or (row - begin) * keys[row][0] > INDEX_LETTERS):
                    yield compare_words(table.slice(begin, row - begin))
                    begin = row
            waiting = table.slice(begin).combine_chunks().to_batches()
        if waiting:
            yield compare_words(pa.Table.from_batches(waiting))

    tasks = 4 * words.count() // GROUP_WORDS + 1
    return (dealt.repartition(tasks, *key, "part").sortWithinPartitions(*key, "part")
            .mapInArrow(compare, "word string, near string, near_n long"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of ``forms (word, form)`` that starts at each word ends.

    Each step joins chains end to end, so their length doubles; a form is
    several times as frequent as its word, which keeps chains short.
    """
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = reached.join(further, "root", "left")
        if joined.filter("next is not null").isEmpty():
            return reached
        reached = joined.select("word", F.coalesce("next", "root").alias("root")).checkpoint()


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every frequent word of ``docs (text)``.

    Words are runs of Latin letters, A-Z lower-cased, of ``min_length``
    letters and ``min_count`` occurrences (``n``) at least.  Two are near if
    one letter is inserted, deleted or replaced; ``n_near`` counts a word's
    near ones.  Its ``form`` is the most frequent near word, the first by
    code points among equals, if that occurs ``times`` as often as the word;
    ``form_n`` is its count.  ``root`` follows forms to the last, and is the
    word itself without one.

    Null and empty texts have no words, and repeated rows count each time.
    """
    checkpoint_root(docs.sparkSession)
    words = word_counts(docs, min_length).filter(F.col("n") >= min_count).checkpoint()
    near = (near_pairs(words, min_length).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("first")))
    form = F.when(-F.col("first.rank") >= times * F.col("n"), F.col("first"))
    found = (words.join(near, "word", "left")
             .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form.alias("first"))
             .select("word", "n", "n_near", F.col("first.near").alias("form"), (-F.col("first.rank")).alias("form_n"))
             .checkpoint())
    return (found.join(last_forms(found.filter("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
