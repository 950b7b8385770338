"""Removal of lines that many documents share."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.session import checkpoint_root

BLANKS = b" \t\n\v\f\r"
#: Bits of a Bloom filter for each line that it may hold, the most bits of a filter (32 MB), and its hash functions.
LINE_BITS = 8
MOST_BITS = 1 << 28
PROBES = 3
#: Bytes of the pieces in which filters are merged: Spark hands a task 10,000 rows at once, which must fit its memory.
PIECE_BYTES = 1 << 11
#: Pieces that a task gives out at once.
PIECES_OUT = 256


def line_keys(text: bytes, min_length: int) -> list[bytes]:
    """128-bit key of each line: stripped of ASCII blanks, A-Z lower-cased; b"" for under ``min_length`` characters."""
    keys = []
    for line in text.split(b"\n"):
        line = line.strip(BLANKS).lower()
        # A character takes 4 bytes at most.
        long = len(line) >= min_length and (len(line) >= 4 * min_length or len(line.decode()) >= min_length)
        keys.append(xxhash.xxh3_128_digest(line) if long else b"")
    return keys


class SeenTwice:
    """Bloom filters of the keys seen once or more, and twice or more; both can be merged with others."""

    def __init__(self, size: int) -> None:
        self.once, self.twice = np.zeros((2, size), np.uint8)

    @staticmethod
    def places(keys: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Byte and bit of every probe in a filter of ``size`` bytes, a row for each key."""
        halves = np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)
        at = (halves[:, :1] + halves[:, 1:] * np.arange(PROBES, dtype=np.uint64)) % np.uint64(8 * size)
        return (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)

    def add(self, keys: list[bytes]) -> None:
        """Add keys, each of which may occur several times."""
        distinct, counts = np.unique(np.array(keys, "V16"), return_counts=True)
        byte, bit = self.places([distinct.tobytes()], len(self.once))
        again = (counts > 1) | ((self.once[byte] & bit) != 0).all(axis=1)
        np.bitwise_or.at(self.twice, byte[again], bit[again])
        np.bitwise_or.at(self.once, byte, bit)

    @staticmethod
    def suspects(twice: np.ndarray, keys: list[bytes]) -> list[bytes]:
        """Keys that may have been seen twice: all that were, and few others."""
        byte, bit = SeenTwice.places(keys, len(twice))
        return [key for key, hit in zip(keys, ((twice[byte] & bit) != 0).all(axis=1)) if hit]


def in_share(key: bytes, share: int, shares: int) -> bool:
    """Whether a key, not b"", is in one of equal shares of all keys."""
    return key != b"" and int.from_bytes(key[-4:], "little") % shares == share


def seen_twice(text: DataFrame, min_length: int, size: int, share: int, shares: int) -> np.ndarray:
    """The Bloom filter, of ``size`` bytes, of a share of the keys that two or more rows of ``text (text)`` hold.

    Each task fills filters for its rows and gives out the pieces that have
    bits.  They are merged one after another by the task that owns the piece,
    so memory and the result have the filters' size for any input.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenTwice(size)
        for batch in batches:
            keys: list[bytes] = []
            for value in batch.column(0).cast(pa.binary()):
                keys += {key for key in line_keys(value.as_py() or b"", min_length) if in_share(key, share, shares)}
            if keys:
                seen.add(keys)
        once, twice = seen.once.reshape(-1, PIECE_BYTES), seen.twice.reshape(-1, PIECE_BYTES)
        filled = np.flatnonzero(once.any(axis=1))
        for k in range(0, len(filled), PIECES_OUT):
            pieces = filled[k:k + PIECES_OUT]
            yield pa.RecordBatch.from_pydict({
                "piece": pa.array(pieces.astype(np.int32)),
                "once": [once[piece].tobytes() for piece in pieces],
                "twice": [twice[piece].tobytes() for piece in pieces]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, *parts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                once, twice = (np.frombuffer(part.as_buffer(), np.uint8) for part in parts)
                if piece not in merged:
                    merged[piece] = np.zeros((2, PIECE_BYTES), np.uint8)
                before, before_twice = merged[piece]
                before_twice |= twice | (before & once)
                before |= once
        for piece, (_, twice) in merged.items():
            if twice.any():
                yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "twice": [twice.tobytes()]})

    pieces = (text.mapInArrow(fill, "piece int, once binary, twice binary").repartition("piece")
              .mapInArrow(merge, "piece int, twice binary").toArrow())
    whole = np.zeros((size // PIECE_BYTES, PIECE_BYTES), np.uint8)
    for piece, twice in zip(*(column.to_pylist() for column in pieces.columns)):
        whole[piece] = np.frombuffer(twice, np.uint8)
    return whole.ravel()


def suspected_keys(text: Column, twice: Broadcast, min_length: int, share: int, shares: int) -> Column:
    """The distinct keys of each text's lines that are in a share of all keys and in its filter."""
    @F.arrow_udf("array<binary>")
    def suspected(texts: pa.Array) -> pa.Array:
        found = []
        for value in texts.cast(pa.binary()):
            keys = list({key for key in line_keys(value.as_py() or b"", min_length) if in_share(key, share, shares)})
            found.append(SeenTwice.suspects(twice.value, keys) if keys else [])
        return pa.array(found, pa.list_(pa.binary()))

    return suspected(text)


def suspected_lines(docs: DataFrame, min_length: int) -> Iterator[DataFrame]:
    """``(doc_id, line)``: keys of lines that may occur in two rows, which holds for few others, a share at a time.

    The filters have room for every line of the texts.  If they would exceed
    ``MOST_BITS``, keys are dealt into shares, and the texts are read again
    for each, so that the filters never fill up.
    """
    breaks = F.length("text") - F.length(F.translate("text", "\n", "")) + 1
    long = F.octet_length("text") / min_length
    bits = LINE_BITS * int(docs.select(F.sum(F.least(breaks, long))).first()[0] or 0)
    shares = bits // MOST_BITS + 1
    size = max(PIECE_BYTES, 1 << (bits // shares).bit_length() >> 3)
    for share in range(shares):
        twice: Broadcast = docs.sparkSession.sparkContext.broadcast(
            seen_twice(docs.select("text"), min_length, size, share, shares))
        lines = docs.filter("doc_id is not null").select("doc_id", F.explode(
            suspected_keys(F.col("text"), twice, min_length, share, shares)).alias("line"))
        # Stored, so that a task holds one filter at a time.
        yield lines.checkpoint() if shares > 1 else lines


def repeated_lines(docs: DataFrame, min_length: int, min_docs: int) -> DataFrame:
    """``(doc_id, line_keys)``: for each document, the keys of lines that it should lose.

    Only lines that the filter suspects of occurring in two documents are
    shuffled, as keys of 16 bytes.  Their documents are counted exactly, and
    the one with the largest id keeps the line.  The counts are written out
    before the join, so that Spark can split a line that very many hold.
    """
    held = reduce(DataFrame.union, suspected_lines(docs, min_length)).distinct().checkpoint()
    keepers = (held.groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
               .filter(F.col("documents") >= min_docs).checkpoint())
    return (held.join(keepers, "line").filter("doc_id != keeper")
            .groupBy("doc_id").agg(F.collect_list("line").alias("line_keys")))


def without_lines(text: Column, keys: Column, min_length: int) -> Column:
    """``struct(text, n_lines, n_dropped)``: a text without the lines whose keys are given."""
    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def rewrite(texts: pa.Array, drops: pa.Array) -> pa.Array:
        kept, lines, dropped = [], [], []
        for value, drop in zip(texts.cast(pa.binary()), drops):
            text, drop = value.as_py() or b"", set(drop.as_py() or ())
            found = text.split(b"\n")
            left = found
            if drop:
                left = [line for line, key in zip(found, line_keys(text, min_length)) if key not in drop]
            kept.append(b"\n".join(left))
            lines.append(len(found))
            dropped.append(len(found) - len(left))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(lines), pa.array(dropped)],
            names=["text", "n_lines", "n_dropped"])

    # Else a filter on the result would rewrite every text a second time, in a second Python process.
    return rewrite.asNondeterministic()(text, keys)


def drop_shared_lines(docs: DataFrame, min_length: int = 20, min_docs: int = 3) -> DataFrame:
    """Remove lines that ``min_docs`` or more documents hold, except from the one with the largest id.

    Lines compare without surrounding ASCII blanks and A-Z case; shorter ones
    than ``min_length`` characters always stay.  Returns ``docs`` with
    ``text`` rewritten, and with ``n_lines`` (before) and ``n_dropped``, which
    replace columns of these names.  Null texts become empty ones of one
    line.  Rows with the same id count as one document; rows without an id
    count for nothing and keep all lines.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    joined = rows.join(repeated_lines(docs, min_length, min_docs), "doc_id", "left")
    result = joined.select("row", without_lines(F.col("row.text"), F.col("line_keys"), min_length).alias("result"))
    others = [F.col("row").getField(c).alias(c) if c != "text" else F.col("result.text")
              for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return result.select(*others, "result.n_lines", "result.n_dropped")
