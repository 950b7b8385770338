"""Removal of passages that repeat anywhere in a corpus, found by sorting sampled suffixes."""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweave.session import checkpoint_root

#: Bytes that two texts must share around a sampled suffix; a power of two.
ANCHOR_BYTES = 16
#: Text whose suffixes are sampled at once (a power of two), and suffixes that travel together.
CHUNK_BYTES = 1 << 18
SENT_BYTES = 1 << 25
#: Suffixes that one task sorts, on average, and suffixes sampled for each splitter.
BUCKET_BYTES = 1 << 25
SAMPLED = 20

FOUND = "doc_id long, at long, size int, window binary"

_ODD = np.uint64(0xD6E8FEB86659FD93)


def anchor_places(text: np.ndarray, length: int) -> np.ndarray:
    """Where the anchor of each window of ``length`` bytes starts.

    A window's anchor is the ``ANCHOR_BYTES`` inside it whose hash is
    smallest, the first of equals.  So equal windows have their anchors at the
    same place wherever they stand, and one suffix stands for many windows.
    """
    hashes, step = text * _ODD, 1
    while step < ANCHOR_BYTES:
        hashes = hashes[:-step] * _ODD + hashes[step:]
        hashes ^= hashes >> np.uint64(32)
        step *= 2
    place = np.uint64(4 * CHUNK_BYTES - 1)
    least, step = (hashes * _ODD) & ~place | np.arange(len(hashes), dtype=np.uint64), 1
    while step <= length - ANCHOR_BYTES:
        shift = min(step, length - ANCHOR_BYTES + 1 - step)
        least = np.minimum(least[:-shift], least[shift:])
        step += shift
    return (least & place).astype(np.int64)


def text_parts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts ``(doc_id, checksum, text)`` as lists of ``(doc_id, at, bytes)`` of about ``CHUNK_BYTES``.

    Longer texts are cut into parts that overlap by a window less a byte.
    """
    parts, size = [], 0
    for batch in batches:
        for doc_id, checksum, value in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2].cast(pa.binary())):
            text = value.as_py()
            for start in range(0, len(text) - length + 1, CHUNK_BYTES):
                parts.append((doc_id, (checksum << 32) + start, text[start:start + CHUNK_BYTES + length - 1]))
                size += len(parts[-1][2])
                if size >= CHUNK_BYTES:
                    yield parts
                    parts, size = [], 0
    if parts:
        yield parts


def sampled_suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Suffixes of texts ``(doc_id, checksum, text)``: one for all windows in a row with one anchor.

    Gives ``(suffix, lead, doc_id, at, others)``.  ``suffix`` is the text from the anchor to the end of the last window, and
    then the ``lead`` bytes before the anchor.  ``at`` holds the text's
    checksum and, in the low half, where the first window starts.  Equal
    suffixes travel once, with the places of all but the earliest in
    ``others``.
    """
    waiting: list[tuple] = []
    size = 0
    for parts in text_parts(batches, length):
        text = b"".join(part for _, _, part in parts)
        anchors = anchor_places(np.frombuffer(text, np.uint8).astype(np.uint64), length)
        begins = np.cumsum([0, *(len(part) for _, _, part in parts)])
        # Stretches end where the anchor changes, and where windows would reach into the next text.
        ends = begins[1:] - length + 1
        cuts = np.unique(np.concatenate([np.flatnonzero(np.diff(anchors)) + 1, begins[:-1], ends]))
        owners = np.searchsorted(begins, cuts[:-1], "right") - 1
        inside = cuts[:-1] < ends[owners]
        start, end, owner = cuts[:-1][inside], cuts[1:][inside] + length - 1, owners[inside]
        anchor = anchors[start]
        suffixes = [text[c:b] + text[a:c] for a, b, c in zip(start.tolist(), end.tolist(), anchor.tolist())]
        doc_ids, ats = np.array([part[:2] for part in parts], np.int64).T
        waiting.append((suffixes, anchor - start, doc_ids[owner], ats[owner] + start - begins[owner]))
        size += int((end - start).sum())
        if size > SENT_BYTES:
            yield distinct_suffixes(waiting)
            waiting, size = [], 0
    if waiting:
        yield distinct_suffixes(waiting)


def distinct_suffixes(found: list[tuple]) -> pa.RecordBatch:
    """Lists of suffixes, leads and places as rows, one for equal suffixes."""
    parts, *others = zip(*found)
    suffixes = pa.chunked_array([pa.array(part, pa.binary()) for part in parts]).combine_chunks().dictionary_encode()
    lead, doc_id, at = map(np.concatenate, others)
    codes = suffixes.indices.to_numpy()
    order = np.lexsort((at, doc_id, lead, codes))
    codes, lead, places = codes[order], lead[order], np.stack([doc_id, at], axis=1)[order]
    fresh = np.append(True, (np.diff(codes) != 0) | (np.diff(lead) != 0))
    first = np.flatnonzero(fresh)
    later = np.append(np.flatnonzero(fresh), len(fresh)) - np.arange(len(first) + 1)
    chosen = suffixes.dictionary.take(pa.array(codes[first]))
    return pa.RecordBatch.from_arrays([
        chosen, pa.array(lead[first].astype(np.int32)), pa.array(places[first, 0]), pa.array(places[first, 1]),
        pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((16 * later).astype(np.int32)),
                                                        pa.py_buffer(places[~fresh].tobytes())])],
        names=["suffix", "lead", "doc_id", "at", "others"])


def dealt_suffixes(batches: Iterator[pa.RecordBatch], length: int, splitters: list[tuple]) -> Iterator[pa.RecordBatch]:
    """``(bucket, suffixes)``: sampled suffixes, compressed together for each bucket between two ``splitters``.

    Suffixes overlap, so as single rows they would take several times the
    room of the texts.
    """
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))
    for rows in sampled_suffixes(batches, length):
        keys = zip(*(rows[name].to_pylist() for name in ("suffix", "lead", "doc_id", "at")))
        buckets = np.array([bisect(splitters, key) for key in keys])
        order = np.argsort(buckets, kind="stable")
        rows, buckets = rows.take(pa.array(order)), buckets[order]
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(buckets)]):
            stream = pa.BufferOutputStream()
            with pa.ipc.new_stream(stream, rows.schema, options=options) as writer:
                writer.write_batch(rows.slice(start, end - start))
            yield pa.RecordBatch.from_pydict({"bucket": pa.array([buckets[start]], pa.int32()),
                                              "suffixes": [stream.getvalue().to_pybytes()]})


def multikey_ranks(strings: pa.Array, begin: int, end: int, ranks: np.ndarray) -> np.ndarray:
    """Refine the order of strings that tie in ``ranks`` by their bytes from ``begin`` to ``end``.

    Multikey quicksort over characters of eight bytes: each step sorts only
    strings that are equal so far.  Equal strings get equal ranks.
    """
    data = np.frombuffer(b"".join((strings.buffers()[2] or b"", bytes(8))), np.uint8)
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    offsets = np.frombuffer(strings.buffers()[1], np.int32, len(strings) + 1, 4 * strings.offset).astype(np.int64)
    ranks, tied = ranks.copy(), np.arange(len(ranks))
    for place in range(begin, end, 8):
        left = np.clip(offsets[tied + 1] - offsets[tied] - place, 0, 8)
        key = words[np.minimum(offsets[tied] + place, len(words) - 1)].astype(np.uint64)
        key &= np.where(left > 0, ~np.uint64(0) << (8 * (8 - np.maximum(left, 1))).astype(np.uint64), np.uint64(0))
        order = np.lexsort((left, key, ranks[tied]))
        tied, key, left = tied[order], key[order], left[order]
        fresh = np.append(True, (np.diff(ranks[tied]) != 0) | (key[1:] != key[:-1]) | (left[1:] != left[:-1]))
        starts = np.flatnonzero(fresh)
        groups = np.cumsum(fresh) - 1
        first = np.append(True, np.diff(ranks[tied]) != 0)
        within = np.arange(len(tied)) - np.maximum.accumulate(np.where(first, np.arange(len(tied)), 0))
        ranks[tied] += within[starts][groups]
        tied = tied[np.diff(np.append(starts, len(tied)))[groups] > 1]
        if not len(tied):
            break
    return ranks


def sorted_order(rows: pa.Table, *ranks: np.ndarray) -> np.ndarray:
    """The rows by rank, and equals by their place in the corpus."""
    return np.lexsort((rows["at"].to_numpy(), rows["doc_id"].to_numpy(), *ranks[::-1]))


def compare_suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sort one bucket of suffixes and find windows that also start earlier, as rows of ``FOUND``.

    Equal suffixes are neighbours, and all but the earliest repeat whole.
    Where different suffixes share an anchor, their windows are compared one
    by one.  The first and last anchors of a bucket may go on in the next
    one, so their windows are given out in ``window``, to be sorted themselves.
    """
    parts = [pa.ipc.open_stream(part.as_buffer()).read_all() for batch in batches for part in batch["suffixes"]]
    if not parts:
        return
    rows = pa.concat_tables(parts)
    suffixes, lead = pa.concat_arrays(rows["suffix"].chunks), rows["lead"].to_numpy()
    anchors = multikey_ranks(suffixes, 0, ANCHOR_BYTES, np.zeros(len(rows), np.int64))
    whole = multikey_ranks(suffixes, ANCHOR_BYTES, 2 * length, anchors)
    order = sorted_order(rows, whole, lead)
    same = np.append(False, (np.diff(whole[order]) == 0) & (np.diff(lead[order]) == 0))
    edges = {anchors[order[0]], anchors[order[-1]]}
    shared = np.bincount(anchors[order[~same]], minlength=len(rows)) > 1
    doc_ids, ats, sizes = rows["doc_id"].to_numpy(), rows["at"].to_numpy(), pc.binary_length(suffixes).to_numpy()
    earliest = np.empty(len(rows), np.int64)
    earliest[order] = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(rows))))]
    later = np.flatnonzero((doc_ids != doc_ids[earliest]) | (ats != ats[earliest]))
    yield pa.RecordBatch.from_arrays(
        [pa.array(doc_ids[later]), pa.array(ats[later]), pa.array(sizes[later].astype(np.int32)),
         pa.nulls(len(later), pa.binary())], names=["doc_id", "at", "size", "window"])
    found: list[tuple] = []
    for row in np.flatnonzero(pc.binary_length(rows["others"]).to_numpy()).tolist():
        first = doc_ids[earliest[row]], ats[earliest[row]]
        found += [(*place, sizes[row], None)
                  for place in np.frombuffer(rows["others"][row].as_buffer(), np.int64).reshape(-1, 2).tolist()
                  if tuple(place) != first]
    doubtful: dict[int, list[tuple]] = defaultdict(list)
    firsts = order[~same]
    for row in firsts[shared[anchors[firsts]] | np.isin(anchors[firsts], list(edges))].tolist():
        doubtful[anchors[row]].append((int(doc_ids[row]), int(ats[row]), suffixes[row].as_py(), int(lead[row])))
    for anchor, members in doubtful.items():
        seen: set[bytes] = set()
        for doc_id, at, suffix, before in sorted(members):
            text = suffix[len(suffix) - before:] + suffix[:len(suffix) - before]
            for start in range(len(text) - length + 1):
                window = text[start:start + length]
                if anchor in edges or window in seen:
                    found.append((doc_id, at + start, length, window if anchor in edges else None))
                seen.add(window)
        if len(found) > 100_000:
            yield found_rows(found)
            found = []
    yield found_rows(found)


def found_rows(found: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [()] * 4
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, kinds)],
                                      names=["doc_id", "at", "size", "window"])


def compare_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sort one bucket of single windows and give out those that also start earlier.

    One more row names the bucket, its ``first`` window with its place, and
    its ``last`` one, for comparison across the boundary.
    """
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    windows = pa.concat_arrays(rows["window"].chunks)
    ranks = multikey_ranks(windows, 0, length, np.zeros(len(rows), np.int64))
    order = sorted_order(rows, ranks)
    places = rows.select(["doc_id", "at"]).take(order)
    later = np.append(False, np.diff(ranks[order]) == 0)
    nothing = pa.nulls(int(later.sum()))
    repeated = places.filter(later)
    yield from pa.table({"doc_id": repeated["doc_id"], "at": repeated["at"], "bucket": nothing.cast(pa.int32()),
                         "first": nothing.cast(pa.binary()), "last": nothing.cast(pa.binary())}).to_batches()
    yield pa.RecordBatch.from_pydict({
        "doc_id": places["doc_id"][:1].combine_chunks(), "at": places["at"][:1].combine_chunks(),
        "bucket": pa.array([TaskContext.get().partitionId()], pa.int32()),
        "first": [windows[order[0]].as_py()], "last": [windows[order[-1]].as_py()]})


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``(doc_id, checksum, spans)``: where each text of ``docs (doc_id, checksum, text)`` repeats an earlier place.

    ``spans`` are ``(start, size)`` in bytes and may overlap; each is covered
    by strings of ``length`` bytes that also start earlier.  Splitters come
    from a sample of the texts and only balance the buckets.  They include the
    place, so that a passage in very many texts is spread over several buckets.
    """
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 4 * size // BUCKET_BYTES + 1
    # Suffixes are about ten times as many as their buckets' splitters need, in texts of this size.
    share = min(1.0, SAMPLED * buckets * 10 * ANCHOR_BYTES / max(size, 1))
    kind = "suffix binary, lead int, doc_id long, at long, others binary"
    sample = (docs.sample(share, seed=1).mapInArrow(lambda batches: sampled_suffixes(batches, length), kind)
              .drop("others").sort("suffix", "lead", "doc_id", "at").collect())
    splitters = [(bytes(sample[k * len(sample) // buckets][0]), *sample[k * len(sample) // buckets][1:])
                 for k in range(1, buckets) if sample]
    found = (docs.mapInArrow(lambda batches: dealt_suffixes(batches, length, splitters), "bucket int, suffixes binary")
             .repartitionById(buckets, "bucket")
             .mapInArrow(lambda batches: compare_suffixes(batches, length), FOUND).checkpoint())
    windows = found.filter("window is not null").select("window", "doc_id", "at")
    compared = (windows.repartitionByRange("window", "doc_id", "at")
                .mapInArrow(lambda batches: compare_windows(batches, length),
                            "doc_id long, at long, bucket int, first binary, last binary").checkpoint())
    # One row for each bucket, so one task can compare them all.
    before = F.lag("last").over(Window.orderBy("bucket"))
    across = (compared.filter("bucket is not null").select("doc_id", "at", (before == F.col("first")).alias("repeats"))
              .filter("repeats").select("doc_id", "at", F.lit(length)))
    single = compared.filter("bucket is null").select("doc_id", "at", F.lit(length))
    spans = found.filter("window is null").select("doc_id", "at", "size").union(single).union(across)
    # Dealt out first, as lists of one span each would take several times the room.
    return (spans.select("doc_id", F.shiftright("at", 32).alias("checksum"),
                         F.col("at").bitwiseAND(0xFFFFFFFF).alias("start"), "size").repartition("doc_id", "checksum")
            .groupBy("doc_id", "checksum").agg(F.collect_list(F.struct("start", "size")).alias("spans")))


def without_spans(text: Column, spans: Column) -> Column:
    """``struct(kept, n_removed, n_spans)``: the bytes outside all spans, the number inside, and of joined spans."""
    @F.arrow_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        results = []
        for value, spans in zip(texts.cast(pa.binary()), found):
            text = value.as_py() or b""
            covered = np.zeros(len(text) + 1, np.int64)
            if spans.is_valid:
                starts, sizes = (spans.values.field(k).to_numpy().astype(np.int64) for k in range(2))
                np.add.at(covered, starts, 1)
                np.add.at(covered, starts + sizes, -1)
            inside = np.cumsum(covered)[:-1] > 0
            results.append((np.frombuffer(text, np.uint8)[~inside].tobytes(), int(inside.sum()),
                            int((np.diff(inside.astype(np.int8), prepend=0) == 1).sum())))
        kept, removed, joined = zip(*results) if results else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                           pa.array(joined, pa.int64())], names=["kept", "n_removed", "n_spans"])

    return cut(text, spans)


def drop_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Add to ``docs (doc_id, text)`` what is left of each text without passages that also start earlier.

    A byte goes if a string of ``length`` bytes that covers it also starts
    earlier: in a document of smaller id, or before it in the same text.
    Strings may overlap and are looked up in the texts as given.  The new
    columns, which replace columns of these names, are ``kept`` (bytes, as a
    cut may split a character), ``n_removed`` bytes and ``n_spans`` removed
    runs.

    Null texts count as empty.  Rows without an id stay whole and count for
    nothing.  Repeated rows count as one; different texts of one id count as
    documents ordered by a checksum.
    """
    checkpoint_root(docs.sparkSession)
    if length < 2 * ANCHOR_BYTES:
        raise ValueError(f"length must be at least {2 * ANCHOR_BYTES} bytes")
    checksum = F.crc32("text").bitwiseAND(0x7FFFFFFF)
    texts = (docs.filter((F.octet_length("text") >= length) & F.col("doc_id").isNotNull())
             .select(F.col("doc_id").cast("long"), checksum.alias("checksum"), "text"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), checksum.alias("checksum"), F.struct("*").alias("row"))
    result = (rows.join(repeated_spans(texts, length), ["doc_id", "checksum"], "left")
              .select("row", without_spans(F.col("row.text"), F.col("spans")).alias("result")))
    others = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("kept", "n_removed", "n_spans")]
    return result.select(*others, "result.kept", "result.n_removed", "result.n_spans")
