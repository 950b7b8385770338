"""Near-duplicate groups from SimHash fingerprints, found by shared blocks of bits."""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.llm.components import connected_components
from tickweave.session import checkpoint_root

SEED = 42
#: Shingles whose bits are counted at once.
COUNTED = 1 << 16
#: Distinct fingerprints that share a block combination and are compared pair by pair; larger groups are
#: linked through their single-bit neighbours, which costs the same for each fingerprint whatever the group's size.
MAX_COMPARED = 1000


def fingerprint(text: Column, shingle_words: int) -> Column:
    """64-bit SimHash of a text, as a long.

    Words are runs of non-blank characters (ASCII blanks), A-Z lower-cased.
    Each shingle of ``shingle_words`` words joined by spaces, repeats
    included, is hashed with XXH64; a bit is set if it is set in over half of
    the hashes.  A shorter text is one shingle; one without words gives 0.
    """
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        prints = np.zeros(len(texts), np.int64)
        for row, value in enumerate(texts.cast(pa.binary())):
            words = (value.as_py() or b"").lower().split()
            if not words:
                continue
            joined = b" ".join(words)
            starts = [0, *accumulate(len(word) + 1 for word in words)]
            spans = list(zip(starts, starts[min(shingle_words, len(words)):]))
            ones = np.zeros(64, np.int64)
            for k in range(0, len(spans), COUNTED):
                hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in spans[k:k + COUNTED]],
                                  "<u8")
                ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
                    axis=0, dtype=np.int64)
            prints[row] = np.packbits(2 * ones > len(spans), bitorder="little").view("<i8")[0]
        return pa.array(prints)

    return simhash(text)


def block_masks(max_bits: int) -> list[int]:
    """Masks of which any two fingerprints within ``max_bits`` agree on one at least.

    The bits are cut into ``max_bits + 2`` blocks.  Differing bits touch at
    most ``max_bits`` of them, so two whole blocks agree; each pair of blocks
    is a mask.  Two blocks keep chance agreement rare among many fingerprints.
    """
    cuts = [64 * k // (max_bits + 2) for k in range(max_bits + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [(a | b) - (1 << 64 if (a | b) >> 63 else 0) for a, b in combinations(blocks, 2)]


def close_links(prints: DataFrame, max_bits: int, max_compared: int = MAX_COMPARED) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints differing in ``max_bits`` bits or fewer.

    ``prints (fingerprint, node)`` holds distinct fingerprints.  Members of
    small block groups are joined and verified by Hamming distance.  Groups of
    over ``max_compared`` members give no pairs: each member lists its
    neighbourhood, and members that meet in one neighbour are linked to the
    smallest node there.
    """
    if max_bits not in (1, 2):
        raise ValueError("fingerprints can be linked at up to 1 or 2 differing bits")
    masks = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in block_masks(max_bits)])
    blocks = prints.select("fingerprint", "node", F.posexplode(masks).alias("block", "bits"))
    sizes = blocks.groupBy("block", "bits").agg(F.count("*").alias("size")).filter("size > 1")
    shared = blocks.join(sizes, ["block", "bits"]).checkpoint()
    few = shared.filter(F.col("size") <= max_compared)
    other = few.select("block", "bits", F.col("fingerprint").alias("other"), F.col("node").alias("b"))
    pairs = (few.join(other, ["block", "bits"])
             .filter((F.col("node") < F.col("b"))
                     & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits))
             .select(F.col("node").alias("a"), "b"))
    crowded = shared.filter(F.col("size") > max_compared).select("fingerprint", "node").distinct()
    # At 2 bits, close fingerprints meet where each has changed one bit at most; at 1 bit, where that bit is cleared.
    bits = [(1 << k) - (1 << 64 if k == 63 else 0) for k in range(64)]
    print_ = F.col("fingerprint")
    places = ([F.struct(F.lit(0).alias("bit"), print_.alias("value"))]
              + [F.struct(F.lit(0).alias("bit"), print_.bitwiseXOR(F.lit(b)).alias("value")) for b in bits]
              if max_bits == 2 else
              [F.struct(F.lit(k).alias("bit"), print_.bitwiseAND(F.lit(~b)).alias("value")) for k, b in enumerate(bits)])
    met = crowded.select("node", F.explode(F.array(*places)).alias("place"))
    smallest = met.groupBy("place").agg(F.min("node").alias("b"), F.count("*").alias("n")).filter("n > 1")
    return pairs.union(met.join(smallest, "place").filter("node != b").select("node", "b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, max_compared: int = MAX_COMPARED) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs (doc_id, text)``.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are
    linked; ``component_id`` is the smallest id reachable through links.
    Copies collapse into one fingerprint before anything is compared.  Null
    texts count as empty.  A row without an id gets the component of its
    fingerprint's other rows, or null if there are none.
    """
    checkpoint_root(docs.sparkSession)
    printed = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    prints = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    roots = connected_components(close_links(prints.filter("node is not null"), max_bits, max_compared))
    groups = (prints.join(roots, "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return printed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
