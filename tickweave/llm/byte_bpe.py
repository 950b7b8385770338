"""Byte-level BPE encoding and decoding with a vocabulary given as token ranks."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How text is split before merging: contractions, words, numbers and marks with one leading space, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Text encoded in one call, and pieces whose ids a worker remembers.
CALL_CHARS = 1 << 16
REMEMBERED = 200_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte inside a vocabulary.

    Bytes that are visible Latin-1 characters stand for themselves, the others
    for the characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(others)) for byte in range(256)]


class Vocabulary(NamedTuple):
    """A tokenizer definition, and the bytes of each token by its id."""

    definition: str
    tokens: list[bytes]


def read_ranks(path: str) -> Vocabulary:
    """Read a rank file: a line for each token, base64 bytes and rank.

    The rank is both the token's id and the priority of any merge that makes
    it, so every way to join two tokens into a third is a merge of that rank.
    """
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    shown = byte_characters()
    written = {token: "".join(shown[byte] for byte in token) for token in ranks}
    merges = [[written[token[:cut]], written[token[cut:]]]
              for token in sorted(ranks, key=ranks.__getitem__) for cut in range(1, len(token))
              if token[:cut] in ranks and token[cut:] in ranks]
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return Vocabulary(json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": SPLIT_PATTERN}, "behavior": "Isolated", "invert": False},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}]},
        "post_processor": None, "decoder": None,
        "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None,
                  "end_of_word_suffix": None, "fuse_unk": False, "byte_fallback": False, "ignore_merges": True,
                  "vocab": {written[token]: rank for token, rank in ranks.items()}, "merges": merges},
    }), tokens)


class Encoder:
    """Encodes texts piece by piece and remembers the ids of recent pieces.

    Texts are cut before each single space that a visible character follows,
    where a token always starts.  Each distinct piece is encoded once, in
    batches, so long texts and texts of rare words take bounded memory.
    """

    boundary = re.compile(r"(?<=\S)(?= \S)")

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}

    def learn(self, pieces: list[str]) -> None:
        for piece, found in zip(pieces, self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)):
            self.known[piece] = np.array(found.ids, np.int32).tobytes()

    def ids(self, text: str) -> bytes:
        """The text's token ids as 32-bit integers."""
        pieces = self.boundary.split(text)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        call, size = [], 0
        for piece in set(pieces).difference(self.known):
            call.append(piece)
            size += len(piece)
            if size >= CALL_CHARS:
                self.learn(call)
                call, size = [], 0
        self.learn(call)
        return b"".join(map(self.known.__getitem__, pieces))


def encode_batches(batches: Iterator[pa.Array], definition: str) -> Iterator[pa.ListArray]:
    """Token ids of each batch of texts, from one encoder; null and empty texts have none."""
    encoder = Encoder(definition)
    for texts in batches:
        encoded = [encoder.ids(value.as_py() or "") for value in texts]
        offsets = np.array(list(accumulate((len(part) // 4 for part in encoded), initial=0)), np.int32)
        yield pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(encoded), np.int32))


def token_bytes(lists: pa.Array, tokens: list[bytes]) -> list[bytes]:
    """The joined bytes of each list's tokens; a null list has none."""
    return [b"".join(map(tokens.__getitem__, value.values.to_numpy() if value.is_valid else ())) for value in lists]


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of each text, as ``array<int>``; null and empty texts have none."""
    definition = vocabulary.definition

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_batches(batches, definition)

    return ids(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that token ids stand for; null gives none.

    A character may be split over several tokens, so bytes are joined before
    anyone reads them as text.
    """
    tokens = vocabulary.tokens

    @F.arrow_udf("binary")
    def joined(lists: pa.Array) -> pa.Array:
        return pa.array(token_bytes(lists, tokens), pa.binary())

    return joined(ids)


def decode_text(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text that token ids stand for; characters cut off at either end become U+FFFD."""
    tokens = vocabulary.tokens

    @F.arrow_udf("string")
    def joined(lists: pa.Array) -> pa.Array:
        return pa.array([text.decode(errors="replace") for text in token_bytes(lists, tokens)], pa.string())

    return joined(ids)


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """``struct(token_ids, decoded)``: a text's token ids and the bytes that they decode to.

    Both come from one function, as Spark would encode each text twice if
    :func:`decode` took the column of :func:`encode`.
    """
    definition, tokens = vocabulary

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encode_batches(batches, definition):
            yield pa.StructArray.from_arrays([ids, pa.array(token_bytes(ids, tokens), pa.binary())],
                                             names=["token_ids", "decoded"])

    return both(text)


def token_offsets(ids: Column, vocabulary: Vocabulary) -> Column:
    """Where each token starts in the encoded text: ``array<struct<byte int, char int>>``.

    ``char`` is the character that holds the token's first byte, so tokens
    that share a split character share its position.
    """
    sizes = np.array([len(token) for token in vocabulary.tokens])
    starting = np.array([sum(byte & 0xC0 != 0x80 for byte in token) for token in vocabulary.tokens])
    first_starts = np.array([token[:1] != b"" and token[0] & 0xC0 != 0x80 for token in vocabulary.tokens])

    @F.arrow_udf("array<struct<byte: int, char: int>>")
    def offsets(lists: pa.Array) -> pa.Array:
        found = []
        for value in lists:
            row = np.asarray(value.values.to_numpy() if value.is_valid else (), np.int64)
            byte = np.cumsum(sizes[row]) - sizes[row]
            char = np.cumsum(starting[row]) - starting[row] - ~first_starts[row]
            found.append([{"byte": b, "char": c} for b, c in zip(byte.tolist(), char.tolist())])
        return pa.array(found, pa.list_(pa.struct([("byte", pa.int32()), ("char", pa.int32())])))

    return offsets(ids)
