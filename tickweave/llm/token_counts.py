"""Token counts of texts, without keeping the tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text encoded in one call, and pieces whose lengths a task remembers.
CALL_BYTES = 1 << 16
REMEMBERED = 700_000
#: Marks that are cut from the end of a word if the tokenizer always separates them from letters.
MARKS = b"!#$%&*+,-./:;=?"


class PieceCounter:
    """Counts tokens by pieces: words between ASCII blanks, without trailing marks, folded to lower case.

    Each distinct piece is encoded once, together with others in calls of
    about equal bytes.  Marks and case are only taken off where the tokenizer
    itself ignores case and separates marks, and never from a word that holds
    one of its special strings.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        lower, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.folds = bool(lower and split and lower.normalize_str("A") == "a"
                          and all(len(split.pre_tokenize_str(f"a{chr(mark)}")) == 2 for mark in MARKS))
        special = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(map(re.escape, special)) or b"(?!)")
        self.lengths: dict[bytes, int] = {b"": 0}

    def pieces(self, word: bytes) -> tuple[bytes, bytes]:
        folded = word.lower()
        if not self.folds or self.special.search(folded):
            return word, b""
        body = folded.rstrip(MARKS)
        return (body, folded[len(body):]) if body[-1:].isalnum() else (folded, b"")

    def encode(self, pieces: list[bytes]) -> None:
        """Remember the lengths of new pieces, encoded as one text with blanks between them."""
        texts = [piece.decode() for piece in pieces]
        encoded, = self.tokenizer.encode_batch([" ".join(texts)], add_special_tokens=False)
        begin = list(accumulate((len(text) + 1 for text in texts), initial=0))[:-1]
        owner = np.searchsorted(begin, [start for start, _ in encoded.offsets], "right") - 1
        self.lengths.update(zip(pieces, np.bincount(owner, minlength=len(pieces)).tolist()))

    def count(self, text: bytes) -> int:
        words = text.split()
        if len(self.lengths) > REMEMBERED:
            self.lengths = {b"": 0}
        lengths = self.lengths
        new = set(words).difference(lengths)
        parts = {word: self.pieces(word) for word in new}
        call, size = [], 0
        for piece in {piece for pair in parts.values() for piece in pair}.difference(lengths):
            call.append(piece)
            size += len(piece)
            if size >= CALL_BYTES:
                self.encode(call)
                call, size = [], 0
        if call:
            self.encode(call)
        for word, (body, marks) in parts.items():
            lengths[word] = lengths[body] + lengths[marks]
        return sum(map(lengths.__getitem__, words))


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of each text, as a ``tokenizers`` file splits it, as a long.

    For tokenizers whose tokens never reach across ASCII blanks, such as
    word-level BPE that drops white space.  Texts are cut at blanks, the safe
    boundary, however long they are, and only lengths are kept.  No special
    tokens are added; their strings inside a text count as the tokenizer
    treats them by default.  Null and empty texts have no tokens.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(definition)
        for texts in batches:
            yield pa.array([counter.count(value.as_py() or b"") for value in texts.cast(pa.binary())], pa.int64())

    return count(text)
