"""Spelling variants against a comparison of all words (all texts are made up)."""

import random
import re
from collections import Counter

import pytest

from tickweave.llm import spelling


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_variants(texts):
    runs = (re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode()) for text in texts)
    counts = {word: n for word, n in Counter(word for run in runs for word in run).items() if n >= 5 and len(word) >= 6}
    rows = {}
    for word, n in counts.items():
        near = [other for other in counts if one_letter_apart(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        form = best if best and counts[best] >= 5 * n else None
        rows[word] = [form, word, n, len(near), counts.get(form)]
    for row in rows.values():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {word: tuple(row) for word, row in rows.items()}


@pytest.mark.parametrize("small", [False, True])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, small):
    if small:  # several indexes in a task, groups dealt to several tasks, and texts cut into pieces
        monkeypatch.setattr(spelling, "INDEX_LETTERS", 100)
        monkeypatch.setattr(spelling, "GROUP_WORDS", 5)
        monkeypatch.setattr(spelling, "LOOKED_UP", 7)
        monkeypatch.setattr(spelling, "PIECE_CHARS", 40)
        monkeypatch.setattr(spelling, "COUNTED_WORDS", 50)
    chance = random.Random(8)
    letters = "abcé"
    stems = ["".join(chance.choice(letters) for _ in range(chance.choice((6, 7, 8, 11)))) for _ in range(60)]
    words = Counter()
    for stem in stems:
        words[stem] += chance.choice((5, 30, 200, 1100))
        for _ in range(6):
            cut = chance.randrange(len(stem))
            words[stem[:cut] + chance.choice(["", "a", "É", "bc"]) + stem[cut + chance.choice((0, 1)):]] += chance.choice((1, 5, 6, 40))
    words.update({"aaaaaa": 900, "aaaaaaa": 30, "aaaaaaaa": 5, "z" * 3000: 6, "z" * 2999 + "y": 40, "short": 50})
    spread = [word.upper() if chance.random() < 0.2 and word.isascii() else word for word in words.elements()]
    chance.shuffle(spread)
    texts = [chance.choice(" ,1-\n").join(spread[k:k + 50]) for k in range(0, len(spread), 50)] + [None, "", "ß÷×", "中文 42"]
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, word int").repartition(3)
    found = spelling.spelling_variants(docs).collect()
    assert {row.word: tuple(row[1:]) for row in found} == plain_variants(texts)
    assert len(found) == len({row.word for row in found})
    assert any(row.form and row.root != row.form for row in found)


def test_no_texts_have_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
