"""Queries over small stored tables with odd rows, held against plain Python (all texts are made up)."""

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from tickweave.llm import byte_bpe, queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(11)
    words = "the of und Stone river, ÉCOLE naïve 中文 a## it's 42 Fern moss ñ lamp quiet harbour".split()
    made = {k: "".join(chance.choice(words) + chance.choice("   \n") for _ in range(chance.choice((2, 15, 80))))
            for k in range(40)}
    # Near copies: a word more at the end of a long text changes few bits or none.
    long = " ".join(chance.choice(words) + str(chance.randrange(500)) for _ in range(3_000))
    shared = "This line stands in several documents."
    odd = [long, long + " end", long, None, "", " \n ", "word", f"{shared}\nown", f" {shared.upper()}\nother", shared,
           made[3], made[3], f"{made[5]}\n{made[7]}"]
    return made | dict(enumerate(odd, 100))


@pytest.fixture(scope="module")
def items(texts):
    return {"1": " ".join((texts[100] or "").split()[40:60]), "10": "moss LAMP", "9": "the of", "4": None, "5": "?!"}


@pytest.fixture(scope="module")
def folder(spark, texts, items, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    (spark.createDataFrame([(k, text, "en", "web") for k, text in texts.items()],
                           "doc_id long, text string, lang string, source string")
     .repartition(3).write.parquet(f"{path}/documents.parquet"))
    (spark.createDataFrame([(int(k), text) for k, text in items.items()], "item_id long, text string")
     .write.parquet(f"{path}/benchmark.parquet"))
    return path


def by_id(df):
    rows = df.collect()
    found = {row.doc_id: row.asDict() for row in rows}
    assert len(found) == len(rows)
    return found


def test_tokens_of_every_document(spark, folder, texts):
    whole = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = {}
    for k, text in texts.items():
        n = len(whole.encode(text or "", add_special_tokens=False))
        expected[k] = {"doc_id": k, "n_bytes": len((text or "").encode()), "n_tokens": n, "over_limit": n > 2048}
    assert by_id(queries.document_tokens(spark, folder)) == expected
    assert any(row["over_limit"] for row in expected.values())


def test_digests_of_the_byte_level_round_trip(spark, folder, texts):
    lines = Path(tokenizer_path("byte_bpe_multi_50k.tiktoken")).read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    exact = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = {}
    for k, text in texts.items():
        ids = exact.encode_ordinary(text or "")
        expected[k] = {"doc_id": k, "n_tokens": len(ids), "ids_sha256": sha256(",".join(map(str, ids))),
                       "decoded_sha256": sha256(text or "")}
    assert by_id(queries.bpe_round_trip(spark, folder)) == expected


def test_benchmark_passages_in_every_document(spark, folder, texts, items):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = defaultdict(set)
    for item, text in items.items():
        held = words(text)
        for start in range(max(len(held) - 9, min(len(held), 1))):
            windows[tuple(held[start:start + 10])].add(item)
    expected = {}
    for k, text in texts.items():
        held, hit, owners = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for start in range(len(held) - size + 1):
                window = tuple(held[start:start + size])
                if window in windows:
                    hit.update(range(start, start + size))
                    owners |= windows[window]
        expected[k] = {"doc_id": k, "n_words": len(held), "n_hit": len(hit), "n_items": len(owners),
                       "items_sha256": sha256(",".join(sorted(owners))), "contaminated": bool(hit)}
    assert by_id(queries.benchmark_overlap(spark, folder)) == expected
    assert {row["n_items"] for row in expected.values()} >= {0, 1, 2}


def test_near_duplicate_group_of_every_document(spark, folder, texts):
    prints = {}
    for k, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        shingles = Counter(" ".join(words[j:j + 3]) for j in range(max(len(words) - 2, min(len(words), 1))))
        ones = Counter()
        for shingle, n in shingles.items():
            value = xxhash.xxh64_intdigest(shingle.encode(), 42)
            ones.update({bit: n for bit in range(64) if value >> bit & 1})
        prints[k] = sum(1 << bit for bit, n in ones.items() if 2 * n > shingles.total())
    group = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    found = by_id(queries.near_duplicate_groups(spark, folder))
    assert {k: (row["fingerprint"], row["component_id"]) for k, row in found.items()} == {
        k: (f"{prints[k]:016x}", group[k]) for k in texts}
    assert group[101] == group[102] == 100


def test_lines_dropped_from_every_document(spark, folder, texts):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    holders = defaultdict(set)
    for k, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(k)
    expected = {}
    for k, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(holders[key(line)]) < 3 or max(holders[key(line)]) == k]
        expected[k] = {"doc_id": k, "n_lines": len(lines), "n_dropped": len(lines) - len(kept),
                       "kept_sha256": sha256("\n".join(kept))}
    assert by_id(queries.shared_line_removal(spark, folder)) == expected
    assert any(row["n_dropped"] for row in expected.values())
