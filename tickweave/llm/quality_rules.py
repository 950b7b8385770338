"""Rule-based quality filter, compiled into Spark expressions."""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
#: Words in a window; a text repeats itself where a window occurs again.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Frequent function words of English, German, French and Spanish, as they stand inside a sentence.
STOP_WORDS = """
the of and to in is that for it was on are as with be at from this have or by
der die das und zu den von mit sich des auf für ist im dem nicht ein eine als auch
le la les de des du et un une en que est pour dans qui sur pas par au plus
el los las del y una por con para se su como no al es lo más
""".split()


class Rule(NamedTuple):
    """A text passes if ``measure``, an SQL expression over ``measures``, lies within the bounds."""

    name: str
    measure: str
    low: float = float("-inf")
    high: float = float("inf")


#: The default threshold table.
RULES = [
    Rule("mean_word_length", "try_divide(word_chars, n_words)", 2, 15),
    Rule("symbols_per_word", "try_divide(n_symbols, n_words)", high=0.1),
    Rule("exclamations_per_word", "try_divide(n_exclamations, n_words)", high=0.3),
    Rule("stop_word_share", "try_divide(n_stop_words, n_words)", low=0.03),
    Rule("repeated_line_share", "try_divide(n_dup_lines, n_lines)", high=0.5),
]


def measures(text: str) -> dict[str, str]:
    """SQL for each measure of the text column ``text`` that needs no word windows."""
    lines = f"filter(split({text}, '\\n'), line -> trim(BOTH ' \\t\\u000B\\u000C\\r' FROM line) != '')"
    stop = ", ".join(f"'{word}'" for word in dict.fromkeys(STOP_WORDS))
    return {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": " + ".join(f"length({text}) - length(replace({text}, '{symbol}', ''))" for symbol in SYMBOLS),
        "n_exclamations": f"length({text}) - length(replace({text}, '!', ''))",
        "n_stop_words": f"size(filter(words, word -> word IN ({stop})))",
        "n_lines": f"size({lines})",
        "n_dup_lines": f"size({lines}) - size(array_distinct({lines}))",
    }


def repeated_words(docs: DataFrame, words: str, name: str) -> DataFrame:
    """Add column ``name``: words inside windows of ``WINDOW`` words that occur twice or more in ``words``.

    Windows are compared by 64-bit hashes, built by joining neighbours: pairs,
    then fours, then eights.  Only texts with a repeated window are sorted.
    Every step is a column of its own, so that each array is made once.
    """
    shifted = "zip_with({0}, slice({0}, {1} + 1, greatest(size({0}) - {1}, 0)), (a, b) -> xxhash64(a, b))"
    steps = {"_hashes": f"transform({words}, word -> xxhash64(word))"}
    reach = 1
    while reach < WINDOW:
        steps["_hashes" + str(2 * reach)] = shifted.format("_hashes" if reach == 1 else f"_hashes{reach}", reach)
        reach *= 2
    steps |= {
        "_windows": f"slice(_hashes{reach}, 1, greatest(size(_hashes{reach}) - {WINDOW - 1}, 0))",
        "_sorted": "CASE WHEN size(array_distinct(_windows)) < size(_windows) THEN "
                   "array_sort(transform(_windows, (hash, at) -> struct(hash, at))) END",
        "_places": "array_sort(transform(filter(transform(_sorted, (x, i) -> struct(x.at AS at, "
                   "x.hash <=> get(_sorted, i - 1).hash OR x.hash <=> get(_sorted, i + 1).hash AS again)), "
                   "x -> x.again), x -> x.at))",
        name: f"coalesce(aggregate(zip_with(_places, slice(_places, 2, size(_places)), "
              f"(a, b) -> least({WINDOW}, coalesce(b - a, {WINDOW}))), 0L, (total, x) -> total + x), 0L)",
    }
    for column, sql in steps.items():
        docs = docs.withColumn(column, F.expr(sql))
    return docs.drop(*[column for column in steps if column != name])


def apply_rules(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Measure every text of ``docs (doc_id, text)`` and judge it by a threshold table.

    Returns ``doc_id``, the counts, ``base_failed`` (too few words, or too
    many of them in repeated windows), a boolean for each rule, and ``kept``:
    true if the base test and all rules pass.  Words are runs of non-blank
    characters (ASCII blanks).  Null texts count as empty and fail.
    """
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spaced = reduce(lambda text, blank: F.replace(text, F.lit(blank), F.lit(" ")), "\t\n\v\f\r", F.col("text"))
    found = found.withColumn("words", F.filter(F.split(spaced, " "), lambda word: word != ""))
    found = repeated_words(found, "words", "n_repeat_words")
    counts = measures("text")
    found = found.select("doc_id", "n_repeat_words", *[F.expr(sql).cast("long").alias(name)
                                                       for name, sql in counts.items()])
    verdicts = [F.coalesce(F.expr(rule.measure).between(rule.low, rule.high), F.lit(False)).alias(rule.name)
                for rule in rules]
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    found = found.select("*", failed.alias("base_failed"), *verdicts)
    passed: Column = reduce(and_, [F.col(rule.name) for rule in rules], ~F.col("base_failed"))
    return found.withColumn("kept", passed)
