"""Run one query as a job: ``python -m tickweave.run QUERY INPUT_FOLDER OUTPUT [--format FMT]``.

``QUERY`` is the name of a query function in ``tickweave.plans`` (for example
``crossover_signals`` or ``stream_signals_query``); ``INPUT_FOLDER`` holds the
tables as ``<name>.parquet``; the result is written to ``OUTPUT``.  The same
file works with ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tickweave.plans import (archive_queries, post_queries, quote_queries, signal_queries, stream_queries,
                             word_queries)

MODULES = (quote_queries, signal_queries, post_queries, word_queries, archive_queries, stream_queries)


def available() -> dict:
    """Public query functions taking ``(spark, folder)``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params == ["spark", "folder"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a tickweave query and write its result.")
    parser.add_argument("query", choices=sorted(available()))
    parser.add_argument("input_folder")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tickweave-{args.query}").getOrCreate()
    available()[args.query](spark, args.input_folder).write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
