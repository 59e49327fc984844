"""Rule-based quality filter as a short-circuit cascade of built-in functions.

Two base rules always run, because their counts are reported for every document.  The others
decide only whether a document is kept, so their order is free: a sample tells what each costs
and how much it rejects, and the rules that reject most per cost come first.  A document that
fails one rule skips the rest.  The order never changes a verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.llm.names import free_names
from tripmarts.sources.sinks import materialize

REPEAT_WORDS = 8
SAMPLE_ROWS = 1_000
# How many documents a rule is timed on, counting repetitions.
MEASURED_ROWS = 10_000
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each rule says when a document fails.  "_words" is its array of words; the base counts are columns.
RULES: dict[str, str] = {
    "odd word length": "word_chars < 2 * n_words or word_chars > 12 * n_words",
    "symbols for words": "10 * n_symbols > n_words",
    "repeated lines": "2 * n_dup_lines > size(split(text, '\\n', -1))",
    "few different words": "50 * size(array_distinct(_words)) < n_words",
    "shouting": "10 * length(regexp_replace(text, '[^\\\\p{Lu}]+', '')) > 3 * word_chars",
    "few letters": "10 * length(regexp_replace(text, '[^\\\\p{L}\\\\p{M}]+', '')) < 6 * word_chars",
    "bullet list": "10 * size(regexp_extract_all(text, '(?m)^[ \\t]*[-*\\u2022]', 0)) > 9 * size(split(text, '\\n', -1))",
    "cut-off lines": "10 * size(regexp_extract_all(text, '(?m)(\\\\.\\\\.\\\\.|\\u2026)[ \\t]*$', 0)) > 3 * size(split(text, '\\n', -1))",
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_run_words(words: str, run: int = REPEAT_WORDS) -> Column:
    """Words that lie in a run of ``run`` words found twice or more in the text.

    Runs are compared by a 64-bit hash of their words' hashes.  Only texts with a repeat go on to
    sort their runs; the words under repeated runs are then counted once each.
    """
    none = F.lit(0).cast("bigint")

    def runs(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - run),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(run)]),
        )

    def repeated_starts(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(
            ordered,
            lambda o: F.filter(o, lambda r, k: r["h"].eqNullSafe(F.get(o, k + 1)["h"]) | r["h"].eqNullSafe(F.get(o, k - 1)["h"])),
        )
        return F.sort_array(F.transform(twice, lambda r: r["i"]))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda s, k: F.least(F.lit(run), F.coalesce(F.get(starts, k + 1) - s, F.lit(run))))
        return F.aggregate(reach, none, lambda total, r: total + r)

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) < F.size(found), _let(repeated_starts(found), covered)).otherwise(none)

    long_enough = F.size(words) >= run
    return F.when(long_enough, _let(_let(F.transform(words, lambda w: F.xxhash64(w)), runs), count)).otherwise(none)


def with_base_counts(docs: DataFrame) -> DataFrame:
    """Add ``_words`` and the base counts to ``docs`` (``text``).  A NULL text has no words."""
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    return (
        docs.withColumn("text", F.coalesce("text", F.lit("")))
        .withColumn("_words", F.array_remove(F.split("text", "[\\x20\\x09-\\x0D]+"), ""))
        .withColumn("n_words", F.size("_words").cast("bigint"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("bigint"))
        .withColumn("n_symbols", F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("bigint"))
        .withColumn("n_dup_lines", _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint")))
        .withColumn("n_repeat_words", repeated_run_words("_words"))
    )


def base_failed() -> Column:
    """Too short (under 20 words), or over 30 % of the words lie in repeated 8-word runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def best_order(failed: list[tuple[bool, ...]], cost: Mapping[str, float]) -> list[str]:
    """Rules in the order that rejects most per cost, each judged by what the rules before it let through.

    ``failed`` has one row per document, with one value per rule in the order of ``cost``.
    Rules that reject nothing more come last, the cheapest first.
    """
    place = {name: i for i, name in enumerate(cost)}
    order: list[str] = []
    while len(order) < len(place):
        rejected = {name: sum(row[i] for row in failed) for name, i in place.items() if name not in order}
        best = max(rejected, key=lambda name: (rejected[name] / cost[name], -cost[name]))
        order.append(best)
        failed = [row for row in failed if not row[place[best]]]
    return order


def cascade_order(docs: DataFrame, rules: Mapping[str, str] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names, those that reject most documents per second of work first.

    About ``sample_rows`` rows of ``docs`` are measured, drawn evenly from all of it.  They decide the
    order only, never a verdict.  A rule's cost is the time for applying it to the sample again
    and again, without what the same job takes when there is no rule.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = materialize(with_base_counts(docs.select("text").sample(share, 1)).where(~base_failed()))
    failed = [tuple(map(bool, row)) for row in sample.select(*[F.expr(rule).alias(name) for name, rule in rules.items()]).collect()]
    repeated = sample.withColumn("_again", F.explode(F.sequence(F.lit(1), F.lit(1 + MEASURED_ROWS // max(len(failed), 1)))))

    def seconds(rule: str) -> float:
        times = []
        for _ in range(2):  # the first run also compiles
            began = time.perf_counter()
            repeated.agg(F.count_if(F.expr(rule))).first()
            times.append(time.perf_counter() - began)
        return min(times)

    idle = seconds("n_words < 0")
    # Less than a tenth of the empty job can't be told from nothing.
    return best_order(failed, {name: max(seconds(rule) - idle, idle / 10) for name, rule in rules.items()})


def with_quality_verdict(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Add the base counts, ``base_failed`` and ``kept`` to ``docs``, which needs ``text``.

    ``kept`` is false if a base rule or any of ``rules`` fails the document.  ``text`` comes back
    with NULL turned into the empty string, which has no words and fails.  Repeated rows get equal
    verdicts; columns that already bear one of the new names are replaced.  The rules expect words
    between spaces, so texts in scripts that write none fail for their word length.
    """
    (kept_back,) = free_names(docs.columns, "_words_given")
    counted = with_base_counts(docs.withColumnRenamed("_words", kept_back))
    verdict = F.when(base_failed(), False)
    for name in cascade_order(docs, rules):
        verdict = verdict.when(F.expr(rules[name]), False)
    judged = counted.withColumn("base_failed", base_failed()).withColumn("kept", verdict.otherwise(True))
    return judged.drop("_words").withColumnRenamed(kept_back, "_words")


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return with_quality_verdict(docs).select("doc_id", *BASE, "base_failed", "kept")
