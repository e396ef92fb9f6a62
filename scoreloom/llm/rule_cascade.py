"""Quality rules for texts, applied in the order that rejects most for the least work.

Each rule's cost and the share it rejects are measured on a sample.  The rules
then run as one cascade, most rejections per cost first, and a text meets a rule
only if no earlier one rejected it.  Which texts pass does not depend on the order.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load_table
from .texts import uniform

BLANKS = r"[\x20\x09-\x0D]"
#: Rows on which costs and rejections are measured, about.
SAMPLE_ROWS = 2_000
#: Recurring windows of a text up to which each window is looked up among them.
LOOKUPS = 64


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words in windows of three that occur twice or more, each word once."""

    # places of the windows that recur, in order: looked up among the recurring hashes, or by sorting if those are many
    def by_lookup(hashes: Column, twice: Column) -> Column:
        return F.filter(F.transform(hashes, lambda h, k: F.when(F.array_contains(twice, h), k)), lambda k: k.isNotNull())

    def by_sorting(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        beside = lambda s: F.transform(s, lambda x, k: F.when((F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]), x["k"]))
        return F.array_sort(F.filter(_let(placed, beside), lambda k: k.isNotNull()))

    def reach(places: Column) -> Column:
        new = F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda a, b: a + b)

    def covered(hashes: Column) -> Column:
        recurring = lambda s: F.array_distinct(F.filter(s, lambda h, k: h == F.get(s, k + 1)))
        places = _let(_let(F.sort_array(hashes), recurring), lambda twice: F.when(F.size(twice) <= LOOKUPS, by_lookup(hashes, twice)).otherwise(by_sorting(hashes)))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(places, reach))

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, k: F.xxhash64(w, F.get(words, k + 1), F.get(words, k + 2)))
    return _let(windows, covered)


def measures(text: Column) -> Column:
    """Word, symbol and repetition counts of a text, as a struct of longs; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    return F.struct(
        counts.alias("words"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))


def measured(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``; columns of these names are replaced."""
    found = documents.withColumn("_m", measures(F.col(text)))
    return found.withColumns({c: F.col(f"_m.words.{c}") for c in ("n_words", "word_chars", "n_repeat_words")}
                             | {c: F.col(f"_m.{c}") for c in ("n_symbols", "n_dup_lines")}).drop("_m")


def default_rules(text: str = "text") -> dict[str, Column]:
    """Signs of text not worth training on, for rows with the columns of ``measured``."""
    words = F.greatest("n_words", F.lit(1))
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return {
        "many_symbols": F.col("n_symbols") > 0.1 * words,
        "odd_word_length": ~(F.col("word_chars") / words).between(2, 15),
        "repeated_lines": F.col("n_dup_lines") > 0.3 * F.size(F.split(text, "\n")),
        "capitals": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) > 0.5 * letters,
        "few_letters": letters < 0.5 * F.col("word_chars"),
    }


def order_rules(rows: DataFrame, rules: dict[str, Column], id: str, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names, most rejections per second of work first, measured on a sample of ``rows``."""
    total = rows.count()
    sample = rows.where(uniform(id) < sample_rows / max(total, 1)).persist()
    size = max(sample.count(), 1)

    def run(rule: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule)).first()[0]
        return time.perf_counter() - began, rejected

    idle = min(run(F.lit(False))[0] for _ in range(2))
    worth = {}
    for name, rule in rules.items():
        seconds, rejected = run(rule)
        worth[name] = rejected / size / max(seconds - idle, 1e-3)
    sample.unpersist()
    return sorted(rules, key=lambda name: -worth[name])


def cascade(rules: dict[str, Column], order: list[str]) -> Column:
    """Name of the first rule in ``order`` that rejects the row, else null; later rules are not evaluated."""
    found = F.lit(None).cast("string")
    for name in reversed(order):
        found = F.when(rules[name], name).otherwise(found)
    return found


def quality_rules_job(spark: SparkSession, source: str) -> DataFrame:
    """Measures of every document, and whether it passes the length and repetition limits and all rules."""
    documents = load_table(spark, source, "documents").select("doc_id", "text")
    rules = default_rules()
    few = documents.where(uniform("doc_id") < SAMPLE_ROWS / max(documents.count(), 1))
    order = order_rules(measured(few), rules, "doc_id")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = measured(documents).withColumn("base_failed", failed)
    passed = F.when(F.col("base_failed"), False).otherwise(cascade(rules, order).isNull())
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", passed.alias("kept"))
