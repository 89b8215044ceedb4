"""Drop low-quality texts by rules that are tried in the cheapest order.

The verdict is the same in any order: a text is kept if no rule rejects it. On a
sample, each rule is timed and its rejections are counted; the rules are then
tried in order of rejections per second, and a text's first rejection ends its
evaluation. Everything is built from column functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrend.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The parts of a text between ASCII white space; none for a null text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[ \t-\r]+"))


def without(text: Column, characters: str) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), characters, "")


def word_chars(text: Column) -> Column:
    """Characters of a text that are not white space."""
    return F.length(without(text, SPACES)).cast("long")


def symbols(text: Column) -> Column:
    return (F.length(F.coalesce(text, F.lit(""))) - F.length(without(text, SYMBOLS))).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(own: Column) -> Column:
    """Words that lie in a window of eight words found twice or more in the text."""
    def covered(starts: Column) -> Column:
        # Each start covers the words up to the next start, eight at most.
        gaps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda n, gap: n + gap)

    def starts(windows: Column) -> Column:
        # Sorted by hash, equal windows stand side by side.
        order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(order, lambda o: F.sort_array(F.transform(
            F.filter(o, lambda x, k: (x["h"] == F.get(o, k - 1)["h"]).eqNullSafe(True) | (x["h"] == F.get(o, k + 1)["h"]).eqNullSafe(True)),
            lambda x: x["i"])))

    def of_windows(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered_once(windows))

    def covered_once(windows: Column) -> Column:
        return let(starts(windows), covered)

    def hashed(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    return F.when(F.size(own) <= WINDOW, 0).otherwise(
        let(F.transform(own, lambda w: F.xxhash64(w)), lambda h: let(hashed(h), of_windows))).cast("long")


#: Columns that the rules read; each is made from the text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, own: F.size(own).cast("long"),
    "word_chars": lambda text, own: word_chars(text),
    "n_symbols": lambda text, own: symbols(text),
    "n_dup_lines": lambda text, own: duplicate_lines(text),
    "n_repeat_words": lambda text, own: repeated_words(own),
}

Rule = Callable[[dict[str, Column]], Column]

#: Rejected whatever the other rules say.
BASE_RULES: dict[str, Rule] = {
    "too_short": lambda m: m["n_words"] < 20,
    "repeats_itself": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
}
RULES: dict[str, Rule] = BASE_RULES | {
    "odd_word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"]),
    "many_symbols": lambda m: 5 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 10 * m["n_dup_lines"] > m["n_words"],
}


def measures(text: Column, own: Column) -> dict[str, Column]:
    return {name: make(text, own) for name, make in MEASURES.items()}


def rule_order(documents: DataFrame, rules: dict[str, Rule], sample_rows: int = 400, copies: int = 8) -> list[str]:
    """Rule names by rejections per second of evaluation on a sample of the whole table.

    The texts of the sample are split into words beforehand and repeated, so that
    evaluating a rule outweighs starting its job. A first run, which also compiles
    the rule, is not timed, and the time of a run without a rule is taken off. The
    order only decides how fast a verdict is reached. Ties and empty samples keep
    the given order.
    """
    share = min(1.0, sample_rows / max(documents.count(), 1))
    text, own = F.col("text"), F.col("words")
    sample = (documents.select("text").sample(share, seed=1).select("text", words(text).alias("words"))
              .select("*", F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy")).cache())

    def timed(rejects: Column) -> tuple[int, float]:
        rejected = sample.where(rejects)
        rejected.count()
        began = time.perf_counter()
        return rejected.count(), time.perf_counter() - began

    idle = timed(F.col("copy") == 0)[1]
    worth = {}
    for name, rule in rules.items():
        rejected, seconds = timed(rule(measures(text, own)))
        worth[name] = rejected / max(seconds - idle, 1e-3)
    sample.unpersist()
    return sorted(rules, key=lambda name: -worth[name])


def rejected_by(own: dict[str, Column], rules: dict[str, Rule], order: list[str]) -> Column:
    """Name of the first rule that rejects a text, null if none does; later rules are not evaluated."""
    return F.coalesce(*[F.when(rules[name](own), F.lit(name)) for name in order])


def keep_good(documents: DataFrame, rules: dict[str, Rule] | None = None) -> DataFrame:
    """The documents that no rule rejects, with all their columns.

    Reads ``text``; a null text has no words and is too short. An empty table
    stays empty.
    """
    rules = RULES if rules is None else rules
    text, order = documents["text"], rule_order(documents, rules)
    return documents.where(let(words(text), lambda own: rejected_by(measures(text, own), rules, order)).isNull())


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    documents = read_table(spark, tables_dir, "documents")
    order = rule_order(documents, RULES)
    measured = documents.select("doc_id", let(words(F.col("text")), lambda own: F.struct(
        *[c.alias(name) for name, c in measures(F.col("text"), own).items()])).alias("m"))
    own = {name: F.col(f"m.{name}") for name in MEASURES}
    failed = BASE_RULES["too_short"](own) | BASE_RULES["repeats_itself"](own)
    return measured.select("doc_id", "m.*", failed.alias("base_failed"), rejected_by(own, RULES, order).isNull().alias("kept"))
