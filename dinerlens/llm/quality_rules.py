"""Rules for text quality as a cascade that stops at the first rule a text fails.

Rules are Spark SQL conditions over the text and measures of it. Their cost and the share of
texts they reject are measured on a sample, and the rule with the most rejections per second
comes first. The order changes how much work is done, never which texts are kept.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlens.llm.tables import read_table

# Documents that costs and rejections are measured on, at most.
SAMPLE_ROWS = 500
# Times that each rule reads the sample.
COPIES = 20
WORD_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
RUN = 8

# Texts that pass hold for every rule. Rules use text and the measures below.
RULES = {
    "word length between 2 and 14": "word_chars between 2 * n_words and 14 * n_words",
    "few symbols": "10 * n_symbols <= n_words",
    "few repeated lines": "10 * n_dup_lines <= 3 * greatest(1, regexp_count(text, '\\n') + 1)",
    "few capitals": "3 * (length(text) - length(regexp_replace(text, '[A-Z]+', ''))) <= word_chars",
    "few digits": "4 * (length(text) - length(regexp_replace(text, '[0-9]+', ''))) <= word_chars",
    "few exclamation marks": "10 * (length(text) - length(replace(text, '!', ''))) <= n_words",
}


def _symbol_count(text: Column) -> Column:
    bare = text
    for symbol in SYMBOLS:
        bare = F.replace(bare, F.lit(symbol), F.lit(""))
    return F.length(text) - F.length(bare)


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with counts: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    n_repeat_words counts the words inside 8-word runs that stand more than once in the text.
    A NULL text has none of anything.
    """
    trimmed = F.btrim("text", F.lit(" \t\n\x0b\f\r"))
    rows = docs.withColumn("text", F.coalesce("text", F.lit("")))
    rows = rows.withColumn("words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WORD_SPACE)))
    rows = rows.withColumn("n_words", F.size("words").cast("long"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumn("_lines", F.when(F.instr("text", "\n") > 0, lines))
    # Hashes of runs of 2, 4, then 8 words, each from two of the runs before. Few texts repeat
    # a run of 4, and only those can repeat one of 8.
    rows = rows.withColumn("_pairs", _joined("words", 1)).withColumn("_fours", _joined("_pairs", 2))
    likely = (F.col("n_words") > RUN) & (F.size(F.array_distinct("_fours")) < F.size("_fours"))
    rows = rows.withColumn("_eights", F.when(likely, _joined("_fours", 4)))
    rows = rows.withColumn("_runs", F.slice("_eights", F.lit(1), F.col("n_words").cast("int") - (RUN - 1)))
    # Equal runs stand next to each other after sorting.
    placed = F.array_sort(F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("place"))))
    some = F.size(F.array_distinct("_runs")) < F.size("_runs")
    rows = rows.withColumn("_placed", F.when(some, placed))
    same = lambda x, i: (F.get("_placed", i - 1)["run"] == x.run) | (F.get("_placed", i + 1)["run"] == x.run)
    repeated = F.filter("_placed", lambda x, i: F.coalesce(same(x, i), F.lit(False)))
    rows = rows.withColumn("_repeated", F.array_sort(F.transform(repeated, lambda x: x.place)))
    # Runs overlap: each adds the words up to the next repeated run, 8 at most.
    added = F.transform(
        "_repeated", lambda place, i: F.least(F.lit(RUN), F.coalesce(F.get("_repeated", i + 1) - place, F.lit(RUN)))
    )
    total = F.aggregate(added, F.lit(0), lambda a, b: a + b)
    return rows.select(
        *docs.columns,
        "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _symbol_count(F.col("text")).cast("long").alias("n_symbols"),
        F.coalesce(F.size("_lines") - F.size(F.array_distinct("_lines")), F.lit(0)).cast("long").alias("n_dup_lines"),
        F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _joined(runs: str, words: int) -> Column:
    """Hashes of runs of twice as many ``words``; those that reach past the end hold part of a run."""
    return F.zip_with(runs, F.slice(runs, F.lit(words + 1), F.size(runs)), lambda a, b: F.xxhash64(a, b))


def order_rules(docs: DataFrame, rules: dict[str, str]) -> list[str]:
    """Names of ``rules`` by rejections per second on a sample of ``docs``, best first.

    Each rule reads the sample ``COPIES`` times, so that its own work outweighs the start of a
    job, and counts with its faster of two runs less that of a rule that does nothing.
    """
    every = max(1, docs.count() // SAMPLE_ROWS)
    rows = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).limit(SAMPLE_ROWS)
    sample = with_measures(rows).persist()
    total = COPIES * sample.count()
    copies = sample.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(COPIES))))

    def measure(rule: str) -> tuple[float, int]:
        runs = []
        for _ in range(2):
            began = time.perf_counter()
            kept = copies.agg(F.count_if(F.expr(rule))).first()[0]
            runs.append(time.perf_counter() - began)
        return min(runs), total - kept

    idle, _ = measure("n_words >= 0")
    value = {}
    for name, rule in rules.items():
        seconds, rejected = measure(rule)
        value[name] = (rejected + 1) / max(seconds - idle, 1e-3)
    sample.unpersist()
    return sorted(rules, key=lambda name: -value[name])


def cascade(rules: dict[str, str], order: list[str]) -> Column:
    """Whether a text passes every rule; rules after the first failed one aren't computed."""
    verdict = F.when(~F.coalesce(F.expr(rules[order[0]]), F.lit(False)), F.lit(False))
    for name in order[1:]:
        verdict = verdict.when(~F.coalesce(F.expr(rules[name]), F.lit(False)), F.lit(False))
    return verdict.otherwise(F.lit(True))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether the rules keep it.

    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (fewer than
    20 words, or more than 30% of them in repeated runs) and kept.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    order = order_rules(docs, RULES)
    rows = with_measures(docs).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    )
    return rows.withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(cascade(RULES, order))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
