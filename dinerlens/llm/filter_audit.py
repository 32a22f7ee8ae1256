"""How filters of a corpus overlap, for every order they could be applied in.

Each set of filters already applied is a state, and applying one more is an edge to the next
state; an order of the filters is a path through all of them. What an edge removes depends on
its state only, so it is counted once and read by every order that passes it. The number of
orders through an edge is the number that reach its state times the number that leave the
next one; weighted by it, the removals of a filter's edges add up to its Shapley value.
"""

from __future__ import annotations

import string
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dinerlens.llm.exact_copies import copy_groups
from dinerlens.llm.tables import read_table

# Orders grow with the factorial of the filters: 7 filters have 5,040.
MOST_FILTERS = 7

DOCUMENT_FILTER_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
    FROM documents
), marked AS (
    SELECT part, coalesce(quality, 0) = 1 AS good, coalesce(toxic, 0) = 1 AS toxic,
           {'A': len(words) < 200,
            'B': 100 * len(list_distinct(words)) < 50 * len(words),
            'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text),
            'D': regexp_matches(text, '[#$%&*|]'),
            'E': doc_id > min(doc_id) OVER (PARTITION BY text)} AS fails
    FROM texts LEFT JOIN labels USING (doc_id)
), failed AS (
    SELECT part, good, toxic, (CASE WHEN fails.A THEN 'A' ELSE '' END) || (CASE WHEN fails.B THEN 'B' ELSE '' END)
           || (CASE WHEN fails.C THEN 'C' ELSE '' END) || (CASE WHEN fails.D THEN 'D' ELSE '' END)
           || (CASE WHEN fails.E THEN 'E' ELSE '' END) AS failed
    FROM marked
), cells AS (
    SELECT part, failed, count(*) AS docs, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
    FROM failed GROUP BY ALL
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter, filter_order[1:step - 1] AS before
    FROM orders, range(1, 6) AS r(step)
), counted AS (
    SELECT part, filter_order, step, letter,
           sum(docs) FILTER (translate(failed, before || letter, '') = failed) AS kept,
           sum(docs) FILTER (contains(failed, letter) AND translate(failed, before, '') = failed) AS removed,
           sum(docs) FILTER (contains(failed, letter) AND translate(failed, before, '') <> failed) AS redundant,
           sum(docs) FILTER (failed = letter) AS unique_fails,
           sum(good) FILTER (contains(failed, letter) AND translate(failed, before, '') = failed) AS good_lost,
           sum(toxic) FILTER (contains(failed, letter) AND translate(failed, before, '') = failed) AS toxic_lost
    FROM cells, steps GROUP BY ALL
)
SELECT part, filter_order, step, coalesce(kept, 0)::BIGINT AS kept, coalesce(removed, 0)::BIGINT AS removed,
       coalesce(redundant, 0)::BIGINT AS redundant, coalesce(unique_fails, 0)::BIGINT AS unique_fails,
       coalesce(good_lost, 0)::BIGINT AS good_lost, coalesce(toxic_lost, 0)::BIGINT AS toxic_lost,
       coalesce(sum(removed) OVER (PARTITION BY part, letter), 0)::BIGINT AS shapley
FROM counted
"""


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """(state, filter, orders through the edge) for every edge; a state is a bit mask of filters."""
    edges = [(state, f) for state in range(1 << filters) for f in range(filters) if not state >> f & 1]
    reaching, leaving = [0] * (1 << filters), [0] * (1 << filters)
    reaching[0] = leaving[-1] = 1
    for state, f in edges:
        reaching[state | 1 << f] += reaching[state]
    for state, f in reversed(edges):
        leaving[state] += leaving[state | 1 << f]
    return [(state, f, reaching[state] * leaving[state | 1 << f]) for state, f in edges]


def order_steps(names: list[str]) -> list[tuple[str, int, int, int]]:
    """(order, step from 1, state before the step, filter) for every order of the filters."""
    steps = []
    for order in permutations(range(len(names))):
        state = 0
        for step, f in enumerate(order, 1):
            steps.append(("".join(names[i] for i in order), step, state, f))
            state |= 1 << f
    return steps


def audit_filters(docs: DataFrame, filters: dict[str, Column], part: Column, lost: dict[str, Column]) -> DataFrame:
    """What each filter removes at each step of every order, for each ``part`` of ``docs``.

    ``filters`` maps a short name to the condition a document fails it by; a condition that is
    NULL isn't failed. ``lost`` maps column names to conditions; documents that meet one are
    counted where they are removed. Returns part, filter_order, step, kept, removed, redundant
    (failing, but removed before), unique_fails (failing this filter only), the ``lost`` columns
    and shapley (removals of the filter summed over all orders). A NULL part is an empty string;
    a table without rows has no parts. Columns of ``docs`` don't show in the result.
    """
    names = list(filters)
    if not 0 < len(names) <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be audited")
    met = lambda condition: F.coalesce(condition, F.lit(False))
    mask = sum((F.when(met(c), 1 << i).otherwise(0) for i, c in enumerate(filters.values())), F.lit(0))
    cells = docs.select(
        F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
        *(met(c).alias(f"lost_{i}") for i, c in enumerate(lost.values())),
    ).groupBy("part", "mask").agg(
        F.count("*").alias("docs"), *(F.count_if(f"lost_{i}").alias(f"lost_{i}") for i in range(len(lost)))
    )
    # A part has one cell at most for each set of failed filters.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct(*cells.columns[1:])).alias("cells"))
    edge = F.explode(F.array(*(
        F.struct(F.lit(s).alias("state"), F.lit(f).alias("filter"), F.lit(1 << f).alias("bit"), F.lit(w).alias("orders"))
        for s, f, w in lattice_edges(len(names))
    )))
    edges = parts.select("part", "cells", edge.alias("edge")).select("part", "cells", "edge.*")
    state, bit = F.col("state"), F.col("bit")

    def total(count: str, condition) -> Column:
        cells = F.filter("cells", lambda cell: condition(cell["mask"]))
        return F.aggregate(cells, F.lit(0).cast("long"), lambda sum_, cell: sum_ + cell[count])

    failing = lambda mask: mask.bitwiseAND(bit) != 0
    reached = lambda mask: mask.bitwiseAND(state) == 0
    removed_here = lambda mask: failing(mask) & reached(mask)
    edges = edges.select(
        "part", "state", "filter", "orders",
        total("docs", lambda mask: reached(mask) & ~failing(mask)).alias("kept"),
        total("docs", removed_here).alias("removed"),
        total("docs", lambda mask: failing(mask) & ~reached(mask)).alias("redundant"),
        total("docs", lambda mask: mask == bit).alias("unique_fails"),
        *(total(f"lost_{i}", removed_here).alias(name) for i, name in enumerate(lost)),
    )
    same_filter = Window.partitionBy("part", "filter")
    edges = edges.withColumn("shapley", F.sum(F.col("orders") * F.col("removed")).over(same_filter))
    steps = docs.sparkSession.createDataFrame(order_steps(names), "filter_order string, step int, state int, filter int")
    return edges.join(F.broadcast(steps), ["state", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley"
    )


def text_conditions() -> dict[str, Column]:
    """Conditions that a text fails: A too short, B repetitive, C many capitals, D markup symbols.

    They read the columns text and words.
    """
    words, own = F.size("words").cast("long"), F.size(F.array_distinct("words")).cast("long")
    capitals = F.length("text") - F.length(F.translate("text", string.ascii_uppercase, ""))
    return {
        "A": words < 200,
        "B": 100 * own < 50 * words,
        "C": 100 * capitals.cast("long") > 3 * F.length("text").cast("long"),
        "D": F.col("text").rlike(r"[#$%&*|]"),
    }


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit five filters of documents in each language, for all 120 orders.

    Filters A to D are those of ``text_conditions``; a document fails E if one with a smaller id
    has the same text. good_lost and toxic_lost count removed documents by their labels; of
    repeated labels the largest counts.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select("doc_id", "lang", text.alias("text"))
    docs = docs.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    docs = docs.select("doc_id", "lang", "text", *(c.alias(name) for name, c in text_conditions().items()))
    rows = copy_groups(docs, F.col("text"), ["lang", *"ABCD"]).withColumn("E", F.col("doc_id") > F.col("keep_id"))
    labels = read_table(spark, root, "labels").where("doc_id is not null").groupBy("doc_id").agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return audit_filters(
        rows.join(labels, "doc_id", "left"),
        {name: F.col(name) for name in "ABCDE"},
        F.col("lang"),
        {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1},
    )
