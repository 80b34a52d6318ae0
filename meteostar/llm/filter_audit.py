"""How quality filters interact: what each removes in every order, and its fair share of all removals.

Which documents a chain of filters removes up to some step depends only on the set of filters applied so
far. So the removals of every set (coalition) of filters are tabulated once, and the counts of a step are
differences between two of them. A filter's Shapley value, its removals averaged over all orders, is the
solution of a least-squares fit of additive shares to that table, weighted by the Shapley kernel, under the
condition that the shares add up to the removals of all filters. Its normal equations are solved exactly, in
rationals, for whatever the table holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
OTHERS = bytes(b for b in range(256) if b not in CAPITALS)
#: The filters by their letter, the first one as the lowest bit of a coalition.
FILTERS = "ABCDE"
REPEATED = FILTERS.index("E")


def text_failures(text: str | None) -> int:
    """Which filters on the text alone it fails, as bits: A too short, B repetitive, C capitals, D symbols."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    fails = [
        len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * len(data.translate(None, OTHERS)) > MAX_CAPITAL_PERCENT * len(text or ""), any(s in data for s in SYMBOLS)]
    return sum(1 << i for i, failed in enumerate(fails) if failed)


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """The solutions of matrix * x = right, for several right-hand sides (its columns) at once."""
    rows, n = [[*a, *b] for a, b in zip(matrix, right)], len(matrix)
    for i in range(n):
        pivot = next(r for r in range(i, n) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [v / rows[i][i] for v in rows[i]]
        for r in range(n):
            if r != i and rows[r][i]:
                rows[r] = [v - rows[r][i] * own for v, own in zip(rows[r], rows[i])]
    return [row[n:] for row in rows]


def shapley_weights(n: int) -> list[list[int]]:
    """For each of n filters, the weight of every coalition's removals in n! times the filter's Shapley value.

    With z the 0/1 vector of a coalition S, the fit minimises the sum of k(S) * (removed(S) - z * shares)^2 over
    all S but the empty and the full one, where k is the Shapley kernel, subject to sum(shares) = removed(all).
    """
    full = (1 << n) - 1
    kernel = {s: Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in range(1, full)}
    both = lambda i, j: sum((k for s, k in kernel.items() if s >> i & s >> j & 1), Fraction(0))
    matrix = [[*(both(i, j) for j in range(n)), Fraction(1)] for i in range(n)] + [[Fraction(1)] * n + [Fraction(0)]]
    right = [[kernel.get(s, Fraction(0)) * (s >> i & 1) for s in range(full + 1)] for i in range(n)]
    right.append([Fraction(s == full) for s in range(full + 1)])
    return [[int(w * factorial(n)) for w in row] for row in solve(matrix, right)[:n]]


def audit(patterns: DataFrame, part: str, filters: str, measures: list[str]) -> DataFrame:
    """One row per part, order of the filters and step.

    patterns has rows (part, fails, n, *measures): n documents fail exactly the filters of the bit set `fails`, and
    measures counts some of them. Returns part, filter_order, step (from 1), kept, removed, redundant, unique_fails,
    a column <measure>_lost for each measure, and shapley (the removals of the step's filter summed over all
    orders). The table of a part has 2^k rows for k filters, whatever the number of documents.
    """
    full = (1 << len(filters)) - 1
    counts = ["n", *measures]
    coalitions = F.explode(F.sequence(F.lit(0), F.lit(full))).alias("coalition")
    table = patterns.groupBy(part, "fails").agg(*[F.sum(c).alias(c) for c in counts]).select("*", coalitions)
    hit = F.col("fails").bitwiseAND(F.col("coalition")) != 0
    removals = table.groupBy(part, "coalition").agg(
        F.sum("n").alias("docs"), *[F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in counts])
    per_part = removals.groupBy(part).agg(F.sort_array(F.collect_list(F.struct("coalition", "docs", *counts))).alias("table"))

    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append(("".join(filters[j] for j in order), step, i, before, before | 1 << i))
            before |= 1 << i
    orders = F.explode(F.array(*[
        F.struct(F.lit(name).alias("filter_order"), F.lit(step).alias("step"), F.lit(i).alias("i"), F.lit(a).alias("before"), F.lit(b).alias("after"))
        for name, step, i, a, b in steps])).alias("s")
    weights = shapley_weights(len(filters))
    shapley = F.array(*[
        sum((F.col("table")[s]["n"] * w for s, w in enumerate(own) if w), F.lit(0).cast("long")) for own in weights])
    rows = per_part.select(part, "table", shapley.alias("shares")).select(part, "table", "shares", orders)

    def removed(c: str, coalition: Column) -> Column:
        return F.col("table")[coalition][c]

    here = lambda c: removed(c, F.col("s.after")) - removed(c, F.col("s.before"))
    own = F.col("s.after") - F.col("s.before")  # the step's filter alone
    return rows.select(
        part, "s.filter_order", "s.step", (F.col("table")[0]["docs"] - removed("n", F.col("s.after"))).alias("kept"),
        here("n").alias("removed"), (removed("n", own) - here("n")).alias("redundant"),
        (removed("n", F.lit(full)) - removed("n", F.lit(full) - own)).alias("unique_fails"),
        *[here(m).alias(f"{m}_lost") for m in measures], F.col("shares")[F.col("s.i")].alias("shapley"))


def failure_patterns(docs: DataFrame, labels: DataFrame, text: str = "text", id_col: str = "doc_id", source: str = "source") -> DataFrame:
    """How many documents of each source fail which filters: part, fails, n, good, toxic.

    Filter E fails a document whose text a smaller id has too. A NULL text is empty, a NULL source the empty string; a
    NULL id counts as larger than all others, and repeated rows of one id don't fail each other. Of several labels of one
    id the largest count. Copies are counted by digest, source and label before they meet, so a
    group of any size comes down to a few rows.
    """
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([
                pa.array([hashlib.sha256((t or "").encode("utf-8", "surrogatepass")).digest() for t in texts], pa.binary()),
                pa.array([text_failures(t) for t in texts], pa.int32()), *batch.columns[1:]], ["digest", "fails", "id", "part"])

    rows = docs.select(F.col(text).alias("text"), F.col(id_col).alias("id"), F.coalesce(F.col(source), F.lit("")).alias("part"))
    id_type = rows.schema["id"].dataType.simpleString()
    facts = rows.mapInArrow(judged, f"digest binary, fails int, id {id_type}, part string")
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    known = facts.join(marks, "id", "left").fillna(0, ["good", "toxic"])

    per_id = known.groupBy("digest", "fails", "part", "good", "toxic", "id").agg(F.count(F.lit(1)).alias("n"))
    groups = per_id.groupBy("digest", "fails", "part", "good", "toxic").agg(
        F.sum("n").alias("n"), F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "n")).alias("first"))
    # Rows with the smallest id of a text pass filter E, all its others fail.
    least = F.min(F.struct("first.no_id", "first.id")).over(Window.partitionBy("digest"))
    split = groups.withColumn("least", least).withColumn("first_n", F.when(
        F.struct("first.no_id", "first.id").eqNullSafe(F.col("least")), F.col("first.n")).otherwise(0))
    cells = split.select("part", "good", "toxic", F.explode(F.array(
        F.struct(F.col("fails").alias("fails"), F.col("first_n").alias("n")),
        F.struct(F.col("fails").bitwiseOR(F.lit(1 << REPEATED)).alias("fails"), (F.col("n") - F.col("first_n")).alias("n")))).alias("c"))
    return cells.groupBy("part", "c.fails").agg(
        F.sum("c.n").alias("n"), F.sum(F.col("c.n") * F.col("good")).alias("good"), F.sum(F.col("c.n") * F.col("toxic")).alias("toxic"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of all orders of the five filters, for each source of docs; an empty table gives no rows."""
    return audit(failure_patterns(docs, labels), "part", FILTERS, ["good", "toxic"])
