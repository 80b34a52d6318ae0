"""Mixing sources by temperature, and laying the mixture out in blocks of a token budget.

A source with a share p of all tokens gets a weight in proportion to p to the power of an exponent
between 0 (all sources alike) and 1 (as they are). The exponent is found by bisection, so that the
mixture reaches an entropy, or that no source is repeated more often than a limit. The weights are then
realised exactly: the budget gives each source its tokens, every epoch of a source is a permutation of
its documents, and the mixture is cut into blocks that each hold all sources in their weights.
All work is done by built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteostar.llm.stored import free_name, stored, with_place

HALVINGS = 5  # of the interval, decided by one aggregation over the sources
ROUNDS = 8
SLICE_TOKENS = 1 << 20  # tokens of one source that are put in order by one task at a time
BLOCK_TOKENS = 1 << 22
MAX_REPEATS = 2.0


def word_count(text: Column) -> Column:
    """Words between blanks, tabs and line ends; at least 1, so that every document takes its turn."""
    return F.greatest(F.lit(1), F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def exponent(
    sources: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None, budget_share: float | None = None,
) -> float:
    """The exponent for sources (share): with entropy, the one whose weights have that entropy in nats;
    else the smallest with which no source is read more than max_repeats times.

    budget_share is the budget as a multiple of all tokens; None stands for the smallest budget that
    reads every source at least once. Both measures fall as the exponent rises. A target out of reach
    gives the nearer end, 0 or 1.
    """
    logs = F.ln("share")
    largest = sources.agg(F.max("share")).first()[0]

    def measure(e: float) -> Column:
        total = F.sum(F.exp(e * logs))
        if entropy is not None:
            return F.ln(total) - e * F.sum(F.exp(e * logs) * logs) / total
        if budget_share is None:
            return F.max((e - 1) * (logs - math.log(largest)))
        return math.log(budget_share) + F.max((e - 1) * logs) - F.ln(total)

    target = math.log(max_repeats) if entropy is None else entropy
    low, high = 0.0, 1.0
    ends = sources.agg(measure(low).alias("low"), measure(high).alias("high")).first()
    if ends[0] <= target:
        return low
    if ends[1] >= target:
        return high
    for _ in range(ROUNDS):
        inner = [low + (high - low) * i / 2**HALVINGS for i in range(1, 2**HALVINGS)]
        values = sources.agg(*[measure(x).alias(f"m{i}") for i, x in enumerate(inner)]).first()
        above = sum(v > target for v in values)
        low, high = ([low, *inner][above], [*inner, high][above])
    return high


def mixture(
    spark: SparkSession, docs: DataFrame, text: str = "text", source: str = "source", id_col: str = "doc_id",
    max_repeats: float = MAX_REPEATS, entropy: float | None = None, budget: int | None = None,
    block_tokens: int = BLOCK_TOKENS, seed: int = 7,
) -> DataFrame:
    """One row per use of a document: doc_id, source, n_tokens, weight, epoch, block, position, place.

    The budget is in words. Without one it is the smallest that uses every document at least once, so
    the largest source is read once and smaller ones up to max_repeats times. With one, a source whose
    part of it is smaller than the source leaves out the end of its last permutation. `position` numbers
    the documents of a block from 0, in mixed order.
    NULL is a source like any other; NULL and empty texts count as one word; repeated rows are separate
    documents; an empty table gives an empty result; other columns are ignored.
    """
    rows = stored(spark, with_place(spark, docs).select(
        F.col(id_col).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("n_tokens"),
        F.xxhash64(F.lit(seed), id_col, text).alias("mark"), F.col("_place").alias("place")), "measured")
    sizes = stored(spark, rows.groupBy("source").agg(F.sum("n_tokens").alias("tokens")), "source_tokens")
    total = sizes.agg(F.sum("tokens")).first()[0] or 1
    shares = sizes.withColumn("share", F.col("tokens") / total)
    power = exponent(shares, max_repeats, entropy, budget and budget / total) if not sizes.isEmpty() else 1.0
    scale, widest = shares.agg(
        F.sum(F.pow("share", F.lit(power))).alias("scale"), F.max(F.pow("share", F.lit(1 - power))).alias("widest")).first()
    scale, widest = scale or 1.0, widest or 1.0
    budget = budget or total * scale * widest
    weight = F.pow("share", F.lit(power)) / scale
    quotas = shares.select(
        F.col("source").alias("of"), "tokens", weight.alias("weight"), (weight * budget).alias("quota"),
        F.ceil(F.col("tokens") / SLICE_TOKENS).alias("slices"))

    # Every epoch is a permutation of the source's documents: by slice, then by hash within it.
    last_epoch = F.greatest(F.lit(1), F.ceil(F.col("quota") / F.col("tokens") - 1e-9)).cast("int") - 1
    uses = (rows.join(quotas, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
            .withColumn("order", F.xxhash64("epoch", "mark"))
            .withColumn("slice", F.pmod(F.xxhash64("order"), "slices")))
    group = ["source", "epoch", "slice"]
    earlier = Window.partitionBy("source").orderBy("epoch", "slice").rowsBetween(Window.unboundedPreceding, -1)
    before = uses.groupBy(group).agg(F.sum("n_tokens").alias("n")).select(
        *[F.col(c).alias(f"{c}_of") for c in group], F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(group).orderBy("order", "place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    blocks = max(1, math.ceil(budget / block_tokens))
    mixed_order = Window.partitionBy("block").orderBy("order", "place", "epoch")
    return (uses.join(before, F.col("source").eqNullSafe(F.col("source_of")) & (F.col("epoch") == F.col("epoch_of"))
                      & (F.col("slice") == F.col("slice_of")))
            .withColumn("start", start).filter("start < quota")
            .withColumn("block", F.least(F.lit(blocks - 1), F.floor(F.col("start") / F.col("quota") * blocks)).cast("long"))
            .select("doc_id", "source", "n_tokens", "weight", "epoch", "block",
                    (F.row_number().over(mixed_order) - 1).cast("long").alias("position"), "place"))


def mixed(spark: SparkSession, docs: DataFrame, **options: object) -> DataFrame:
    """docs with each row as often as the mixture uses it; its columns are unchanged.

    NULL texts and sources take part like any other; repeated rows are separate documents; no rows give none.
    """
    place = free_name(docs, "_mix_place")
    placed = with_place(spark, docs, place)
    uses = mixture(spark, placed, **options).select(F.col("place").alias(place))
    return placed.join(uses, place).select(*[placed[f"`{c}`"] for c in docs.columns])
