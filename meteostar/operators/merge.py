"""Merges as pure DataFrame functions: conditional upsert, replay of days and insert-missing.

Parquet has no MERGE, so each returns the merged table; callers write it to a new location.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERT, UPDATE, UNCHANGED = "insert", "update", "unchanged"
_SRC = "_src_"


def changed(pairs: list[tuple[Column, Column]]) -> Column:
    """True when any watched pair differs, NULL-safely (NULL equals NULL, differs from a value)."""
    out = F.lit(False)
    for a, b in pairs:
        out = out | ~a.eqNullSafe(b)
    return out


def unique_on(df: DataFrame, keys: list[str], what: str) -> DataFrame:
    """The frame with one row per key; raises at run time when a key repeats.

    The check is an aggregation hash-partitioned on the keys, so a join on the same keys that follows
    reuses its partitioning instead of shuffling again.
    """
    others = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.any_value(c, True).alias(c) for c in others]
    )
    guard = F.when(
        F.col("_rows") > 1, F.raise_error(F.lit(f"repeated key in {what}"))
    ).otherwise(F.lit(True))
    return agg.where(guard).withColumn("_unique", F.lit(True)).drop("_rows")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    watch: list[str],
    update: list[str],
    insert_values: Mapping[str, Column] | None = None,
    update_values: Mapping[str, Column] | None = None,
    action_col: str = "action",
    check_unique: bool = True,
    source_flag: str | None = None,
    null_keys: bool = False,
) -> DataFrame:
    """Full outer join of target and source on keys, labelling each row insert, update or unchanged.

    New keys take the source's values (or insert_values, which may refer to source columns by name).
    Keys in both are updated when a watched column differs NULL-safely; then the `update` columns take
    the source's value (or update_values) and every other column keeps the target's. Target rows the
    source lacks are kept unchanged; no row is deleted. With null_keys, NULL is a key like any other;
    without, it matches nothing. Output columns follow the target, then the
    action and, when source_flag is given, a boolean column saying whether the key is in the source.
    """
    insert_values = dict(insert_values or {})
    update_values = dict(update_values or {})
    columns = target.columns
    src = unique_on(source, keys, "upsert source") if check_unique else source.withColumn(
        "_unique", F.lit(True)
    )
    renamed = {c: f"{_SRC}{c}" for c in src.columns if c not in keys}
    src = src.withColumnsRenamed(renamed)
    tgt = target.withColumn("_in_target", F.lit(True))
    if null_keys:
        src = src.withColumnsRenamed({k: f"_key_{k}" for k in keys})
        same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
        joined = tgt.join(src, same, "full_outer")
        joined = joined.withColumns({k: F.coalesce(F.col(k), F.col(f"_key_{k}")) for k in keys})
    else:
        joined = tgt.join(src, keys, "full_outer")

    def s(c: str) -> Column:
        return F.col(f"{_SRC}{c}")

    in_target = F.col("_in_target").isNotNull()
    in_source = F.col(f"{_SRC}_unique").isNotNull()
    differs = changed([(F.col(c), s(c)) for c in watch])
    is_insert = ~in_target
    is_update = in_target & in_source & differs
    # Source-side names used by insert and update expressions.
    joined = joined.withColumns({f"_ins_{c}": v for c, v in insert_values.items()})
    joined = joined.withColumns({f"_upd_{c}": v for c, v in update_values.items()})
    out = []
    for c in columns:
        if c in keys:
            out.append(F.col(c))
            continue
        ins = F.col(f"_ins_{c}") if c in insert_values else s(c)
        value = F.when(is_insert, ins)
        if c in update:
            upd = F.col(f"_upd_{c}") if c in update_values else s(c)
            value = value.when(is_update, upd)
        out.append(value.otherwise(F.col(c)).alias(c))
    action = F.when(is_insert, F.lit(INSERT)).when(is_update, F.lit(UPDATE)).otherwise(F.lit(UNCHANGED))
    flag = [in_source.alias(source_flag)] if source_flag else []
    return joined.select(*out, action.alias(action_col), *flag)


def replay(target: DataFrame, source: DataFrame, keys: list[str], day: str, watch: list[str], update: list[str]) -> DataFrame:
    """Every state that upserting the source day by day, in order of `day`, would give a key, for state_on.

    Once a day is merged, a key's watched values are those of its source row, changed or not. So a row
    changes the table exactly when its watched values differ from those of the key's row before it, and
    all days are merged by one window. A state has the key's update columns as of that change and its first row's other
    columns, the `day` it begins (NULL: the target's own) and `_next`, which holds the day of the state after it, if any.
    A key repeated within a day is an error. NULL is a key like any other.
    """
    rows = target.withColumn(day, F.lit(None).cast(source.schema[day].dataType)).unionByName(
        unique_on(source, [*keys, day], "one day's source").drop("_unique"))
    order = Window.partitionBy(*keys).orderBy(F.col(day).asc_nulls_first())
    watched = F.struct(*watch)
    kept = [c for c in target.columns if c not in keys and c not in update]
    states = rows.withColumns({
        "_changes": (F.row_number().over(order) == 1) | ~watched.eqNullSafe(F.lag(watched).over(order)),
        **{c: F.first(c).over(order) for c in kept},
    }).where("_changes").drop("_changes")
    return states.withColumn("_next", F.lead(F.struct(day)).over(order))


def state_on(replayed: DataFrame, day: str, value: Column | None = None) -> DataFrame:
    """The table after the given day of a replay, or after its last one: a filter, since every state knows when it ends."""
    if value is None:
        begun, ended = F.lit(True), F.col("_next").isNotNull()
    else:
        by_then = lambda c: F.col(c).isNull() | (F.col(c) <= value)
        begun, ended = by_then(day), F.col("_next").isNotNull() & by_then(f"_next.{day}")
    return replayed.where(begun & ~ended).drop(day, "_next")


def insert_missing(target: DataFrame, source: DataFrame, keys: list[str], flag: str = "inserted") -> DataFrame:
    """Every target row unchanged plus the source rows whose key the target lacks, all columns copied.

    NULL is a key like any other, so that publishing again adds no second member without a key.
    """
    known = target.select(*[F.col(k).alias(f"_known_{k}") for k in keys])
    new = source.join(known, [F.col(k).eqNullSafe(F.col(f"_known_{k}")) for k in keys], "left_anti").select(*target.columns)
    return target.withColumn(flag, F.lit(False)).unionByName(new.withColumn(flag, F.lit(True)))
