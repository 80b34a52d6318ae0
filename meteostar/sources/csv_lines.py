"""CSV text lines bound to columns by each file's header.

Input is a table of lines (file_name, line_no, text), as landed files are read line by line. Each line
is split with one regular expression (a field ends at a comma outside quotes; quotes may begin inside it, hold
doubled quotes, and end with it); lines that do not fit that grammar are rejected rather than guessed at.
Every file's header becomes one row of column positions, joined to the file's data lines, so binding
by name costs one element lookup per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteostar import schemas as S

# Repeats are possessive: they never back up, so a field may be of any length.
QUOTED = r'"(?:[^"]++|"")*+"'
FIELD = f'(?:[^,"]*+(?:{QUOTED})?+)'
# A well-formed line: fields separated by commas, nothing after a closing quote.
PREFIX = f"^{FIELD}(?:,{FIELD})*+"
WELL_FORMED = PREFIX + r"\z"
# One match per field once a comma is put before the line, so no match is ever empty.
EACH_FIELD = f",({FIELD})"
# The byte-order mark some writers put before the header.
BOM = "﻿"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(text: str | Column) -> Column:
    return F.regexp_replace(_c(text), "^" + BOM, "")


def split_fields(text: str | Column) -> Column:
    """The line's fields, quotes around a field removed and doubled quotes inside quotes made single."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), _c(text)), F.lit(EACH_FIELD), 1)

    def value(f: Column) -> Column:
        before = F.substring_index(f, '"', 1)
        quoted = F.replace(F.regexp_extract(f, r'^[^"]*"(.*)"\z', 1), F.lit('""'), F.lit('"'))
        return F.when(~f.contains('"'), f).when(before == "", quoted).otherwise(F.concat(before, F.lit('"'), quoted, F.lit('"')))

    return F.transform(raw, value)


def well_formed(text: str | Column) -> Column:
    return _c(text).rlike(WELL_FORMED)


def split_fault(text: str | Column) -> Column:
    """Why a line cannot be split: the first fault from the left."""
    rest = F.regexp_replace(_c(text), PREFIX, "")
    split = _c(text).substr(F.lit(1), F.length(_c(text)) - F.length(rest))
    return F.when(split.endswith('"'), F.lit("text_after_quote")).otherwise(F.lit("open_quote"))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: the header names, whether it had a BOM, and each snapshot column's position."""
    first = lines.where(F.col("line_no") == 1).select(
        "file_name", F.col("text").startswith(BOM).alias("has_bom"),
        F.transform(split_fields(strip_bom("text")), lambda h: F.trim(h)).alias("header"),
    )
    positions = [F.array_position("header", F.lit(c)).cast("int").alias(f"_pos_{c}") for c in S.SNAPSHOT_COLUMNS]
    return first.select("file_name", "has_bom", "header", *positions)


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines (after the header, non-empty) with their fields and whether they could be split."""
    data = lines.where((F.col("line_no") > 1) & (F.col("text") != ""))
    ok = well_formed("text")
    return data.select(
        "file_name", "line_no", "text", ok.alias("well_formed"),
        F.when(ok, split_fields("text")).alias("fields"),
    )


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line once, as the 43 snapshot columns bound by header name, text and reason.

    reason says why a line cannot be used (its values are then NULL): the first fault that keeps it from being split, or
    'no_header' in a file without its first line. Other lines have none.
    """
    head = headers(lines).drop("has_bom", "header").withColumn("_known", F.lit(True))
    bound = split_lines(lines).join(head, "file_name", "left")
    values = [
        F.when(F.col(f"_pos_{c}") > 0, F.try_element_at("fields", F.col(f"_pos_{c}"))).alias(c)
        for c in S.SNAPSHOT_COLUMNS
    ]
    reason = F.when(~F.col("well_formed"), split_fault("text")).when(F.col("_known").isNull(), F.lit("no_header"))
    return bound.select("file_name", "line_no", *values, "text", reason.alias("reason"))


def usable(parsed: DataFrame) -> DataFrame:
    """The snapshot rows among parsed lines."""
    return parsed.where("reason is null").select("file_name", "line_no", *S.SNAPSHOT_COLUMNS)


def rejects(parsed: DataFrame) -> DataFrame:
    """The parsed lines that cannot be used: file_name, line_no, text, reason."""
    return parsed.where("reason is not null").select("file_name", "line_no", "text", "reason")


def bind_by_header(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of a table of lines; to use both, store parsed_lines and take them from there."""
    parsed = parsed_lines(lines)
    return usable(parsed), rejects(parsed)


BETWEEN = ["condition_text", "condition_icon"]
SALVAGED = [c for c in S.SNAPSHOT_COLUMNS if c not in BETWEEN]


def salvaged(broken: DataFrame, lines: DataFrame) -> DataFrame:
    """Rejected lines with the readings that broken quotes around the condition text have not touched, and `saved`.

    Such a line is cut at every comma. Columns before the condition text take its first pieces, those after the icon its
    last ones. A line is saved if a piece is left between them, no piece taken has a quote, and its condition code and
    times are sound; otherwise its values are NULL. Columns: file_name, line_no, SALVAGED, text, reason, saved.
    """
    head = headers(lines).select("file_name", F.size("header").alias("_width"), *[f"_pos_{c}" for c in S.SNAPSHOT_COLUMNS])
    first = F.col("_pos_condition_text") - 1  # columns before the condition text
    last = F.col("_width") - F.greatest("_pos_condition_text", "_pos_condition_icon")  # columns after it and the icon
    cut = broken.join(head, "file_name").withColumn("_p", F.split("text", ",", -1)).withColumns({"_first": first, "_last": last})
    cut = cut.withColumn("_fits", (F.col("_pos_condition_text") > 0) & (F.size("_p") > F.col("_first") + F.col("_last")))

    def piece(c: str) -> Column:
        pos = F.col(f"_pos_{c}")
        place = F.when(pos <= F.col("_first"), pos).otherwise(F.size("_p") - F.col("_width") + pos)
        return F.when(F.col("_fits") & (pos > 0), F.try_element_at("_p", place))

    taken = F.concat(F.slice("_p", 1, F.greatest(F.lit(0), F.col("_first"))),
                     F.when(F.col("_last") > 0, F.slice("_p", F.size("_p") - F.col("_last") + 1, F.col("_last"))).otherwise(F.array().cast("array<string>")))
    read = cut.select("file_name", "line_no", *[piece(c).alias(c) for c in SALVAGED], "text", "reason", "_fits",
                      F.when(F.col("_fits"), F.exists(taken, lambda x: x.contains('"'))).alias("_quoted"))

    def is_time(c: str, pattern: str) -> Column:
        return F.col(c).rlike(pattern) & F.col(c).try_cast("timestamp_ntz").isNotNull()

    minute = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}"
    sound = (F.col("_fits") & ~F.col("_quoted") & F.col("condition_code").rlike(r"^[0-9]+\z")
             & is_time("last_updated", minute + r"\z") & is_time("extract_time", minute + r":[0-9]{2}\z"))
    judged = read.withColumn("saved", F.coalesce(sound, F.lit(False)))
    return judged.select("file_name", "line_no", *[F.when(F.col("saved"), F.col(c)).alias(c) for c in SALVAGED], "text", "reason", "saved")


def file_name_of(path: str | Column) -> Column:
    """The part of a path after its last slash."""
    return F.regexp_extract(_c(path), r"([^/]*)\z", 1)


def snapshot_day(path: str | Column) -> Column:
    """The day of a weatherapi_yyyyMMdd.csv file name, NULL for other names."""
    name = file_name_of(path)
    return F.to_date(F.regexp_extract(name, r"^weatherapi_([0-9]{8})\.csv\z", 1), "yyyyMMdd")


def layout_profile(lines: DataFrame) -> DataFrame:
    """Per file: header width, layout name, BOM, and counts of data, short, long and unreadable lines."""
    head = headers(lines).select("file_name", "has_bom", "header")
    width = F.size("header")
    layout = F.lit("other")
    for name, cols in reversed(list(S.LAYOUTS.items())):
        layout = F.when(F.col("header") == F.array(*[F.lit(c) for c in cols]), F.lit(name)).otherwise(layout)
    split = split_lines(lines).select("file_name", "well_formed", F.size("fields").alias("_n"))
    counted = split.join(head.select("file_name", width.alias("_w")), "file_name", "left")
    per_file = counted.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("well_formed") & (F.col("_n") < F.col("_w"))).cast("bigint").alias("short_lines"),
        F.count_if(F.col("well_formed") & (F.col("_n") > F.col("_w"))).cast("bigint").alias("long_lines"),
        F.count_if(~F.col("well_formed")).cast("bigint").alias("bad_lines"),
    )
    return head.select("file_name", width.cast("int").alias("header_columns"), layout.alias("layout"), "has_bom").join(
        per_file, "file_name", "left"
    ).select(
        "file_name", "header_columns", "layout", "has_bom",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["data_lines", "short_lines", "long_lines", "bad_lines"]],
    )
