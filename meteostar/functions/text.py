"""Text cleaning and small text transforms, all as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: the set that Java's String.trim removes.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: str | Column) -> Column:
    """Trim characters at or below U+0020 from both ends; an empty result becomes NULL."""
    return F.nullif(F.btrim(col_of(c), F.lit(CONTROL_AND_SPACE)), F.lit(""))


def trim_to_empty(c: str | Column) -> Column:
    """Trim characters at or below U+0020 from both ends; NULL becomes the empty string."""
    return F.coalesce(F.btrim(col_of(c), F.lit(CONTROL_AND_SPACE)), F.lit(""))


def clean_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each listed column by its clean form, leaving the others as they are."""
    return df.withColumns({c: clean(c) for c in columns})


def absolute_url(c: str | Column) -> Column:
    """Prefix https: to protocol-relative addresses (those starting with //)."""
    c = col_of(c)
    return F.when(c.startswith("//"), F.concat(F.lit("https:"), c)).otherwise(c)


def optional_column(df: DataFrame, name: str) -> Column:
    """The named column when the frame has it, else a NULL string."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string")
