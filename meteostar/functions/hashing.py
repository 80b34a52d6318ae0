"""Deterministic row ids and change fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteostar.functions.text import col_of


def concat_md5(*columns: str | Column, sep: str = "") -> Column:
    """Lower-case MD5 hex of the texts joined in order, NULLs skipped.

    With the default empty separator ('1','23') and ('12','3') collide, as in the feed's original
    ids; pass a separator to avoid that where the ids need not match earlier ones.
    """
    return F.md5(F.concat_ws(sep, *[col_of(c).cast("string") for c in columns]))
