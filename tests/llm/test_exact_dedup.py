import hashlib
import re

import pytest
from pyspark.sql import functions as F

from meteostar.llm.exact_dedup import DedupState, drop_exact_duplicates, exact_duplicates

ROWS = [
    (1, "a b", "s"), (2, "ab", "s"), (3, "a  b", "s"), (4, None, "s"), (5, "", None), (6, " \t", "s"),
    (7, "abc", "s"), (7, "abc", "s"), (None, "abc", "s"), (8, "a b", "s"), (9, "x" * 50_000, "s"), (10, "x" * 50_000 + "\n", "s"),
]


def expected(rows):
    groups = {}
    for i, t, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i or 0))
    return {k: (None if min(v)[1] else min(v)[2], len(v)) for k, v in groups.items()}


@pytest.mark.parametrize("digest", [None, lambda c: F.length(c).cast("string")])
def test_groups_match_brute_force_even_when_digests_collide(spark, docs, digest):
    found = exact_duplicates(spark, docs(ROWS), **({"digest": digest} if digest else {})).collect()
    want = expected(ROWS)
    assert len(found) == len(ROWS)
    by_sha = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in want.items()}
    assert all((r["keep_id"], r["group_size"]) == by_sha[r["text_sha256"]] for r in found)
    assert sum(r["kept"] for r in found) == len(want)
    assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])


def test_dropping_keeps_one_whole_row_of_each_group(spark, docs):
    source = docs(ROWS)
    left = drop_exact_duplicates(spark, source)
    assert left.columns == source.columns
    assert left.count() == len(expected(ROWS))
    assert drop_exact_duplicates(spark, docs([])).count() == 0


def test_state_goes_on_across_batches(spark, tmp_path):
    state = DedupState(spark, str(tmp_path / "state"))
    schema = "digest string, text_sha256 string, n_chars int, id long, place struct<file: string, row: bigint>"
    state.add(spark.createDataFrame([("a", "a", 1, 5, ("f", 0)), ("b", "b", 1, 6, ("f", 1))], schema))
    state.add(spark.createDataFrame([("a", "a", 1, 4, ("g", 0))], schema))
    assert {(r["digest"], r["best"]["id"], r["n"]) for r in state.classes().collect()} == {("a", 4, 2), ("b", 6, 1)}
