import numpy as np
import pytest

from meteostar.llm import vector_dedup as v


def table(spark, rows, kind="float"):
    return spark.createDataFrame([(i, x, 1, "n") for i, x in rows], f"vec_id long, embedding array<{kind}>, label int, node string")


def brute(rows, least=0.9):
    def cosine(a, b):
        if a is None or b is None or len(a) != len(b):
            return -1
        if any(x is None or not np.isfinite(x) for x in (*a, *b)) or not any(a) or not any(b):
            return -1
        a, b = (np.array(np.float32(x), dtype=float) for x in (a, b))
        return a @ b / np.sqrt((a @ a) * (b @ b))

    near = [[i != j and cosine(a, b) >= least for j, (_, b) in enumerate(rows)] for i, (_, a) in enumerate(rows)]
    top = [i for i, _ in rows]
    for _ in rows:
        top = [min([top[i], *(top[j] for j in range(len(rows)) if near[i][j])]) for i in range(len(rows))]
    return sorted((i, sum(n), t, i == t) for (i, _), n, t in zip(rows, near, top))


@pytest.mark.parametrize("dim", [2, 24])
def test_links_match_brute_force(spark, dim, monkeypatch):
    monkeypatch.setattr(v, "BLOCK", 16)
    monkeypatch.setattr(v, "TILE", 8)
    monkeypatch.setattr(v, "FANOUT", 4)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(40, dim))
    points = centres[draw.integers(0, 40, 180)] + draw.normal(size=(180, dim)) * 0.25
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(500 + i, points[3].tolist()) for i in range(9)]
    rows += [(600, None), (601, [0.0] * dim), (602, [float("nan")] * dim), (603, [None] * dim), (604, []), (605, [1.0] * (dim + 1)),
             (606, [2.0] * (dim + 1)), (607, [float("inf")] + [1.0] * (dim - 1)), (608, (points[3] * 4).tolist())]
    found = sorted(tuple(r) for r in v.near_vectors(spark, table(spark, rows)).collect())
    assert found == brute(rows)


def test_large_blocks_are_counted_once_per_pair():
    draw = np.random.default_rng(6)
    points = np.repeat(draw.normal(size=(300, 8)), 9, axis=0) + draw.normal(size=(2700, 8)) * 0.1
    unit = v.units(points)
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    counts, links = v.block_links(points, None, v.principal_axes(points), np.ones(2700, dtype=int), 0.9)
    assert counts.tolist() == want.tolist()
    a, b, axes = points[:1300], points[1300:], v.principal_axes(points)
    parts = [v.block_links(x, y, axes, np.ones(2700, dtype=int), 0.9)[0] for x, y in ((a, None), (b, None), (a, b))]
    assert (np.concatenate(parts[:2]) + parts[2]).tolist() == want.tolist()


def test_empty_table(spark):
    assert v.near_vectors(spark, table(spark, [])).count() == 0
    assert v.near_vectors(spark, table(spark, [(1, [1.0, 2.0])], "double")).collect()[0][1:] == (0, 1, True)
