import math

import pytest

from meteostar.llm.mixing import exponent, mixed, mixture


def test_exponent_meets_its_target(spark):
    shares = [0.6, 0.25, 0.1, 0.05]
    table = spark.createDataFrame([(s,) for s in shares], "share double")

    def weights(e):
        total = sum(s**e for s in shares)
        return [s**e / total for s in shares]

    e = exponent(table, entropy=1.2)
    assert -sum(w * math.log(w) for w in weights(e)) == pytest.approx(1.2, abs=1e-6)
    e = exponent(table, max_repeats=3.0)
    assert (0.6 / 0.05) ** (1 - e) == pytest.approx(3.0, abs=1e-5)
    e = exponent(table, max_repeats=1.5, budget_share=0.5)
    assert max(0.5 * w / s for w, s in zip(weights(e), shares)) == pytest.approx(1.5, abs=1e-5)
    assert exponent(table, entropy=9.0) == 0.0
    assert exponent(table, entropy=0.0) == 1.0


def corpus():
    rows = [(i, "w " * (1 + i % 7), "large") for i in range(600)]
    rows += [(1000 + i, "w " * (1 + i % 5), "small") for i in range(90)] + [(2000 + i, None, None) for i in range(40)]
    return rows + [(3000, "w " * 20, "one"), (3000, "w " * 20, "one")]


def test_every_document_is_used_and_small_sources_repeat(spark, docs):
    uses = mixture(spark, docs(corpus()), block_tokens=500).collect()
    seen = {}
    for u in uses:
        seen.setdefault(u["source"], {}).setdefault(u["doc_id"], []).append(u["epoch"])
    assert sum(len(v) for v in seen.values()) == len({r[0] for r in corpus()})
    assert all(e == [0] for e in seen["large"].values())
    assert all(len(e) in (1, 2) for e in seen["small"].values()) and any(len(e) == 2 for e in seen["small"].values())
    assert sorted(seen["one"][3000])[:2] == [0, 0]
    weights = {u["source"]: u["weight"] for u in uses}
    assert sum(weights.values()) == pytest.approx(1)
    total = sum(u["n_tokens"] for u in uses)
    for source, weight in weights.items():
        assert sum(u["n_tokens"] for u in uses if u["source"] == source) == pytest.approx(weight * total, rel=0.02, abs=25)
    for block in {u["block"] for u in uses}:
        own = [u for u in uses if u["block"] == block]
        assert sorted(u["position"] for u in own) == list(range(len(own)))
        large = sum(u["n_tokens"] for u in own if u["source"] == "large")
        assert large / sum(u["n_tokens"] for u in own) == pytest.approx(weights["large"], abs=0.05)


def test_a_budget_is_kept(spark, docs):
    uses = mixture(spark, docs(corpus()), budget=400, entropy=1.0).collect()
    assert sum(u["n_tokens"] for u in uses) == pytest.approx(400, abs=30)


def test_mixed_rows_keep_their_columns(spark, docs):
    source = docs(corpus())
    out = mixed(spark, source)
    assert out.schema == source.schema
    assert out.select("doc_id").distinct().count() == len({r[0] for r in corpus()})
    assert mixed(spark, docs([])).count() == 0
    assert mixture(spark, docs([(1, "a", None)])).count() == 1
