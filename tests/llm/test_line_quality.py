import numpy as np

from meteostar.llm import line_quality as q


def test_marginals_match_enumeration():
    draw = np.random.default_rng(1)
    scores, links = draw.normal(size=7), draw.normal(size=(2, 2))
    chain = q.Chain(np.zeros(1), 0.0, links)
    lengths = np.array([4, 2, 1])
    starts = np.cumsum(lengths) - lengths
    ahead, behind = chain.sides(scores, starts, lengths)
    for start, n in zip(starts, lengths):
        weight, good = 0.0, np.zeros(n)
        for code in range(2**n):
            y = [code >> k & 1 for k in range(n)]
            w = np.exp(sum(scores[start + k] * y[k] for k in range(n)) + sum(links[y[k], y[k + 1]] for k in range(n - 1)))
            weight += w
            good += w * np.array(y)
        own = slice(start, start + n)
        assert np.allclose(1 / (1 + np.exp(-(ahead[own] + behind[own]))), good / weight)


def test_features_do_not_depend_on_slices(monkeypatch):
    text = "Ab, 12\n\n" + "word é! " * 900 + "\nlast"
    whole = q.line_features(text)
    monkeypatch.setattr(q, "SLICE", 7)
    parts = q.line_features(text)
    assert np.array_equal(whole[0], parts[0]) and whole[1].tolist() == [6, 0, 8100, 4]
    assert whole[0].shape == (4, q.FEATURES) and q.line_features(None)[0].shape == (1, q.FEATURES)


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    rows = q.quality_scores(docs, labels).join(labels, "doc_id").filter("held_out and quality is not null").collect()
    right = [r["predicted"] == r["quality"] for r in rows]
    assert len(rows) > 50 and sum(right) / len(right) > 0.93
    assert all(r["predicted"] for r in rows if r["quality"] == 1 and r["score"] >= q.GOOD)


def test_long_samples_are_fitted_in_tasks_and_repeated_rows_count_once(spark, docs, monkeypatch):
    monkeypatch.setattr(q, "STEPS", 12)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    rows = [(i, "\n".join(["Fine text here.", "%% ## 12 %%"][i % 2] + " x" * (k % 7) for k in range(i * 9)), "s") for i in range(40)]
    model = q.learned(docs(rows), labels)
    assert abs(model.weights).max() > 0.1
    for other in (q.learned(docs(rows), labels, collected=0), q.learned(docs(rows + rows[1::2] * 3), labels)):
        assert np.allclose(other.weights, model.weights, atol=1e-3) and np.allclose(other.links, model.links, atol=1e-3)


def test_odd_documents(spark, docs):
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 0), (3, None, None), (4, 7, 1), (4, 1, 1)], "doc_id long, quality int, toxic int")
    rows = docs([(1, "Fine text here.", "s"), (2, "%%% ### %%%", "s"), (3, None, "s"), (None, "", None), (2, "x\n" * 20_000, "s")])
    found = q.quality_scores(rows, labels).collect()
    assert len(found) == 5 and all(0 <= r["score"] <= 1 for r in found)
    assert q.keep_good(rows, labels).columns == rows.columns
    assert q.quality_scores(docs([]), labels).count() == 0
    assert {r["score"] for r in q.quality_scores(rows, labels.limit(0)).collect()} == {0.5}
