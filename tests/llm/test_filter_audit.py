"""The filter audit against running every order of filters on made-up documents."""

from collections import Counter
from itertools import permutations

from meteostar.llm.filter_audit import FILTERS, filter_interactions, text_failures

GOOD = " ".join(f"word{i}" for i in range(60))
TEXTS = [GOOD, GOOD, GOOD + " more", "short", "short", "", None, "same " * 80, GOOD + " $5", "SHOUT " + GOOD.upper(), "A $ b", "\x1cone\x85two " * 30]


def by_hand(rows, labels):
    """Every order applied one filter after the other."""
    ids_of = {}
    for i, text, _ in rows:
        ids_of.setdefault(text or "", []).append(i)
    largest = float("inf")
    number = lambda i: largest if i is None else i
    fails = [{f for n, f in enumerate(FILTERS) if text_failures(text) >> n & 1}
             | ({"E"} if min(map(number, ids_of[text or ""])) < number(i) else set()) for i, text, _ in rows]
    out, shares = {}, Counter()
    for order in permutations(FILTERS):
        for part in {s or "" for _, _, s in rows}:
            left = [n for n, r in enumerate(rows) if (r[2] or "") == part]
            inside = list(left)
            for step, f in enumerate(order, 1):
                gone = [n for n in left if f in fails[n]]
                left = [n for n in left if f not in fails[n]]
                shares[part, f] += len(gone)
                label = lambda n, k: labels.get(rows[n][0], (0, 0))[k] == 1
                out[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in fails[n] for n in inside) - len(gone), sum(fails[n] == {f} for n in inside),
                    sum(label(n, 0) for n in gone), sum(label(n, 1) for n in gone))
    return {(*key, *value, shares[key[0], key[1][key[2] - 1]]) for key, value in out.items()}


def test_equals_running_every_order(spark):
    sources = ["web", "books", None, "", "web"]
    rows = [(i, t, sources[i % 5]) for i, t in enumerate(TEXTS * 3)] + [(None, "short", "web"), (4, "short", "books"), (3, "short", "web"), (None, "alone", "new")]
    marks = {i: (i % 2, i % 3) for i in range(0, 30)}
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, part int")
    labels = spark.createDataFrame([(i, q, t) for i, (q, t) in marks.items()] + [(None, 1, 1), (40, None, None)], "doc_id long, quality int, toxic int")
    found = [tuple(r) for r in filter_interactions(docs, labels).collect()]
    assert len(found) == len(set(found)) == 600 * 4
    assert set(found) == by_hand(rows, marks)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_interactions(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_conditions_on_texts():
    letters = lambda text: "".join(f for n, f in enumerate(FILTERS) if text_failures(text) >> n & 1)
    assert letters(GOOD) == "" and letters("") == "A" and letters(None) == "A"
    assert letters(" ".join(GOOD.split()[:49])) == "A" and letters(GOOD + "|") == "D"
    assert letters("é" * 94 + "ABCDE ") == "A" and letters("é" * 93 + "ABCDE ") == "AC"  # code points, not bytes, are counted
    assert letters(" ".join(["a", "b"] * 40)) == "B"
