"""All credentials here are made up for the tests."""

import hashlib
import re

from meteostar.llm.secret_scan import RULES, Ledger, Rule, secret_report, secrets

TEXTS = [
    None, "", "no secrets", "password=hunter22, token: 'abc'", "Api_Key = \"A1b2C3d4\" and apikey:xyzxyzxyz",
    "secret: token: abcdefgh", "token=api_key=abcdefgh", "AKIA" + "B" * 16 + " AKIA" + "C" * 15, "AKIAAKIA" + "Z" * 16,
    "é😀 passwd:\x20'pässword12' 😀 deadbeef" + "0" * 16 + "g" + "a" * 24, "a" * 60_000, "PASSWORD==" + "x" * 60_000, "token : \n abcdefg",
    "ſecret=abcdefgh toKen=abcdefgh", "password=hunter22, token: 'abc'",
]
PLAIN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def plain_spans(text):
    found = {}
    for kind, (pattern, group, least) in PLAIN.items():
        found[kind] = [m.span() for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return found


def test_report_matches_plain_search(spark, docs):
    rows = [(i, t, "s") for i, t in enumerate(TEXTS)] + [(None, TEXTS[3], None)]
    found = {r["doc_id"]: r for r in secret_report(spark, docs(rows)).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        want = plain_spans(text)
        marks = sorted((a, k, f"{kind}:{a}:{b}") for k, kind in enumerate(PLAIN) for a, b in want[kind])
        listed = ",".join(m[2] for m in marks)
        assert found[i]["spans"] == listed, text
        assert found[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [found[i][f"n_{k}"] for k in PLAIN] == [len(want[k]) for k in PLAIN]
    assert secret_report(spark, docs([])).count() == 0


def test_ledger_scans_only_unseen_pairs_of_text_and_rule(spark, docs, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    first = docs([(1, TEXTS[3], "s"), (2, TEXTS[3], "s"), (3, "plain", "s")])
    assert secrets(spark, first, ledger=ledger).count() == 3
    assert ledger.entries().count() == 2
    secrets(spark, docs([(4, TEXTS[3], "s"), (5, "new token=abcdefgh", "s")]), ledger=ledger)
    assert ledger.entries().count() == 3
    newer = (*RULES[:2], Rule("hex", 2, "[0-9a-f]+", 0, 4, "[0-9a-f]"))
    found = secrets(spark, first, rules=newer, ledger=ledger).filter("doc_id = 1").first()
    scanned = {k for r in ledger.entries().collect() for k in r["findings"] if len(r["findings"]) == 1}
    assert scanned == {"hex@2"}
    assert len(found["assign"]) == 1
