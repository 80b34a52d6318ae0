import random

import xxhash

from meteostar.llm.components import components
from meteostar.llm.simhash_dedup import BKTree, drop_near_duplicates, fingerprint, near_duplicates, near_links


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def closure(values, near):
    top = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if near(a, b) and top[b] < top[a]:
                    top[a], changed = top[b], True
    return top


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in (None, "", " \n", "One", "one TWO", "a b c", "Ä b c d\te é f", "a b c d " * 40, "w " * 200_000):
        assert fingerprint(text) == plain_fingerprint(text)


def test_tree_finds_all_within_the_radius():
    draw = random.Random(1)
    values = [draw.getrandbits(10) for _ in range(300)]
    tree = BKTree()
    for v in set(values):
        tree.add(v)
    for v in values[:50]:
        assert sorted(tree.within(v, 2)) == sorted(x for x in set(values) if (x ^ v).bit_count() <= 2)


def test_links_connect_what_brute_force_connects(spark):
    draw = random.Random(2)
    values = []
    for _ in range(60):
        v = draw.getrandbits(64)
        for _ in range(draw.randint(1, 6)):
            values.append(v)
            for _ in range(draw.randint(1, 3)):
                v ^= 1 << draw.randrange(64)
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    prints = spark.createDataFrame([(v,) for v in signed], "fp long")
    found = {r["node"]: r["root"] for r in components(spark, near_links(spark, prints)).collect()}
    want = closure(sorted(signed), lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    assert {v: found.get(v, v) for v in signed} == want


def test_crowded_shards_are_searched_in_blocks_without_losing_links(spark):
    draw = random.Random(4)
    centre = draw.getrandbits(63)
    values = sorted({centre ^ sum(1 << b for b in draw.sample(range(20), draw.randint(0, 5))) for _ in range(250)})
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    want = closure(values, lambda a, b: (a ^ b).bit_count() <= 2)
    for block in (10, 100):
        found = {r["node"]: r["root"] for r in components(spark, near_links(spark, prints, block=block)).collect()}
        assert {v: found.get(v, v) for v in values} == want


def test_a_column_named_like_the_helper_is_kept(spark):
    rows = spark.createDataFrame([(1, "a b c", "x"), (2, "a b c", "y")], "doc_id long, text string, _near_place string")
    assert [tuple(r) for r in drop_near_duplicates(spark, rows).collect()] == [(1, "a b c", "x")]


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(7, i) for i in range(200, 260)] + [(5, 5), (300, 7)]
    found = {r["node"]: r["root"] for r in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 131)}, **{i: 7 for i in [7, *range(200, 260), 300]}}


def test_rows_nulls_and_repeats(spark, docs):
    text = " ".join(f"word{i}" for i in range(2000))
    rows = [(5, text, "s"), (3, text + " more", "s"), (3, text, "s"), (None, text, "s"), (8, None, "s"), (9, "", None), (4, "else here now", "s")]
    found = near_duplicates(spark, docs(rows)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in found) == [(0, 3), (3, 3), (3, 3), (4, 4), (5, 3), (8, 8), (9, 8)]
    assert all(int(r["fingerprint"], 16) == 0 for r in found if r["doc_id"] in (8, 9))
    assert sum(r["kept"] for r in found) == 3
    assert drop_near_duplicates(spark, docs(rows)).count() == 3
    assert near_duplicates(spark, docs([])).count() == 0
