"""The prefix trie against one built turn by turn, on made-up conversations with odd rows."""

import hashlib
import random
from collections import defaultdict

from meteostar.llm.prefix_trie import conversation_trie, numbered_turns, prefix_trie

TURNS = "conv_id long, turn int, role string, text string, size string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    under = lambda top: [n for n in members if n[:len(top)] == top]
    children = lambda node: [n for n in members if len(n) == len(node) + 1 and n[:-1] == node]
    return {(
        convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children(node)),
        sum(not children(n) for n in under(node)), sum((len(members[n]) - 1) * len(n[-1][1]) for n in under(node) if n),
        hashlib.sha256(",".join(str(c) for c in convs if len(conversations[c]) == len(node)).encode()).hexdigest(),
    ) for node, convs in members.items()}


def test_equals_a_trie_built_turn_by_turn(spark):
    # Made-up turns: few different ones, so that many conversations begin alike; some texts and roles are missing.
    rng = random.Random(5)
    talks = {c: [(rng.choice(["user", "", "assistant"]), rng.choice(["", "ab", "ab", "ab", "cde"])) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 20]))]
             for c in range(150)}
    talks |= {c: talks[c - 100] for c in range(200, 230)} | {-4: [("user", "ab")] * 33}
    rows = [(c, None if i == 0 else i * 3, role or None, text or None, "other") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "of no conversation", "other"))
    table = spark.createDataFrame(rows, TURNS)
    got = conversation_trie(spark, table).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == brute_force(talks)


def test_conversations_without_turns_belong_to_the_root(spark):
    turns = numbered_turns(spark, spark.createDataFrame([(3, 0, "user", "hi", "")], TURNS))
    others = spark.createDataFrame([(1,), (2,), (3,)], "conv_id long")
    assert set(map(tuple, prefix_trie(spark, turns, others).collect())) == brute_force({1: [], 2: [], 3: [("user", "hi")]})
    assert prefix_trie(spark, turns.limit(0)).collect() == []


def test_repeated_turn_numbers_keep_all_their_turns(spark):
    rows = [(1, 0, "user", "b", ""), (1, 0, "user", "a", ""), (1, 0, "user", "a", ""), (2, 0, "user", "a", "")]
    places = lambda table: sorted(map(tuple, numbered_turns(spark, table).filter("conv_id = 1").collect()))
    once, again = (places(spark.createDataFrame(r, TURNS)) for r in (rows, rows[::-1]))
    assert [p[1] for p in once] == [1, 2, 3] and once == again
