"""The trie equals one built from dictionaries. All turns are made up for the tests."""

import hashlib
import random
import re

from runway.llm.conversation_trie import conversation_trie


def plain(talks):
    """Rows of the trie of ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        found, queue = [], [node]
        while queue:
            found.append(queue.pop())
            queue += children.get(found[-1], [])
        return found

    rows = []
    for node, convs in members.items():
        subtree = below(node)
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in subtree if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children.get(node, [])),
                     sum(n not in children for n in subtree), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def found(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(3)
    return sorted(map(tuple, conversation_trie(spark, table).collect()))


def test_equals_dictionaries(spark):
    rng = random.Random(6)
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "no no", "a b  c\n"]))
    talks = {}
    for conv in rng.sample(range(-50, 20000), 260):
        start = rng.choice(list(talks.values())) if talks and rng.random() < 0.8 else []
        talks[conv] = start[: rng.randrange(7)] + [say() for _ in range(rng.randrange(4))] or [say()]
    long = [say() for _ in range(9000)]
    talks |= {30000: long, 30001: long[:5000] + [("user", "other")], 30002: long}
    rows = [(c, i * 3, r or None, t or None, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    # Comparing a trie that deep with dictionaries takes its beginnings only.
    short = {c: t for c, t in talks.items() if len(t) < 100}
    assert found(spark, [r for r in rows if r[0] in short]) == plain(short)
    deep = {(r[0], r[1]): r for r in found(spark, [r for r in rows if r[0] >= 30000])}
    assert len(deep) == 9002
    words = [len(t.split()) if " " not in t else 2 for _, t in long]
    assert deep[30000, 0][3:7] == (3, 1, 2, 2 * sum(words[:5000]) + sum(words[5000:]))
    assert deep[30000, 5000][3:7] == (3, 2, 2, 2 * words[4999] + sum(words[5000:]))
    assert deep[30001, 5001][2:7] == (30000, 1, 0, 1, 0)
    assert deep[30000, 9000][7] == hashlib.sha256(b"30000,30002").hexdigest()


def test_many_copies_and_many_strangers(spark):
    talks = {i: [("user", "hello there")] for i in range(9000)} | {i: [("user", f"{i}")] for i in range(9000, 12000)}
    rows = [(c, 0, r, t, "") for c, turns in talks.items() for r, t in turns]
    assert found(spark, rows) == plain(talks)


def test_order_of_turns_and_odd_rows(spark):
    rows = [(1, 5, "b", "2", ""), (1, None, "a", "1", ""), (2, 0, "a", "1", ""), (2, 1, "b", "2", ""), (None, 0, "a", "1", "")]
    assert found(spark, rows) == plain({1: [("a", "1"), ("b", "2")], 2: [("a", "1"), ("b", "2")]})
    twice = [(3, 0, "a", "1", ""), (3, 0, "a", "1", "")]
    assert found(spark, twice) == plain({3: [("a", "1"), ("a", "1")]})
    assert found(spark, []) == []
