"""SimHash groups equal those of all pairs compared one by one."""

import random

import numpy as np
import xxhash

from runway.llm import simhash
from runway.llm.components import connect
from runway.llm.simhash import Tree, fingerprint, link_shard, near_duplicates


def plain_fingerprint(text, n=3):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        folded = folded.replace(c, " ")
    words = [w for w in folded.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids, fps, radius=2):
    root = {f: f for f in fps}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    distinct = list(root)
    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if (a ^ b).bit_count() <= radius:
                root[find(a)] = find(b)
    first = {}
    for d, f in zip(ids, fps):
        first[find(f)] = min(d, first.get(find(f), d))
    return [first[find(f)] for f in fps]


def test_fingerprints_and_groups(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["Ab", "çé", "x", "Y9", " q"]) for _ in range(rng.randrange(1, 9))) for _ in range(150)]
    texts += [None, "", " \t\n", "one", "one two", "A  B\tc\nd", texts[0], texts[0].upper(), "long " * 70_000]
    rows = [(i * 3 % 500, t, "x") for i, t in enumerate(texts)]
    out = near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string, fp string")).collect()
    fps = [plain_fingerprint(t) for _, t, _ in rows]
    want = {r[0]: (f"{f:016x}", c) for r, f, c in zip(rows, fps, groups([r[0] for r in rows], fps))}
    assert {r[0]: (r[1], r[2]) for r in out} == want


def test_tree_finds_every_pair(spark, monkeypatch):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 1500, dtype=np.uint64)
    near = base[:700] ^ (np.uint64(1) << rng.integers(0, 64, 700).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 700).astype(np.uint64))
    chain = np.uint64(2**64 - 1) >> np.arange(60, dtype=np.uint64)
    fps = np.unique(np.concatenate([base, near, chain]))
    monkeypatch.setattr(simhash, "SHARD", 100)
    links = simhash.link_fingerprints(spark, spark.createDataFrame([(int(x),) for x in fps.view(np.int64)], "fp long"), len(fps))
    got = {r.node: r.root for r in connect(spark, links).collect()}
    got = [got.get(int(x), int(x)) for x in fps.view(np.int64)]
    assert got == groups(fps.view(np.int64).tolist(), fps.tolist())


def test_dense_shard_gives_few_links():
    fps = np.array([(1 << i) | (1 << j) for i in range(64) for j in range(i)], np.uint64)
    a, b = link_shard(fps, np.ones(len(fps), bool), 2)
    assert len(a) == len(fps) - 1
    tree = Tree(np.zeros(10, np.uint64), 1, np.random.default_rng(0))
    assert tree.number() == 1


def test_empty_table(spark):
    assert near_duplicates(spark, spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert fingerprint(b"") == 0


def test_long_chain_of_links(spark):
    n = 300
    links = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(900, 901), (901, 900), (5, 5)], "a long, b long")
    roots = {r.node: r.root for r in connect(spark, links).collect()}
    assert roots == {i: 0 for i in range(1, n + 1)} | {901: 900}
