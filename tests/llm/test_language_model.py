"""The language model equals one that keeps its counts in dictionaries."""

import math
import random
from collections import Counter, defaultdict

from runway.llm import language_model


def discounts(counts):
    """Modified Kneser-Ney discounts of keys seen once, twice and more often."""
    n = Counter(counts)
    y = n[1] / (n[1] + 2 * n[2])
    return [0] + [i - (i + 1) * y * n[i + 1] / n[i] for i in (1, 2, 3)]


def plain_model(texts):
    """Probability of a word after another; None stands for both ends of a text."""
    pairs = Counter()
    for text in texts:
        words = text.lower().split()
        pairs.update(zip([None, *words], [*words, None], strict=True))
    after, before = defaultdict(dict), Counter(w for _, w in pairs)
    for (u, w), c in pairs.items():
        after[u][w] = c
    high, low = discounts(pairs.values()), discounts(before.values())
    spare = sum(low[min(c, 3)] for c in before.values()) / len(pairs)

    def probability(u, w):
        p = (before[w] - low[min(before[w], 3)]) / len(pairs) + spare / (len(before) + 1)
        seen = after.get(u)
        if not seen:
            return p
        total, c = sum(seen.values()), seen.get(w, 0)
        return (c - high[min(c, 3)]) / total + sum(high[min(x, 3)] for x in seen.values()) / total * p

    return probability, [*before, "unseen"]


def test_scores_equal_a_dictionary_model(spark):
    rng = random.Random(6)
    texts = [" ".join(f"W{int(rng.paretovariate(0.7)) % 900}" for _ in range(rng.randrange(30))) for _ in range(400)]
    probability, words = plain_model(texts)
    for u in (None, "w1", "w2", "unseen"):
        assert abs(sum(probability(u, w) for w in words) - 1) < 1e-9
    model = language_model.train(spark, spark.createDataFrame([(t,) for t in texts], "text string"))
    asked = {i: t for i, t in enumerate([*texts[:80], "", "new w1 new", "w1 w1 w2", "w1 " * 5000])}
    rows = [(i, t, 0.5) for i, t in asked.items()] * 2
    found = language_model.score(spark.createDataFrame(rows, "doc_id long, text string, score double"), model).collect()
    assert len(found) == len(rows)
    for r in found:
        own = asked[r["doc_id"]].lower().split()
        want = sum(math.log10(probability(u, w)) for u, w in zip([None, *own], [*own, None], strict=True))
        assert abs(r["score"] - want) <= 1e-4 * max(1, abs(want)), (r, want)
