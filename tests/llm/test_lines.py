"""Line removal equals comparing every line with all earlier ones."""

import random

from runway.llm.lines import LONG_WORDS, NEAR_WORDS, dedup_lines


def near(a, b):
    shorter = min(len(a), len(b))
    bound = 1 + shorter // LONG_WORDS
    if abs(len(a) - len(b)) > bound or shorter < NEAR_WORDS:
        return False
    above = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        above = row
    return above[-1] <= bound


def brute(documents):
    kept, seen = {}, []
    for doc, text in sorted({d for d in documents if d[1] is not None}):
        left = []
        for line in text.split("\n"):
            words = line.strip(" \t\r").split(" ")
            if words != [""]:
                known = any(words == s or near(words, s) for s in seen)
                seen.append(words)
                if known:
                    continue
            left.append(line)
        kept[doc] = "\n".join(left)
    return kept


def test_equals_brute_force(spark):
    rng = random.Random(11)
    pool = [[f"v{rng.randrange(200)}" for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 20, 41]))] for _ in range(60)]

    def changed():
        w = list(rng.choice(pool))
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            i = rng.randrange(len(w))
            rng.choice([lambda: w.__setitem__(i, "new"), lambda: w.insert(i, "more"), lambda: len(w) > 1 and w.pop(i), lambda: w.append("end")])()
        return rng.choice(["", "", "  "]) + " ".join(w) + rng.choice(["", "\r"])

    documents = [(i, "\n".join(changed() for _ in range(rng.randrange(1, 12)))) for i in range(120)]
    documents += [(200, None), (201, ""), (202, "\n\n"), (203, documents[0][1]), (204, "only these words\n" * 3000), (0, documents[0][1])]
    rows = [(d, t, d, "x") for d, t in documents]
    frame = spark.createDataFrame(rows, "doc_id long, text string, row long, lines string")
    out = dedup_lines(spark, frame, removed="gone")
    assert out.columns == ["doc_id", "text", "row", "lines", "gone"]
    got = out.collect()
    assert len(got) == len(documents)
    want = brute(documents)
    assert {r["doc_id"]: r["text"] for r in got} == want | {200: None}
    assert all(r["row"] == r["doc_id"] for r in got)


def test_long_lines_may_differ_in_more_words(spark):
    rng = random.Random(5)
    pool = [[f"v{rng.randrange(40)}" for _ in range(n)] for n in (31, 32, 33, 63, 64, 65, 100, 130)]
    pool.append(["again"] * 70)

    def changed():
        w = list(rng.choice(pool))
        for _ in range(rng.randrange(6)):
            i = rng.randrange(len(w))
            rng.choice([lambda: w.__setitem__(i, f"n{rng.randrange(9)}"), lambda: w.insert(i, "more"), lambda: w.pop(i)])()
        return " ".join(w)

    documents = [(i, "\n".join(changed() for _ in range(3))) for i in range(70)]
    out = dedup_lines(spark, spark.createDataFrame(documents, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in out} == brute(documents)


def test_many_near_copies_of_a_line(spark):
    words = [f"w{i}" for i in range(30)]
    documents = [(i, " ".join(words[:12] + [f"copy{i}"] + words[12:])) for i in range(2000)]
    out = dedup_lines(spark, spark.createDataFrame(documents, "doc_id long, text string"))
    assert [r["doc_id"] for r in out.where("text <> ''").collect()] == [0]


def test_short_lines_and_text_without_spaces_repeat_exactly(spark):
    documents = [(1, "Home\n\n今日は天気がいいので散歩に行きます。\nRead more"), (2, "Read more\n\n今日は天気がいいので散歩に行きます。\nHome page")]
    out = dedup_lines(spark, spark.createDataFrame(documents, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in out} == {1: documents[0][1], 2: "\nHome page"}


def test_empty_table(spark):
    assert dedup_lines(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
