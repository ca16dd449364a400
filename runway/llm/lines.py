"""Remove lines that repeat an earlier line, exactly or but for a few words.

How many words may be replaced, added or left out grows with the line.

Below ``LONG_WORDS`` words it is one. All such pairs are found without
comparing pairs: each line emits one key for every word it could lack and every
gap where it could lack a word, namely the hash of what remains and the place
of the gap. Lines with a common key are near each other, whatever their number,
so the earliest of them stands for all. A line that shares neither its first nor
its second half with any other line cannot be near one, so only lines that share
a half emit variants.

Longer lines are keyed by runs of ``RUN`` words. A bound of k words leaves two near
lines of n words a common stretch of n / (k + 1) words at least. Each line gives the
smallest hash of the runs in every stretch of that length, so both give the same one
for the common stretch. Lines with a common key are compared word by word: first all
with the earliest line of each key, which settles large groups of copies in one
comparison each, then those still without a match with all earlier lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.sources.staging import Staging

NEAR_WORDS = 8  # shorter lines must repeat exactly: one word is too much of them
LONG_WORDS = 32  # from here on, two words and more may differ
RUN = 8


def _words(line: Column) -> Column:
    return F.split(F.trim(line, F.lit(" \t\r")), " ")


def _halves(words: Column, n: Column) -> list[Column]:
    """Keys of both halves, cut as in a line of ``n`` words."""
    half = F.shiftright(n, 1)
    return [F.xxhash64(F.lit(0), n, F.slice(words, F.lit(1), half)), F.xxhash64(F.lit(1), n, F.slice(words, F.size(words) - n + half + 1, n - half))]


def allowed_edits(n: Column) -> Column:
    """Words that may differ between two lines, the shorter of ``n`` words."""
    return F.when(n < LONG_WORDS, 1).otherwise(1 + F.floor(n / LONG_WORDS)).cast("int")


def _later(values: Column, step: Column | int) -> Column:
    return F.slice(values, F.lit(1) + step, F.greatest(F.size(values) - step, F.lit(0)))


def _runs(words: Column, width: Column) -> Column:
    """The smallest hash among every ``width`` neighbouring runs of words.

    Runs grow by doubling, and so do the stretches whose smallest hash is known.
    """
    # Arrays of one array keep the inner one from being made anew at each use.
    out = F.array(F.transform(words, lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):
        out = F.transform(out, lambda h: F.zip_with(h, _later(h, step), lambda a, b: F.xxhash64(a, b)))
    out = F.transform(out, lambda h: F.slice(h, 1, F.size(h) - RUN + 1))
    known = F.lit(1)
    for step in (1, 2, 4, 8):
        out = F.transform(out, lambda h: F.when(width >= 2 * step, F.zip_with(h, _later(h, step), lambda a, b: F.least(a, b))).otherwise(h))
        known = F.when(width >= 2 * step, 2 * step).otherwise(known)
    out = F.transform(out, lambda h: F.zip_with(h, _later(h, width - known), lambda a, b: F.least(a, b)))
    return F.transform(out, lambda h: F.array_distinct(F.slice(h, 1, F.size(h) - width + 1)))[0]


def _line_keys(rows: DataFrame) -> DataFrame:
    """Place, hash and keys of every line that is not blank."""
    lines = rows.select("doc", "row", F.posexplode(F.split("text", "\n")).alias("line", "value"))
    lines = lines.withColumn("words", _words(F.col("value"))).where(F.col("words") != F.array(F.lit("")))
    n = F.size("words")
    # A line one word longer is cut as its shorter neighbour, too.
    halves = F.array(*_halves(F.col("words"), n), *_halves(F.col("words"), n - 1))
    lines = lines.withColumn("width", F.floor(n / (allowed_edits(n) + 1)).cast("int") - RUN + 1)
    runs = _runs(F.col("words"), F.col("width"))
    keys = F.when(n > LONG_WORDS, runs).when(n == LONG_WORDS, F.concat(halves, runs)).when(n >= NEAR_WORDS, halves)
    return lines.select("row", F.struct("doc", "line").alias("place"), F.xxhash64("words").alias("hash"), keys.alias("keys"))


def _shared(keyed: DataFrame) -> DataFrame:
    """Rows whose ``key`` another row has, too. No line has a key twice."""
    shared = keyed.groupBy("key").agg(F.count("*").alias("lines")).where("lines > 1").select("key")
    return keyed.join(shared, "key", "left_semi")


def _variants(lines: DataFrame) -> DataFrame:
    """``hash, gap, n, key`` for every word that a line lacks or could lack.

    A word's code depends on its place. The codes up to a word and, moved by
    one, those after it give the hash of the line without it, so all variants
    of a line take one pass.
    """
    coded = lines.select("hash", F.posexplode("words").alias("gap", "word")).select(
        "hash", "gap", F.xxhash64("gap", "word").alias("code"), F.xxhash64(F.col("gap") - 1, "word").alias("moved")
    )
    whole = Window.partitionBy("hash")
    so_far = whole.orderBy("gap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    xor = F.bit_xor
    summed = coded.select(
        "hash", "gap", F.count("*").over(whole).cast("int").alias("n"), xor("code").over(whole).alias("full"),
        xor("code").over(so_far).bitwiseXOR(F.col("code")).bitwiseXOR(xor("moved").over(whole)).bitwiseXOR(xor("moved").over(so_far)).alias("without"),
    )
    variant = lambda rest, gap, n: F.struct(gap.alias("gap"), n.alias("n"), F.xxhash64(rest, gap, n).alias("key"))
    gap, n = F.col("gap"), F.col("n")
    two = [variant("without", gap, n - 1), variant("full", gap, n)]
    return summed.select("hash", F.inline(F.when(gap == n - 1, F.array(*two, variant("full", gap + 1, n))).otherwise(F.array(*two))))


def _near(stage: Staging, rows: DataFrame, lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """``hash`` of the lines that have an earlier line but for a few words."""
    shared = stage.put("shared", _shared(distinct.select("hash", F.explode("keys").alias("key"))))
    first = distinct.join(shared.select("hash").distinct(), "hash").select("hash", "place")
    wanted = lines.join(first, ["hash", "place"]).groupBy("row").agg(F.collect_set(F.struct("hash", "place")).alias("wanted"))
    texts = rows.select("row", "text").join(wanted, "row").select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
    texts = texts.select("w.hash", "w.place", _words(F.get("lines", F.col("w.place.line"))).alias("words"))
    known = stage.put("sharing", texts.dropDuplicates(["hash"]))
    short, long = known.where(F.size("words") <= LONG_WORDS), known.where(F.size("words") >= LONG_WORDS)
    near = stage.put("near", _near_but_one(stage, short).unionByName(_near_long(stage, long, shared)).distinct())
    stage.drop("shared", "sharing", "variants", "long", "near_first", "suspects")
    return near


def _near_but_one(stage: Staging, known: DataFrame) -> DataFrame:
    """``hash`` of the lines that have an earlier line but for one word."""
    variants = stage.put("variants", _shared(_variants(known))).join(known.select("hash", F.struct("place", "hash").alias("own")), "hash")
    earliest = variants.groupBy("key").agg(F.min("own").alias("first"))
    pairs = variants.join(earliest, "key").where("own <> first").select("gap", "n", "hash", F.col("first.hash").alias("other"))
    pairs = pairs.join(known.select("hash", "words"), "hash").join(known.select(F.col("hash").alias("other"), F.col("words").alias("others")), "other")

    def rest(words: str) -> Column:
        after = F.slice(words, F.col("gap") + 1 + F.size(words) - F.col("n"), F.greatest(F.lit(0), F.col("n") - F.col("gap")))
        return F.concat(F.slice(words, F.lit(1), F.col("gap")), after)

    return pairs.where(rest("words") == rest("others")).select("hash")


def _as_characters(words: Column) -> Column:
    """A text with one character for each word, to count edits in words.

    There are 2^20 characters, so one in a million changed words is not seen.
    """
    code = lambda w: F.lpad(F.hex(F.lit(0x10000) + F.pmod(F.xxhash64(w), F.lit(1 << 20))), 8, "0")
    return F.decode(F.unhex(F.array_join(F.transform(words, code), "")), "UTF-32")


def _parities(words: Column) -> list[Column]:
    """Whether an odd number of words fell into each of 256 places, in four numbers.

    A replaced word changes two places at most, a missing or added one changes one.
    """
    places = F.transform(words, lambda w: F.xxhash64(w).bitwiseAND(255).cast("int"))
    place = lambda p, i: F.when(F.shiftright(p, 6) == i, F.call_function("shiftleft", F.lit(1).cast("bigint"), p.bitwiseAND(63))).otherwise(F.lit(0).cast("bigint"))
    return [F.aggregate(places, F.lit(0).cast("bigint"), lambda s, p: s.bitwiseXOR(place(p, i))).alias(f"parity{i}") for i in range(4)]


def _near_long(stage: Staging, known: DataFrame, shared: DataFrame) -> DataFrame:
    """``hash`` of the long lines that have an earlier one within the allowed edits."""
    known = stage.put("long", known.select("hash", F.struct("place", "hash").alias("own"), F.size("words").alias("n"), _as_characters(F.col("words")).alias("codes"), *_parities(F.col("words"))))
    keyed = shared.join(known.select("hash", "own", "n"), "hash")
    bound = allowed_edits(F.least("n", "other_n"))
    similar = F.abs(F.col("n") - F.col("other_n")) <= bound
    others = known.select(*[F.col(c).alias("other" if c == "hash" else f"other_{c}") for c in known.columns])
    changed = sum((F.bit_count(F.col(f"parity{i}").bitwiseXOR(F.col(f"other_parity{i}"))) for i in range(4)), F.lit(0))
    near = similar & (changed <= 2 * bound) & (F.call_function("levenshtein", F.col("codes"), F.col("other_codes"), bound) >= 0)

    earliest = keyed.groupBy("key").agg(F.min(F.struct("own", "n")).alias("first"))
    firsts = keyed.join(earliest, "key").select("hash", "own", "n", F.col("first.own").alias("other_own"), F.col("first.n").alias("other_n"))
    firsts = firsts.where(similar & (F.col("own") != F.col("other_own"))).select("hash", F.col("other_own.hash").alias("other")).distinct()
    found = stage.put("near_first", firsts.join(known, "hash").join(others, "other").where(near).select("hash").distinct())
    # One near line is enough, so lines are not paired with all others of their key.
    # Few lines have an earlier one with like parities, and only these need their words.
    alike = similar & (changed <= 2 * bound)
    rest = keyed.select("hash", "key").join(found, "hash", "left_anti")
    places = shared.select(F.col("hash").alias("other"), "key")

    def with_earlier(rows: DataFrame, places: DataFrame, condition: Column, *unread: str) -> DataFrame:
        left = rows.join(known.drop(*unread), "hash")
        right = places.join(others.drop(*[f"other_{c}" for c in unread]), "other")
        return left.join(right, (left["key"] == right["key"]) & (F.col("other_own") < F.col("own")) & condition, "left_semi")

    suspects = stage.put("suspects", with_earlier(rest, places, alike, "codes").select("hash", "key"))
    later = with_earlier(suspects, places.join(suspects.select("key").distinct(), "key", "left_semi"), near)
    return found.unionByName(later.select("hash").distinct())


def dedup_lines(spark: SparkSession, documents: DataFrame, doc_id: str = "doc_id", text: str = "text", removed: str | None = None) -> DataFrame:
    """``documents`` without the lines that repeat an earlier one.

    Earlier is the smaller id, then the earlier line. Lines are compared by
    their words as written, without outer blanks. Blank lines stay; lines of
    fewer than ``NEAR_WORDS`` words go only if they repeat exactly. In longer
    ones ``allowed_edits`` words may differ. A line near an earlier one goes even
    if that one goes, too.

    Every row and column stays; a document that loses all lines is left with
    an empty text, and a null text stays null. Rows equal in id and text are
    one document, so both keep the same lines. ``removed`` names an extra
    column for the numbers (from 0) of the lost lines.
    """
    stage = Staging(spark)
    row = F.xxhash64(doc_id, text)
    rows = documents.select(F.col(doc_id).alias("doc"), row.alias("row"), F.col(text).alias("text"))
    keyed = stage.put("keyed", _line_keys(rows))
    distinct = stage.put("distinct", keyed.groupBy("hash").agg(F.min("place").alias("place"), F.count("*").alias("copies"), F.min("keys").alias("keys")))
    # Keys are needed once for each distinct line, and take the most room.
    lines = stage.put("lines", keyed.drop("keys"))
    stage.drop("keyed")
    near = _near(stage, rows, lines, distinct).withColumn("near", F.lit(True))
    marked = distinct.join(near, "hash", "left").where("near or copies > 1").select("hash", F.col("place").alias("first"), "near")
    gone = lines.join(marked, "hash").where("near or place <> first").groupBy("row").agg(F.array_sort(F.collect_set("place.line")).alias("gone"))
    whole = documents.select(F.struct("*").alias("document"), row.alias("row")).join(gone, "row", "left")
    whole = whole.withColumn("lines", F.split(F.col("document")[text], "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    left = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    out = whole.withColumn("left", F.when(F.col("gone").isNotNull(), left).otherwise(F.col("document")[text]))
    columns = [F.col("left" if c == text else f"document.`{c}`").alias(c) for c in documents.columns]
    return out.select(*columns, *([F.coalesce("gone", F.array().cast("array<int>")).alias(removed)] if removed else []))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its remaining text and the lines it lost."""
    return dedup_lines(spark, spark.read.parquet(f"{folder}/documents.parquet"), removed="removed_lines")
