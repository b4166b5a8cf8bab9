"""Quality rules: does a text look like its language?

Two histograms of a text are compared with those of its language by the Jensen-Shannon
distance (0: equal, 1: nothing in common): how its characters divide into classes, and
how often it uses the language's most common words.  Markup, tables, shouting and word
lists stand out in one or the other.  The fewer words a text has, the further it strays
from its language's word use by chance, so short texts may differ more.

Everything is a DataFrame expression; the references are learned from the corpus.
"""

from __future__ import annotations

from functools import reduce
from math import log
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.texts import let, materialise, words_of

#: Character classes in the order in which they are told apart; the rest is one more.
CLASSES = {"lower": r"\p{Ll}", "upper": r"\p{Lu}", "letter": r"\p{L}", "digit": r"\p{N}",
           "stop": r"[.,;:!?'\"()\-]"}
SYMBOLS = "[^#*$%&|<>]+"
#: Languages with references of their own; the others share that of the whole corpus.
LANGUAGES, COMMON_WORDS = 256, 40
#: By so much, divided by its number of words, the squared word distance of a text grows
#: through chance alone.
WORD_NOISE = COMMON_WORDS / (8 * log(2))


def class_shares(words: Column) -> Column:
    """The share of each character class (and of all other characters) in some words."""
    def rest(text: Column, patterns: list[str], counts: list[Column]) -> Column:
        if not patterns:
            return F.array(*counts, F.length(text))
        # what is left gets shorter with each class, so later classes cost little
        return let(F.regexp_replace(text, f"{patterns[0]}+", ""), lambda left: rest(
            left, patterns[1:], [*counts, F.length(text) - F.length(left)]))

    return let(F.array_join(words, ""), lambda text: F.transform(
        rest(text, list(CLASSES.values()), []), lambda n: n / F.greatest(F.length(text), F.lit(1))))


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice, the first included."""
    def covered(starts: Column) -> Column:
        # a window covers three words, or as many as there are before the next one
        return F.aggregate(F.transform(starts, lambda at, i: F.least(
            F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3)))), F.lit(0), lambda n, x: n + x)

    def starts(ordered: Column) -> Column:
        def again(window: Column, i: Column) -> Column:
            def same(j):
                return F.coalesce(F.get(ordered, j)["h"] == window["h"], F.lit(False))
            return F.when(same(i - 1) | same(i + 1), window["at"])
        return F.array_sort(F.array_compact(F.transform(ordered, again)))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - 3), lambda i: F.xxhash64(
            hashes[i], hashes[i + 1], hashes[i + 2]))

    def placed(found: Column) -> Column:
        return F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

    many = let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(
        windows(hashes), lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            let(placed(found), lambda ordered: let(starts(ordered), covered)))))
    return F.when(F.size(words) < 4, 0).otherwise(many)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def _divergence(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares."""
    def term(p: Column, q: Column) -> Column:
        def part(x):
            return F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
        return (part(p) + part(q)) / 2
    total = F.aggregate(F.zip_with(shares, reference, term), F.lit(0.0), lambda a, x: a + x)
    return F.sqrt(F.abs(total))  # rounding can take equal histograms below zero


def word_shares(words: Column, common: Column) -> Column:
    """The share of each common word, and of all other words, among some words."""
    def counted(words: Column, used: Column) -> Column:
        return let(F.size(words), lambda n: F.concat(
            F.transform(common, lambda w: (F.size(used) - F.size(F.array_remove(used, w))) / n),
            F.array((n - F.size(used)) / n)))

    def used(longest: Column) -> Column:
        # common words are short, so most others need no comparison
        return F.filter(F.transform(F.filter(words, lambda w: F.length(w) <= longest), F.lower),
                        lambda w: F.array_contains(common, w))

    return let(F.array_max(F.transform(common, F.length)), lambda longest: let(
        used(longest), lambda found: counted(words, found)))


def learn_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """What texts look like, per language and (language NULL) in the whole corpus.

    Returns ``lang``, ``classes`` (the share of each character class), ``common`` (the
    most frequent words) and ``shares`` (how often they, and all other words, are used).
    The LANGUAGES with the most words get a row of their own.  The common words of the
    whole corpus are those most frequent among the common words of all languages.
    """
    counts = docs.select(F.col(lang_col).cast("string").alias("lang"), F.explode(words_of(F.col(text_col))).alias("word")) \
        .groupBy("lang", "word").agg(F.count("*").alias("n"))

    def chars(i: int) -> Column:
        return F.sum(F.col("n") * F.length("word") * F.col("s")[i])

    totals = counts.withColumn("s", class_shares(F.array("word"))).groupBy("lang").agg(
        F.sum("n").alias("total"), F.array(*map(chars, range(len(CLASSES) + 1))).alias("chars"))
    ranked = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = counts.groupBy("lang", F.lower("word").alias("word")).agg(F.sum("n").alias("n")) \
        .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= COMMON_WORDS) \
        .groupBy("lang").agg(F.collect_list(F.struct("n", "word")).alias("top"))
    own = materialise(totals.join(top.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of"))).drop("of"))

    words = own.select(F.inline("top")).groupBy("word").agg(F.sum("n").alias("n")) \
        .orderBy(F.desc("n"), "word").limit(COMMON_WORDS).agg(F.collect_list(F.struct("n", "word")).alias("top"))
    sums = own.agg(F.sum("total").alias("total"), F.array(*[
        F.sum(F.col("chars")[i]) for i in range(len(CLASSES) + 1)]).alias("chars"))
    whole = sums.unionByName(words, allowMissingColumns=True) \
        .agg(*[F.max(c).alias(c) for c in ("total", "chars", "top")]).filter("total > 0")
    rows = own.filter("lang is not null").orderBy(F.desc("total"), "lang").limit(LANGUAGES).unionByName(
        whole.withColumn("lang", F.lit(None).cast("string")))
    used = F.transform("top.n", lambda n: n / F.col("total"))
    return rows.select(
        "lang", F.transform("chars", lambda n: n / F.aggregate("chars", F.lit(0.0), add)).alias("classes"),
        F.col("top.word").alias("common"),
        F.concat(used, F.array(1 - F.aggregate(used, F.lit(0.0), add))).alias("shares"))


def judge_quality(docs: DataFrame, references: DataFrame, keep: list[str], text_col: str = "text",
                  lang_col: str = "lang", min_words: int = 50, max_repeated: int = 50,
                  max_class_distance: float = 0.28, steady_words: int = 100,
                  max_word_distance: float = 0.35) -> DataFrame:
    """The ``keep`` columns of every row with its text measures and a verdict.

    Measures: ``n_words``, ``word_chars``, ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines``,
    ``n_repeat_words``, ``class_distance`` and ``word_distance``.  ``base_failed`` marks
    texts with fewer than ``min_words`` words or more than ``max_repeated`` percent of
    them in repeated three-word windows; such texts, NULL and empty ones among them, are
    not compared further.  ``kept`` is true for the others if they are near enough to
    their language; below ``steady_words`` words, the limit of the word distance rises by
    what chance adds to that of shorter texts.  A text of no
    or an unknown language is compared with the whole corpus, and passes where there is
    nothing to compare with.
    """
    learned = references.collect()  # at most LANGUAGES + 1 rows of COMMON_WORDS words
    whole = next(([r["classes"], r["common"], r["shares"]] for r in learned if r["lang"] is None),
                 [None, None, None])
    reference_type = "lang string, classes array<double>, common array<string>, shares array<double>"
    own = docs.sparkSession.createDataFrame([r for r in learned if r["lang"] is not None], reference_type) \
        .select(F.col("lang").alias("_lang"), F.struct("classes", "common", "shares").alias("_own"))
    corpus = F.struct(*[F.lit(v).cast(t).alias(n) if v is None else F.array(*map(F.lit, v)).alias(n)
                        for v, (n, t) in zip(whole, (("classes", "array<double>"), ("common", "array<string>"),
                                                     ("shares", "array<double>")))])
    texts = docs.select(*keep, F.col(text_col).cast("string").alias("_text"),
                        F.col(lang_col).cast("string").alias("_lang"), words_of(F.col(text_col)).alias("_words")) \
        .join(F.broadcast(own), "_lang", "left").withColumn("_near", F.coalesce("_own", corpus))
    words = F.col("_words")
    measured = texts.select(
        *keep, "_words", "_near", F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.coalesce(F.length(F.regexp_replace("_text", SYMBOLS, "")), F.lit(0)).cast("long").alias("n_symbols"),
        repeated_lines(F.col("_text")).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    compared = measured.withColumn("base_failed", failed) \
        .withColumn("class_distance", F.when(~F.col("base_failed"), _divergence(
            class_shares(words), F.col("_near.classes")))) \
        .withColumn("word_distance", F.when(~F.col("base_failed"), _divergence(
            word_shares(words, F.col("_near.common")), F.col("_near.shares"))))
    counted = F.least(F.greatest("n_words", F.lit(1)), F.lit(steady_words))
    word_limit = F.sqrt(max_word_distance ** 2 + WORD_NOISE / counted - WORD_NOISE / steady_words)
    near = reduce(lambda a, b: a & b, (
        F.coalesce(F.col(c) <= limit, F.lit(True))
        for c, limit in (("class_distance", max_class_distance), ("word_distance", word_limit))))
    return compared.select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                           (~F.col("base_failed") & near).alias("kept"), "class_distance", "word_distance")
