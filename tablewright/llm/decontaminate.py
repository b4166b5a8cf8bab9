"""Finding benchmark questions in a corpus, also with other numbers or names.

Texts and questions are turned into templates: numbers, units after them and names
become typed placeholders.  As names are told by their capitals, each text also has a
second template in which they stay words; it finds questions in any letter case.  Hashed
windows of the templates are joined.  Where enough
windows of a question line up in a text, a few added or dropped words aside, the
placeholders are compared: in a question asked again with other values, each old value
has one new value throughout.

Everything is a DataFrame expression.  Texts are told apart by their digest, so a text
that was copied many times is examined once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.texts import let, materialise, sized, words_of

NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
#: Units of measure and money that are interchangeable after a number.
UNITS = ("mm", "cm", "m", "km", "inches", "feet", "yards", "miles", "g", "kg", "mg", "tons", "pounds",
         "ounces", "ml", "l", "liters", "litres", "gallons", "seconds", "minutes", "hours", "days", "weeks",
         "months", "years", "dollars", "euros", "cents", "percent", "degrees", "mph", "kmh", "watts", "volts")


def join_names(text: Column) -> Column:
    """A text in which neighbouring capitalised words are one word, with fixed spaces."""
    return F.regexp_replace(text, r"(\p{Lu}(?<![\p{L}\p{N}].)[\p{L}'-]*)[ \t-\r]+(?=\p{Lu})", "$1\u00a0")


def with_numbers(text: Column) -> Column:
    """A text with joined names and placeholders for numbers and the units after them."""
    text = F.regexp_replace(join_names(text), r"[+-]?[$€£]?\d[\d.,:/]*(?<=\d)%?", NUMBER)
    return F.regexp_replace(text, rf"({NUMBER} ?)(?i:{'|'.join(UNITS)})\b", f"$1{UNIT}")


def template(text: Column, names: bool = True) -> Column:
    """The lower-case words of a text ``with_numbers``, with one placeholder for each name.

    A name is a run of capitalised words, also at the start of a sentence.  Without
    ``names``, they stay words.  Marks at the end of words go.
    """
    text = F.regexp_replace(text, r"\p{Lu}(?<![\p{L}\p{N}].)[\p{L}'\u00a0-]*", NAME) if names \
        else F.translate(text, "\u00a0", " ")
    return words_of(F.lower(F.regexp_replace(text, r"[.,;:!?'\")]+(?<=[\p{L}\p{N}>].{1,4})(?=[ \t-\r]|$)", "")))


def _is_slot(word: Column) -> Column:
    return word.startswith("<") & word.rlike(f"{NUMBER}|{UNIT}|{NAME}")


def _windows(words: Column, length: int, form: int) -> Column:
    """The hash of every run of ``length`` words; each form of template has its own.

    The hash of a long run is that of the hashes of two shorter ones, which can overlap.
    """
    def longer(runs: Column, step: int) -> Column:
        return let(runs, lambda shorter: F.transform(
            shorter, lambda run, at: F.xxhash64(run, F.get(shorter, at + step))))

    runs, size = F.transform(words, lambda w: F.xxhash64(w, F.lit(form))), 1
    while size < length:
        step = min(size, length - size)
        runs, size = longer(runs, step), size + step
    return F.slice(runs, F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(0)))


def _both_forms(text: Column) -> Column:
    """The words that the two forms of a text's template stand for."""
    return F.array(words_of(join_names(text)), words_of(text))


def find_questions(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                   item_col: str = "item_id", question_col: str = "text", window: int = 8,
                   literal_words: int = 4, coverage: float = 0.5) -> DataFrame:
    """``digest`` (SHA-256 of a text) and ``items``, the questions found in that text.

    A question is found where at least ``coverage`` of its windows line up, shifted
    against each other by up to ``window`` words, and its placeholders have consistent
    values.  Windows with fewer than ``literal_words``
    words that are no placeholders count for nothing; questions shorter than ``window``
    words, empty ones and NULL texts are never found.
    """
    key = ["item", "version", "form"]
    questions = benchmark.select(F.col(item_col).alias("item"), F.col(question_col).alias("question")) \
        .dropna().distinct().select("item", F.xxhash64("question").alias("version"),
                                    _both_forms(F.col("question")).alias("words"),
                                    with_numbers(F.col("question")).alias("typed"))
    # form 0 has placeholders for names, form 1 has not
    questions = reduce(DataFrame.union, (questions.select(
        "item", "version", F.lit(form).alias("form"), F.col("words")[form].alias("asked"),
        template(F.col("typed"), names=form == 0).alias("pattern")) for form in (0, 1)))
    sought = reduce(DataFrame.union, (questions.filter(F.col("form") == form).select(
        *key, "pattern", F.posexplode(_windows(F.col("pattern"), window, form)).alias("place", "window")) for form in (0, 1))) \
        .filter(F.size(F.filter(F.slice("pattern", F.col("place") + 1, window), lambda w: ~_is_slot(w)))
                >= literal_words).select(*key, "place", "window")
    sought = materialise(sought)
    needed = sought.groupBy(*key).agg(F.count("*").alias("places"))

    texts = docs.select(F.col(text_col).cast("string").alias("text")).filter("text is not null")
    digest = F.sha2("text", 256).alias("digest")
    seen = texts.select(digest, with_numbers(F.col("text")).alias("typed")) \
        .select("digest", *[template(F.col("typed"), names=form == 0).alias(f"words{form}") for form in (0, 1)]) \
        .select("digest", *[_windows(F.col(f"words{form}"), window, form).alias(f"form{form}") for form in (0, 1)]) \
        .select("digest", F.size("form0").alias("size"), F.posexplode(F.concat("form0", "form1")).alias("at", "window"))
    # windows belong together if their starts are near; overlapping zones hold all such starts
    zone = F.floor(F.col("start") / window)
    near = seen.join(sized(sought), "window") \
        .groupBy("digest", *key, (F.col("at") - F.col("form") * F.col("size") - F.col("place")).alias("start")) \
        .agg(F.collect_set("place").alias("places")) \
        .withColumn("zone", F.explode(F.array(zone, zone + 1))) \
        .groupBy("digest", *key, "zone") \
        .agg(F.sort_array(F.collect_list(F.struct(F.size("places").alias("n"), "start", "places")), False).alias("runs"))
    # each window of the question counts once, at the start that most others share
    none = F.array().cast("array<struct<place:int,start:int>>")
    hits = F.aggregate("runs", none, lambda taken, run: F.concat(taken, F.transform(
        F.array_except(run["places"], taken["place"]),
        lambda place: F.struct(place.alias("place"), run["start"].alias("start")))))
    aligned = near.select("digest", *key, hits.alias("hits")) \
        .join(sized(needed), key).filter(F.size("hits") >= coverage * F.col("places"))
    aligned = materialise(aligned.select("digest", *key, "hits"))

    # the values behind the placeholders, read again from the few texts that have windows
    suspects = texts.withColumn("digest", F.sha2("text", 256)) \
        .join(sized(aligned.select("digest").distinct()), "digest", "left_semi").distinct() \
        .select("digest", _both_forms(F.col("text")).alias("words"))
    # a name at either end can have run into capitalised words beside the question
    beside = F.flatten(F.transform("hits", lambda hit: F.transform(
        F.sequence(hit["place"], hit["place"] + window - 1), lambda i: F.when(
            _is_slot(F.get("pattern", i)) & ~(F.get("pattern", i).contains(NAME) & i.isin(0, F.size("pattern") - 1)),
            F.struct(F.get("asked", i).alias("old"), F.get(F.get("words", "form"), hit["start"] + i).alias("new"))))))
    consistent = let(F.array_distinct(F.array_compact(beside)), lambda values:
                     F.size(F.array_distinct(values["old"])) == F.size(values))
    return aligned.join(suspects, "digest").join(questions, key).filter(consistent) \
        .groupBy("digest").agg(F.sort_array(F.collect_set("item")).alias("items"))


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, keep: list[str], text_col: str = "text",
                      **options) -> DataFrame:
    """The ``keep`` columns of every row, ``contaminated``, and ``items``, the questions in it.

    Options are those of ``find_questions``.  Rows without a question, NULL and empty
    texts among them, have an empty list; repeated rows are all marked.
    """
    found = materialise(find_questions(docs, benchmark, text_col, **options))
    items = found.schema["items"].dataType
    return docs.select(*keep, F.sha2(F.col(text_col).cast("string"), 256).alias("digest")) \
        .join(sized(found), "digest", "left") \
        .select(*keep, F.col("items").isNotNull().alias("contaminated"),
                F.coalesce("items", F.array().cast(items)).alias("items"))
