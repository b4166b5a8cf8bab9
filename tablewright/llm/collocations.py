"""Mining the phrases whose words belong together, by language.

Every word starts one window: itself and the words after it in the same piece of text,
padded with NULL where the piece ends.  Only these longest windows are counted.  All
shorter phrases are their prefixes, so a ROLLUP over the counted windows gives their
frequencies, and at its shortest level the number of words.

Most windows are of no use, as most runs of words are rare.  So a first pass counts all
runs by their hashes, in many more places than there are frequent runs, and marks the
frequent ones in a table of fixed size.  Windows are padded from where they cannot be a
frequent phrase.  Runs that share a mark with others are only counted in vain; the results
are exact.  Each task adds up its equal windows and sends them as sorted lines of text,
which take far less room than a row for each.

A phrase is scored by how much more often it occurs than its parts: for each place to cut
it in two, the square of its frequency over the product of the parts' frequencies; the
weakest cut counts.  Phrases that mostly occur within one longer phrase are dropped.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.texts import FINER_BITS, is_hit, materialise, often_packed, pack_hits
from tablewright.operators.ordering import top_k_per_group

#: Characters that no phrase extends across become line ends, and A-Z lower-case.
PIECES = bytes.maketrans(b".,;:!?\v\f\r", b"\n" * 9).translate(bytes(range(256)).lower())
#: Stands between pieces; no word contains it.
BREAK = b"."
#: Texts whose words are numbered together.
TEXTS_AT_ONCE = 1000
#: Windows are sent in this many blocks by their first two words, after so many bytes of them are found.
WINDOW_BLOCKS, WINDOW_BYTES_AT_ONCE = 1 << 12, 1 << 26


def numbered_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """Some texts of one language at a time: the language, word numbers and the words.

    Batches have the columns text and language.  Number 0 separates pieces of text.
    """
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            texts = defaultdict(list)
            for text, lang in zip(*(c.to_pylist() for c in batch.slice(at, TEXTS_AT_ONCE).columns)):
                texts[lang].append(text.encode().translate(PIECES))
            for lang, group in texts.items():
                number = defaultdict(count().__next__, {})
                number[BREAK]
                found = [np.array([0])]
                for text in group:
                    tokens = text.replace(b"\n", b" . ").split()
                    found += [np.fromiter(map(number.__getitem__, tokens), np.int64, len(tokens)), found[0]]
                yield lang, np.concatenate(found), list(number)


def run_places(lang: str, ids: np.ndarray, words: list[bytes], longest: int,
               bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 to ``longest`` words: their places in a hash table, and which runs lie in one piece."""
    seed = xxhash.xxh32_intdigest(lang)
    here = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))[ids]
    run, whole = here, ids > 0
    for length in range(1, longest + 1):
        if length > 1:
            run = (run[:-1] * np.uint64(0x9E3779B97F4A7C15) + here[length - 1:]) * np.uint64(0xD6E8FEB86659FD93)
            whole = whole[:-1] & (ids[length - 1:] > 0)
        yield run >> np.uint64(64 - bits), whole


def frequent_places(texts: DataFrame, longest: int, least: int, bits: int) -> np.ndarray:
    """The places of the hash table with runs of up to ``longest`` words that occur ``least`` times."""
    def run(batches):
        return pack_hits((places[whole] for lang, ids, words in numbered_words(batches)
                          for places, whole in run_places(lang, ids, words, longest, bits + FINER_BITS)), least)

    return often_packed(texts.mapInArrow(run, "block int, places binary, hits binary"), least, bits)


def pack_windows(found: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """``lang``, ``block`` and ``windows``: one line of text for each different window and its number.

    The tables have the columns lang, block, words and n.  Lines are sorted, as the shuffle's
    compression then leaves little of the words that neighbours share.
    """
    def pack(found: pa.Table) -> pa.RecordBatch:
        keys = ["lang", "block", "words"]
        counted = found.group_by(keys).aggregate([("n", "sum")]).sort_by([(key, "ascending") for key in keys])
        lang, block, words, n = (counted[c].combine_chunks() for c in [*keys, "n_sum"])
        new = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(block[1:], block[:-1]))
        starts = np.append(0, np.flatnonzero(new) + 1)
        lines = pc.binary_join_element_wise(words, n.cast(pa.string()), "\t")
        lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(lines)), pa.int32()), lines)
        return pa.RecordBatch.from_arrays([lang.take(starts), block.take(starts), pc.binary_join(lists, "\n")],
                                          ["lang", "block", "windows"])

    def pack_all(waiting: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        # some blocks at a time, which takes less memory
        step = WINDOW_BLOCKS // 8
        for at in range(0, WINDOW_BLOCKS, step):
            part = pa.concat_tables(waiting).filter((pc.field("block") >= at) & (pc.field("block") < at + step))
            if len(part):
                yield pack(part)

    waiting, size = [], 0
    for windows in found:
        waiting.append(windows)
        size += windows.nbytes
        if size >= WINDOW_BYTES_AT_ONCE:
            yield from pack_all(waiting)
            waiting, size = [], 0
    if size:
        yield from pack_all(waiting)


def word_windows(texts: DataFrame, longest: int, least: int, bits: int) -> DataFrame:
    """``lang``, ``words`` (joined by spaces) and ``n``: the windows of some texts and their number.

    A word that occurs fewer than ``least`` times may have a window without any word.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent_places(texts, longest, least, bits))

    def windows(batches):
        for lang, ids, words in numbered_words(batches):
            # a run is frequent only if the two runs within it are
            often = [np.ones(len(ids) + 1, bool)]
            for places, whole in run_places(lang, ids, words, longest, bits):
                often.append(whole & is_hit(shared.value, places) & often[-1][:-1] & often[-1][1:])
            starts = np.flatnonzero(ids)
            if not len(starts):
                continue
            found = []
            group = np.zeros(len(starts), np.int64)
            for i in range(longest):
                reached = np.append(often[i + 1], np.zeros(i, bool))[starts]
                found.append(np.where(reached, ids[np.minimum(starts + i, len(ids) - 1)], 0))
                # equal windows have equal group numbers, and one of them stands for all
                _, first, group = np.unique(group * len(words) + found[-1], return_index=True, return_inverse=True)
            found = [after[first] for after in found]
            hashes = np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words))
            blocks = (hashes[found[0]] * np.uint32(0x9E3779B1) + hashes[found[1]]) % WINDOW_BLOCKS
            names = pa.array([b"", *words[1:]], pa.binary()).cast(pa.string())
            joined = pc.utf8_rtrim(pc.binary_join_element_wise(*[names.take(pa.array(after)) for after in found], " "), " ")
            yield pa.table([pa.array([lang] * len(first), pa.string()), pa.array(blocks.astype(np.int32)), joined,
                            pa.array(np.bincount(group, minlength=len(first)))], ["lang", "block", "words", "n"])

    packed = texts.mapInArrow(lambda batches: pack_windows(windows(batches)), "lang string, block int, windows string")
    # equal windows are in equal blocks, so they meet without another shuffle
    return packed.repartition("lang", "block") \
        .select("lang", "block", F.explode(F.split("windows", "\n")).alias("line")) \
        .groupBy("lang", "block", F.substring_index("line", "\t", 1).alias("words")) \
        .agg(F.sum(F.substring_index("line", "\t", -1).cast("long")).alias("n")).drop("block")


def phrase_counts(docs: DataFrame, text_col: str, lang_col: str, longest: int, least: int, bits: int) -> DataFrame:
    """``lang``, ``words`` and ``n`` of every phrase with ``least`` or more occurrences.

    The row with no words has the number of all words of its language.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"),
                        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang")).dropna()
    columns = [f"w{i + 1}" for i in range(longest)]
    words = F.split(F.nullif("words", F.lit("")), " ")
    counted = materialise(word_windows(texts, longest, least, bits).select(
        "lang", *[F.get(words, F.lit(i)).alias(c) for i, c in enumerate(columns)], "n"))
    whole = counted.filter(F.col(columns[-1]).isNotNull()).select("lang", F.array(*columns).alias("words"), "n")
    # one bit for each column that a level leaves out, the last column's bit lowest
    left_out = F.grouping_id()
    length = sum((F.when(left_out.bitwiseAND(F.lit(1 << i)) == 0, 1).otherwise(0) for i in range(longest - 1)), F.lit(0))
    prefixes = counted.rollup("lang", *columns[:-1]).agg(F.sum("n").alias("n"), length.alias("length"),
                                                         left_out.alias("left_out")) \
        .filter(F.col("left_out") < 1 << (longest - 1)) \
        .select("lang", F.slice(F.array(*columns[:-1]), 1, F.col("length")).alias("words"), "n") \
        .filter(~F.exists("words", F.isnull))  # padding, not a phrase of this length
    return whole.union(prefixes).filter((F.col("n") >= least) | (F.size("words") == 0))


def _inner_phrases(words: Column) -> Column:
    """All runs of two or more words within a phrase, without the phrase itself."""
    return F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.size(words) - length + 1), lambda at: F.slice(words, at, length))))


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3,
                 least: int = 10, inside_percent: int = 50, top: int = 2000, hash_bits: int = 28) -> DataFrame:
    """The ``top`` best phrases of 2 to ``longest`` words of each language.

    Returns ``lang``, ``rank`` (from 1), ``phrase`` (its words, joined by spaces), ``a``
    (its occurrences, overlaps included), ``l`` and ``r`` (those of its two parts at the
    weakest cut), ``n`` (all words of the language) and ``score``, the integer part of
    1,000,000 * a * a / (l * r).  Equal scores are ordered by ``a``, then by phrase; of
    equally weak cuts the first counts.  A phrase with fewer than ``least`` occurrences is
    left out, and so is one of whose occurrences ``inside_percent`` or more are matched by
    those of a single longer phrase.

    Only A-Z are lower-cased.  A NULL language is ``und``; NULL and empty texts have no
    words; repeated rows count as often as they occur.  The table that is sent to every task
    has 2 ** ``hash_bits`` bits (32 MB, which is the most); a smaller one spares fewer windows.
    """
    counts = materialise(phrase_counts(docs, text_col, lang_col, longest, least, hash_bits))
    known = counts.select("lang", F.array_join("words", " ").alias("phrase"), "n")
    phrases = counts.filter(F.size("words") > 1).withColumnRenamed("n", "a")

    cuts = phrases.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")) \
        .select("lang", "a", "cut",
                F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("first"),
                F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("rest")) \
        .join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]) \
        .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    # products pass 64 bits, so they are decimals without a fraction; so is the quotient
    score = F.expr("1000000 * CAST(a AS DECIMAL(15, 0)) * a div (CAST(l AS DECIMAL(18, 0)) * r)")
    weakest = cuts.withColumn("score", score).groupBy("lang", F.concat_ws(" ", "first", "rest").alias("phrase")) \
        .agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("weakest")).select("lang", "phrase", "weakest.*")

    inside = phrases.filter(F.size("words") > 2).select("lang", F.explode(_inner_phrases(F.col("words"))).alias("words"), "a") \
        .groupBy("lang", F.array_join("words", " ").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = weakest.join(inside, ["lang", "phrase"], "left") \
        .filter(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a"))) \
        .select("lang", "phrase", "a", "l", "r", "score")
    best = top_k_per_group(kept, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], top)
    totals = known.filter("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
