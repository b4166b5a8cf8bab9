"""Scoring texts with a class-based bigram language model.

Exchange clustering puts words into classes so that the classes of neighbouring words
predict each other well.  It starts with a core of the most frequent words, moved one after
the other.  Then sweeps over the corpus count the classes around every other word, and all
words move at once to the class that these neighbours fit best.  The probability of a word
is that of its class after the previous word's class, times that of the word within its
class.  Words seen fewer than LEAST_SEEN times, or never, form one more class of their own.

The texts are split into words once and kept with numbers for the words, as they are read
several times.  Counts cover the whole training text, and the table of words and classes grows with it.
Only the ``shared_words`` most frequent words are sent to the tasks; all others are joined
to the texts that use them, and count as words without a class for the word after them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import inf, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, StructField, StructType

from tablewright.llm.texts import materialise

#: Added to every count, so that words never seen in training have some probability.
SMOOTHING = 0.1
#: The class before a text and of its end; words outside the clustering are in OTHER.
EDGE, OTHER = 0, 1
#: Occurrences that a word needs for a class.
LEAST_SEEN = 3
#: Texts whose words are numbered and counted together.
TEXTS_AT_ONCE = 2500


def number_texts(docs: DataFrame, text_col: str, keep: Sequence[str] = (), training: Column | None = None) -> DataFrame:
    """Some texts in each row, split into words: ``texts`` and ``words``, for ``numbered``.

    Words stand between ASCII white space; only A-Z are lower-cased.  ``texts`` has whether
    each text is for training and its ``keep`` columns; ``words`` is a compressed Arrow
    column of all words in order, with NULL at the end of each text.  Texts that are
    numbered already stay as they are.
    """
    if docs.columns == ["texts", "words"]:
        return docs
    trains = F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    kept = StructType([StructField("trains", BooleanType())] + [docs.schema[c] for c in keep])

    def run(batches):
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for some in (batch.slice(at, TEXTS_AT_ONCE) for batch in batches for at in range(0, len(batch), TEXTS_AT_ONCE)):
            split = pc.ascii_split_whitespace(pc.ascii_lower(some.column(0).fill_null("")))
            found, text = split.flatten(), pc.list_parent_indices(split)
            real = pc.not_equal(found, "")  # white space at either end of a text leaves an empty string
            found, text = found.filter(real).dictionary_encode(), text.filter(real).to_numpy()
            order = np.full(len(found) + len(some), -1, np.int32)
            order[np.arange(len(found)) + text] = found.indices.to_numpy()
            column = pa.DictionaryArray.from_arrays(pa.array(order, mask=order < 0), found.dictionary)
            words = pa.record_batch([column], ["word"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, words.schema, options=options) as stream:
                stream.write_batch(words)
            texts = pa.StructArray.from_arrays(some.columns[1:], kept.names)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), texts),
                                              pa.array([sink.getvalue().to_pybytes()])], ["texts", "words"])

    return docs.select(F.col(text_col).cast("string").alias("_text"), trains.alias("_trains"),
                       *keep).mapInArrow(run, StructType([StructField("texts", ArrayType(kept)), StructField("words", BinaryType())]))


def numbered(batches: Iterator[pa.RecordBatch], only_training: bool = True) -> Iterator[tuple[pa.StructArray, pa.Array, np.ndarray]]:
    """Some texts at a time from ``number_texts``: their columns, their different words and the numbers.

    Number 0 ends a text, and number i is word i - 1.
    """
    for batch in batches:
        for i in range(len(batch)):
            texts = batch.column(0)[i].values
            column = pa.ipc.open_stream(batch.column(1)[i].as_buffer()).read_next_batch().column(0)
            ids = column.indices.fill_null(-1).to_numpy() + np.int64(1)
            if only_training:
                sizes = np.diff(np.flatnonzero(ids == 0), prepend=-1)
                ids = ids[np.repeat(texts.field(0).to_numpy(zero_copy_only=False), sizes)]
            yield texts, column.dictionary, ids


def look_up(words: pa.Array, known: pa.Array) -> np.ndarray:
    """The place of each word among the ``known`` ones, from 1; 0 if it is not there."""
    return pc.index_in(words, known).fill_null(-1).to_numpy() + 1


def count_words(texts: DataFrame) -> DataFrame:
    """``word``, its count in the training texts (``seen``) and in all texts (``used``)."""
    def run(batches):
        for some, words, ids in numbered(batches, only_training=False):
            trains = np.repeat(some.field(0).to_numpy(zero_copy_only=False), np.diff(np.flatnonzero(ids == 0), prepend=-1))
            seen, used = (np.bincount(x, minlength=len(words) + 1)[1:] for x in (ids[trains], ids))
            yield pa.RecordBatch.from_arrays([words, pa.array(seen), pa.array(used)], ["word", "seen", "used"])

    return texts.mapInArrow(run, "word string, seen long, used long") \
        .groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("used").alias("used"))


def most_used(counts: DataFrame, limit: int) -> DataFrame:
    """The most used words, at most ``limit``; words of similar frequency come together.

    A short histogram of frequencies gives the cut, so that neither a task nor the driver
    gathers more words than that.
    """
    level = F.floor(F.log2("used") * 16)
    words, least = 0, inf
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        words += row["count"]
        if words > limit:
            break
        least = row["level"]
    return counts.filter(level >= F.lit(float(least)))


def count_neighbours(texts: DataFrame, words: list[str]) -> np.ndarray:
    """How often each core word follows each other one, as a square table.

    Row and column EDGE stand for the ends of texts, OTHER for all other words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(pa.array(words, pa.string()))

    def run(batches):
        size = len(shared.value) + 2
        pairs = np.zeros(size * size, np.int64)
        for _, found, ids in numbered(batches):
            core = np.append(EDGE, look_up(found, shared.value) + OTHER)[np.append(0, ids)]
            pairs += np.bincount(core[:-1] * size + core[1:], minlength=size * size)
        at = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(pairs[at])], ["pair", "n"])

    size = len(words) + 2
    table = np.zeros(size * size)
    for pair, n in texts.mapInArrow(run, "pair long, n long") \
            .groupBy("pair").agg(F.sum("n").alias("n")).toPandas().itertuples(index=False):
        table[pair] = n
    return table.reshape(size, size)


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = 8) -> np.ndarray:
    """The class of every row of ``pairs`` by exchange clustering.

    Words start in classes by frequency in turn.  Each sweep moves one word after the
    other to the class where the likelihood of the class bigrams gains most (the first
    of equals), until no word moves.  EDGE and OTHER keep classes of their own.
    """
    size = len(pairs)
    member = np.arange(size)
    member[2:] = 2 + (np.arange(size - 2) % classes)
    total = classes + 2
    onehot = np.eye(total)[member]
    between = onehot.T @ pairs @ onehot

    def xlogx(x):
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = 0
        for word in range(2, size):
            home = member[word]
            after = np.bincount(member, pairs[word], total)
            before = np.bincount(member, pairs[:, word], total)
            itself = pairs[word, word]
            after[home] -= itself
            before[home] -= itself
            # the class table without this word
            between[home] -= after
            between[:, home] -= before
            between[home, home] -= itself
            rows, columns = between.sum(1), between.sum(0)
            # gain of putting it into each class c: row c, column c and their totals change
            grown_rows, grown_columns = between + after, between + before[:, None]
            gain = (xlogx(grown_rows) - xlogx(between)).sum(1) + (xlogx(grown_columns) - xlogx(between)).sum(0)
            own, d = np.diag(between), np.arange(total)
            gain += xlogx(own + after[d] + before[d] + itself) - xlogx(own + after[d]) \
                - xlogx(own + before[d]) + xlogx(own)
            gain -= xlogx(rows + after.sum() + itself) - xlogx(rows)
            gain -= xlogx(columns + before.sum() + itself) - xlogx(columns)
            best = 2 + int(np.argmax(gain[2:]))
            if gain[best] <= gain[home] + 1e-9:
                best = home
            moved += best != home
            member[word] = best
            between[best] += after
            between[:, best] += before
            between[best, best] += itself
        if not moved:
            break
    return member


def count_contexts(docs: DataFrame, text_col: str, class_of: dict[str, int], total: int, every_word: bool) -> DataFrame:
    """``word``, ``slots`` and ``n``: how often each class stands before or after a word.

    Slots from ``total`` on are for the word after it.  A row has the slots of a word in some
    texts, two bytes each, and their counts, four bytes each.  The NULL word is the end of a
    text.  Without ``every_word``, only the words in ``class_of`` are counted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (pa.array(list(class_of), pa.string()), np.array([OTHER, *class_of.values()])))

    def run(batches):
        known, class_at = shared.value
        for _, words, ids in numbered(batches):
            places = look_up(words, known)
            ids = np.append(0, ids)
            classes = np.append(EDGE, class_at[places])[ids]
            counted = np.append(True, (places > 0) | every_word)
            slots = np.concatenate([ids[1:] * 2 * total + classes[:-1], (ids[:-1] * 2 * total + total + classes[1:])[ids[:-1] > 0]])
            slots, n = np.unique(slots[counted[slots // (2 * total)]], return_counts=True)
            owners, starts = np.unique(slots // (2 * total), return_index=True)
            ends = np.append(starts, len(slots))

            def cut(values: np.ndarray) -> pa.Array:
                offsets = (ends * values.itemsize).astype(np.int32)
                return pa.BinaryArray.from_buffers(pa.binary(), len(owners), [None, pa.py_buffer(offsets), pa.py_buffer(values)])

            yield pa.RecordBatch.from_arrays(
                [words.take(pa.array(owners - 1, mask=owners == 0)), cut((slots % (2 * total)).astype("<u2")),
                 cut(n.astype("<u4"))], ["word", "slots", "n"])

    return number_texts(docs, text_col).mapInArrow(run, "word string, slots binary, n binary")


def add_contexts(batches: Iterator[pa.RecordBatch], slots: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Some words at a time, and a table with the sum of each word's counts in a row.

    The rows of ``count_contexts`` come sorted by word; those of one word can span batches.
    """
    last, sums = pa.array([], pa.string()), np.zeros((0, slots))
    for batch in batches:
        words = pa.concat_arrays([last, batch.column(0)]).dictionary_encode("encode")
        places, n = (b"".join(c.to_pylist()) for c in batch.columns[1:])
        sizes = np.array([len(x) // 2 for x in batch.column(1).to_pylist()], np.int64)
        rows = np.repeat(words.indices.to_numpy()[len(last):], sizes).astype(np.int64)
        table = np.bincount(rows * slots + np.frombuffer(places, "<u2"), np.frombuffer(n, "<u4"),
                            len(words.dictionary) * slots).reshape(-1, slots)
        table[:len(last)] += sums
        yield words.dictionary[:-1], table[:-1]
        last, sums = words.dictionary[-1:], table[-1:]
    yield last, sums


def move_words(contexts: DataFrame, between: np.ndarray) -> DataFrame:
    """Every word's best class, given the classes around it and a table of class bigrams.

    Returns ``word``, ``class`` and ``seen``.  Rows with ``before`` are no words: they add up
    to how often (``seen``) the classes follow the class ``before``.
    """
    total = len(between)
    # a move changes the likelihood by the bigrams of the class and by both of its totals
    fit = np.log(np.concatenate([between, between.T]) + SMOOTHING)
    fit[:total] -= np.log(between.sum(0) + SMOOTHING)
    fit[total:] -= np.log(between.sum(1) + SMOOTHING)

    def run(batches):
        for words, table in add_contexts(batches, 2 * total):
            seen = table[:, :total].sum(1)
            best = np.full(len(words), OTHER)
            if total > 2:
                best = np.where(seen < LEAST_SEEN, OTHER, 2 + (table @ fit[:, 2:]).argmax(1))
            best[words.is_null().to_numpy(zero_copy_only=False)] = EDGE
            steps = table[:, :total].T @ np.eye(total)[best]
            before, after = np.nonzero(steps)
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([words, pa.nulls(len(before), pa.string())]), pa.array(np.append(best, after).astype(np.int32)),
                 pa.array(np.append(seen, steps[before, after]).astype(np.int64)),
                 pa.concat_arrays([pa.nulls(len(words), pa.int32()), pa.array(before.astype(np.int32))])],
                ["word", "class", "seen", "before"])

    return contexts.repartition("word").sortWithinPartitions("word") \
        .mapInArrow(run, "word string, class int, seen long, before int")


def score_texts(docs: DataFrame, id_cols: list[str], training: Column, text_col: str = "text",
                core_words: int = 800, classes: int = 40, shared_words: int = 200_000) -> DataFrame:
    """log10 probabilities of all texts, learned from the rows where ``training`` holds.

    Returns ``id_cols`` and, for every row: ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens`` (all training tokens),
    ``base_score`` (a smoothed unigram model) and ``score`` (the class model); scores
    are sums over the tokens.  NULL and empty texts are an end without words.  Repeated
    rows are scored, and learned from, as often as they occur.  With nothing to learn
    from, all words are equally unknown.
    """
    numbers = materialise(number_texts(docs, text_col, id_cols, training))
    counts = materialise(count_words(numbers))
    words, vocabulary = counts.agg(F.sum("seen"), F.count_if(F.col("seen") > 0)).first()
    texts = docs.filter(training).count()
    everything = (words or 0) + texts
    types = vocabulary + (texts > 0)

    frequent = most_used(counts, shared_words).select("word", "seen")
    known = {r["word"]: r["seen"] for r in frequent.collect()}
    core = sorted((w for w, n in known.items() if n), key=lambda w: (-known[w], w))[:core_words]
    pairs = count_neighbours(numbers, core)
    member = exchange_classes(pairs, min(classes, max(len(core), 1)))
    total = int(member.max()) + 1
    onehot = np.eye(total)[member]
    between = onehot.T @ pairs @ onehot

    # first the frequent words move, then all words, by the new classes of the frequent ones
    context = {w: OTHER for w in known} | {w: int(c) for w, c in zip(core, member[2:])}
    moved = move_words(count_contexts(numbers, "words", context, total, every_word=False), between)
    context |= {r["word"]: r["class"] for r in moved.filter("word IS NOT NULL").select("word", "class").collect()}
    model = materialise(move_words(count_contexts(numbers, "words", context, total, every_word=True), between))
    member_of = {r["word"]: r["class"] for r in model.filter("word IS NOT NULL").join(
        F.broadcast(frequent.select("word")), "word", "left_semi").select("word", "class").collect()}

    # log10 of each class after each class, and of a count's share among all and within OTHER
    follows = np.zeros((total, total))
    for r in model.filter("before IS NOT NULL").groupBy("before", "class").agg(F.sum("seen").alias("n")).collect():
        follows[r["before"], r["class"]] = r["n"]
    in_class = follows.sum(0)
    steps = np.log10((follows + SMOOTHING) / (follows + SMOOTHING).sum(1, keepdims=True))
    other_types = model.filter(f"word IS NOT NULL AND class = {OTHER}").count()
    base_total = log10(everything + SMOOTHING * (types + 1))
    other_total = log10(in_class[OTHER] + SMOOTHING * (other_types + 1))

    def entry(word, n):
        kind = member_of.get(word, OTHER)
        return (context[word], kind, n > 0, log10(n + SMOOTHING) - base_total,
                log10(n + SMOOTHING) - other_total if kind == OTHER else log10(n / in_class[kind]))

    # number 0 stands for all words that are not sent
    facts = np.array([(OTHER, OTHER, 0, 0, 0), *(entry(w, n) for w, n in known.items())], float).T
    shared = docs.sparkSession.sparkContext.broadcast((pa.array(list(known), pa.string()), facts, steps))
    end_score = log10(texts + SMOOTHING) - base_total

    schema = StructType([docs.schema[c] for c in id_cols] + StructType.fromDDL(
        "n_tokens long, n_known long, base_score double, score double, missing array<struct<word:string,before:int>>").fields)

    def run(batches):
        sent_words, facts, steps = shared.value
        for some, words, ids in numbered(batches, only_training=False):
            places = look_up(words, sent_words)
            end = [[EDGE], [EDGE], [texts > 0], [end_score], [0]]
            contexts, members, seen, base, within = np.hstack([end, facts[:, places]])[:, ids]
            before, members = np.append(EDGE, contexts[:-1]).astype(int), members.astype(int)
            sent = np.append(True, places > 0)[ids]
            ends = np.flatnonzero(ids == 0)
            starts = np.append(0, ends[:-1] + 1)
            sums = [np.add.reduceat(x, starts) for x in (seen, base, np.where(sent, within + steps[before, members], 0))]
            missing = np.flatnonzero(~sent)
            rest = pa.StructArray.from_arrays([words.take(pa.array(ids[missing] - 1)), pa.array(before[missing].astype(np.int32))],
                                              ["word", "before"])
            yield pa.RecordBatch.from_arrays(
                [*some.flatten()[1:], pa.array(ends - starts + 1), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:]),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(missing, np.append(starts, len(ids))).astype(np.int32)), rest)],
                schema.names)

    # one number per row keeps repeated rows apart; it is fixed by the checkpoint
    partial = materialise(numbers.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()))
    step_table = docs.sparkSession.createDataFrame(
        [(i, j, float(steps[i, j]), float(in_class[j])) for i in range(total) for j in range(total)],
        "before int, class int, step double, size double")
    share = F.log10(F.coalesce("seen", F.lit(0)) + SMOOTHING)
    within = F.when(F.col("class") == OTHER, share - other_total).otherwise(F.log10(F.col("seen") / F.col("size")))
    rest = partial.select("row", F.inline("missing")) \
        .join(model.filter("word IS NOT NULL").select("word", "seen", "class"), "word", "left") \
        .withColumn("class", F.coalesce("class", F.lit(OTHER))) \
        .join(F.broadcast(step_table), ["before", "class"]).groupBy("row").agg(
            F.count_if(F.col("seen") > 0).alias("more_known"),
            F.sum(share - base_total).alias("more_base"), F.sum(F.col("step") + within).alias("more_score"))

    def added(column: str, more: str) -> Column:
        return (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)

    return partial.join(rest, "row", "left").select(
        *id_cols, "n_tokens", added("n_known", "more_known"),
        F.lit(everything).cast("long").alias("train_tokens"),
        added("base_score", "more_base"), added("score", "more_score"))
