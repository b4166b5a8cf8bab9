"""Language, toxicity and language models: held-out accuracy, exact counts, odd rows."""

from __future__ import annotations

from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import class_lm, language, toxicity

from .conftest import prose, table

SYLLABLES = {"aa": "ba ne lo ti ra mu", "bb": "sch tz ung ver ein ber", "cc": "eau oux ien que lle ais"}


def test_automaton_accepts_exactly_the_substrings():
    words = [" abcab ", " bcabc ", " aaa "]
    step = language.suffix_automaton(words)
    inside = {w[i:j] for w in words for i in range(len(w)) for j in range(i + 1, len(w) + 1)}
    for text in inside | {"ca b", "aaaa", "cb", "bcabca", "x"}:
        assert (language.phrases(text, step) == 1) == (text in inside or len(text) == 1), text
    assert language.phrases("abcabXbc", step) == 3


def test_automaton_is_the_same_after_it_was_stored(spark):
    texts = ["ñandú straße 𝒳𝒴 été", "", None, "½ 12", "été été"]
    model = language.learn_languages(table(spark, [(i, t, "aa") for i, t in enumerate(texts)])).first()
    words = ["été", "straße", "ñandú", "𝒳𝒴".lower()]
    step = language.suffix_automaton([f" {w} " for w in words])
    assert language.from_transitions(model["keys"], model["states"]) == step
    assert model["size"] == sum(map(len, words)) + 2 * len(words)
    assert language.phrases("x", language.from_transitions([], [])) == 1


def test_languages_of_held_out_texts(spark, odd_rows):
    known = [(i, prose(i, 40, s), lang) for i in range(60) for lang, s in SYLLABLES.items()]
    models = language.learn_languages(table(spark, known))
    unseen = [(i, prose(1000 + i, 12, s), lang) for i in range(60) for lang, s in SYLLABLES.items()]
    found = language.identify_languages(table(spark, unseen), models, ["doc_id", "lang"]).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.97
    odd = language.identify_languages(table(spark, odd_rows), models, ["doc_id", "text"]).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r["score"] <= 1 for r in odd)
    assert all((r["lang_pred"] == "und") == (not any(map(str.isalpha, r["text"] or ""))) for r in odd)
    numerals = table(spark, [(1, "½ 10"), (2, "² ① Ⅷ"), (3, "½ ba")])
    found = language.identify_languages(numerals, models, ["doc_id"]).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in found] == [True, True, False]
    nothing = language.learn_languages(table(spark, []))
    assert {r["lang_pred"] for r in language.identify_languages(table(spark, odd_rows), nothing, []).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark, odd_rows):
    def text(i):  # made-up insults mark the toxic half
        return prose(i, 60) + (" grubbel wastrot " if i % 2 else " ") + prose(i + 500, 20)

    docs = table(spark, [(i, text(i)) for i in range(300)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(201, None), (None, 1), (9999, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels).cache()
    assert 0 < model.count() < 500  # sparse
    held_out = toxicity.score_toxicity(docs.filter("doc_id >= 200"), model, ["doc_id"]).collect()
    assert np.mean([(r["score"] >= 0.5) == r["doc_id"] % 2 for r in held_out]) > 0.97
    odd = toxicity.score_toxicity(table(spark, odd_rows), model, ["doc_id"]).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r["score"] <= 1 for r in odd)
    unlearned = toxicity.learn_toxicity(docs, labels.limit(0))
    assert {r["score"] for r in toxicity.score_toxicity(docs, unlearned, []).collect()} == {0.0}


@pytest.mark.parametrize("shared_words", [200_000, 15])
def test_language_model_counts(spark, odd_rows, shared_words):
    rows = odd_rows + [(30 + i, prose(i % 7, 30)) for i in range(20)]
    trains = F.coalesce(F.col("doc_id") % 4 != 0, F.lit(True))
    found = class_lm.score_texts(table(spark, rows), ["doc_id", "text"], trains, core_words=20, classes=4,
                                 shared_words=shared_words).collect()
    words = {t: (t or "").encode().lower().split() + [None] for _, t, *_ in rows}
    counts = Counter(w for i, t, *_ in rows if i is None or i % 4 for w in words[t])
    total, types = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for r in found:
        tokens = words[r["text"]]
        assert r["n_tokens"] == len(tokens) and r["train_tokens"] == total
        assert r["n_known"] == sum(counts[w] > 0 for w in tokens)
        base = sum(log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in tokens)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


def test_class_model_is_a_distribution_and_beats_unigrams(spark):
    # words of two kinds take turns, which only a model of neighbours can know
    rng = np.random.default_rng(4)
    texts = [" ".join(f"{'ab'[i % 2]}{rng.integers(12)}" for i in range(rng.integers(20, 40))) for _ in range(200)]
    docs = table(spark, list(enumerate(texts)) + [(1000 + i, f"{k}{i}") for k in "ab" for i in range(12)])
    scored = class_lm.score_texts(docs, ["doc_id"], F.col("doc_id") < 150, classes=2).collect()
    held_out = [r for r in scored if 150 <= r["doc_id"] < 200]
    assert sum(r["score"] for r in held_out) > 0.8 * sum(r["base_score"] for r in held_out)
    assert sum(10 ** r["score"] for r in scored if r["doc_id"] >= 1000) < 1


def test_rare_words_have_classes_too(spark):
    """The core has 4 words; all others find their class by their neighbours, sent to tasks or not."""
    rng = np.random.default_rng(6)
    texts = [" ".join(f"{'ab'[i % 2]}{int(rng.integers(40) ** 2 / 40)}" for i in range(30)) for _ in range(200)]
    docs = table(spark, list(enumerate(texts)))
    for shared_words in (200_000, 25):
        scored = class_lm.score_texts(docs, ["doc_id"], F.col("doc_id") < 150, core_words=4, classes=2,
                                      shared_words=shared_words).filter("doc_id >= 150").collect()
        gain = sum(r["score"] - r["base_score"] for r in scored) / sum(r["n_tokens"] for r in scored)
        assert gain > (0.25 if shared_words > 25 else 0.1)  # log10(2) = 0.3 where every class is right


def test_empty_corpus(spark):
    assert class_lm.score_texts(table(spark, []), ["doc_id"], F.lit(True)).count() == 0
    scored = class_lm.score_texts(table(spark, [(1, "a b")]), ["doc_id"], F.lit(False)).first()
    assert (scored["n_tokens"], scored["n_known"], scored["train_tokens"]) == (3, 0, 0)


def test_texts_are_split_into_words_once(spark, odd_rows, monkeypatch):
    """Every pass over the texts reads the same numbered words; other columns stay beside them."""
    monkeypatch.setattr(class_lm, "TEXTS_AT_ONCE", 3)
    numbers = class_lm.number_texts(table(spark, odd_rows), "text", ["text"], F.col("doc_id") > 3)
    assert class_lm.number_texts(numbers, "words") is numbers
    found = []
    for texts, words, ids in class_lm.numbered(numbers.toArrow().to_batches(), only_training=False):
        names = [None, *words.to_pylist()]
        ends = np.flatnonzero(ids == 0)
        assert len(texts) == len(ends) <= 3
        found += [(t["text"], [names[i] for i in part[part > 0]]) for t, part in zip(texts.to_pylist(), np.split(ids, ends))]
    assert found == [(t, [w.decode() for w in (t or "").encode().lower().split()]) for _, t, *_ in odd_rows]


def test_contexts_are_one_row_a_word(spark, monkeypatch):
    """Few texts at a time; the words' counts are added up across the rows and batches."""
    monkeypatch.setattr(class_lm, "TEXTS_AT_ONCE", 2)
    docs = table(spark, [(i, "ba ne ba") for i in range(5)]).coalesce(1)
    rows = class_lm.count_contexts(docs, "text", {"ba": 2}, 3, every_word=True).toArrow()
    assert sorted(rows["word"].to_pylist(), key=str) == sorted([None, "ba", "ne"] * 3, key=str)
    batches = rows.sort_by("word").combine_chunks().to_batches(max_chunksize=2)
    found = {w: list(n) for words, sums in class_lm.add_contexts(iter(batches), 6) for w, n in zip(words.to_pylist(), sums)}
    # before: text end, other, class 2; after: the same
    assert found == {"ba": [5, 5, 0, 5, 5, 0], "ne": [0, 0, 5, 0, 0, 5], None: [0, 0, 5, 0, 0, 0]}
