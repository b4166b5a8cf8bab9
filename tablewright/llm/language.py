"""Language identification by cross-parsing.

For each language, a suffix automaton accepts every piece of its labelled words.  A
text is cut, word by word, into the longest phrases that the automaton knows; a text
needs the fewest phrases with the automaton of its own language.  Phrase counts are
normalised by the size of what each automaton has learned, so that a language with
more labelled text has no advantage.

The automata come from a bounded sample of labelled rows, drawn evenly from the whole
table: about ``sample_rows`` rows per language, and the ``vocabulary`` most frequent
distinct words of those.  Every text is scored whole.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log2

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.texts import map_texts

#: Runs of letters; each is parsed with a space on either side, so that beginnings and
#: ends of words count.
LETTERS = re.compile(r"[^\W\d_]+")

#: What is returned for texts without a letter.
UNDETERMINED = "und"
REMEMBERED, LONGEST = 200_000, 40
#: Room for any character in a key that joins a state and a character.
CHARACTERS = 1 << 21


def letters_in(text: str) -> list[str]:
    """The lower-case words of a text.  Numerals such as ½ and Ⅷ alone make no word."""
    return [w for w in LETTERS.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


def suffix_automaton(words: list[str]) -> list[dict[str, int]]:
    """The automaton that accepts exactly the substrings of ``words``: for each state, where
    a character leads to; state 0 is the start."""
    step: list[dict[str, int]] = [{}]
    link, length = [-1], [0]

    def new(of: int, moves: dict[str, int], suffix: int = 0) -> int:
        step.append(moves)
        length.append(of)
        link.append(suffix)
        return len(step) - 1

    def split(state: int, char: str) -> int:
        """The state of the longest suffix of ``state`` extended by ``char``."""
        after = step[state][char]
        if length[after] == length[state] + 1:
            return after
        copy = new(length[state] + 1, dict(step[after]), link[after])
        link[after] = copy
        while state >= 0 and step[state].get(char) == after:
            step[state][char] = copy
            state = link[state]
        return copy

    for word in words:
        last = 0
        for char in word:
            if char in step[last]:
                last = split(last, char)
                continue
            state, last = last, new(length[last] + 1, {})
            while state >= 0 and char not in step[state]:
                step[state][char] = last
                state = link[state]
            link[last] = split(state, char) if state >= 0 else 0
    return step


def from_transitions(keys: list[int], states: list[int]) -> list[dict[str, int]]:
    """An automaton from its transitions ``state * CHARACTERS + character -> state``."""
    step: list[dict[str, int]] = [{} for _ in range(max(states, default=0) + 1)]
    for key, to in zip(keys, states):
        state, code = divmod(key, CHARACTERS)
        step[state][chr(code)] = to
    return step


def phrases(word: str, step: list[dict[str, int]]) -> int:
    """How many longest known phrases a word falls into; an unknown character is one."""
    count, state = 1, 0
    start = moves = step[0]
    for char in word:
        state_after = moves.get(char)
        if state_after is None:
            count += state > 0
            state_after = start.get(char, 0)
            count += state_after == 0
        state = state_after
        moves = step[state]
    return count - (state == 0)


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    sample_rows: int = 150, vocabulary: int = 6000, seed: int = 7) -> DataFrame:
    """One automaton per language: ``lang``, its transitions and its size in characters.

    Rows with a NULL text or language teach nothing.  The result is bounded by
    ``vocabulary`` words per language.
    """
    known = labelled.select(F.col(lang_col).cast("string").alias("lang"),
                            F.col(text_col).alias("text")).dropna()
    rows = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    sample = known.sampleBy("lang", {k: min(1.0, sample_rows / n) for k, n in rows.items()}, seed)

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        counts = Counter(w for t in rows["text"] for w in letters_in(t))
        words = sorted(counts, key=lambda w: (-counts[w], w))[:vocabulary]
        step = suffix_automaton([f" {w} " for w in words])
        keys = [state * CHARACTERS + ord(char) for state, moves in enumerate(step) for char in moves]
        return pd.DataFrame({"lang": rows["lang"][:1], "size": sum(map(len, words)) + 2 * len(words),
                             "keys": [keys], "states": [[to for moves in step for to in moves.values()]]})

    return sample.groupBy("lang").applyInPandas(
        learn, "lang string, size long, keys array<long>, states array<int>")


def identify_languages(docs: DataFrame, models: DataFrame, id_cols: list[str],
                       text_col: str = "text") -> DataFrame:
    """The language of every text: ``id_cols``, ``lang_pred`` and ``score``.

    ``score`` compares the runner-up's phrases with the winner's: 0.5 for a tie (the
    first language by name is taken), towards 1 the clearer the text is, and 1 where
    only one language is known.  Texts that are NULL or without a letter, and all texts
    where no language was learned, are ``und`` with score 0.
    """
    rows = sorted(models.collect(), key=lambda r: r["lang"])
    learned = [(r["lang"], r["size"], from_transitions(r["keys"], r["states"])) for r in rows]
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def make():
        names = [m[0] for m in shared.value]
        steps = [m[2] for m in shared.value]
        weights = [log2(m[1] + 2) for m in shared.value]
        seen: dict[str, tuple[int, ...]] = {}
        counts: dict[tuple[int, ...], tuple[int, ...]] = {}  # many words share their counts

        def parse(word: str) -> tuple[int, ...]:
            found = seen.get(word)
            if found is None:
                whole = f" {word} "
                found = tuple([phrases(whole, step) for step in steps])
                if len(word) <= LONGEST:
                    if len(seen) > REMEMBERED:
                        seen.clear()
                        counts.clear()
                    seen[word] = counts.setdefault(found, found)
            return found

        def say(text: str | None) -> tuple[str, float]:
            words = letters_in(text or "")
            if not words or not names:
                return UNDETERMINED, 0.0
            totals = map(sum, zip(*map(parse, words)))
            ranked = sorted((n * w, name) for n, w, name in zip(totals, weights, names))
            if len(ranked) == 1:
                return ranked[0][1], 1.0
            return ranked[0][1], ranked[1][0] / (ranked[0][0] + ranked[1][0])

        def run(texts):
            said = [say(t) for t in texts]
            return [pa.array([s[0] for s in said], pa.string()),
                    pa.array([s[1] for s in said], pa.float64())]
        return run

    return map_texts(docs, text_col, id_cols, "lang_pred string, score double", make)
