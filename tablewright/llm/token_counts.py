"""Counting the tokens of a byte-level BPE vocabulary without encoding most words.

The pre-tokeniser cuts a text into words.  Many of them are vocabulary entries that
encode alone as one token.  Which ones do is proven once, before any text is read,
by encoding every entry on its own.  Those words then count as 1 by a table look-up;
only the others are merged, once per task and distinct word.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tablewright.llm.texts import map_texts

#: The split pattern of byte-level BPE, for the texts that SETTLED accepts: there, letters
#: are what ``[^\W\d_]`` matches and numbers what ``\d`` matches.
WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Characters that every Unicode version classes alike as letter, digit, space or other.
#: A text with any other character (fractions, new scripts) is encoded whole.
SETTLED = re.compile(
    "[\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u052f\u2010-\u2027\u2030-\u205e\u20a0-\u20ac"
    "\u2190-\u23ff\u2500-\u2775\u3041-\u3096\u30a1-\u30fe\u4e00-\u9fa5\uac00-\ud7a3"
    "\U0001f300-\U0001f64f]*")
#: Distinct merged words remembered per task, and the longest of them in characters.
REMEMBERED, LONGEST = 300_000, 64


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary strings that are one pre-token and encode alone as one token."""
    # every entry as text; entries that are no whole UTF-8 sequence decode with U+FFFD
    entries = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())],
                                     skip_special_tokens=False)
    encoded = tokenizer.encode_batch(entries, add_special_tokens=False)
    return [text for i, (text, e) in enumerate(zip(entries, encoded))
            if e.ids == [i] and WORD.fullmatch(text)]


class WordCosts(dict):
    """Tokens per pre-token: 1 for whole-token words, else merged and remembered."""

    def __init__(self, tokenizer: Tokenizer, whole: list[str]):
        self.tokenizer, self.whole = tokenizer, dict.fromkeys(whole, 1)
        super().__init__(self.whole)

    def __missing__(self, word: str) -> int:
        n = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= LONGEST:
            if len(self) > REMEMBERED + len(self.whole):
                self.clear()
                self.update(self.whole)
            self[word] = n
        return n


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every text, as the tokenizers library counts them.

    ``tokenizer_file`` is a byte-level BPE vocabulary in the tokenizers JSON format.
    No begin or end tokens are added, and nothing is cut or padded; the vocabulary's
    special strings inside a text are handled as the library does by default.

    Returns ``id_col``, ``n_bytes`` and ``n_tokens``, one row per input row: repeated
    rows stay repeated, NULL and empty texts have 0 and 0, other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        source = f.read()
    stated = json.loads(source)
    if (stated.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or stated.get("normalizer"):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE vocabulary")
    special = [t["content"] for t in stated.get("added_tokens", [])]
    shared = docs.sparkSession.sparkContext.broadcast(
        (source, whole_tokens(Tokenizer.from_str(source)), special))

    def make():
        source, whole, special = shared.value
        tokenizer = Tokenizer.from_str(source)
        cost = WordCosts(tokenizer, whole).__getitem__

        def count(text: str) -> int:
            if any(s in text for s in special) or not SETTLED.fullmatch(text):
                return len(tokenizer.encode(text, add_special_tokens=False).ids)
            return sum(map(cost, WORD.findall(text)))

        def run(texts):
            texts = [t or "" for t in texts]
            return [pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array([count(t) for t in texts], pa.int64())]
        return run

    return map_texts(docs, text_col, [id_col], "n_bytes long, n_tokens long", make)
