"""Made-up documents, including odd ones, and the folder of tokenizer files."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, row string, key string, id string, word string, "
          "score double, bits long, kept boolean, text_2 string, n_words int")


def prose(seed: int, words: int, syllables: str = "ba ne lo ti ra mu ke so da vi") -> str:
    """Invented sentences from a few syllables."""
    rng, parts = random.Random(seed), syllables.split()
    made = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words)]
    return ". ".join(" ".join(made[i:i + 9]).capitalize() for i in range(0, words, 9)) + "."


def table(spark, rows):
    """A documents table from (doc_id, text) or (doc_id, text, lang) rows, whose other
    columns have names that the operators use themselves."""
    return spark.createDataFrame([(*r, *[None] * (3 - len(r)), "row", "key", "id", "word", 1.0, 7, True, "x", 3)
                                  for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_rows():
    """NULLs, blanks, repeated rows, a very long text and a text without spaces."""
    usual = prose(1, 80)
    return [(1, usual, "xx"), (1, usual, "xx"), (2, None, "xx"), (None, "Some words.", None), (3, "", "yy"),
            (4, " \t\n\n ", "xx"), (5, "x" * 30_000, "yy"), (6, prose(2, 20_000), "xx"), (None, None, None),
            (7, "日本語 ½ 😀 \x00 é", "yy")]


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
