"""Removing lines that follow a template found in many documents.

Lines are parsed like log messages, by a tree of fixed depth: first by their number of
words, then by their leading words, which have to be equal.  Below that, fields that
vary are generalised: words with digits always, and beside the exact line every version
of it with one stretch of its other words left open.  Two lines with a version in common
follow the same template.  A template that recurs across documents is boilerplate; its
first line stays and all others are dropped.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.texts import map_texts, materialise, sized

FIELD = "<*>"
DIGIT = re.compile(r"\d")
#: Words that must be equal at the start of a line, stretches that may be left open in
#: turn, and how many words a template needs besides the open ones.
LEADING, STRETCHES, LEAST_WORDS = 2, 4, 5
#: How many words a line needs that recurs exactly, with nothing left open.
LEAST_EXACT = 3


def _hashed(version: str, count: int) -> int:
    """A signed 64-bit hash; the word count is the tree's first level."""
    return xxhash.xxh3_64_intdigest(version, count) - (1 << 63)


def templates(line: str) -> list[int]:
    """Hashes of the templates that a line follows, the closest one first."""
    exact = words = line.split()
    if DIGIT.search(line):
        words = [FIELD if DIGIT.search(word) else word for word in words]
    count = len(words)
    if count - words.count(FIELD) < LEAST_WORDS:
        # too little is fixed for open fields, so only the same line follows this template
        return [_hashed(" ".join(exact), count)] if count >= LEAST_EXACT else []
    versions = [" ".join(words)]
    length = -(-(count - LEADING) // STRETCHES)
    for start in range(LEADING, count, length):
        if count - length >= LEAST_WORDS:
            versions.append(" ".join([*words[:start], FIELD, *words[start + length:]]))
    return [_hashed(version, count) for version in versions]


def drop_template_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_documents: int = 3) -> DataFrame:
    """``docs`` without the lines whose template occurs in ``min_documents`` or more.

    The columns and rows stay as they are; only ``text_col`` changes.  Of each recurring
    template, the first line in the document with the smallest id is kept (a document without an id comes last).  Lines with
    fewer than LEAST_WORDS fixed words are dropped only as exact copies, those with fewer
    than LEAST_EXACT words never.  Rows that are equal in id and
    text count as one document and are treated alike; NULL texts stay NULL, and a text
    that loses all its lines becomes empty.
    """
    def key(text):
        """Tells documents apart; rows equal in id and text have the same."""
        return F.unhex(F.md5(F.concat_ws("\n", F.col(id_col).cast("string"), text.cast("string"))))

    def make():
        def run(texts):
            found = []
            for lines in ((t or "").split("\n") for t in texts):
                where = [(template, at) for at, line in enumerate(lines) for template in templates(line)]
                first = dict(reversed(where))  # the first line of each template
                found.append([(template, at, first[template] == at) for template, at in where])
            return [pa.array(found, pa.list_(pa.struct(
                [("template", pa.int64()), ("line", pa.int32()), ("first_here", pa.bool_())])))]
        return run

    parsed = materialise(map_texts(
        docs.select(F.col(id_col).alias("id"), key(F.col(text_col)).alias("key"), F.col(text_col).alias("text")),
        "text", ["id", "key"], "found array<struct<template:long,line:int,first_here:boolean>>", make))
    lines = parsed.select("id", "key", F.inline("found"))
    # each of several equal rows is that part of a document
    copies = materialise(parsed.groupBy("key").agg(F.count("*").alias("copies")).filter("copies > 1"))
    part = F.when(F.col("first_here"), 1 / F.coalesce("copies", F.lit(1))).otherwise(0)
    place = F.struct(F.col("id").isNull(), "id", "key", "line")
    recurring = lines.join(sized(copies), "key", "left").groupBy("template").agg(
        F.round(F.sum(part)).alias("documents"), F.min(place).alias("first")) \
        .filter(F.col("documents") >= min_documents).select("template", "first")
    dropped = lines.join(sized(materialise(recurring)), "template") \
        .filter((F.col("key") != F.col("first.key")) | (F.col("line") != F.col("first.line"))) \
        .groupBy("key").agg(F.collect_set("line").alias("dropped"))

    # the row travels as one column, so that none of its columns can clash with others
    joined = docs.select(F.struct(*docs.columns).alias("row"), key(F.col(text_col)).alias("key")) \
        .join(sized(materialise(dropped)), "key", "left")
    text = F.col("row")[text_col]
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains("dropped", at)), "\n")
    return joined.select(*[
        F.when(F.col("dropped").isNull(), text).otherwise(kept).alias(c) if c == text_col
        else F.col("row")[c].alias(c) for c in docs.columns])
