"""Quality rules, line templates, repeated passages and benchmark questions."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tablewright.llm import chunks, decontaminate, line_templates, quality

from .conftest import prose, table


def plain_measures(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}))


def test_quality(spark, odd_rows):
    clean = [(100 + i, prose(i, 150), "xx") for i in range(60)]
    marked = [(200, prose(1, 150).replace(" ", " *** "), "xx"), (201, prose(2, 150).upper(), "xx"),
              (202, "a b c\n" * 60, "xx"), (203, "a b c a b c a", "xx"), (204, "#a $b", None)]
    docs = table(spark, odd_rows + clean + marked)
    judged = quality.judge_quality(docs, quality.learn_references(docs), ["doc_id", "text"]).collect()
    assert len(judged) == docs.count()
    for r in judged:
        assert plain_measures(r["text"]) == (
            r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]), r["text"][:80]
        assert r["base_failed"] == (r["n_words"] < 50 or 2 * r["n_repeat_words"] > r["n_words"])
    kept = {r["doc_id"] for r in judged if r["kept"]}
    assert kept >= {c[0] for c in clean} | {1} and not kept & {200, 201, 202, 203, 204, 2, 3, 4, 5}
    empty = table(spark, [])
    assert quality.judge_quality(empty, quality.learn_references(empty), ["doc_id"]).count() == 0
    alone = quality.judge_quality(docs.filter("doc_id = 100"), quality.learn_references(empty), ["doc_id"]).first()
    assert alone["kept"] and alone["class_distance"] is None


def test_quality_of_short_texts(spark):
    def listed(i):  # made-up word lists: only the words of one syllable
        return " ".join([w for w in prose(i, 500).split() if len(w.strip(".")) == 2][:60])
    docs = table(spark, [(i, prose(i, 150), "xx") for i in range(60)] + [(100 + i, prose(100 + i, 55), "xx") for i in range(20)])
    lists = table(spark, [(200 + i, listed(i), "xx") for i in range(5)])
    judged = quality.judge_quality(docs.union(lists), quality.learn_references(docs), ["doc_id"]).collect()
    assert not any(r["base_failed"] or r["class_distance"] > 0.28 for r in judged)
    assert {r["doc_id"] for r in judged if not r["kept"]} == set(range(200, 205))


def test_divergence_bounds(spark):
    row = spark.range(1).select(*[quality._divergence(F.array(*map(F.lit, a)), F.array(*map(F.lit, b)))
                                  for a, b in (([.5, .5], [.5, .5]), ([1., 0.], [0., 1.]), ([1., 0.], [.5, .5]))]).first()
    assert np.allclose(row, [0, 1, 0.5579230452841438])


def test_template_lines(spark, odd_rows):
    def notice(i):  # made-up boilerplate with fields that vary
        return f"Posted on day {i} by user {prose(i, 1)} in the general news section"
    rows = odd_rows + [(10 + i, f"{prose(i, 30)}\n{notice(i)}\nOk then.") for i in range(6)]
    docs = table(spark, rows)
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_template_lines(docs).collect() if r["doc_id"]}
    assert found[10].endswith(f"{notice(0)}\nOk then.")
    assert all(found[10 + i] == f"{prose(i, 30)}\nOk then." for i in range(1, 6))
    assert all(found[r[0]] == r[1] for r in odd_rows if r[0])
    assert line_templates.drop_template_lines(docs).drop("text").exceptAll(docs.drop("text")).count() == 0
    assert line_templates.drop_template_lines(docs.limit(0)).count() == 0


def test_short_template_lines(spark):
    # made-up boilerplate; the numbered lines differ and are no copies of each other
    docs = table(spark, [(i, f"{prose(i, 30)}\nAll rights reserved.\nPage 2 of 9\nSee page {i}") for i in range(4)])
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_template_lines(docs).collect()}
    assert found[0] == docs.filter("doc_id = 0").first()["text"]
    assert all(found[i] == f"{prose(i, 30)}\nSee page {i}" for i in (1, 2, 3))


def test_rolling_hash_and_chunks():
    data = np.frombuffer(prose(4, 400).encode(), np.uint8)
    rolled, plain = 0, []
    for byte in data:
        rolled = (2 * rolled + int(chunks.GEAR[byte])) % (1 << 16)
        plain.append(rolled)
    assert plain == chunks.gear_hashes(data).tolist()
    for text in ["", "a", "é" * 5000, "x" * 5000, prose(5, 900)]:
        ends = chunks.chunk_ends(text.encode())
        parts = [text.encode()[a:b] for a, b in zip([0, *ends], ends)]
        assert "".join(p.decode() for p in parts) == text and max(map(len, parts), default=0) <= chunks.LONGEST


def test_repeated_passages(spark, odd_rows):
    passage = prose(77, 60)
    rows = odd_rows + [(10, f"{prose(10, 200)} {passage} {prose(11, 50)}"), (11, f"{prose(12, 90)} {passage}"),
                       (12, prose(13, 300))]
    found = chunks.repeated_passages(table(spark, rows)).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r for r in found}
    assert [by_id[i]["has_repeat"] for i in (10, 11, 12, 6)] == [True, True, False, False]
    run, text = by_id[11]["repeats"][0], rows[-2][1].encode()
    assert (run["first_id"], run["is_first"]) == (10, False)
    assert text[run["start"]:run["end"]].decode() in passage and by_id[11]["removable_bytes"] > 150
    copies = sorted(r["removable_bytes"] for r in found if r["doc_id"] == 1)
    assert copies == [0, len(rows[0][1])]
    assert chunks.repeated_passages(table(spark, [])).count() == 0


def test_passages_of_fifty_words(spark):
    passages = [prose(1000 + i, 51)[:280] for i in range(300)]
    rows = [(2 * i + k, f"{prose(2000 + 2 * i + k, 20)} {p} {prose(4000 + 2 * i + k, 20)}")
            for i, p in enumerate(passages) for k in (0, 1)]
    found = chunks.repeated_passages(table(spark, rows))
    assert found.filter("not has_repeat").count() <= 2


QUESTION = "Maria Lopez buys 12 apples for 3 dollars each and then sells 12 apples again to her friend Anna at noon"


def test_benchmark_questions(spark, odd_rows):
    again = QUESTION.replace("Maria Lopez", "Peter Smith").replace("3 dollars", "7 euros").replace("Anna", "Lisa")
    rows = odd_rows + [(10, f"{prose(1, 30)} {QUESTION} {prose(2, 30)}"),
                       (11, f"so {again.replace('12', '40')}"), (12, f"so {again.replace('12', '40', 1)}"),
                       (13, "so " + " ".join(QUESTION.split()[:8]))]
    items = spark.createDataFrame([(1, QUESTION), (1, QUESTION), (2, None), (3, "Too short"), (4, prose(50, 20))],
                                  "item_id long, text string")
    found = decontaminate.mark_contaminated(table(spark, rows), items, ["doc_id"]).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["items"] for r in found if r["contaminated"]} == {10: [1], 11: [1]}
    assert all(r["items"] == [] for r in found if not r["contaminated"])
    for docs, asked in ((table(spark, []), items), (table(spark, rows), items.limit(0))):
        assert decontaminate.mark_contaminated(docs, asked, ["doc_id"]).filter("contaminated").count() == 0


def test_benchmark_questions_with_other_words(spark):
    # a made-up question, asked again with a word more, a word less or a shorter name
    asked = ("Maria Lopez walks to the market on the old road and buys 12 apples for her mother because "
             "Maria Lopez wants to bake a large cake for all the children who live in the house by the lake")
    rows = [(1, asked), (2, asked.replace("her mother", "her old mother")),
            (3, asked.replace("Maria Lopez", "Anna")), (4, f"Question {asked}"), (5, prose(3, 60)),
            (6, asked.replace("her mother because", "her mother"))]
    items = spark.createDataFrame([(1, asked)], "item_id long, text string")
    found = decontaminate.mark_contaminated(table(spark, rows), items, ["doc_id"])
    assert {r["doc_id"] for r in found.filter("contaminated").collect()} == {1, 2, 3, 4, 6}


def test_template_lines_of_repeated_rows_and_rows_without_ids(spark):
    line = "This made-up notice stands in many documents of the corpus"
    once = [(1, f"{prose(1, 30)}\n{line}\n{prose(2, 9)}\n{line}")]
    for copies in (1, 3):  # one document, however often its row is repeated
        found = line_templates.drop_template_lines(table(spark, once * copies)).collect()
        assert [r["text"] for r in found] == [once[0][1]] * copies
    unnamed = [(None, f"{prose(i, 30)}\n{line}") for i in range(5)]
    found = line_templates.drop_template_lines(table(spark, unnamed)).collect()
    assert sum(line in r["text"] for r in found) == 1
    named = line_templates.drop_template_lines(table(spark, unnamed + [(9, f"{prose(9, 30)}\n{line}")])).collect()
    assert [r["doc_id"] for r in named if line in r["text"]] == [9]


def test_benchmark_questions_in_any_letter_case(spark):
    """Made-up questions with names, numbers and units, written in capitals or without any."""
    asked = [f"{prose(i, 9)} Maria Lopez {prose(100 + i, 9)} {i + 3} km with Anna {prose(200 + i, 9)}" for i in range(12)]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    rows = [(100 * k + i, f"{prose(300 + i, 40)} {form(q)} {prose(400 + i, 40)}")
            for k, form in enumerate((str, str.lower, str.upper)) for i, q in enumerate(asked)]
    rows += [(1000 + i, prose(500 + i, 90).upper()) for i in range(12)]
    found = decontaminate.mark_contaminated(table(spark, rows), items, ["doc_id"]).collect()
    assert {r["doc_id"]: r["items"] for r in found} == {i: [i % 100] if i < 1000 else [] for i, _ in rows}


def test_order_of_quality_columns(spark):
    docs = table(spark, [(1, prose(1, 90), "xx")])
    judged = quality.judge_quality(docs, quality.learn_references(docs), ["doc_id"])
    assert judged.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                  "base_failed", "kept"]
