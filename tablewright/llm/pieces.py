"""Encoding texts into SentencePiece ids and back.

One Aho-Corasick automaton holds every piece.  A single pass over a word follows its
output links, so that each position sees all pieces that end there, and keeps the best
segmentation up to that position:

* for a unigram model, the one with the highest sum of piece scores;
* for a BPE model, the one its merges lead to.  A sequence of pieces is what the merges
  give exactly when every two neighbours stay apart if merged by themselves, so a piece
  extends the kept segmentation if it stays apart from that segmentation's last piece.

No piece runs from one word into the next, so words are segmented one by one, each
distinct word once per task.
"""

from __future__ import annotations

import re
from array import array
from math import inf

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from tablewright.llm.texts import map_texts

#: Stands for a space inside pieces.
MARK = "▁"
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: The same with letters apart from other characters, for models whose pieces never mix them.
RUN = re.compile(rf"{MARK}*(?:[^\W\d_]+|(?:[^\w{MARK}]|[\d_])+)|{MARK}+")
#: Distinct words (and pairs of neighbours) remembered per task; longest word remembered.
REMEMBERED, LONGEST = 300_000, 64
#: Stands before the first piece of a word.
START = -1


class Neighbours(dict):
    """Whether one piece may follow another in a BPE segmentation, found on first use."""

    def __init__(self, coder: PieceCoder):
        super().__init__()
        self.coder = coder

    def __missing__(self, pair: tuple[int, int]) -> bool:
        left, right = pair
        after = self.coder.pieces[right]
        if len(self) > REMEMBERED:
            self.clear()
        self[pair] = known = (self.coder.merged(after)[0] == [after] if left == START
                              else self.coder.stay(self.coder.pieces[left], after))
        return known


class PieceCoder:
    """Encoder and decoder for one SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds, norm = proto.SentencePiece, proto.normalizer_spec
        self.bpe = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not (
                norm.escape_whitespaces and proto.trainer_spec.byte_fallback
                and (self.bpe or proto.trainer_spec.model_type == proto.trainer_spec.UNIGRAM)):
            raise ValueError("only BPE and unigram models with byte fallback and without "
                             "text normalisation are supported")
        self.prefix = MARK if norm.add_dummy_prefix else ""
        self.pieces = [p.piece for p in proto.pieces]
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == kinds.NORMAL}
        self.bytes = [i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE]
        self.raw = [bytes([self.bytes.index(i)]) if p.type == kinds.BYTE else
                    b"" if p.type == kinds.CONTROL else p.piece.encode()
                    for i, p in enumerate(proto.pieces)]
        self.automaton = ahocorasick.Automaton()
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.NORMAL:
                if MARK in p.piece.lstrip(MARK):
                    raise ValueError(f"piece {p.piece!r} runs across words")
                self.automaton.add_word(p.piece, (i, len(p.piece), p.score))
        self.automaton.make_automaton()
        self.relax = self.relax_merges if self.bpe else self.relax_scores
        self.known = {p for p in self.scores if len(p) == 1}
        if not all(self.known.issuperset(p) for p in self.scores):
            raise ValueError("a character of some piece is no piece itself")
        known = "".join(map(re.escape, sorted(self.known)))
        self.stretches = re.compile(f"[{known}]+|[^{known}]+")
        bare = [p.lstrip(MARK) for p in self.scores]
        self.words_in = (RUN if all(p.isalpha() or not any(map(str.isalpha, p)) for p in bare)
                         else WORD).findall
        self.words: dict[str, tuple[int, ...]] = {}
        self.made: dict[str, tuple[str, str] | None] = {}
        self.apart = Neighbours(self)

    def merged(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """What the BPE merges make of a short text, and the two parts merged last.

        The pair with the best score goes first, of equal ones the leftmost.
        """
        parts, latest = list(text), None
        while True:
            found = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                     if a + b in self.scores]
            if not found:
                return parts, latest
            i = min(found)[1]
            latest = parts[i], parts[i + 1]
            parts[i:i + 2] = ["".join(latest)]

    def history(self, piece: str) -> tuple[str, str] | None:
        """The parts that a piece's last merge joins, if each of its merges came after
        those that made its parts; None where the order is not that plain."""
        if piece not in self.made:
            parts, latest = self.merged(piece)
            plain = len(parts) == 1 and all(
                len(p) == 1 or self.scores[piece] < self.scores[p] and self.history(p)
                for p in latest)
            self.made[piece] = latest if plain else None
        return self.made[piece]

    def stay(self, left: str, right: str) -> bool:
        """Whether the merges of two pieces' joint text give these two pieces.

        Walks both pieces back in time.  At each moment the last part of ``left``
        touches the first part of ``right``; the two would have merged if their joint
        piece scores better than the merges that used them up in fact.
        """
        if not all(len(p) == 1 or self.history(p) for p in (left, right)):
            return self.merged(left + right)[0] == [left, right]
        scores, used_left, used_right = self.scores, -inf, -inf
        while True:
            joint = scores.get(left + right)
            if joint is not None and joint > used_left and joint >= used_right:
                return False
            made_left = scores[left] if len(left) > 1 else inf
            made_right = scores[right] if len(right) > 1 else inf
            if made_left < made_right:
                used_left, left = made_left, self.made[left][1]
            elif len(right) > 1:
                used_right, right = made_right, self.made[right][0]
            else:
                return True

    def segment(self, word: str) -> tuple[int, ...]:
        """The ids of one word, by a single pass over the matches of each known stretch."""
        if self.known.issuperset(word):
            return tuple(self.relax(word))
        ids: list[int] = []
        for stretch in self.stretches.findall(word):
            ids += self.relax(stretch) if stretch[0] in self.known else [
                self.bytes[b] for b in stretch.encode()]
        return tuple(ids)

    def relax_merges(self, word: str) -> list[int]:
        """BPE: each position keeps the one piece that may follow what is kept at its start."""
        last: list[int | None] = [None] * (len(word) + 1)
        last[0], apart = START, self.apart
        for end, (piece, length, _) in self.automaton.iter(word):
            if last[end + 1] is None and apart[last[end + 1 - length], piece]:
                last[end + 1] = piece
        return self.trace(last)

    def relax_scores(self, word: str) -> list[int]:
        """Unigram: each position keeps the piece that ends the best-scored segmentation."""
        last: list[int | None] = [None] * (len(word) + 1)
        best = [0.0] + [-inf] * len(word)
        for end, (piece, length, score) in self.automaton.iter(word):
            if (total := best[end + 1 - length] + score) > best[end + 1]:
                best[end + 1], last[end + 1] = total, piece
        return self.trace(last)

    def trace(self, last: list[int | None]) -> list[int]:
        ids, at = [], len(last) - 1
        while at:
            ids.append(last[at])
            at -= len(self.pieces[last[at]])
        return ids[::-1]

    def encode(self, text: str) -> array:
        """The ids of a text."""
        ids = array("i")
        words = self.words
        for word in self.words_in(self.prefix + text.replace(" ", MARK)) if text else ():
            found = words.get(word)
            if found is None:
                found = self.segment(word)
                if len(word) <= LONGEST:
                    if len(words) > REMEMBERED:
                        words.clear()
                    words[word] = found
            ids.extend(found)
        return ids

    def decode(self, ids) -> str:
        """The text of some ids; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(self.prefix).replace(MARK, " ")


def _coder(docs: DataFrame, model_file: str):
    with open(model_file, "rb") as f:
        model = f.read()
    PieceCoder(model)  # an unsupported model fails here, before any job starts
    return docs.sparkSession.sparkContext.broadcast(model)


def _lists(rows: list[array]) -> pa.Array:
    offsets, flat = array("i", [0]), array("i")
    for row in rows:
        flat.extend(row)
        offsets.append(len(flat))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The piece ids of every text, equal to the sentencepiece library's encoding.

    Returns ``id_col``, ``piece_ids`` and ``decodes_back`` (the ids decode to the very
    same text), one row per input row.  NULL and empty texts have no ids; a NULL text
    decodes to an empty one.  A text that itself holds U+2581 decodes with spaces there,
    so it does not decode back.  Other columns are ignored.
    """
    shared = _coder(docs, model_file)

    def make():
        coder = PieceCoder(shared.value)

        def run(texts):
            texts = [t or "" for t in texts]
            ids = [coder.encode(t) for t in texts]
            same = [coder.decode(i) == t for i, t in zip(ids, texts)]
            return [_lists(ids), pa.array(same, pa.bool_())]
        return run

    return map_texts(docs, text_col, [id_col], "piece_ids array<int>, decodes_back boolean", make)


def decode_pieces(encoded: DataFrame, model_file: str, id_col: str = "doc_id",
                  ids_col: str = "piece_ids") -> DataFrame:
    """The texts of encoded rows: ``id_col`` and ``text``; NULL ids give an empty text."""
    shared = _coder(encoded, model_file)
    schema = f"{id_col} {encoded.schema[id_col].dataType.simpleString()}, text string"

    def run(batches):
        coder = PieceCoder(shared.value)
        for batch in batches:
            texts = [coder.decode(ids or ()) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             [id_col, "text"])

    return encoded.select(id_col, ids_col).mapInArrow(run, schema)
