"""Token counts and piece ids equal those of the tokenizer libraries."""

from __future__ import annotations

import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from tablewright.llm.pieces import PieceCoder, decode_pieces, encode_pieces
from tablewright.llm.token_counts import SETTLED, WORD, count_tokens

from .conftest import prose, table

TEXTS = ["It's  3 o'clock,\n\n\tisn't it?  ", "a <|endoftext|> b", "½ ²x Ⅷ ⑨", "日本語 и русский", "\x1c\x1d a_b __",
         "▁▁ a", "   lead", "tail   ", "aaaaaaaaaaaa", " " * 50, "\U0001f600" * 3, prose(3, 300)]


def test_counts_equal_library(spark, tokenizer_dir, odd_rows):
    rows = odd_rows + [(100 + i, t) for i, t in enumerate(TEXTS)]
    library = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    found = count_tokens(table(spark, rows), f"{tokenizer_dir}/byte_bpe_50k.json").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        ((r[0], len((r[1] or "").encode()), len(library.encode(r[1] or "", add_special_tokens=False).ids))
         for r in rows), key=str)


def test_settled_characters_split_like_library(tokenizer_dir):
    split = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json").pre_tokenizer.pre_tokenize_str
    for c in map(chr, [*range(0xD800), *range(0xE000, 0x1FB00)]):
        if SETTLED.fullmatch(c):
            text = f"a{c}a 1{c}1 !{c}! {c} "
            assert [text[a:b] for _, (a, b) in split(text)] == WORD.findall(text), hex(ord(c))


@pytest.mark.parametrize("kind", ["BPE", "UNIGRAM"])
def test_pieces_equal_library(tokenizer_dir, kind):
    with open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    model.trainer_spec.model_type = getattr(model.trainer_spec, kind)
    for piece in model.pieces:  # the library sums scores in single precision
        piece.score = max(piece.score, -40_000)
    if kind == "BPE":
        for piece in model.pieces:
            piece.score = -1e9 if piece.piece.strip("▁") == "" else piece.score
    coder = PieceCoder(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    rng = random.Random(5)
    mixed = ["".join(rng.choices("aebt  ▁\n1é日hing.,😀", k=rng.randint(1, 40))) for _ in range(1500)]
    for text in TEXTS + mixed:
        assert list(coder.encode(text)) == library.encode(text), repr(text)
        assert coder.decode(coder.encode(text)) == text.replace("▁", " ")


def test_pieces_round_trip(spark, tokenizer_dir, odd_rows):
    model = f"{tokenizer_dir}/piece_bpe_32k.model"
    encoded = encode_pieces(table(spark, odd_rows), model)
    assert encoded.filter("decodes_back").count() == len(odd_rows)
    back = decode_pieces(encoded, model).collect()
    assert sorted(map(tuple, back), key=str) == sorted(((r[0], r[1] or "") for r in odd_rows), key=str)
    assert encode_pieces(table(spark, []), model).count() == 0
