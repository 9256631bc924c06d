"""Packing: ids equal the tokenizer's, and every token lies in exactly one gapless sequence."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES
from linework.llm.packing import END_TOKEN, pack_documents
from linework.llm.tokens import SPECIAL_TOKENS, TokenEncoder, vocabulary_path


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("special", [None, SPECIAL_TOKENS])
def test_ids_equal_the_tokenizers(special):
    # The tokenizer reads special tokens in a text as such, unless told to take them as plain text.
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = special is None
    rng = random.Random(1)
    parts = ["a", "Bc", " ", "  ", "\n", "\t", "'s", "'", "é", "ß", "1", "²", "\x1c", "\x85", "\xa0", "中", "!",
             " ", "<|endoftext|>", "😀", "é"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(5000)]
    encoder = TokenEncoder(vocabulary_path(), special)
    for text, expected in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected.ids


def test_round_trip(spark, tokenizer):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["one", "two", "three,", "x"]) for _ in range(rng.choice([0, 3, 300, 9000])))
             for _ in range(200)] + [None, "end <|endoftext|> start"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    pieces = pack_documents(docs.repartition(3), vocabulary_path()).toPandas()
    found = {i: b"".join(g.sort_values("start").ids) for i, g in pieces.groupby("doc_id")}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [END_TOKEN]
        assert np.frombuffer(found[i], "<u4").tolist() == ids
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.length.cumsum() - sequence.length == sequence.offset).all()
        assert sequence.length.sum() <= 2048
    assert pieces.length.sum() / pieces.sequence_id.nunique() > 0.97 * 2048


def test_the_last_stage_keeps_the_tokens(spark, tokenizer):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    piece = STAGES[-1][1](spark, docs, "").first()
    ids = tokenizer.encode("one two three", add_special_tokens=False).ids + [END_TOKEN]
    assert np.frombuffer(piece.ids, "<u4").tolist() == ids


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary_path()).count() == 0
