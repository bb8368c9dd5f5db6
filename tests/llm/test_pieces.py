"""Ids and decoded texts equal those of the SentencePiece library. All texts are made up."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from trisk.llm.pieces import decode_ids, encode_texts, marked_words, words_are_separate

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("table_words", [5, 1 << 17])
def test_ids_equal_library(spark, table_words):
    pick = random.Random(2)
    parts = [" ", "  ", "▁", "\n", "\t", "the", "of", "straße", "日本", "🙂", "\0", "́", "x" * 90, ".", "1234", "<s>"]
    texts = ["", None, " ", "▁", "word", " lead", "trail ", "w " * 50_000, "long" * 50_000]
    texts += ["".join(pick.choices(parts, k=pick.randrange(30))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "mine", "mine") for i, t in enumerate(texts)],
                                 "doc_id int, text string, ids string, decoded string")
    encoded = encode_texts(docs, MODEL, table_words=table_words)
    found = {r.doc_id: r for r in decode_ids(encoded, MODEL).collect()}
    library = SentencePieceProcessor(model_file=MODEL)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        expected = library.encode(text or "")
        assert found[i].ids == expected and found[i].text == text
        assert found[i].decoded == library.decode(expected)
    assert encode_texts(docs.limit(0), MODEL).count() == 0


def test_words_and_models():
    assert marked_words("a  b ") == ["a", "▁b", ""] and marked_words(" a") == ["▁a"]
    with open(MODEL, "rb") as file:
        assert words_are_separate(file.read())
