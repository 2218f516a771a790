"""Piece encoding against the reference implementation of the same model, and round trips."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from loanrecon.llm import pieces

TEXTS = [
    "",
    " ",
    "   two  gaps   ",
    "The quick brown fox; jumped\nover\tthe lazy dog.",
    "Größe élève señor ünïcödé 你好 🙂🙂 \u0007",
    "x" * 3000,
    "internationalization " * 50,
]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


@pytest.fixture(scope="module")
def twin(vocabulary):
    """The same vocabulary and scores as a unigram model of the reference implementation."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    scores = {int(i): float(s) for i, s in zip(vocabulary.ids, vocabulary.scores) if i >= 0}
    for i, score in scores.items():
        model.pieces[i].score = score
    return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString()), scores


def test_scores_equal_the_reference_implementation(vocabulary, twin):
    model, scores = twin
    draw = random.Random(5)
    words = [w for t in TEXTS for w in t.split()] + ["ab", "zq"]
    texts = TEXTS + [" ".join(draw.choices(words, k=20)) for _ in range(50)]
    texts = [t for t in texts if len(t) < 2000]
    for text, mine in zip(texts, pieces.Encoder(vocabulary).encode(texts)):
        theirs = model.encode(text)
        total = lambda ids: sum(scores.get(int(i), 0.0) for i in ids)
        bytes_in = lambda ids: [int(i) for i in ids if int(i) not in scores]
        assert bytes_in(mine) == bytes_in(theirs)
        assert total(mine) == pytest.approx(total(theirs), abs=1e-3), text


def test_round_trip(vocabulary):
    encoder = pieces.Encoder(vocabulary)
    texts = TEXTS + ["▁ is the marker itself▁", " leading", "a b"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert encoder.decode(ids) == text
    assert encoder.decode(np.array([], int)) == ""


def test_documents(spark, vocabulary):
    rows = [(1, "a b", "x"), (2, None, "y"), (2, None, "y"), (3, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    made = pieces.tokenize_documents(docs, vocabulary)
    assert made.columns == ["doc_id", "ids", "n_tokens", "restored"]
    got = sorted((r.doc_id, r.n_tokens, r.restored) for r in made.collect())
    assert got == [(1, 2, True), (2, 0, True), (2, 0, True), (3, 0, True)]
    back = made.select(pieces.decode_pieces(made["ids"], vocabulary).alias("text"))
    assert sorted(r.text for r in back.collect()) == ["", "", "", "a b"]
    assert pieces.tokenize_documents(docs.limit(0), vocabulary).count() == 0
