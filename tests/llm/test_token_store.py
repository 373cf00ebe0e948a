import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pressroom.llm import token_store
from pressroom.llm.packed_ids import pack, unpack
from pressroom.llm.word_encoder import WordEncoder
from tests.llm.corpus import frame, odd_texts, sentence

# Case, contractions, foreign letters, combining marks, odd spaces and a special token's name as plain text.
STRANGE = ["a'S b's don't it'S x<|endoftext|>y <|endoftext|>", "H̱ ΟΔΟΣ İ a\x1cb a\x85b \xa0c", "x_y 12a ab12 é!! A'b'' ﬁ ..' ²",
           "ÉTÉ Straße, L'été... é É", "日本語 and हिन्दी 💡💡"]


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/word_bpe_49k.json"


@settings(deadline=None, max_examples=200)
@given(st.lists(st.one_of(st.integers(0, 2 ** 32 - 1), st.integers(1000, 1100)), max_size=1200), st.data())
def test_packing_round_trip(ids, data):
    packed = pack(np.array(ids, dtype=np.uint32))
    assert unpack(packed).tolist() == ids
    first = data.draw(st.integers(0, len(ids)))
    last = data.draw(st.integers(first, len(ids)))
    assert unpack(packed, first, last).tolist() == ids[first:last]


def test_packing_is_small():
    ids = np.random.default_rng(1).integers(5000, 6000, 100_000)
    ids[::500] = 4_000_000_000
    assert len(pack(ids)) < 100_000 * 1.5


def test_encoder_equals_the_tokenizer(tokenizer):
    encoder, plain = WordEncoder(tokenizer), Tokenizer.from_file(tokenizer)
    for text in [*STRANGE, *STRANGE, *filter(None, odd_texts(random.Random(17)))]:
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_documents_come_back_in_order(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(token_store, "SEGMENT_IDS", 500)
    rng = random.Random(18)
    texts = odd_texts(rng) + STRANGE + [sentence(rng, rng.randint(1, 300)) for _ in range(60)]
    ids = rng.sample(range(-1000, 1000), len(texts))
    docs = frame(spark, texts, ids=ids).repartition(7)
    rows = token_store.read_tokens(token_store.write_tokens(docs, tokenizer)).collect()
    plain, start = Tokenizer.from_file(tokenizer), 0
    found = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows}
    for i, text in sorted(zip(ids, texts), key=lambda x: x[0]):
        expected = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert found[i] == (start, expected)
        start += len(expected)


def test_null_and_repeated_ids_and_no_rows(spark, tokenizer):
    docs = frame(spark, ["a", "b", None, "c"], ids=[None, 3, 3, None]).selectExpr("*", "1 as id", "2 as at")
    rows = token_store.read_tokens(token_store.write_tokens(docs, tokenizer)).collect()
    assert sorted(r.start for r in rows) == sorted({r.start for r in rows}) and len(rows) == 4
    assert token_store.read_tokens(token_store.write_tokens(frame(spark, []), tokenizer)).count() == 0
