import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pressroom.llm import packing
from pressroom.llm.bin_search import best_fit, fewest_bins, improve, pack_lengths
from tests.llm.corpus import frame, odd_texts, sentence


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/word_bpe_49k.json"


def fewest_by_trial(lengths, capacity):
    """The fewest bins, by trying every place for every piece."""
    best = len(lengths)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best and i < len(lengths) or len(bins) > best:
            return
        if i == len(lengths):
            best = min(best, len(bins))
            return
        for b in range(len(bins)):
            if bins[b] + lengths[i] <= capacity:
                place(i + 1, bins[:b] + [bins[b] + lengths[i]] + bins[b + 1:])
        place(i + 1, bins + [lengths[i]])

    place(0, [])
    return best


@settings(deadline=None, max_examples=150)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_small_sets_against_every_placement(lengths):
    bins = pack_lengths(np.array(lengths), 20)
    assert np.bincount(bins, lengths).max() <= 20
    fewest = fewest_by_trial(lengths, 20)
    assert fewest_bins(np.array(lengths), 20) <= fewest <= len(set(bins.tolist())) <= fewest + 1


def test_exchanges_empty_bins_that_best_fit_leaves():
    rng = np.random.default_rng(3)
    a, b = rng.integers(520, 820, 400), rng.integers(520, 700, 400)
    lengths = np.concatenate([a, b, 2048 - a - b])  # 400 full bins exist
    greedy = best_fit(lengths, 2048)
    better = improve(lengths, greedy, 2048)
    assert np.bincount(better, lengths).max() <= 2048
    left = len(set(better.tolist())) - 400
    assert left < 0.4 * (len(set(greedy.tolist())) - 400)


def check(rows, capacity):
    """Pieces lie one after the other; returns the number of sequences."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_every_piece_of_every_document_has_its_place(spark, tokenizer):
    rng = random.Random(4)
    texts = odd_texts(rng) + [sentence(rng, rng.randint(1, 60)) for _ in range(2500)]
    docs = frame(spark, texts).selectExpr("*", "1 as offset", "2 as length").repartition(5)
    pieces = packing.token_pieces(docs, tokenizer, 256)
    packed = packing.pack(pieces, 256, group_pieces=1)
    rows = packed.collect()
    used = check(rows, 256)
    plain = Tokenizer.from_file(tokenizer)
    expected = {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.length) == (256 * r.piece, len(ids))
        assert ids == expected[r.doc_id][r.start:r.start + 256]
    assert sum(r.length for r in rows) == sum(map(len, expected.values()))
    assert used <= -(-sum(r.length for r in rows) // 256) + 1
    whole = {r.sequence_id: r.ids for r in packing.joined_sequences(packed).collect()}
    assert all(whole[r.sequence_id][4 * r.offset:][:4 * r.length] == r.ids for r in rows)


def test_equal_rows_spread_and_null_ids_and_no_rows(spark, tokenizer):
    docs = frame(spark, ["one two"] * 20_000, ids=[None] * 20_000)
    rows = packing.pack(packing.token_pieces(docs, tokenizer), 2048, group_pieces=1).collect()
    assert len(rows) == 20_000
    assert check(rows, 2048) == -(-sum(r.length for r in rows) // 2048)
    assert packing.pack(packing.token_pieces(frame(spark, []), tokenizer)).count() == 0


def test_job_keeps_its_checksums(spark, tokenizer, scratch_dir):
    import zlib
    texts = [None, "", "Two words", sentence(random.Random(5), 5000)]
    frame(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    rows = packing.document_sequences(spark, scratch_dir, os.path.dirname(tokenizer)).collect()
    plain = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(texts):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        mine = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert mine == [(n, at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048].tobytes()))
                        for n, at in enumerate(range(0, len(ids), 2048))]
