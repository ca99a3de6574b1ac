"""Packing against the tokenizer on whole texts. All texts are made up."""

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
import tokenizers

from marquee.llm.packing import ShardIndex, default_tokenizer, pack_documents


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    parts = ["The", "gathering", "naïve", "NAÏVE", "日本語", "🙂", "don't", "'S", "ÀB", "Σας", "<|endoftext|>", "<|ENDOFTEXT|>", "100", "a0b",
             "x.y,z", "e.g.", "end.", "...", "é", "\x00", "　", " ", "\n\n", "\t", "\x0b", "-", "İ"]
    made = ["".join(pick.choice(parts) + pick.choice(["", " ", " "]) for _ in range(pick.choice([1, 20, 300]))) for _ in range(200)]
    return dict(enumerate([None, "", " ", "\n", "0", "word " * 3000, "Day and night. " * 2000, "x" * 9000, *made, *made[:2]]))


@pytest.mark.parametrize("window", [4096, 64])
def test_every_id_lies_in_one_piece(spark, texts, window):
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id long, text string, start int").repartition(3)
    found = pack_documents(rows, default_tokenizer(), window, keep_ids=True).collect()
    documents, windows = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.length == len(r.ids) and r.ids_crc32 == crc32(np.array(r.ids, "<u4").tobytes())
        documents[r.doc_id].append(r)
        windows[r.sequence_id].append((r.offset, r.length))
    assert documents.keys() == texts.keys()
    for doc, pieces in documents.items():
        ids = []
        for piece in sorted(pieces, key=lambda p: p.start):
            assert piece.start == len(ids)
            ids += piece.ids
        assert ids == tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [2]
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    sizes = []
    for pieces in windows.values():
        size = 0
        for offset, length in sorted(pieces):
            assert offset == size and length > 0
            size += length
        sizes.append(size)
    assert max(sizes) <= window and sum(size < window for size in sizes) <= 4  # at most one per partition


def test_index_scores_equal_the_formula():
    pick = np.random.default_rng(1)
    documents = [pick.integers(0, 30, pick.integers(1, 60)) for _ in range(20)]
    query = pick.integers(0, 40, 10)
    mean = np.mean([len(d) for d in documents])
    for document, score in zip(documents, ShardIndex(documents).scores(query)):
        expected = 0.0
        for term in set(query.tolist()):
            held = sum(term in d for d in documents)
            times = int((document == term).sum())
            expected += np.log(1 + (20 - held + 0.5) / (held + 0.5)) * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * len(document) / mean))
        assert score == pytest.approx(expected)


def test_related_documents_share_windows(spark):
    pick = random.Random(2)
    topics = [["".join(pick.choice("abcdefghij") for _ in range(6)) for _ in range(40)] for _ in range(10)]
    rows = [(k, " ".join(pick.choice(topics[k % 10]) for _ in range(30))) for k in range(200)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), default_tokenizer(), 512).collect()
    windows = defaultdict(set)
    for r in packed:
        windows[r.sequence_id].add(r.doc_id)
    same = [a % 10 == b % 10 for docs in windows.values() for a in docs for b in docs if a < b]
    assert sum(same) > 0.6 * len(same)  # one in ten if packed at random


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).collect() == []
