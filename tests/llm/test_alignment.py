"""Token alignment against both tokenizers on whole texts. All texts are made up."""

import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
import tokenizers

from marquee.llm.alignment import TokenizerPair, _byte_characters, align_tokens


def random_texts(count: int) -> list:
    pick = random.Random(9)
    parts = ["the", "The", "gathering", "naïve", "日本語", "🙂", "ß", " ", "　", " ", "  ", "\n", "\r\n", "\t", "'s", "don't", "<s>",
             "<|endoftext|>", "12345", "...", "!?", "x" * 30, "é", "é", "\x00", "ﬁ", "שלום", "a_b", " ", " ,"]
    return ["".join(pick.choice(parts) + pick.choice(["", " ", " "]) for _ in range(pick.choice([1, 3, 20, 200])))
            for _ in range(count)]


def brute_force(texts: dict) -> dict:
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    of = _byte_characters()
    aligned, documents = {}, Counter()
    for doc, text in texts.items():
        a = [(i, bytes(of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.IsByte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text)] if text else []
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            aligned[doc] = None
            continue
        groups, ends = defaultdict(lambda: ([], [])), []
        for tokens in (a, b):
            total, own = 0, []
            for _, token in tokens:
                total += len(token)
                own.append(total)
            ends.append(own)
        cuts = sorted(set(ends[0]) & set(ends[1]))
        for side, tokens in enumerate((a, b)):
            for (i, _), end in zip(tokens, ends[side]):
                groups[cuts[bisect_left(cuts, end)]][side].append(i)
        groups = [groups[c] for c in cuts]
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        documents.update(set(links))
        aligned[doc] = (len(a), len(b), groups, links)
    highest = Counter()
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    out = {}
    for doc, found in aligned.items():
        if found is None:
            out[doc] = (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, groups, links = found
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out[doc] = (n_a, n_b, len(groups), len(links), sum(documents[p] == highest[p[0]] for p in links),
                    sum(documents[p] for p in links), text)
    return out


@pytest.fixture(scope="module")
def texts():
    made = [None, "", " ", "a", " a", "a ", "a▁b", "▁", "word " * 3000, "x" * 9000] + random_texts(150)
    return dict(enumerate(made + made[10:12]))


@pytest.mark.parametrize("slice_pairs", [8_000_000, 40])
def test_alignment_equals_whole_texts(spark, texts, slice_pairs):
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, groups string").repartition(3)
    found = align_tokens(rows, TokenizerPair.load(), slice_pairs=slice_pairs)
    expected = brute_force(texts)
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found.collect()} == expected
    if slice_pairs > 40:
        digests = {r.doc_id: r.groups for r in align_tokens(rows, TokenizerPair.load(), digest=True).collect()}
        assert digests == {i: sha256(e[6].encode()).hexdigest() if e[6] else "" for i, e in expected.items()}


def test_no_documents(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(rows, TokenizerPair.load()).collect() == []
