"""The text operators against brute force, exact round trips and held-out labels. All texts are made up."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import AccumulatorParam
from pyspark.sql import functions as F

from marquee.llm import (chat, jaccard_join, language, mixing, pieces, pii, quality_classifier, quality_rules, queries,
                         repeated_text, vector_search, words)


class Largest(AccumulatorParam):
    def zero(self, value):
        return 0

    def addInPlace(self, one, other):
        return max(one, other)


WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " ", "\n\n", "a", "A b", "é" * 60, "word " * 3000, "x" * 5000, "1.2.3.4", "日本語 テキスト"]


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies and shared passages among random texts, with odd ones; ids do not follow the order."""
    pick = random.Random(5)
    words = [f"w{k}" for k in range(250)] + ["é", "The", "of"]
    passage = " ".join(pick.choice(words) for _ in range(30))
    out = []
    for _ in range(60):
        base = [pick.choice(words) for _ in range(pick.choice([3, 6, 15, 60, 200]))]
        for _ in range(pick.randint(1, 5)):
            text = list(base)
            for _ in range(pick.randint(0, 1 + len(text) // 30)):
                text[pick.randrange(len(text))] = pick.choice(words)
            out.append(" ".join(text) + pick.choice(["", "", f"\n{passage}"]))
    texts = out + ODD_TEXTS + [out[0]]
    return list(zip(pick.sample(range(10_000), len(texts)), texts))


@pytest.fixture(scope="module")
def documents(spark, rows):
    """The rows with clashing extra columns."""
    schema = "doc_id long, text string, source string, score string, personal int, lang string"
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", 1, "en") for i, t in rows], schema).repartition(3)


def test_similar_documents_equal_brute_force(documents, rows):
    sets, parent = {}, {}
    for doc, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[doc] = {tuple(words[k:k + 4]) for k in range(len(words) - 3)} or ({tuple(words)} if words else set())
        parent[doc] = doc

    def root(doc):
        while parent[doc] != doc:
            doc = parent[doc]
        return doc

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = {r[0]: (r[1], r[2]) for r in jaccard_join.join_similar(documents, 4, 85).collect()}
    assert found == {doc: (len(own), root(doc)) for doc, own in sets.items()}


def test_similar_sets_share_a_key():
    pick = np.random.default_rng(3)
    for size in [1, 2, 5, 6, 7, 13, 40, 150, 600]:
        for _ in range(30):
            union = np.unique(pick.integers(0, 1 << 63, size).astype(np.uint64))
            dropped = int(len(union) * 0.15)
            cut = pick.integers(0, dropped + 1)
            order = pick.permutation(len(union))
            one, two = np.sort(union[order[cut:]]), np.sort(union[np.setdiff1d(order, order[cut:dropped])])
            if 100 * len(np.intersect1d(one, two)) < 85 * len(np.union1d(one, two)):
                continue
            keys = [set(jaccard_join.class_keys(s, np.array([0, len(s)]), 85)[1].tolist()) for s in (one, two)]
            assert keys[0] & keys[1]


def test_near_copies_link_from_80_percent(spark):
    words = [f"w{k}" for k in range(104)]  # 100 shingles of five words
    texts = [words, words[:-18], words[:-21]]  # 82 and 79 of them
    frame = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts[:2])], "doc_id long, text string")
    assert [tuple(r) for r in jaccard_join.similar_components(frame).collect()] == [(1, 0)]
    frame = spark.createDataFrame([(0, " ".join(texts[0])), (1, " ".join(texts[2]))], "doc_id long, text string")
    assert jaccard_join.similar_components(frame).count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_a_key_whatever_is_common(percent):
    pick = np.random.default_rng(4)
    for size in [1, 2, 5, 6, 9, 13, 40, 150, 600]:
        for _ in range(60):
            union = pick.permutation(np.unique(pick.integers(0, 1 << 63, size).astype(np.uint64)))
            dropped = len(union) * (100 - percent) // 100
            cut = pick.integers(0, dropped + 1)
            sets = [np.sort(union[cut:]), np.sort(np.append(union[:cut], union[dropped:]))]
            common = np.sort(pick.choice(union, len(union) // 2, replace=False))
            keys = [set(jaccard_join.class_keys(s, np.array([0, len(s)]), percent, common)[1].tolist()) for s in sets]
            assert keys[0] & keys[1]


def test_repeated_passages_equal_brute_force(documents, rows):
    seen, expected = {}, {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for k in range(len(data) - 49):
            if seen.setdefault(data[k:k + 50], doc) < doc:
                covered[k:k + 50] = b"\1" * 50
        spans = len(re.findall(b"\1+", covered))
        expected[doc] = (len(data), sum(covered), spans, bytes(b for b, c in zip(data, covered) if not c))
    found = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in repeated_text.remove_repeats(documents).collect()}
    assert found == expected


def test_passages_after_different_texts_are_spread(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "TASK_BYTES", 20_000)
    pick = random.Random(6)
    footer = "".join(pick.choices("abcdefgh ", k=200))
    texts = ["".join(pick.choices("ijklmnop ", k=60)) + footer for _ in range(3000)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).cache()
    settle, held = repeated_text._settle, spark.sparkContext.accumulator(0, Largest())

    def measured(group, length):
        held.add(int(group["raw"].sum()))
        return settle(group, length)

    monkeypatch.setattr(repeated_text, "_settle", measured)
    runs = {r.doc_id: np.frombuffer(r.runs, np.int32).tolist() for r in repeated_text.repeated_runs(frame).collect()}
    seen, expected = {}, {}
    for doc, text in enumerate(texts):
        hits = [k for k in range(len(text) - 49) if seen.setdefault(text[k:k + 50], doc) < doc]
        if hits:
            expected[doc] = [hits[0], len(text)]
    assert runs == expected
    assert 0 < held.value < 100_000  # the phrases at the edge have 200,000 bytes and more


def test_quality_measures_equal_brute_force(documents, rows):
    found = {r.doc_id: r for r in quality_rules.judge_quality(documents).collect()}
    for doc, text in rows:
        words, row = WORD.findall(text or ""), found[doc]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if counts[w] > 1 for d in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))


def test_languages_without_stop_words_are_kept(spark):
    text = " ".join(f"слово{chr(1072 + k)}" for k in range(30))
    rows = [(1, text, "ru"), (2, text, "en"), (3, text, None), (4, text, "de-AT")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.failed for r in quality_rules.judge_quality(frame).collect()}
    assert found == {1: [], 2: ["stop_word_ratio"], 3: ["stop_word_ratio"], 4: ["stop_word_ratio"]}


def test_pieces_equal_the_library_and_decode_to_the_text(documents, rows):
    from sentencepiece import SentencePieceProcessor

    vocabulary = pieces.Vocabulary.load(pieces.default_vocabulary())
    library = SentencePieceProcessor(model_file=pieces.default_vocabulary())
    encoded = pieces.decode_pieces(pieces.encode_pieces(documents, vocabulary), vocabulary)
    found = {r.doc_id: r for r in encoded.collect()}
    for doc, text in rows:
        assert found[doc].decoded == text
        assert found[doc].pieces == (None if text is None else library.encode(text))


def test_pieces_of_random_strings():
    from sentencepiece import SentencePieceProcessor

    pick = random.Random(2)
    parts = [" ", "  ", "       ", "the", "ing", "\n", "\t", "\0", "é", "😀", "ation", "<s>", "<0x0A>", "日本", "aaa", "12", ",", ".", "²."]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 15))) for _ in range(3000)]
    encode = pieces.Encoder(pieces.Vocabulary.load(pieces.default_vocabulary()))
    library = SentencePieceProcessor(model_file=pieces.default_vocabulary())
    for part in (texts[:7], texts):
        ids, offsets = encode(pa.array(part))
        assert [own.tolist() for own in np.split(ids, offsets[1:-1])] == library.encode(part)


def test_common_words_are_worked_out_once():
    """Rare words fill the table again and again; words that come back stay in it."""
    worked_out = Counter()

    def spelled(found):
        worked_out.update(found)
        return [(np.frombuffer("".join(found).encode(), np.uint8), np.array([len(word) for word in found]))]

    table = words.LastingWordTable(spelled, 50)
    for k in range(40):
        batch = ["the", "common", "", *(f"rare{k}-{n}" for n in range(200 if k == 30 else 10))]
        rows = table(batch)
        flat, sizes = table.columns[0]
        ends = np.cumsum(sizes)
        assert [flat[ends[row] - sizes[row]:ends[row]].tobytes().decode() for row in rows] == batch
        assert k == 30 or len(table.rows) <= 50 or k == 31
        assert k >= 30 or worked_out["the"] == worked_out["common"] == 1


def test_decoding_odd_lists(spark):
    """Ids in any order, as a model may write them: half a character, control ids only, none at all."""
    vocabulary = pieces.Vocabulary.load(pieces.default_vocabulary())
    the, half = vocabulary.surface.index(b" the"), vocabulary.byte_ids[0xC3]
    lists = [[the, half, the], [the, the], [], None, [vocabulary.surface.index(b"")]]
    for part in (lists, lists[2:]):
        frame = spark.createDataFrame([(k, ids) for k, ids in enumerate(part)], "k int, pieces array<int>").coalesce(1)
        found = [r.decoded for r in pieces.decode_pieces(frame, vocabulary).orderBy("k").collect()]
        assert found == ["the\ufffd the", "the the", "", None, ""][-len(part):]


BASIC = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", r"[0-9]+(?:\.[0-9]+){3}", r"[0-9](?:[ -]?[0-9])+",
         r"\+[0-9][ ().0-9-]+[0-9]"]


def test_personal_data_holds_all_basic_matches():
    pick = random.Random(4)
    for _ in range(30_000):
        text = "".join(pick.choices("0123456789..@@ab-+ () _%é\n", k=pick.randint(0, 40)))
        expected = []
        for kind, pattern in enumerate(BASIC):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m.group())
                if (kind == 0 or kind == 1 and all(int(n) <= 255 for n in m.group().split("."))
                        or kind == 2 and 13 <= len(digits) <= 19 and pii.luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                    expected.append((kind, *m.span()))
        assert sorted(s for s in pii.find_personal(text) if s[0] < 4) == expected, text


def test_personal_data_is_masked(spark):
    # Invented addresses, numbers and keys.
    text = "mail a.b@ex.org, IBAN GB82 WEST 1234 5698 7654 32; token = \"0123abcd0123abcd0123\" at http://me:pw@host/"
    frame = spark.createDataFrame([(1, text), (2, "nothing here"), (3, None)], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in pii.add_personal_spans(frame, masked="text").collect()}
    assert masked == {1: "mail [EMAIL], IBAN [ACCOUNT]; token = \"[SECRET]\" at http://[ACCOUNT]@host/", 2: "nothing here", 3: None}


@pytest.mark.parametrize("account", ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947"])
@pytest.mark.parametrize("after", ["", " at Commerzbank", " or by card", " 12 a b c d e f g h", "\nthen", ", then"])
def test_accounts_end_before_the_next_word(account, after):
    # Published sample numbers, not real accounts.
    text = f"IBAN {account}{after}"
    assert [s for s in pii.find_personal(text) if s[0] == 4] == [(4, 5, 5 + len(account))]


def test_long_passwords_in_urls_are_found():
    login = "me:" + "k3y" * 200  # an invented password
    assert (4, 8, 8 + len(login)) in set(pii.find_personal(f"https://{login}@host/"))


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 20)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    pick = random.Random(1)
    vectors = [(k, [pick.randint(-2, 2) for _ in range(4)]) for k in range(200)]
    odd = [(300, None), (301, [1, None, 2, 3]), (302, [2]), (None, [1, 1, 1, 1]), (20, vectors[20][1])]
    frame = spark.createDataFrame(vectors + odd, "id long, vector array<long>")
    usable = vectors + [(302, [2, 0, 0, 0])]
    expected = []
    for query, own in usable:
        if query % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(own, v)), k) for k, v in usable if k != query)
            expected += [(query, rank, k, -s) for rank, (s, k) in enumerate(scored[:9], 1)]
    assert sorted(map(tuple, vector_search.top_k(frame, F.col("id") % 10 == 0, 9).collect())) == sorted(expected)


def test_ids_below_zero_are_found(spark):
    frame = spark.createDataFrame([(-1, [1]), (-7, [2]), (0, [3])], "id long, vector array<long>")
    assert sorted(map(tuple, vector_search.top_k(frame, F.col("id") == 0, 5).collect())) == [(0, 1, -7, 6), (0, 2, -1, 3)]


def test_mix_meets_targets(documents, rows):
    mixed = mixing.mix_sources(documents).toPandas()
    assert len(mixed) == len(rows)
    assert (mixed["taken"] <= 3 * mixed["size"]).all()
    for _, source in mixed.groupby("source", dropna=False):
        assert abs(source["taken"].sum() - source["target"].iloc[0]) <= 2 * mixing.BLOCK_WORDS
    assert abs(mixed.groupby("source", dropna=False)["target"].first().sum() - mixed["size"].sum()) < 1
    text = mixing.take_words(documents, mixing.mix_sources(documents))
    assert text.agg(F.sum(mixing.count_words(F.col("text")))).first()[0] == mixed["taken"].sum()


def test_mix_takes_rows_without_an_id_of_their_own(spark):
    pick = random.Random(8)
    rows = [(None if k % 5 == 0 else k // 2, f"s{k % 3}", f"r{k} " + "word " * pick.randint(5, 60)) for k in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mix_sources(frame)
    words = F.sum(mixing.count_words(F.col("text"))).alias("n")
    found = {tuple(r) for r in mixing.take_words(frame, mixed).groupBy("doc_id", "source").agg(words).collect()}
    assert found == {tuple(r) for r in mixed.where("taken > 0").groupBy("doc_id", "source").agg(F.sum("taken")).collect()}


def test_many_small_sources_meet_their_targets(spark):
    pick = random.Random(6)
    rows = [(20 * s + k, f"site{s}", " ".join(["word"] * pick.randint(1, 9))) for s in range(600) for k in range(20)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).toPandas()
    sums = mixed.groupby("source").agg({"taken": "sum", "target": "first"})
    assert len(sums) == 600 and (sums["taken"] - sums["target"]).abs().max() <= mixing.BLOCK_WORDS


def test_mix_keeps_columns_with_names_it_uses(spark):
    rows = [(k, "s", "a b c", 1, 2, 3) for k in range(9)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string, size int, taken int, repeat int")
    assert {tuple(r)[3:] for r in mixing.take_words(frame, mixing.mix_sources(frame)).collect()} == {(1, 2, 3)}


def test_results_do_not_depend_on_other_texts_of_the_batch(spark):
    texts = ["two three", "zwei", "de", "d", "el la", "und und", "é"]
    train = [(k, t, k % 2, lang) for k, (t, lang) in enumerate([("the two and of", "en"), ("der die und zwei", "de")] * 20)]
    documents = spark.createDataFrame(train, "doc_id long, text string, quality int, lang string")
    quality = quality_classifier.fit_quality(documents, documents)
    languages = language.fit_languages(documents)

    def scored(texts):
        frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
        frame = language.identify_language(quality_classifier.score_quality(frame, quality, "good"), languages)
        return [(r.good, r.lang_pred, r.score) for r in frame.orderBy("doc_id").collect()]

    alone = [scored([text])[0] for text in texts]
    for before in ("two", "de", "und"):
        together = scored([x for text in texts for x in (before, text)])[1::2]
        for one, other in zip(alone, together):
            assert one[0] == pytest.approx(other[0], abs=1e-9) and one[1] == other[1] and one[2] == pytest.approx(other[2], abs=1e-6)


def test_only_maximal_conversations_stay(spark):
    # Invented chat turns.
    said = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "<|im_end|>")]
    logs = {1: said[:2], 2: said, 3: said[:1], 4: said, 5: [("user", "other")], 6: [("assistant", "hi")]}
    turns = [(c, k, r, t) for c, log in logs.items() for k, (r, t) in enumerate(log)]
    frame = spark.createDataFrame(turns + turns[:3] + [(None, 0, "user", "lost")], "conv_id long, turn int, role string, text string")
    found = {r.conv_id: (r.n_turns, r.text) for r in chat.render_chats(frame).collect()}
    assert set(found) == {2, 5, 6}
    assert found[5] == (1, "<|im_start|>user\nother<|im_end|>\n")
    assert found[2][1].count("<|im_end|>") == found[2][0] == 4


def test_long_conversations_span_parts(spark):
    turns = [(c, k, "user", f"t{k}") for c, n in ((1, 300), (2, 600)) for k in range(n)]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    assert [(r.conv_id, r.part, r.n_turns) for r in chat.render_chats(frame).collect()] == [(2, 0, 600)]
    assert sorted((r.conv_id, r.part, r.n_turns) for r in chat.render_chats(frame, 256).collect()) == [(2, 0, 256), (2, 1, 256), (2, 2, 88)]


def test_models_hold_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.languages(spark, folder).join(documents, "doc_id").where("held_out AND lang_pred <> 'und'").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.98
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = queries.quality_scores(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert (found["quality"] == found["predicted"]).mean() > 0.95


def test_language_sample_is_bounded_for_copies(spark):
    text = "the same text again and again"
    copies = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"), F.lit("en").alias("lang"))
    model = language.fit_languages(copies, per_language=100)
    assert model.languages == ["en"]
    grams = 0.5 / model.chances.min() - 0.5 * len(model.chances)  # unseen buckets count as a half
    assert 50 < grams / (len(text) - language.GRAM + 1) < 200


def test_odd_and_empty_tables(spark, documents):
    model = quality_classifier.train([])
    assert {round(r.score, 6) for r in quality_classifier.score_quality(documents, model).collect()
            if not (r.text or "").strip()} == {0.5}
    none = language.fit_languages(documents.limit(0))
    assert {r.lang_pred for r in language.identify_language(documents, none).collect()} == {"und"}
    empty = documents.limit(0)
    vocabulary = pieces.Vocabulary.load(pieces.default_vocabulary())
    for frame in (jaccard_join.join_similar(empty), repeated_text.remove_repeats(empty), quality_rules.judge_quality(empty),
                  mixing.mix_sources(empty), pii.add_personal_spans(empty), pieces.encode_pieces(empty, vocabulary),
                  quality_classifier.score_quality(empty, model), language.identify_language(empty, none)):
        assert frame.count() == 0
    vectors = spark.createDataFrame([], "id long, vector array<long>")
    assert vector_search.top_k(vectors, F.lit(True)).count() == 0


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    good = docs.join(labels.where("quality = 1"), "doc_id", "left_semi")
    assert corpus_pipeline.drop_low_quality(spark, docs, folder).join(good, "doc_id", "left_semi").count() >= 0.97 * good.count()
    assert corpus_pipeline.mask_personal_data(spark, docs, folder).columns == docs.columns
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "source", "pieces"] and result.count() > 0
