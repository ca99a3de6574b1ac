"""Which tokens of two tokenizers stand for the same stretch of text.

Both tokenizers read a text with one space in front. The places where a token of either one ends cut the
text into groups; the tokens of a group are linked, each with each. Character offsets of the first tokenizer
and byte spans of the second give coarse cuts. Tokens that hold part of a character, such as byte
fallbacks, share the span of the whole character and are told apart by the bytes they decode to.

No token of either tokenizer reaches over a single space after a visible character, so texts are aligned
word by word, and each distinct word once per task. How many documents link a pair of ids is counted over
the whole corpus and looked up again in slices of bounded size.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored
from marquee.llm.text import IS_SPACE, text_runs
from marquee.llm.words import WordTable, counted, distinct_spans, joined_columns, positions

RUN_BYTES = 1 << 20
WORDS_PER_TEXT = 64
SLICE_PAIRS = 8_000_000
MARK = "▁"
ORDINARY = re.compile(r" \S(?:.*\S)?\Z", re.DOTALL)


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of a byte-level ``tokenizers`` file and of a SentencePiece model with byte fallback."""

    first: str
    second: bytes

    @classmethod
    def load(cls, first: str | None = None, second: str | None = None) -> TokenizerPair:
        """Read both files; by default those in the folder that ``TOKENIZER_DIR`` names."""
        folder = "" if first and second else os.environ["TOKENIZER_DIR"]
        with open(first or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
            text = file.read()
        with open(second or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
            return cls(text, file.read())


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable ones for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class _Bytes:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return self.flat[positions(self.starts[ids], self.sizes[ids])]


def _token_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where tokens end, from coarse byte spans and the number of bytes each token decodes to.

    Spans of the right size hold. Others belong to parts of a character and follow each other from the start of the first one.
    """
    split = ends - starts != sizes
    first = split.copy()
    first[1:] &= ~split[:-1] | (starts[1:] >= ends[:-1]) & (ends[:-1] > starts[:-1])
    total = np.cumsum(sizes)
    base = np.flatnonzero(first)
    if not len(base):
        return ends
    run = base[np.maximum(np.cumsum(first) - 1, 0)]
    return np.where(split, starts[run] + total - (total[run] - sizes[run]), ends)


def _flat_pairs(lists, count: int) -> np.ndarray:
    return np.fromiter(chain.from_iterable(chain.from_iterable(lists)), np.int64, 2 * count).reshape(-1, 2)


class Aligner:
    """Aligns words of the form " word"; both tokenizers are loaded once per worker process."""

    def __init__(self, pair: TokenizerPair):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(pair.first)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=pair.second)
        of = _byte_characters()
        special = {t["id"] for t in json.loads(pair.first)["added_tokens"]}
        names = [self.first.id_to_token(k) for k in range(self.first.get_vocab_size())]
        self.first_bytes = _Bytes([b"" if k in special else bytes(of[c] for c in name) for k, name in enumerate(names)])
        pieces = [self.second.id_to_piece(k) for k in range(self.second.get_piece_size())]
        self.second_bytes = _Bytes([bytes([int(p[3:5], 16)]) if self.second.IsByte(k) else p.replace(MARK, " ").encode()
                                    for k, p in enumerate(pieces)])
        self.n_second = len(pieces)
        self.n_names = max(len(names), len(pieces))
        self.names = [f"{k}{sign}" for sign in ",|;" for k in range(self.n_names)]
        self.words = WordTable(self.align)

    def _ends(self, texts: list[str], data: np.ndarray, bounds: np.ndarray):
        """Ids and ends of the tokens of both tokenizers in the joined texts, whose byte offsets are ``bounds``."""
        characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        found = self.first.encode_batch(texts, add_special_tokens=False)
        counts = [len(e) for e in found]
        ids = np.fromiter((i for e in found for i in e.ids), np.int64, sum(counts))
        spans = _flat_pairs((e.offsets for e in found), len(ids))
        spans = characters[spans + np.repeat(np.searchsorted(characters, bounds[:-1]), counts)[:, None]]
        yield ids, _token_ends(spans[:, 0], spans[:, 1], self.first_bytes.sizes[ids])

        found = self.second.encode([t[1:] for t in texts], return_type="offset_mapping", return_bytes=True, num_threads=1)
        counts = np.array([len(e["ids"]) for e in found])
        ids = np.fromiter((i for e in found for i in e["ids"]), np.int64, counts.sum())
        spans = _flat_pairs((e["offsets"] for e in found), len(ids))
        spans += np.repeat(bounds[:-1] + 1, counts)[:, None]
        spans[(np.cumsum(counts) - counts)[counts > 0], 0] -= 1  # the first token also holds the space in front
        yield ids, _token_ends(spans[:, 0], spans[:, 1], self.second_bytes.sizes[ids])

    def align(self, words: list[str]) -> list:
        """Columns over ``words``: counts of first tokens, second tokens, groups and links; the groups as text; the linked pairs.

        Groups are written ``a1,a2|b1;``, pairs as first id * size of the second vocabulary + second id. A word that either
        tokenizer changes has no tokens.
        """
        changed = [MARK in word for word in words]  # the mark reads as a space
        # Ordinary words are read many at a time; those with further spaces at either end stay alone.
        ordinary = [k for k, word in enumerate(words) if not changed[k] and ORDINARY.match(word)]
        order = ordinary + sorted(set(range(len(words))).difference(ordinary))
        kept = [words[k].replace(MARK, "?") for k in order]
        texts = ["".join(kept[k:min(k + WORDS_PER_TEXT, len(ordinary))]) for k in range(0, len(ordinary), WORDS_PER_TEXT)]
        texts += kept[len(ordinary):]
        encoded = [text.encode() for text in texts]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        word_ends = np.cumsum([len(word) if word.isascii() else len(word.encode()) for word in kept])
        (a, a_ends), (b, b_ends) = self._ends(texts, data, np.cumsum([0, *map(len, encoded)]))
        if any(len(t.joined(ids)) != len(data) or (t.joined(ids) != data).any()
               for ids, t in ((a, self.first_bytes), (b, self.second_bytes))):
            if len(words) == 1:
                return [np.zeros((1, 4), np.int64), [""], (np.zeros(0, np.uint32), np.zeros(1, np.int64))]
            halves = self.align(words[:len(words) // 2]), self.align(words[len(words) // 2:])
            return [joined_columns(*both) for both in zip(*halves)]

        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        of_a, of_b = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        n_a, n_b = np.bincount(of_a, minlength=len(cuts)), np.bincount(of_b, minlength=len(cuts))
        links = n_a * n_b
        group = np.repeat(np.arange(len(cuts)), links)
        within = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
        pairs = (a[(np.cumsum(n_a) - n_a)[group] + within // n_b[group]] * self.n_second
                 + b[(np.cumsum(n_b) - n_b)[group] + within % n_b[group]]).astype(np.uint32)

        # Tokens in the order of the text form, each with the sign behind it.
        shown_order = np.argsort(np.concatenate([2 * of_a, 2 * of_b + 1]), kind="stable")
        signs = np.concatenate([np.append(of_a[1:] != of_a[:-1], True), 2 * np.append(of_b[1:] != of_b[:-1], True)])
        ids = np.concatenate([a, b]) + signs * self.n_names
        shown = list(map(self.names.__getitem__, ids[shown_order].tolist()))

        groups = np.concatenate([[0], np.searchsorted(cuts, word_ends, side="right")])  # up to the end of each word
        sums = np.stack([np.concatenate([[0], np.cumsum(x)])[groups] for x in (n_a, n_b, np.ones_like(links), links)], axis=1)
        tokens = (sums[:, 0] + sums[:, 1]).tolist()
        shown = ["".join(shown[i:j]) for i, j in zip(tokens[:-1], tokens[1:])]
        counts = np.diff(sums, axis=0)
        # Back to the order of the words.
        place = np.argsort(order)
        pairs = pairs[positions(sums[place, 3], counts[place, 3])]
        counts = counts[place]
        out = [counts, [shown[k] for k in place.tolist()], (pairs, counts[:, 3].copy())]
        if any(changed):
            gone = np.array(changed)
            out[2] = (pairs[np.repeat(~gone, counts[:, 3])], np.where(gone, 0, counts[:, 3]))
            counts[gone] = 0
        return out


_aligners: dict[int, Aligner] = {}


def _aligner(pair: TokenizerPair) -> Aligner:
    key = hash((pair.first, pair.second))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(pair)
    return _aligners[key]


def _word_begins(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts begin, and each single space between visible characters.

    After a character that may be a space outside ASCII nothing is cut.
    """
    inner = data[2:-1] == 32
    inner &= ~IS_SPACE[data[3:]] & ~IS_SPACE[data[1:-2]] if len(data) > 3 else False
    begins = np.flatnonzero(inner) + 2
    before = data[begins - 1]
    lead = data[np.maximum(begins - 3, 0)]
    wide = (before >= 0x80) & ((data[begins - 2] == 0xC2) | (lead >= 0xE1) & (lead <= 0xE3))
    return np.union1d(begins[~wide], offsets[:-1])


def _linked_pairs(rows: np.ndarray, documents: np.ndarray, table: WordTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of each document: (document, pair, links), in this order."""
    flat, sizes = table.columns[2]
    starts = np.cumsum(sizes) - sizes
    seen, times = counted(documents << 32 | rows)
    row = seen & 0xFFFFFFFF
    pairs = (seen >> 32 << 32).repeat(sizes[row]) | flat[positions(starts[row], sizes[row])]
    order = np.argsort(pairs)
    pairs, times = pairs[order], times.repeat(sizes[row])[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first] >> 32, pairs[first].astype(np.uint32), np.add.reduceat(times, first) if len(first) else times


def _align_batches(shared, digest: bool):
    def run(batches):
        aligner = _aligner(shared.value)
        table = aligner.words
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").cast(pa.large_utf8())
            prefixed = pc.binary_join_element_wise(pa.scalar(" ", pa.large_utf8()), texts, pa.scalar("", pa.large_utf8()))
            columns: list[list] = [[] for _ in range(7)]
            for _, data, offsets in text_runs(prefixed, RUN_BYTES):
                begins = _word_begins(data, offsets)
                codes, words = distinct_spans(data, begins)
                rows = table(words)[codes]
                counts = table.columns[0][rows]
                bounds = np.searchsorted(begins, offsets)
                documents = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
                whole = np.bincount(documents, weights=counts[:, 0] == 0, minlength=len(offsets) - 1) == 0
                whole &= np.diff(offsets) > 1  # empty texts have no tokens
                sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(counts, axis=0)])
                sums = (sums[bounds[1:]] - sums[bounds[:-1]]) * whole[:, None]
                keep = whole[documents]
                of, pairs, links = _linked_pairs(rows[keep], documents[keep], table)
                cuts = np.searchsorted(of, np.arange(len(offsets))).tolist()
                links = links.astype(np.int32)
                shown = table.columns[1]
                rows, bounds = rows.tolist(), bounds.tolist()
                for k, fine in enumerate(whole.tolist()):
                    text = "".join([shown[r] for r in rows[bounds[k]:bounds[k + 1]]])[:-1] if fine else ""
                    columns[4].append(sha256(text.encode()).hexdigest() if digest and fine else text)
                    columns[5].append(pairs[cuts[k]:cuts[k + 1]].tobytes())
                    columns[6].append(links[cuts[k]:cuts[k + 1]].tobytes())
                for k in range(4):
                    columns[k].extend(sums[:, k].tolist())
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "links"])
    return run


def _count_pairs(batches):
    for batch in batches:
        pairs, counts = counted(np.frombuffer(b"".join(batch.column("pairs").to_pylist()), np.uint32))
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], ["pair", "n"])


def _look_up(shared):
    """Per document: links whose pair is the most frequent of its first id, and the counts of all links."""
    def run(batches):
        pairs, counts, best = shared.value
        for batch in batches:
            blobs = batch.column("pairs").to_pylist()
            own = np.frombuffer(b"".join(blobs), np.uint32)
            links = np.frombuffer(b"".join(batch.column("links").to_pylist()), np.int32).astype(np.int64)
            place = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
            links = np.where(pairs[place] == own, links, 0)  # the pairs of other slices count there
            bounds = np.cumsum([0] + [len(blob) // 4 for blob in blobs])
            sums = [np.concatenate([[0], np.cumsum(x)]) for x in (links * best[place], links * counts[place])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *[pa.array((s[bounds[1:]] - s[bounds[:-1]]).astype(np.int64)) for s in sums]],
                ["row", "n_best", "count_sum"])
    return run


def _slices(counts: DataFrame, n_second: int, limit: int) -> list[tuple[int, int]]:
    """Ranges of pairs, cut between first ids, that hold about ``limit`` counted pairs at most."""
    sizes = counts.groupBy(F.expr(f"pair div {n_second}").alias("first")).count().orderBy("first").collect()
    out, begin, held = [], 0, 0
    for first, size in sizes:  # at most one row per id of the vocabulary
        if held and held + size > limit:
            out.append((begin, first * n_second))
            begin, held = first * n_second, 0
        held += size
    return out + [(begin, 1 << 62)]


def align_tokens(documents: DataFrame, pair: TokenizerPair, digest: bool = False, slice_pairs: int = SLICE_PAIRS) -> DataFrame:
    """The alignment of every whole ``text`` of ``documents`` (doc_id, text), one row per row.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the groups, ``n_links`` the linked token pairs. ``groups`` lists the ids
    as ``a1,a2|b1;a3|b2``, or is the SHA-256 of that list if ``digest`` is set. ``n_best`` counts links whose
    id pair is found in the most documents among the pairs of its first id, ties included, and ``count_sum`` adds up, over all links,
    the number of documents that link their pair. Null and empty texts, and texts that either tokenizer
    changes, have no tokens: zeros and an empty ``groups``. Rows that repeat an id count as documents of their own.
    The counts are looked up in slices of ``slice_pairs`` pairs, each sent to all tasks.
    """
    spark = documents.sparkSession
    aligner = _aligner(pair)
    if len(aligner.first_bytes.sizes) * aligner.n_second > 1 << 32:
        raise ValueError("the vocabularies have too many pairs of ids for 32 bits")
    kept = "doc_id {}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, links binary"
    aligned = stored(documents.select("doc_id", "text").mapInArrow(
        _align_batches(spark.sparkContext.broadcast(pair), digest), kept.format(documents.schema["doc_id"].dataType.simpleString()))
        .withColumn("row", F.monotonically_increasing_id()))
    counts = stored(aligned.select("pairs").mapInArrow(_count_pairs, "pair long, n long")
                    .groupBy("pair").agg(F.sum("n").alias("n")))
    sums = []
    for begin, end in _slices(counts, aligner.n_second, slice_pairs):
        table = counts.where((F.col("pair") >= begin) & (F.col("pair") < end)).toArrow().sort_by("pair")
        pairs, n = (table.column(k).to_numpy() for k in ("pair", "n"))
        if not len(pairs):
            continue
        first = np.flatnonzero(np.append(True, np.diff(pairs // aligner.n_second) > 0))
        best = n == np.repeat(np.maximum.reduceat(n, first), np.diff(np.append(first, len(n))))
        shared = spark.sparkContext.broadcast((pairs.astype(np.uint32), n, best))
        sums.append(stored(aligned.select("row", "pairs", "links")
                           .mapInArrow(_look_up(shared), "row long, n_best long, count_sum long")))
        shared.unpersist()
    aligned = aligned.drop("pairs", "links")
    if not sums:
        return aligned.drop("row").withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    added = reduce(DataFrame.unionAll, sums).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(added, "row").drop("row")
