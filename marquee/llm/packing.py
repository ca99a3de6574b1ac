"""Packing of documents into training windows, each document beside related ones.

Documents are cut into token ids once. Whole windows of long documents are finished at once; what is left of each
document, less than a window, is dealt by a sketch of its word pairs, so that related texts meet. There every
few documents form a shard with an inverted index over their token ids. The next unused document of
a shard seeds a window; its neighbours by BM25 that are still unused fill it in the order of their scores, and
the last one is cut where the window ends. Its rest seeds the next window, so only the last window of a
partition needs padding.
"""

from __future__ import annotations

import os
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from marquee.llm.storage import stored
from marquee.llm.text import IS_SPACE, mix, text_runs
from marquee.llm.words import WordTable, counted, distinct_spans, positions

WINDOW = 4096
END_ID = 2
SHARD_DOCUMENTS = 1024
RUN_BYTES = 1 << 20
WORDS_PER_TEXT = 64
K1, B = 1.2, 0.75

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[list(b".,;:!?")] = True


def default_tokenizer() -> str:
    """The contents of ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class WordTokenizer:
    """Token ids of texts, for tokenizers that drop white space, ignore case and read letters and signs apart."""

    def __init__(self, contents: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer
        from tokenizers.normalizers import Sequence

        self.tokenizer = Tokenizer.from_str(contents)
        self.bare = Tokenizer.from_str(contents)  # for lower-case ASCII, which needs no normalising
        self.bare.normalizer = Sequence([])
        self.separator, = self.tokenizer.encode("0", add_special_tokens=False).ids
        self.words = WordTable(self._encode, limit=600_000)

    def _encode(self, words: list[str]) -> list:
        """Ids of each word. Many words are read at once, with a zero between them; those that hold one stay alone."""
        kinds: tuple[list[int], ...] = ([], [], [])
        for k, word in enumerate(words):
            kinds[2 if "0" in word else 0 if word.isascii() and word == word.lower() else 1].append(k)
        found = []
        for kind, tokenizer in zip(kinds, (self.bare, self.tokenizer)):
            texts = [" 0 ".join([words[k] for k in kind[i:i + WORDS_PER_TEXT]]) + " 0" for i in range(0, len(kind), WORDS_PER_TEXT)]
            found += [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.int32, sum(map(len, found)))
        ends = np.flatnonzero(ids == self.separator)
        alone = [e.ids for e in self.tokenizer.encode_batch_fast([words[k] for k in kinds[2]], add_special_tokens=False)]
        sizes = np.concatenate([np.diff(ends, prepend=-1) - 1, np.array([len(e) for e in alone], np.int64)])
        flat = np.concatenate([ids[ids != self.separator], *[np.array(e, np.int32) for e in alone]])
        place = np.argsort(kinds[0] + kinds[1] + kinds[2])
        return [(flat[positions((np.cumsum(sizes) - sizes)[place], sizes[place])], sizes[place])]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a run of texts (UTF-8 bytes and the offset of each text), and the offset of each text in them."""
        spaces = IS_SPACE[data]
        data = np.where(spaces, np.uint8(32), data)
        letters = _LETTER[data]
        if b"<|" not in data.tobytes():  # special tokens are told by their case
            data[letters] |= 32
        begins = np.zeros(len(data), bool)
        begins[1:] = spaces[1:] & ~spaces[:-1] | _STOP[data[1:]] & letters[:-1]
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        begins = np.flatnonzero(begins)
        if not len(begins):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        codes, words = distinct_spans(data, begins)
        rows = self.words(words)[codes]
        flat, sizes = self.words.columns[0]
        ends = np.concatenate([[0], np.cumsum(sizes[rows])])
        return flat[positions((np.cumsum(sizes) - sizes)[rows], sizes[rows])], ends[np.searchsorted(begins, offsets)]


_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer(contents: str) -> WordTokenizer:
    key = hash(contents)
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordTokenizer(contents)
    return _tokenizers[key]


def _sketch(ids: np.ndarray) -> int:
    """The smallest hash among the pairs of neighbouring ids: often the same for related texts."""
    wide = ids.astype(np.uint64)
    return int(mix(wide[:-1] << np.uint64(32) | wide[1:] if len(wide) > 1 else wide).min() >> np.uint64(1))


PIECES = "doc_tokens long, start long, length long, ids_crc32 long, sketch long, ids binary"


def _cut(shared, window: int, end_id: int, keep_ids: bool):
    """Pieces of each document: whole windows, and a rest whose ids go on to be packed."""
    def run(batches):
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            rows, out = [], []
            for first, data, offsets in text_runs(batch.column("text"), RUN_BYTES):
                ids, bounds = tokenizer.encode(data, offsets)
                for k in range(len(offsets) - 1):
                    own = np.append(ids[bounds[k]:bounds[k + 1]], end_id).astype(np.uint32)
                    for start in range(0, len(own), window):
                        piece = own[start:start + window]
                        checksum = crc32(piece.tobytes())
                        whole = len(piece) == window
                        rows.append(first + k)
                        out.append((len(own), start, len(piece), checksum, checksum if whole else _sketch(piece),
                                    None if whole and not keep_ids else piece.astype(_width(piece)).tobytes()))
            kinds = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                 *[pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 6, kinds)]],
                ["doc_id", "doc_tokens", "start", "length", "ids_crc32", "sketch", "ids"])
    return run


def _width(ids: np.ndarray):
    return np.uint16 if ids.max(initial=0) < 1 << 16 else np.uint32


def _ids(piece: bytes, length: int) -> np.ndarray:
    return np.frombuffer(piece, np.uint16 if len(piece) == 2 * length else np.uint32)


class ShardIndex:
    """An inverted index over the token ids of a few documents, with BM25 weights."""

    def __init__(self, documents: list[np.ndarray]):
        self.size = len(documents)
        lengths = np.array([len(ids) for ids in documents])
        keys, times = counted(np.concatenate(documents).astype(np.int64) * self.size + np.arange(self.size).repeat(lengths))
        terms, self.documents = keys // self.size, keys % self.size
        self.starts = np.flatnonzero(np.diff(terms, prepend=-1))
        self.terms = terms[self.starts]
        self.found_in = np.diff(np.append(self.starts, len(terms)))
        rarity = np.log(1 + (self.size - self.found_in + 0.5) / (self.found_in + 0.5))
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        self.weights = rarity.repeat(self.found_in) * times * (K1 + 1) / (times + norm[self.documents])

    def scores(self, query: np.ndarray) -> np.ndarray:
        """The BM25 score of every document for the ids of a seed."""
        wanted = np.unique(query)
        place = np.searchsorted(self.terms, wanted)
        place = place[self.terms[np.minimum(place, len(self.terms) - 1)] == wanted]
        hits = positions(self.starts[place], self.found_in[place])
        return np.bincount(self.documents[hits], self.weights[hits], minlength=self.size)


class _Packer:
    """Fills one window after the other from successive shards; an open window goes on in the next shard.

    ``pieces`` lists (doc_id, start, ids, doc_tokens, sequence_id, offset). Windows filled here have even numbers.
    """

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence, self.filled = window, first_sequence, 0
        self.seed: np.ndarray | None = None
        self.pieces: list[tuple] = []

    def _add(self, document: tuple, at: int) -> int:
        """Put in what fits of a document from its id ``at`` on; returns where its rest begins."""
        doc_id, start, ids, doc_tokens = document
        end = min(len(ids), at + self.window - self.filled)
        self.pieces.append((doc_id, start + at, ids[at:end], doc_tokens, self.sequence, self.filled))
        self.seed = ids if self.seed is None else self.seed
        self.filled += end - at
        if self.filled == self.window:
            self.sequence, self.filled, self.seed = self.sequence + 2, 0, None
        return end

    def fill(self, shard: list[tuple]) -> None:
        """Use up all documents (doc_id, start, ids, doc_tokens) of a shard."""
        index = ShardIndex([ids for _, _, ids, _ in shard])
        unused = np.ones(len(shard), bool)
        following, at = 0, 0
        while following is not None or unused.any():
            if self.seed is None:  # the rest of the document cut last, or the next unused one, opens a window
                if following is None:
                    following, at = int(np.argmax(unused)), 0
                unused[following] = False
                at = self._add(shard[following], at)
                following = following if at < len(shard[following][2]) else None
                continue
            following = None
            scores = np.where(unused, index.scores(self.seed), -1.0)
            for k in np.argsort(-scores, kind="stable")[:unused.sum()].tolist():
                unused[k] = False
                at = self._add(shard[k], 0)
                if self.seed is None:
                    following = k if at < len(shard[k][2]) else None
                    break


def _pack(window: int, keep_ids: bool):
    def run(batches):
        first = TaskContext.get().partitionId() << 33
        packer, whole = _Packer(window, first), first + 1
        shard: list[tuple] = []

        def finished():
            pieces, packer.pieces = packer.pieces, []
            texts = [ids.astype("<u4") for _, _, ids, _, _, _ in pieces]
            columns = [[p[0] for p in pieces], [p[1] for p in pieces], [len(t) for t in texts],
                       [crc32(t.tobytes()) for t in texts], [p[3] for p in pieces], [p[4] for p in pieces],
                       [p[5] for p in pieces]] + ([texts] if keep_ids else [])
            kinds = [doc_id] + [pa.int64()] * 6 + [pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], NAMES[:len(columns)])

        doc_id = pa.int64()
        for batch in batches:
            doc_id = batch.schema.field("doc_id").type
            rows = zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "length", "ids", "doc_tokens", "ids_crc32")))
            done: list[tuple] = []
            for doc, start, length, ids, doc_tokens, checksum in rows:
                if length < window:
                    shard.append((doc, start, _ids(ids, length), doc_tokens))
                    if len(shard) == SHARD_DOCUMENTS:
                        packer.fill(shard)
                        shard = []
                else:
                    done.append((doc, start, length, checksum, doc_tokens, whole, 0) + ((_ids(ids, length),) if keep_ids else ()))
                    whole += 2
            if done:
                kinds = [doc_id] + [pa.int64()] * 6 + [pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], NAMES[:len(done[0])])
            yield finished()
        if shard:
            packer.fill(shard)
        yield finished()
    return run


NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]


def pack_documents(documents: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID,
                   keep_ids: bool = False) -> DataFrame:
    """Every whole ``text`` of ``documents`` (doc_id, text) in windows of ``window`` ids, one row per piece.

    ``tokenizer`` is the contents of a ``tokenizers`` file that drops white space and ignores case. The ids of a document are those of its
    text, then ``end_id``. A piece has the ``length`` ids from ``start`` on, of ``doc_tokens`` in all, and their checksum ``ids_crc32``
    (unsigned, over little-endian 32-bit numbers); it stands at ``offset`` in the window ``sequence_id``. With ``keep_ids`` the
    ids come too. Null texts count as empty, rows that repeat an id are documents of their own. Each partition may leave
    its last window short.
    """
    doc_id = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}"
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    cut = stored(documents.select("doc_id", "text").mapInArrow(_cut(shared, window, end_id, keep_ids), f"{doc_id}, {PIECES}"))
    dealt = cut.repartitionByRange("sketch", "doc_id", "start").sortWithinPartitions("sketch", "doc_id", "start")
    numbers = ", ".join(f"{name} long" for name in NAMES[1:7])
    return dealt.mapInArrow(_pack(window, keep_ids), f"{doc_id}, {numbers}" + (", ids array<long>" if keep_ids else ""))
