"""SentencePiece encoding and decoding of whole texts with a byte-pair vocabulary.

Texts are cut wherever no piece holds the bytes on both sides, so no token runs across a cut. The words of a batch that were not seen
before are laid end to end and indexed once: their suffixes are sorted (as far as the
longest piece reaches), and a binary search for every piece of the vocabulary gives the
range of suffixes that start with it. Each hit is an edge from its start to its end. Edges
are then relaxed in the order in which the vocabulary merges, and by position within one
piece: an edge that spans exactly two current tokens joins them. Characters that no piece
covers become byte tokens, so that decoding always gives the text back.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marquee.llm.words import LastingWordTable, distinct_spans, positions

MARK = "▁"  # how vocabularies write a space
BATCH_CHARS = 1 << 20
INDEX_CHARS = 1 << 19
CACHED_WORDS = 150_000
# Bytes that UTF-8 never uses: the end of a word, and what stands for a zero byte.
_END, _ZERO = 0xFF, 0xFE


def default_vocabulary() -> str:
    """The 32,000-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as UTF-8 with plain spaces (``texts``), their ids and merge order; ``surface``: bytes of every id."""

    texts: list[bytes]
    ids: np.ndarray
    order: np.ndarray
    byte_ids: list[int]
    surface: list[bytes]

    @staticmethod
    def load(path: str) -> Vocabulary:
        """Read a SentencePiece model file of the byte-pair kind with byte fallback."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        texts, ids, scores, byte_ids, surface = [], [], [], [0] * 256, []
        for k in range(model.get_piece_size()):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                value = int(piece[1:-1], 16)
                byte_ids[value] = k
                surface.append(bytes([value]))
            elif model.is_unknown(k):
                surface.append(" ⁇ ".encode())
            elif model.is_control(k) or model.is_unused(k):
                surface.append(b"")
            else:
                plain = piece.replace(MARK, " ")
                if " " in plain.lstrip(" ") or "\n" in plain:
                    raise ValueError(f"piece {piece!r} runs across words or lines")
                surface.append(plain.encode())
                texts.append(surface[-1])
                ids.append(k)
                scores.append(model.get_score(k))
        order = np.empty(len(ids), np.int64)
        order[np.lexsort((ids, -np.array(scores)))] = np.arange(len(ids))  # equal scores: the lower id first
        return Vocabulary(texts, np.array(ids, np.int32), order, byte_ids, surface)

    @cached_property
    def width(self) -> int:
        return max(map(len, self.texts))

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(t) for t in self.texts])

    @cached_property
    def bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Each piece, and the last string of ``width`` bytes that starts with it."""
        return (np.array(self.texts, f"S{self.width}"),
                np.array([t.ljust(self.width, b"\xff") for t in self.texts], f"S{self.width}"))

    @cached_property
    def together(self) -> np.ndarray:
        """Whether some piece holds a byte (row) right before another (column)."""
        found = np.zeros((256, 256), bool)
        for text in self.texts:
            data = np.frombuffer(text, np.uint8)
            found[data[:-1], data[1:]] = True
        return found

    def edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every piece in ``data``: piece numbers and start positions."""
        padded = np.concatenate([data, np.full(self.width - 1, _END, np.uint8)])
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, self.width))
        suffixes = suffixes.view(f"S{self.width}").ravel()
        array = np.argsort(suffixes)
        suffixes = suffixes[array]
        first = np.searchsorted(suffixes, self.bounds[0], side="left")
        count = np.searchsorted(suffixes, self.bounds[1], side="right") - first
        number = np.repeat(np.arange(len(count)), count)
        within = np.arange(len(number)) - np.repeat(np.cumsum(count) - count, count)
        return number, array[first[number] + within]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as the bytes of 32-bit numbers."""
        # The lone surrogate, which no text holds, becomes the byte _END.
        joined = ("\udcff".join(words) + "\udcff").encode("utf-8", "surrogateescape")
        data = np.frombuffer(joined.replace(b"\0", b"\xfe"), np.uint8)
        number, start = self.edges(data)
        ends = start + self.lengths[number]
        begins = np.flatnonzero((data & 0xC0) != 0x80)  # characters, and the ends of words
        following = np.zeros(len(data), np.int64)
        following[begins] = np.append(begins[1:], len(data))
        token = np.full(len(data), -1, np.int32)
        single = following[start] == ends
        token[start[single]] = self.ids[number[single]]
        number, start, ends = number[~single], start[~single], ends[~single]
        alive = np.zeros(len(data), np.uint8)
        alive[begins] = 1
        by_order = np.argsort(self.order[number] * len(data) + start)
        number, start, ends = number[by_order], start[by_order], ends[by_order]
        made_by, after = _relax(start, ends, following)
        joined = np.flatnonzero(made_by >= 0)
        token[joined] = self.ids[number[made_by[joined]]]
        alive[after == -1] = 0
        at = np.flatnonzero(alive)
        found, last = token[at], data[at] == _END
        count = np.where(last, 0, np.where(found >= 0, 1, following[at] - at))
        offsets = np.append(0, np.cumsum(count))
        ids = np.repeat(found, count)
        unknown = np.flatnonzero(ids < 0)
        source = np.repeat(at - offsets[:-1], count)[unknown] + unknown
        ids[unknown] = np.array(self.byte_ids, np.int32)[np.where(data[source] == _ZERO, 0, data[source])]
        cuts = (np.append(0, offsets[:-1][last]) * 4).tolist()
        whole = ids.tobytes()
        return [whole[a:b] for a, b in zip(cuts, cuts[1:])]


def _relax(start: np.ndarray, ends: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join tokens along the edges, in the order given: the edge that made the token at each start, if any, and where it ends.

    ``following`` has the end of the token at each start. A token that was joined to the one before gets -1,
    which leads to the last entry, where no edge ends.
    """
    following = following.tolist()
    made_by = [-1] * len(following)
    for edge, (left, right) in enumerate(zip(start.tolist(), ends.tolist())):
        middle = following[left]
        if following[middle] == right:
            following[left] = right
            following[middle] = -1
            made_by[left] = edge
    return np.array(made_by, np.int64), np.array(following, np.int64)


class Encoder:
    """Encodes texts batch by batch, keeping the ids of up to ``CACHED_WORDS`` words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = LastingWordTable(self._encode, CACHED_WORDS)

    def _encode(self, words: list[str]) -> list:
        found = [ids for group in _groups(words, INDEX_CHARS) for ids in self.vocabulary.encode_words(group)]
        return [(np.frombuffer(b"".join(found), np.int32), np.array([len(ids) // 4 for ids in found], np.int64))]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, and where those of each text begin and end; an empty text has none."""
        texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_utf8()), MARK, " ")
        text = lambda value: pa.scalar(value, pa.large_utf8())
        texts = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, text("")), text(""), text(" ")), texts, text(""))
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        if not len(data):
            return np.zeros(0, np.int32), offsets
        begins = np.zeros(len(data), bool)
        begins[1:] = ~self.vocabulary.together[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80)
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        begins = np.flatnonzero(begins)
        codes, words = distinct_spans(data, begins)
        rows = self.words(words)[codes]
        flat, sizes = self.words.columns[0]
        ends = np.append(0, np.cumsum(sizes[rows]))
        return flat[positions((np.cumsum(sizes) - sizes)[rows], sizes[rows])], ends[np.searchsorted(begins, offsets)]


def _groups(texts: list[str], limit: int):
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > limit:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in runs that hold about ``BATCH_CHARS`` bytes or ids in ``column``, or one longer row."""
    for batch in batches:
        values = batch.column(column)
        lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
        sizes = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False).astype(np.int64))
        row = 0
        while row < len(sizes):
            before = sizes[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(sizes, before + BATCH_CHARS, side="right")))
            yield batch.slice(row, end - row)
            row = end


def _schema(documents: DataFrame, dropped: str, added: str) -> str:
    return ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != dropped] + [added])


def encode_pieces(documents: DataFrame, vocabulary: Vocabulary, column: str = "pieces") -> DataFrame:
    """Add the piece ids of each whole ``text`` as an array; null texts give null, empty ones an empty array.

    The ids equal those of the SentencePiece library for the same model. A column of that name is
    replaced, all others are kept. One pass, no shuffle; the vocabulary is a constant broadcast.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [f.name for f in documents.schema if f.name != column]

    def encode(batches):
        encoder = Encoder(shared.value)
        for batch in _slices(batches, "text"):
            texts = batch.column("text")
            ids, offsets = encoder(texts)
            arrays = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids), mask=texts.is_null())
            yield batch.select(kept).append_column(column, arrays)

    return documents.mapInArrow(encode, _schema(documents, column, f"`{column}` array<int>"))


def _decoded(lists: pa.ListArray, surface: pa.Array) -> pa.Array:
    """The text of each list of ids, without the space that encoding puts first."""
    first, last = lists.offsets[0].as_py(), lists.offsets[-1].as_py()  # a slice shares the values of its batch
    parts = surface.take(lists.values.slice(first, last - first))
    ends = np.frombuffer(parts.buffers()[1], np.int64)[lists.offsets.to_numpy() - first] if len(parts) else np.zeros(len(lists) + 1, np.int64)
    whole = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends), parts.buffers()[2]])
    try:
        texts = whole.cast(pa.large_utf8())
    except pa.ArrowInvalid:  # some ids do not make up whole characters
        texts = pa.array([text.decode("utf-8", "replace") for text in whole.to_pylist()], pa.large_utf8())
    texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
    return pc.if_else(lists.is_null(), pa.scalar(None, pa.large_utf8()), texts).cast(pa.string())


def decode_pieces(documents: DataFrame, vocabulary: Vocabulary, pieces: str = "pieces",
                  column: str = "decoded") -> DataFrame:
    """Add the text that the ids in ``pieces`` stand for; null gives null.

    Decoding an encoded text gives it back exactly, but for U+2581, which vocabularies use for
    the space and which comes back as one. A column of that name is replaced, all others are kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [f.name for f in documents.schema if f.name != column]

    def decode(batches):
        surface = pa.array(shared.value.surface, pa.large_binary())
        for batch in _slices(batches, pieces):
            yield batch.select(kept).append_column(column, _decoded(batch.column(pieces), surface))

    return documents.mapInArrow(decode, _schema(documents, column, f"`{column}` string"))
