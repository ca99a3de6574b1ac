"""Texts cut into words that a tokenizer treats alone, so that each distinct word is encoded once.

Tokens never reach over the cuts made here, so the tokens of a text are those of its words in turn.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def distinct_spans(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """The distinct texts among the spans that begin at ``begins``, and which one each span is.

    The spans cover ``data`` (UTF-8 bytes) from the first of ``begins`` on without a gap.
    """
    bounds = np.append(begins, len(data)).astype(np.int64)
    spans = pa.Array.from_buffers(pa.large_utf8(), len(begins), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    coded = spans.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist()


class WordTable:
    """What is known of each word met so far, in columns; new words are worked out together.

    ``work_out`` maps a list of words to a list of columns, one value per word: NumPy arrays, lists, or for values of
    different lengths a pair (flat array, sizes). The table starts anew when it would hold more than ``limit`` words.
    """

    def __init__(self, work_out: Callable[[list[str]], list], limit: int = 400_000):
        self.work_out, self.limit = work_out, limit
        self.rows: dict[str, int] = {}
        self.columns: list = []

    def __call__(self, words: list[str]) -> np.ndarray:
        """The row of each of these different words; ``columns`` then holds them all."""
        rows = list(map(self.rows.get, words))
        new = [word for word, row in zip(words, rows) if row is None]
        if len(self.rows) + len(new) > self.limit:
            self.rows, self.columns, new = {}, [], words
        if new:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            found = self.work_out(new)
            self.columns = [joined_columns(old, add) for old, add in zip(self.columns, found)] if self.columns else found
            rows = map(self.rows.__getitem__, words)
        return np.fromiter(rows, np.int64, len(words))


class LastingWordTable(WordTable):
    """A word table that, when it is full, keeps the words that were met again since it was last cleared out.

    Most different words of a text are rare, so common ones would otherwise be worked out anew each time. Columns are pairs (flat array, sizes).
    """

    def __init__(self, work_out: Callable[[list[str]], list], limit: int):
        super().__init__(work_out, limit)
        self.met_again = np.zeros(limit, bool)

    def __call__(self, words: list[str]) -> np.ndarray:
        known = [row for row in map(self.rows.get, words) if row is not None]
        self.met_again[known] = True
        if len(self.rows) + len(words) - len(known) > self.limit:
            self._clear_out()
        rows = super().__call__(words)
        if len(self.rows) > len(self.met_again):  # more than the limit at once
            self.met_again = np.zeros(len(self.rows), bool)
        return rows

    def _clear_out(self) -> None:
        kept, words = np.flatnonzero(self.met_again[:len(self.rows)]), list(self.rows)
        self.rows = {words[row]: place for place, row in enumerate(kept.tolist())}
        self.columns = [(flat[positions((np.cumsum(sizes) - sizes)[kept], sizes[kept])], sizes[kept]) for flat, sizes in self.columns]
        self.met_again[:] = False


def joined_columns(old, new):
    """One column of a word table followed by more of its values."""
    if isinstance(old, list):
        old.extend(new)
        return old
    if isinstance(old, tuple):
        return tuple(np.concatenate(both) for both in zip(old, new))
    return np.concatenate([old, new])


def positions(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every segment, one segment after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return values[first], np.diff(np.append(first, len(values)))
