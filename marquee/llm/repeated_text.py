"""Removal of passages that an earlier document already holds, by prefix-free parsing.

A rolling hash cuts every text into phrases. A phrase begins where the smallest hash among the
next short byte strings changes, so equal passages are cut alike wherever they stand, and phrases
overlap so that every string of ``length`` bytes lies in exactly one. The distinct phrases form a
dictionary that keeps the first document of each: later documents that repeat a whole phrase are
settled at once. The rest is dealt to tasks by that smallest hash, which equal strings share.
There the suffixes of all phrases are sorted by (a hash of) their first ``length`` bytes and then by
document, which puts each string's earliest document first; all others hold a repeat. Copies meet once per batch and
not once per document.

Where a common passage meets each document's own text, very many different phrases share one smallest hash. A sample
shows such hashes, and their phrases are dealt as single strings, each by a hash of the whole string. So a task
holds about 1 MB of text, however large the corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored
from marquee.llm.text import mix, rolling_sums, span_hashes, text_runs

LENGTH = 50
TRIGGER = 12
RUN_BYTES = 3 << 20
TASK_BYTES = 1 << 20
SAMPLED = 16  # one in so many texts shows which smallest hashes are common
BROADCAST_BYTES = 64 << 20
_LAST_ID = np.iinfo(np.int64).max

_EXCHANGE = pa.schema([("part", pa.int32()), ("docs", pa.binary()), ("starts", pa.binary()), ("sizes", pa.binary()),
                       ("bytes", pa.binary()), ("raw", pa.int32()), ("ends", pa.binary())])
_EXCHANGE_SQL = "part int, docs binary, starts binary, sizes binary, bytes binary, raw int, ends binary"


def phrases(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Cut a run of texts: number of the text, start and end of each phrase, and its smallest hash."""
    windows = len(data) - length + 1
    if windows <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    short = np.zeros(len(data) - TRIGGER + 1, np.uint64)
    for half in (0, TRIGGER // 2):
        packed = np.zeros(len(short), np.uint64)
        for k in range(TRIGGER // 2):
            packed |= data[half + k:half + k + len(short)].astype(np.uint64) << np.uint64(8 * k)
        short = mix(short + packed + np.uint64(half + 1))
    span, reach = length - TRIGGER + 1, 1
    lowest = short
    while reach < span:  # smallest of 1, 2, 4, ... and at last of all hashes in a string
        step = min(reach, span - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:windows]
    inside = np.arange(windows) + length <= offsets[1:][text]
    change = np.ones(windows, bool)
    change[1:] = (lowest[1:] != lowest[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(change & inside)
    closes = np.flatnonzero(inside & np.append(change[1:] | ~inside[1:], True))
    return text[starts], starts, closes + length, lowest[starts]


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    return data[np.repeat((starts - ends + sizes).astype(np.int32), sizes) + np.arange(sizes.sum(), dtype=np.int32)]


def _held_earlier(content: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same content."""
    order = np.lexsort((docs, content))
    new = np.append(True, content[order][1:] != content[order][:-1])
    earliest = np.empty(len(docs), np.int64)
    earliest[order] = docs[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    return docs > earliest


def common_triggers(texts: DataFrame, length: int, most_bytes: int) -> np.ndarray:
    """Smallest hashes whose different phrases have more than about ``most_bytes`` in all texts, judged by a sample."""

    def measure(batches):
        for batch in batches:
            for _, data, offsets in text_runs(batch.column("text"), RUN_BYTES):
                _, starts, ends, trigger = phrases(data, offsets, length)
                if len(starts):
                    one = np.unique(span_hashes(rolling_sums(data), starts, ends), return_index=True)[1]
                    found, place = np.unique(trigger[one], return_inverse=True)
                    size = np.bincount(place, (ends - starts)[one]).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(size)], ["trigger", "size"])

    sample = texts.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(SAMPLED)) == 0).select("text")
    sizes = sample.mapInArrow(measure, "trigger long, size long").groupBy("trigger").agg(F.sum("size").alias("size"))
    found = sizes.where(F.col("size") * SAMPLED > most_bytes).select("trigger").toPandas()
    return found["trigger"].to_numpy(np.int64).view(np.uint64)


def _cut(batches, parts: int, length: int, common: np.ndarray):
    """Phrases packed by part; spans that a document of the same run repeats have part -1.

    Phrases whose smallest hash is in ``common`` are cut into their strings of ``length`` bytes.
    """
    for batch in batches:
        ids = batch.column("doc_id").cast(pa.int64()).fill_null(_LAST_ID).to_numpy()
        for first, data, offsets in text_runs(batch.column("text"), RUN_BYTES):
            text, starts, ends, trigger = phrases(data, offsets, length)
            if not len(text):
                continue
            sums = rolling_sums(data)
            later = _held_earlier(span_hashes(sums, starts, ends), ids[first + text])
            part = np.where(later, -1, (trigger % np.uint64(parts)).astype(np.int64))
            split = np.isin(trigger, common) & ~later
            if split.any():
                count = (ends - starts)[split] - length + 1
                begin = np.repeat(starts[split] - np.cumsum(count) + count, count) + np.arange(count.sum())
                owner, string = np.repeat(text[split], count), span_hashes(sums, begin, begin + length)
                dealt = np.where(_held_earlier(string, ids[first + owner]), -1, (mix(string) % np.uint64(parts)).astype(np.int64))
                text, starts, ends, part = (np.append(whole[~split], single) for whole, single in (
                    (text, owner), (starts, begin), (ends, begin + length), (part, dealt)))
            docs, places = ids[first + text], starts - offsets[text]
            order = np.lexsort((places, docs, part))
            part, docs, places, sizes = part[order], docs[order], places[order], (ends - starts)[order]
            cuts = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part))
            rows = []
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if part[a] < 0:
                    rows.append((-1, docs[a:b].tobytes(), places[a:b].astype(np.int32).tobytes(), None, None, 0,
                                 (places[a:b] + sizes[a:b]).astype(np.int32).tobytes()))
                else:
                    raw = _gather(data, starts[order[a:b]], sizes[a:b]).tobytes()
                    numbers = [pa.compress(np.diff(x[a:b], prepend=0).tobytes(), "zstd", asbytes=True) for x in (docs, places)]
                    rows.append((int(part[a]), *numbers, sizes[a:b].astype(np.int32).tobytes(),
                                 pa.compress(raw, "zstd", asbytes=True), len(raw), None))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _EXCHANGE)], schema=_EXCHANGE)


def repeated_windows(data: np.ndarray, docs: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which strings data[start:start + length] an earlier document holds; ``docs`` must ascend."""
    found = np.zeros(len(starts), bool)
    hashes = span_hashes(rolling_sums(data), starts, starts + length)
    order = np.argsort(hashes, kind="stable")
    while len(order):
        new = np.append(True, hashes[order][1:] != hashes[order][:-1])
        first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        later = order != first
        order, first = order[later], first[later]
        same = np.ones(len(order), bool)  # equal hashes are checked byte by byte
        for k in range(length):
            same &= data[starts[order] + k] == data[starts[first] + k]
        found[order[same]] = docs[order[same]] > docs[first[same]]
        order = order[~same]
    return found


def _settle(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans repeated from earlier documents, among the phrases of one part."""
    if group["part"].iloc[0] < 0:
        docs, starts, ends = (np.frombuffer(b"".join(group[c]), t) for c, t in
                              (("docs", np.int64), ("starts", np.int32), ("ends", np.int32)))
        return pd.DataFrame({"doc_id": docs, "start": starts, "end": ends})
    sizes = [np.frombuffer(s, np.int32) for s in group["sizes"]]
    docs, places = (np.concatenate([np.cumsum(np.frombuffer(pa.decompress(x, len(s) * 8, "zstd"), np.int64))
                                    for x, s in zip(group[c], sizes)]) for c in ("docs", "starts"))
    data = np.frombuffer(b"".join(pa.decompress(x, n, "zstd", asbytes=True)
                                  for x, n in zip(group["bytes"], group["raw"])), np.uint8)
    sizes = np.concatenate(sizes).astype(np.int64)
    offsets = np.cumsum(sizes) - sizes
    order = np.lexsort((places, docs))
    docs, places, sizes, offsets = docs[order], places[order], sizes[order], offsets[order]
    count = sizes - length + 1
    phrase = np.repeat(np.arange(len(docs)), count)
    within = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count)
    hit = np.flatnonzero(repeated_windows(data, docs[phrase], offsets[phrase] + within, length))
    owner, place = docs[phrase[hit]], places[phrase[hit]] + within[hit]
    new = np.ones(len(hit), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)
    last = np.append(new[1:], True)[:len(hit)]
    return pd.DataFrame({"doc_id": owner[new], "start": place[new].astype(np.int32),
                         "end": (place[last] + length).astype(np.int32)})


def _merge(batches):
    """One row per document with its maximal runs, as the bytes of 32-bit pairs."""
    for batch in batches:
        runs = []
        for spans in batch.column("spans"):
            values = spans.values
            start, end = (values.field(k).to_numpy() for k in (0, 1))
            reach = np.maximum.accumulate(end)
            new = np.append(True, start[1:] > reach[:-1])
            runs.append(np.stack([start[new], reach[np.append(new[1:], True)]], 1).astype(np.int32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, pa.binary())], ["doc_id", "runs"])


def repeated_runs(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """The bytes of each ``text`` that lie in a string of ``length`` bytes an earlier document also holds.

    Earlier means a smaller ``doc_id``; null ids come last. An id stands for one text: rows may repeat both, not
    one. Returns ``doc_id`` and ``runs`` (start and end byte of each maximal run, as 32-bit
    pairs) for documents that have any. Null, empty and shorter texts have none.
    """
    texts = documents.select("doc_id", "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, total // TASK_BYTES)
    common = common_triggers(texts, length, TASK_BYTES)
    cut = texts.mapInArrow(lambda batches: _cut(batches, parts, length, common), _EXCHANGE_SQL)
    # Settled spans need no meeting, so they are spread.
    dealt = cut.withColumn("task", F.when(F.col("part") < 0, -1 - F.pmod(F.xxhash64("docs"), F.lit(parts)))
                           .otherwise(F.col("part").cast("long")))
    settled = dealt.groupBy("task").applyInPandas(lambda group: _settle(group, length), "doc_id long, start int, end int")
    spans = settled.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    return spans.mapInArrow(_merge, "doc_id long, runs binary")


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes of ``text`` that remain.

    See ``repeated_runs`` for what goes. A cut may fall inside a character, so ``kept`` is binary.
    """
    runs = stored(repeated_runs(documents, length))
    size = runs.agg(F.sum(F.octet_length("runs") + 16)).first()[0] or 0
    runs = runs.withColumnRenamed("doc_id", "run_id")
    joined = documents.select("doc_id", "text").join(
        F.broadcast(runs) if size <= BROADCAST_BYTES else runs,
        F.coalesce("doc_id", F.lit(int(_LAST_ID))) == F.col("run_id"), "left").drop("run_id")

    def remove(batches):
        for batch in batches:
            columns = [[], [], [], []]
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                text = (text.as_py() or "").encode()
                pairs = np.frombuffer(runs.as_py() or b"", np.int32).reshape(-1, 2).tolist()
                edges = [0, *(x for pair in pairs for x in pair), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                for column, value in zip(columns, (len(text), len(text) - len(kept), len(pairs), kept)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
