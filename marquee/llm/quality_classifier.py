"""Quality classifier: averaged subword vectors with a softmax on top.

A text is the mean of the learned vectors of its hashed words, of its character n-grams
(of 3 to 5 UTF-8 bytes) and of a mark for each word that repeats the one before it; two softmax outputs give the chance that it is good. The
vectors are trained by stochastic gradient descent in NumPy on a bounded sample of
labelled texts. As the outputs are linear in the mean, scoring needs just one number
per bucket, so a fitted model is a fixed 1 MB table and scoring is one pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import gram_codes, rolling_sums, segment_sums, span_hashes, text_runs, word_spans

BITS = 18
GRAM_SIZES = (3, 4, 5)
# The bucket that every word equal to the word before it also falls into.
REPEATED = 0
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class QualityModel:
    """``weights``: what each bucket adds to the log-odds of a text; ``bias``: those of no text."""

    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, offsets: np.ndarray):
    """Per kind of feature: buckets, and the first and last feature of each text."""
    starts, ends, words = word_spans(data, offsets)
    hashed = span_hashes(rolling_sums(data), starts, ends) >> np.uint64(64 - BITS)
    yield hashed.astype(np.int32), words[:-1], words[1:]
    same = np.append(False, hashed[1:] == hashed[:-1])[:len(hashed)]
    same[words[:-1][words[:-1] < len(hashed)]] = False  # first words have none before them in their text
    repeated = np.flatnonzero(same)
    yield np.full(len(repeated), REPEATED, np.int32), *np.searchsorted(repeated, [words[:-1], words[1:]])
    for size in GRAM_SIZES:
        yield gram_codes(data, size, BITS), offsets[:-1], np.maximum(offsets[1:] - size + 1, offsets[:-1])


def _sample_features(batches):
    for batch in batches:
        rows = []
        for first, data, offsets in text_runs(batch.column("text")):
            kinds = list(_features(data, offsets))
            for k in range(len(offsets) - 1):
                buckets, counts = np.unique(np.concatenate([c[a[k]:b[k]] for c, a, b in kinds]), return_counts=True)
                rows.append((buckets.astype(np.int32).tobytes(), counts.astype(np.float32).tobytes(),
                             batch.column("label")[first + k].as_py()))
        if rows:
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["buckets", "counts", "label"]),
                                             schema=pa.schema([("buckets", pa.binary()), ("counts", pa.binary()),
                                                               ("label", pa.int32())]))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], dim: int = 8, epochs: int = 5,
          rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Stochastic gradient descent over (buckets, counts, label) examples.

    Steps are divided by the squared norm of a text's averaging weights, so that long and
    short texts move their mean vector equally. Without examples every text scores 0.5.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / dim, 1 / dim, (1 << BITS, dim)).astype(np.float32)
    outputs = np.zeros((dim, 2), np.float32)
    bias = np.zeros(2, np.float32)
    steps, step = max(1, epochs * len(examples)), 0
    for _ in range(epochs):
        for k in random.permutation(len(examples)):
            buckets, counts, label = examples[k]
            now = np.float32(rate * (1 - step / steps))
            step += 1
            logits = bias.copy()
            if len(buckets):
                share = counts / counts.sum()
                hidden = share @ vectors[buckets]
                logits += hidden @ outputs
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            bias -= now * error / 10
            if len(buckets):
                back = outputs @ error
                outputs -= now * np.outer(hidden, error)
                vectors[buckets] -= np.outer(share * (now / (share @ share)), back)
    return QualityModel((vectors @ (outputs[:, 1] - outputs[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on ``documents`` (doc_id, text) joined to ``labels`` (doc_id, quality 0 or 1).

    At most ``sample_rows`` labelled ids are used, picked by a hash of the id; a larger sample
    costs driver memory and time in proportion. Rows with a null label or id are left out. Of an
    id labelled twice the lower label counts. Null texts count as empty.
    """
    sample = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
            .mapInArrow(_sample_features, "buckets binary, counts binary, label int").collect())
    rows.sort(key=lambda r: (crc32(r.buckets), crc32(r.counts), r.label))  # the same order in every run
    return train([(np.frombuffer(r.buckets, np.int32), np.frombuffer(r.counts, np.float32), r.label) for r in rows])


def score_quality(documents: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Add the chance (0 to 1) that each whole ``text`` is good; replaces a column of that name.

    Null and empty texts get the score of no evidence, the model's bias. Other columns are kept.
    """
    documents = documents.drop(column)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        model = shared.value
        for batch in batches:
            odds = np.empty(batch.num_rows)
            for first, data, offsets in text_runs(batch.column("text")):
                total = np.zeros(len(offsets) - 1)
                count = np.zeros(len(offsets) - 1)
                for buckets, starts, ends in _features(data, offsets):
                    total += segment_sums(model.weights[buckets], starts, ends)
                    count += ends - starts
                odds[first:first + len(total)] = model.bias + total / np.maximum(count, 1)
            yield batch.append_column(column, pa.array(1 / (1 + np.exp(-odds.clip(-500, 500)))))

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema] + [f"`{column}` double"])
    return documents.mapInArrow(score, schema)
