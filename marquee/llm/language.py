"""Language identification as a mixture: how much of each language a text holds.

Each known language has a smoothed distribution over hashed byte n-grams. For one text,
expectation-maximisation finds the proportions in which the languages explain its n-grams
best. Languages enter its set one at a time, the most present first, as long as each raises
the log-likelihood by more than a penalty; the largest share in the final set names the text.
The model is a table of languages x buckets, and labelling is one pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import gram_codes, text_runs

GRAM = 4
BITS = 15
SAMPLE_PER_LANGUAGE = 2000
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``chances[bucket, k]``: how often ``languages[k]`` uses the n-grams of a bucket."""

    languages: list[str]
    chances: np.ndarray


def fit_languages(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Count n-grams per language over ``documents`` (doc_id, text, lang).

    Of a language with more texts, a share chosen by hash is read, about ``per_language``
    texts; copies under other ids are chosen one by one. Rows with a null text or lang are left out. The counts come to the driver: one
    table of 2**15 numbers per language, whatever the number of texts.
    """
    known = documents.select("doc_id", "text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    share = F.broadcast(known.groupBy("lang").agg((F.lit(per_language) / F.count("*")).alias("share")))
    picked = (known.join(share, "lang").where(F.abs(F.xxhash64("doc_id", "text") % 1_000_000) < F.col("share") * 1_000_000)
              .select("text", "lang"))

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column("lang").to_pylist()
            for first, data, offsets in text_runs(batch.column("text")):
                codes = gram_codes(data, GRAM, BITS)
                for k in range(len(offsets) - 1):
                    total = totals.setdefault(languages[first + k], np.zeros(1 << BITS, np.int64))
                    total += np.bincount(codes[offsets[k]:max(offsets[k], offsets[k + 1] - GRAM + 1)],
                                         minlength=1 << BITS)
        for language, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(total[seen])],
                ["lang", "bucket", "n"])

    rows = (picked.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.full((1 << BITS, len(languages)), 0.5)
    for k, language in enumerate(languages):
        of = rows[rows["lang"] == language]
        counts[of["bucket"], k] += of["n"]
    return LanguageModel(languages, (counts / counts.sum(axis=0)).astype(np.float32))


def _proportions(chances: np.ndarray, weights: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
    """Mixture proportions by expectation-maximisation, and the log-likelihood they reach."""
    total = weights.sum()
    shares = np.full(chances.shape[1], 1 / chances.shape[1], np.float32)
    for _ in range(rounds):
        shares = shares * ((weights / (chances @ shares)) @ chances) / total
    return shares, float(weights @ np.log(chances @ shares))


def _languages_of(codes: np.ndarray, model: LanguageModel, rounds: int, penalty: float) -> tuple[int, float]:
    """The main language of a text's n-grams, and its share in the best language set."""
    if len(codes) > 1 << BITS:  # long texts: every bucket once, with its count
        counts = np.bincount(codes, minlength=1 << BITS)
        codes = np.flatnonzero(counts)
        weights = counts[codes].astype(np.float32)
    else:
        weights = np.ones(len(codes), np.float32)
    chances = model.chances[codes]
    shares, _ = _proportions(chances, weights, rounds)
    order = np.argsort(-shares, kind="stable")
    best, best_shares, reached = order[:1], np.ones(1, np.float32), float(weights @ np.log(chances[:, order[0]]))
    for size in range(2, len(order) + 1):
        shares, likelihood = _proportions(chances[:, order[:size]], weights, rounds)
        if likelihood - reached <= penalty * weights.sum():
            break
        best, best_shares, reached = order[:size], shares, likelihood
    top = int(np.argmax(best_shares))
    return int(best[top]), min(1.0, float(best_shares[top]))


def identify_language(documents: DataFrame, model: LanguageModel, rounds: int = 8, penalty: float = 0.02) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its share of the text, 0 to 1) for each whole ``text``.

    ``penalty`` is the gain in log-likelihood per n-gram that a further language must bring.
    A text that is null or has no letter, or a model without languages, gives ``und`` and 0.
    Existing columns of these names are replaced, all others kept.
    """
    documents = documents.drop("lang_pred", "score")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches):
        model = shared.value
        for batch in batches:
            names, scores = [], []
            texts = batch.column("text")
            for first, data, offsets in text_runs(texts):
                codes = gram_codes(data, GRAM, BITS)
                for k in range(len(offsets) - 1):
                    text = texts[first + k].as_py() or ""
                    if not model.languages or not any(map(str.isalpha, text)):
                        names.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    own = codes[offsets[k]:max(offsets[k], offsets[k + 1] - GRAM + 1)]
                    if not len(own):  # a text shorter than an n-gram is read with spaces behind it
                        own = gram_codes(np.frombuffer(text.encode().ljust(GRAM), np.uint8), GRAM, BITS)
                    best, share = _languages_of(own, model, rounds, penalty)
                    names.append(model.languages[best])
                    scores.append(share)
            yield (batch.append_column("lang_pred", pa.array(names, pa.string()))
                   .append_column("score", pa.array(scores, pa.float64())))

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema]
                       + ["lang_pred string", "score double"])
    return documents.mapInArrow(identify, schema)
