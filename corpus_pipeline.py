"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes all that the stage before it kept. ``run`` writes every result as Parquet
in the session's shared folder and hands on the table it reads back. All stages but the last return the
columns of ``documents`` (doc_id, text, lang, source, n_chars); further columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.jaccard_join import similar_components
from marquee.llm.mixing import mix_sources, take_words
from marquee.llm.pieces import Vocabulary, default_vocabulary, encode_pieces
from marquee.llm.pii import add_personal_spans
from marquee.llm.quality_classifier import fit_quality, score_quality
from marquee.llm.storage import joinable, stored


def _recounted(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` counted anew from the changed text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the classifier, trained on the labelled ones, finds good."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return score_quality(docs, fit_quality(docs, labels), "_quality").where("_quality >= 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 percent of its five-word shingles."""
    others = joinable(stored(similar_components(docs).select("doc_id")))
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets."""
    return _recounted(add_personal_spans(docs, masked="text", column="_personal"), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut documents so that the sources have their target shares of all words."""
    return _recounted(take_words(docs, mix_sources(docs)), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each text, as training reads them."""
    return encode_pieces(docs.select("doc_id", "source", "text"), Vocabulary.load(default_vocabulary())).drop("text")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_to_weights),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``; returns the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
