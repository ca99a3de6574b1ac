"""The text operators over a folder of tables, as ready-to-run queries.

Each function takes a session and the folder that holds ``documents``, ``labels``,
``embeddings`` and ``conversations`` as Parquet, and returns one row per document, match or conversation part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import pieces as P
from marquee.llm.alignment import TokenizerPair, align_tokens
from marquee.llm.chat import render_chats
from marquee.llm.jaccard_join import join_similar
from marquee.llm.language import fit_languages, identify_language
from marquee.llm.mixing import mix_sources
from marquee.llm.packing import default_tokenizer, pack_documents
from marquee.llm.pii import KINDS, add_personal_spans
from marquee.llm.quality_classifier import fit_quality, score_quality
from marquee.llm.quality_rules import judge_quality
from marquee.llm.repeated_text import remove_repeats
from marquee.llm.vector_search import top_k


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Whether a document is kept from training: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality, learned from labelled documents outside the held-out third."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(documents, _table(spark, folder, "labels").where(~held_out()))
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per document, whether it fails the basic limits on length and repetition, and whether it passes all rules."""
    judged = judge_quality(_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "failed")


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that is not the beginning of a longer one, as training text."""
    return render_chats(_table(spark, folder, "conversations"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 rows of highest inner product for every twentieth vector, on components in steps of 1/64."""
    wide = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("wide", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), wide.alias("wide"))
               .where(F.col("wide").isNotNull() & finite)
               .select("id", F.transform("wide", lambda x: F.floor(x * 64)).alias("vector")))
    return top_k(vectors, F.col("id") % 20 == 0).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document and its share, learned from documents outside the held-out third."""
    documents = _table(spark, folder, "documents")
    model = fit_languages(documents.where(~held_out()))
    return identify_language(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of each document, and whether decoding them gives its text back."""
    vocabulary = P.Vocabulary.load(P.default_vocabulary())
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    decoded = P.decode_pieces(P.encode_pieces(documents, vocabulary), vocabulary)
    return decoded.select("doc_id", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"), "pieces",
                          F.col("decoded").eqNullSafe(F.translate("text", P.MARK, " ")).alias("restored"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The places of personal data in each document: counts per kind, all spans, and a digest of the four basic kinds."""
    found = add_personal_spans(_table(spark, folder, "documents").select("doc_id", "text"))
    basic = list(KINDS[:4])
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of = lambda kinds: F.filter("personal", lambda s: s["kind"].isin(kinds))
    counts = [F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in basic]
    return found.select("doc_id", *counts,
                        F.sha2(listed(of(basic)), 256).alias("base_sha256"),
                        listed(F.col("personal")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of its source at weights 1, 2, 3, repeating, takes."""
    return mix_sources(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups: documents that share 85 percent of their four-word shingles, directly or in steps."""
    return join_similar(_table(spark, folder, "documents"), words=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that an earlier one holds."""
    return remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer match in each document."""
    aligned = align_tokens(_table(spark, folder, "documents"), TokenizerPair.load(), digest=True)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          F.col("groups").alias("groups_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in training windows of 4096, each beside related ones."""
    return pack_documents(_table(spark, folder, "documents"), default_tokenizer())
