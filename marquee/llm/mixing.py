"""Mixing sources to target weights by Sainte-Laguë apportionment.

Documents are dealt to shards by a seeded hash of their id, those of a small source to few shards. Within a shard, each source's
documents form a stream in hash order, cut into equal blocks of words. The shard's blocks are
apportioned among the sources by the highest quotients target / (2 * blocks + 1), which gives
each source a whole number of blocks. The mix takes that many from the source's stream, from
its seeded start and round again if they are more than it has. So documents stay whole but for
one cut per source and shard, and every shard alone has the mix's proportions.

Everything is native SQL over narrow rows; texts are read once, to count words. A source that
holds most of the rows is spread over all shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import joinable, stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 16
SHARD_ROWS = 2000
CELL_ROWS = 100
MOST_REPEATS = 3
# Columns that stand beside those of the documents for a while.
SIZE, TAKEN, REPEAT, NUMBER = "_mix_size", "_mix_taken", "_mix_repeat", "_mix_number"


def count_words(text: Column) -> Column:
    """The number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weight: Column, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words to take per source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source with its ``source_size``. All words together are shared by
    ``weight``, an expression over ``position`` (the source's place from 0, by code point, null last). No source
    gets more than ``most_repeats`` times its size; what is over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    shares = (sizes.withColumn("position", F.row_number().over(by_name) - 1).withColumn("weight", weight.cast("double"))
              .withColumn("most", F.lit(float(most_repeats)) * F.col("source_size")))
    # Sources fill up in the order of most / weight; later levels are lower than that of the first source with room to spare.
    order = Window.orderBy(F.col("most") / F.col("weight"), "position")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    levels = (shares.withColumn("level", level)
              .withColumn("open", F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level")))
              .withColumn("level", F.max("open").over(everything)))
    target = F.when(F.col("level").isNull(), F.col("most")).otherwise(
        F.least("most", F.col("level") * F.col("weight")))
    return levels.select("source", "source_size", target.alias("target"))


def block_quotas(cells: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Whole blocks per source in each shard, by Sainte-Laguë.

    ``cells`` has ``shard``, ``source`` and ``votes``, the words wanted there. A shard gets its wanted
    words in blocks, rounded. Rounding every source's share gives the apportionment of nearly that
    many blocks; the few missing go to the highest next quotients, the few too many are taken from
    the lowest last ones.
    """
    shard = Window.partitionBy("shard")
    rounded = (cells.withColumn("blocks", F.floor(F.col("votes") / block_words + 0.5))
               .withColumn("missing", F.round(F.sum("votes").over(shard) / block_words).cast("long")
                           - F.sum("blocks").over(shard)))
    # Seats that may still change: the next ones upwards, or the last ones downwards.
    steps = F.when(F.col("missing") > 0, F.sequence(F.lit(1).cast("long"), F.col("missing"))).when(
        (F.col("missing") < 0) & (F.col("blocks") > 0),
        F.sequence(F.lit(1).cast("long"), F.least(-F.col("missing"), F.col("blocks"))))
    seats = (rounded.where("missing <> 0").withColumn("step", F.explode(steps))
             .withColumn("quotient", F.col("votes") / F.when(F.col("missing") > 0, 2 * (F.col("blocks") + F.col("step")) - 1)
                         .otherwise(2 * (F.col("blocks") - F.col("step")) + 1)))
    ranked = seats.withColumn("place", F.row_number().over(
        shard.orderBy(-F.signum("missing") * F.col("quotient"), F.col("source").asc_nulls_last(), "step")))
    changes = (ranked.where(F.col("place") <= F.abs("missing")).groupBy("shard", "source")
               .agg(F.sum(F.signum("missing")).cast("long").alias("change")))
    joined = rounded.alias("r").join(changes.alias("c"), F.expr("r.shard = c.shard AND r.source <=> c.source"), "left")
    return joined.select("r.shard", "r.source", (F.col("blocks") + F.coalesce("change", F.lit(0))).alias("blocks"))


def mix_sources(documents: DataFrame, weight: Column | None = None, seed: int = 11) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (of its source) and
    ``taken`` (words taken, repeats counted), one row per row of ``documents`` (doc_id, text,
    source). ``weight`` is an expression over ``position``, see ``source_targets``; by default 1, 2, 3, repeating.
    Null texts have size 0, null sources form one source, and rows that repeat an id are documents
    of their own. Reruns with one ``seed`` agree.
    """
    weight = F.col("position") % 3 + 1 if weight is None else weight
    sized = stored(documents.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    totals = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")))
    shards = max(1, sized.count() // SHARD_ROWS)
    # A source is dealt to as many shards as it can fill, so that blocks are not rounded for a few documents each time.
    spread = F.greatest(F.lit(1), F.least(F.lit(shards), F.expr(f"documents div {CELL_ROWS}")))
    dealt = (sized.alias("d").join(totals.alias("t"), F.expr("d.source <=> t.source"))
             .select("doc_id", "d.source", "size", spread.alias("spread"), F.xxhash64(F.lit(seed), "doc_id").alias("draw"))
             .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "source") % shards + F.pmod(F.xxhash64("draw"), F.col("spread")), F.lit(shards)))
             .drop("spread"))
    targets = source_targets(totals.drop("documents"), weight)
    in_cell = dealt.groupBy("shard", "source").agg(F.sum("size").alias("cell_size"))
    cells = (in_cell.alias("k").join(targets.alias("t"), F.expr("k.source <=> t.source"))
             .select("k.shard", "k.source", "cell_size", "source_size", "target",
                     F.when(F.col("source_size") > 0, F.col("target") * F.col("cell_size") / F.col("source_size"))
                     .otherwise(0.0).alias("votes")))
    quotas = (cells.alias("k").join(block_quotas(cells).alias("q"), F.expr("k.shard = q.shard AND k.source <=> q.source"))
              .select("k.shard", "k.source", "cell_size", "source_size", "target",
                      F.least(F.col("blocks") * BLOCK_WORDS, MOST_REPEATS * F.col("cell_size")).alias("words")))
    stream = (Window.partitionBy("shard", "source").orderBy("draw", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = dealt.withColumn("end", F.sum("size").over(stream))
    over = F.col("words") - F.expr("words div greatest(cell_size, 1)") * F.col("cell_size")
    taken = (F.expr("words div greatest(cell_size, 1)") * F.col("size")
             + F.greatest(F.lit(0), F.least(F.col("end"), over) - (F.col("end") - F.col("size"))))
    return (placed.alias("d").join(quotas.alias("q"), F.expr("d.shard = q.shard AND d.source <=> q.source"))
            .select("doc_id", "d.source", "size", "source_size", "target", taken.cast("long").alias("taken")))


def _count_shared(documents: DataFrame, mixed: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` with ``size`` and ``taken``, for rows without an id of their own.

    Rows with the same id, source and size may swap their counts, so both sides are numbered and matched by number.
    """
    same = Window.partitionBy("doc_id", "source", SIZE)
    of = lambda rows: rows.alias("r").join(ids.alias("i"), F.expr("r.doc_id <=> i.doc_id"), "left_semi")
    rows = (of(documents).withColumn(SIZE, count_words(F.col("text")))
            .withColumn(NUMBER, F.row_number().over(same.orderBy(F.xxhash64("text")))))
    counts = (of(mixed).withColumnsRenamed({"size": SIZE, "taken": TAKEN})
              .withColumn(NUMBER, F.row_number().over(same.orderBy(TAKEN))).where(F.col(TAKEN) > 0))
    match = " AND ".join(f"d.{c} <=> c.{c}" for c in ("doc_id", "source", SIZE, NUMBER))
    return rows.alias("d").join(counts.alias("c"), F.expr(match)).select(
        *(F.col(f"d.`{c}`") for c in documents.columns), f"d.{SIZE}", f"c.{TAKEN}")


def take_words(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as taken, the last time cut after the words taken.

    ``mixed`` is the result of ``mix_sources`` over the same rows; documents of which nothing is
    taken do not appear. All columns of ``documents`` are kept.
    """
    mixed = stored(mixed.select("doc_id", "source", "size", "taken"))
    shared = stored(mixed.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select("doc_id"))
    alone = mixed.where("taken > 0 AND doc_id IS NOT NULL").select("doc_id", F.col("size").alias(SIZE), F.col("taken").alias(TAKEN))
    if shared.isEmpty():
        counted = documents.join(joinable(alone), "doc_id")
    else:
        counted = documents.join(joinable(stored(alone.join(shared, "doc_id", "left_anti"))), "doc_id").select(
            *documents.columns, SIZE, TAKEN).union(_count_shared(documents, mixed, joinable(shared)))
    repeats = F.sequence(F.lit(1), F.ceil(F.col(TAKEN) / F.col(SIZE)).cast("int"))
    left = F.col(TAKEN) - (F.col(REPEAT) - 1) * F.col(SIZE)
    chunks = F.regexp_extract_all("text", F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    text = F.when(left >= F.col(SIZE), F.col("text")).otherwise(
        F.array_join(F.slice(chunks, F.lit(1), left.cast("int")), ""))
    return (counted.withColumn(REPEAT, F.explode(repeats)).withColumn("text", text)
            .select(documents.columns))
