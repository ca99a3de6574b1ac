"""Literal, case-insensitive substring matching as an equi-join.

Matching free text against every title is a theta join. To keep it an
equi-join that partitions and scales, titles are indexed by their character
n-grams, and each search is routed through the rarest n-gram it needs: only
titles holding that gram are candidates, and the exact ``contains`` test runs
on those candidates alone. No pattern syntax is involved, so ``%``, ``_`` and
quotes are plain characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def folded(text: Column) -> Column:
    """Unicode lower case, the only normalisation applied before matching."""
    return F.lower(text)


def grams(text: Column, size: int) -> Column:
    """Distinct substrings of ``size`` characters (the whole text when shorter)."""
    n = F.length(text)
    return F.when(n <= size, F.array(text)).otherwise(
        F.array_distinct(F.transform(F.sequence(F.lit(1), n - size + 1), lambda i: F.substring(text, i, size)))
    )


def title_grams(titles: DataFrame, key: str, text: str) -> DataFrame:
    """(key, gram) for every gram of every folded title.

    Titles shorter than the gram size emit their whole text, and every title
    also emits its 1- and 2-character substrings, so searches shorter than
    the gram size can be routed too.
    """
    t = folded(F.col(text))
    all_grams = F.array_distinct(F.flatten(F.array(grams(t, 1), grams(t, 2), grams(t, GRAM))))
    return (titles.where(F.col(text).isNotNull())
            .select(key, F.explode(all_grams).alias("gram"))
            .where(F.length("gram") > 0))


def needle_grams(needle: Column) -> Column:
    """The grams a title must contain to contain ``needle`` (already folded)."""
    n = F.length(needle)
    return F.when(n < GRAM, F.array(needle)).otherwise(grams(needle, GRAM))


def route_needles(needles: DataFrame, qkey: str, gram_col: str, index: DataFrame) -> DataFrame:
    """Pick, per search, its rarest gram in the title index.

    ``needles`` has one row per (search, required gram). A gram missing from
    every title gets frequency 0, which correctly routes the search to no
    candidates. Returns (search key, gram).
    """
    freq = index.groupBy("gram").agg(F.count(F.lit(1)).alias("freq"))
    scored = (needles.join(freq, needles[gram_col] == freq["gram"], "left")
              .select(qkey, F.col(gram_col).alias("gram"), F.coalesce("freq", F.lit(0)).alias("freq")))
    best = scored.groupBy(qkey).agg(F.min(F.struct("freq", "gram")).alias("best"))
    return best.select(qkey, F.col("best.gram").alias("gram"))


def first_holders(needles: DataFrame, titles: DataFrame, key: str, text: str) -> DataFrame:
    """(needle, key): the lowest key among the titles that hold each ``needle`` (already folded, not empty).

    A title is cut, wherever a needle's first ``GRAM`` characters stand in it, to the lengths of the needles that
    begin so. The lowest key per cut is kept in every task, so a phrase that most titles hold costs no more than a rare one.
    """
    lengths = (needles.groupBy(F.substring("needle", 1, GRAM).alias("start"))
               .agg(F.collect_set(F.length("needle")).alias("lengths")))
    rest = F.col("rest")
    found = (titles.select(key, folded(F.col(text)).alias("text")).where(F.length("text") > 0)
             .select(key, F.explode(F.transform(F.sequence(F.lit(1), F.length("text")), lambda i: F.substring("text", i, F.length("text"))))
                     .alias("rest"))
             .select(key, "rest", F.explode(F.array_distinct(F.transform(
                 F.array(*[F.lit(n) for n in range(1, GRAM + 1)]), lambda n: F.substring(rest, F.lit(1), n)))).alias("start"))
             .join(lengths, "start")
             .select(key, "rest", F.explode("lengths").alias("length")).where(F.length("rest") >= F.col("length"))
             .groupBy(F.substring("rest", F.lit(1), F.col("length")).alias("needle")).agg(F.min(key).alias(key)))
    return found.join(needles.distinct(), "needle", "left_semi")
