"""Quality rules: a table of thresholds compiled into projections of native functions.

``RULES`` lists each measure with the range that good text keeps to. Measures are SQL
expressions over counts that are taken once per text; the verdict is one more expression, so
texts are judged in the scan's own tasks, without user functions and without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_SPACE = r"[\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"
WINDOW = 8
# The commonest function words of English, French, German and Spanish; they also count capitalised.
STOP_WORDS = """the of and to in a is that it for was on with as be at by this from are
de la le les et des en un une du est que qui dans pour sur au pas par avec
der die und den von zu das mit sich des auf ist im dem nicht ein eine als auch für
el los las y una se del con no su al lo como más o pero sus""".split()


STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")


@dataclass(frozen=True)
class Rule:
    """Good texts have ``least <= measure <= most``; a null bound does not bind."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


RULES = [
    Rule("words", "n_words", 20, None),
    Rule("word_length", "word_chars / n_words", 2, 15),
    Rule("symbol_ratio", "n_symbols / n_words", None, 0.1),
    Rule("stop_word_ratio", "n_stop_words / n_words", 0.02, None),
    Rule("repeated_line_ratio", "n_dup_lines / n_lines", None, 0.5),
    Rule("ellipsis_line_ratio", "n_ellipsis_lines / n_lines", None, 0.3),
    Rule("repeated_word_ratio", "n_repeat_words / n_words", None, 0.3),
]


def _repeated_words(frame: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words of ``words`` in a run of 8 words that occurs twice or more.

    Runs are compared by 64-bit hash. Only texts in which some hash repeats have their runs sorted.
    """
    # Hashes of 1, 2, 4 and then 8 words: each joins two of the step before.
    frame = frame.withColumn("run1", F.transform("words", lambda w: F.xxhash64(w)))
    for size in (1, 2, 4):
        count = F.greatest(F.size(f"run{size}") - size, F.lit(0))
        joined = F.zip_with(F.slice(f"run{size}", F.lit(1), count), F.slice(f"run{size}", F.lit(1 + size), count),
                            lambda left, right: F.xxhash64(left, right))
        frame = frame.withColumn(f"run{2 * size}", joined)
    frame = frame.withColumnRenamed("run8", "runs")
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    frame = frame.withColumn("sorted", F.when(repeats, F.sort_array(
        F.transform("runs", lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))))
    same = lambda run, k: F.get("sorted", k).getField("hash").eqNullSafe(run.getField("hash"))
    frame = frame.withColumn("starts", F.sort_array(F.transform(
        F.filter("sorted", lambda run, k: same(run, k - 1) | same(run, k + 1)), lambda run: run.getField("at"))))
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda total, start: F.struct(
            (total.getField("n") + F.least(F.lit(WINDOW), start - total.getField("last"))).alias("n"), start.alias("last")),
        lambda total: total.getField("n"))
    return frame.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def measure_text(documents: DataFrame) -> DataFrame:
    """Counts over each whole ``text``: one row per document with ``doc_id`` and the counts.

    Words are runs of anything but spaces, tabs and line ends; null and empty texts have zero of all.
    Where a column ``lang`` names a language without stop words here, ``n_stop_words`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_SPACE))
    lang = F.lower(F.regexp_extract("lang", "^[A-Za-z]*", 0)) if "lang" in documents.columns else F.lit(None)
    listed = F.coalesce(lang.isin(*STOP_WORD_LANGUAGES, ""), F.lit(True))
    frame = documents.select("doc_id", text.alias("text"), listed.alias("listed")).select(
        "doc_id", "text", "listed", F.array_remove(F.split(F.regexp_replace("text", LINE_SPACE, " "), " "), "").alias("words"),
        lines.alias("lines"))
    frame = _repeated_words(frame)
    stops = F.filter("words", lambda w: w.isin(STOP_WORDS + [word.capitalize() for word in STOP_WORDS]))
    return frame.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("lines", lambda line: line.rlike(r"(\.\.\.|…)\s*$"))).cast("long").alias("n_ellipsis_lines"),
        F.when(F.col("listed"), F.size(stops).cast("long")).alias("n_stop_words"))


def judge_quality(documents: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``measure_text`` with ``failed``, the names of the rules each text breaks, and ``kept``, whether it breaks none.

    A measure that cannot be taken (no words or lines, no stop words for the language) breaks nothing but the rule on words.
    """
    counts = measure_text(documents)
    broken = []
    for rule in rules:
        measure = F.expr(rule.measure.replace("/ n_words", "/ nullif(n_words, 0)").replace("/ n_lines", "/ nullif(n_lines, 0)"))
        outside = F.lit(False)
        if rule.least is not None:
            outside = outside | (measure < rule.least)
        if rule.most is not None:
            outside = outside | (measure > rule.most)
        broken.append(F.when(outside, F.lit(rule.name)))
    return counts.withColumn("failed", F.array_compact(F.array(*broken))).withColumn("kept", F.size("failed") == 0)
