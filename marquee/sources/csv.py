"""Headed CSV tables: read with a declared schema, overwrite, append.

Text is quoted with ``"`` and quotes inside text are doubled, so commas,
quotes and line breaks in overviews round-trip; readers use ``multiLine``.
NULL is written as an empty unquoted field and the empty string as ``""``.
A file may start with a UTF-8 byte-order mark.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.tables import absent

# Outer spaces are part of a text; Spark's writer would drop them by default.
SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
OPTIONS = {**SPACES, "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
           "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8"}
# A quoted empty field is read as this marker and turned back into "" for text
# columns, so that empty text and NULL stay distinct.
EMPTY_MARKER = "\u0001"
READ_OPTIONS = {**SPACES, "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE",
                "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8", "nullValue": "", "emptyValue": EMPTY_MARKER}


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV table with its declared schema; a leading BOM is dropped."""
    df = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    cols = []
    for i, f in enumerate(schema.fields):
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == EMPTY_MARKER, F.lit("")).otherwise(c)
            if i == 0:
                c = F.regexp_replace(c, "^\ufeff", "")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def overwrite_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV table at ``path``."""
    df.write.mode("overwrite").options(**OPTIONS).csv(path)


def _existing_columns(spark: SparkSession, path: str) -> list[str] | None:
    try:
        return spark.read.options(**READ_OPTIONS).csv(path).columns
    except AnalysisException as error:
        if absent(error):
            return None
        raise


def append_csv(df: DataFrame, path: str) -> None:
    """Create the table with a header, or append with columns aligned by name.

    Appending never removes duplicates. Columns missing from the batch are
    written as NULL.
    """
    columns = _existing_columns(df.sparkSession, path)
    if columns:
        df = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns])
    df.write.mode("append").options(**OPTIONS).csv(path)
