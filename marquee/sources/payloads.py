"""Parsing and validating landed response bodies.

A detail body is usable when it parses as one complete JSON object whose
``id`` is a non-null integer. Error bodies (``{"ok": false, ...}``) lack an
id, and truncated text fails to parse; both are quarantined with a reason
and never reach a catalog table. Exact duplicate deliveries share a
``request_id`` and count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import ID_ONLY
from marquee.sources.landing import DETAIL_SUBJECTS, Landing, kind_of


def body_id(body: Column) -> Column:
    """The integer ``id`` of a body; NULL for truncated text or error bodies.

    The body is parsed as the only element of an array: text after the object, or a
    second object, then does not parse or gives another element.
    """
    return F.when(is_object(body), F.from_json(body, ID_ONLY).getField("id"))


def is_object(body: Column) -> Column:
    """Whether a body is one complete JSON object."""
    whole = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(ID_ONLY))
    return F.coalesce((F.size(whole) == 1) & body.rlike(r"^\s*\{"), F.lit(False))


def reject_reason(body: Column) -> Column:
    """Why a body is unusable: ``unparseable`` or ``no_id``; NULL when usable."""
    return (F.when(~is_object(body), F.lit("unparseable"))
            .when(body_id(body).isNull(), F.lit("no_id")))


def valid_responses(responses: DataFrame) -> DataFrame:
    """Rows whose body is usable, with the parsed ``body_id`` added."""
    return responses.withColumn("body_id", body_id(F.col("body"))).where(F.col("body_id").isNotNull())


def detail_rows(landing: Landing) -> DataFrame:
    """All six detail tables as (kind, request_id, subject_id, fetched_at, landed_at, body)."""
    frames = [
        landing.table(table).select(
            F.lit(kind_of(table)).alias("kind"), "request_id",
            F.col(subject).alias("subject_id"), "fetched_at", "landed_at", "body")
        for table, subject in DETAIL_SUBJECTS.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def payload_scan(landing: Landing) -> DataFrame:
    """One row per distinct (kind, request_id) with a usable body.

    Copies of a delivery are identical, so the de-duplication keeps any one;
    it runs after the parse on narrow rows, so bodies never cross a shuffle.
    """
    rows = detail_rows(landing).withColumn("body_id", body_id(F.col("body")))
    return (rows.where(F.col("body_id").isNotNull())
            .select("kind", "request_id", "subject_id", "body_id", "fetched_at", "landed_at")
            .dropDuplicates(["kind", "request_id"]))


def payload_rejects(landing: Landing) -> DataFrame:
    """One row per distinct (kind, request_id) whose body is unusable, with the reason."""
    rows = detail_rows(landing).withColumn("reason", reject_reason(F.col("body")))
    return (rows.where(F.col("reason").isNotNull())
            .select("kind", "request_id", "subject_id", "reason")
            .dropDuplicates(["kind", "request_id"]))


def quarantine_summary(landing: Landing, rejects: DataFrame) -> DataFrame:
    """Rejected responses per kind, reason and day of landing, for the rows of a quarantine table."""
    days = (detail_rows(landing).groupBy("kind", "request_id")
            .agg(F.min(F.to_date("landed_at")).alias("landing_day")))
    return (rejects.join(days, ["kind", "request_id"]).groupBy("kind", "reason", "landing_day")
            .agg(F.count(F.lit(1)).alias("responses")))


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Write rejected responses to a quarantine table partitioned by kind."""
    rejects.write.mode("overwrite").partitionBy("kind").parquet(path)
