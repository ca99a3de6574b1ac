"""Relational sources: a database query, or SQL over the catalog's views.

:func:`jdbc_scan` reads a query from any JDBC database in parallel: one
bounds query finds the key range, then ``num_partitions`` tasks each read
one slice of it, so no single connection streams the whole result.
:func:`catalog_sql_scan` runs the same kind of SQL on Spark over the
catalog tables registered as temporary views, partitioned on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.catalog import Catalog

# The training query of the catalog: cohort movies with their base columns
# (budget and revenue above 50,000, released, more than 100 votes, released
# after 2000-01-01), in Spark SQL over the catalog views.
TRAINING_MOVIES_SQL = """
SELECT movie_id, title, release_date, runtime, original_language, budget, revenue, popularity, vote_average
FROM movies
WHERE budget > 50000 AND revenue > 50000 AND status = 'Released' AND vote_count > 100
  AND release_date > DATE '2000-01-01'
"""


def jdbc_scan(spark: SparkSession, url: str, query: str, key: str, num_partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``query`` over JDBC, split into key ranges; errors propagate."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM ({query}) q) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, f"({query}) q", properties=props)
    return spark.read.jdbc(url, f"({query}) q", column=key, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions, properties=props)


def register_views(catalog: Catalog) -> None:
    for name, df in catalog.tables().items():
        df.createOrReplaceTempView(name)


def catalog_sql_scan(spark: SparkSession, catalog: Catalog, query: str, key: str,
                     num_partitions: int | None = None) -> DataFrame:
    """Run ``query`` over the catalog views and hash-partition the result on ``key``."""
    register_views(catalog)
    result = spark.sql(query)
    return result.repartition(num_partitions, key) if num_partitions else result.repartition(key)
