"""marquee: a film catalog analytics engine on Apache Spark.

Landed web-API responses and CSV exports of a film catalog are normalised into
ten typed catalog tables, kept current with keyed inserts and updates, queried
for search and ranking, and turned into features for MLlib regression models
that predict revenue, popularity and audience rating.

Every job is a DataFrame plan: parsing, keyed merges and feature work run on
the executors, and only small fitted state (vocabularies, scaling statistics,
model coefficients) ever reaches the driver.
"""

__version__ = "0.1.0"
