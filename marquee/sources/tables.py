"""Stored Parquet tables: ones that may not exist yet, and ones that are updated by key."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def absent(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written at the path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none; other failures are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if absent(error):
            return None
        raise


class KeyedTable:
    """A Parquet table dealt to buckets by a hash of its key; an update rewrites only the buckets it touches.

    Each update is a new folder ``version=<n>`` that holds the touched buckets; a bucket is read from
    the newest finished version that has it. Readers of older files are not disturbed, and an update that is
    stopped leaves the table as it was. One writer at a time. Choose ``buckets`` so that one bucket fits a task well.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, buckets: int = 16):
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path.rstrip("/"), schema, key, buckets

    def _folders(self) -> tuple[int, dict[int, str]]:
        """The next version, and per bucket the folder that holds its current rows."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        files = hadoop.Path(self.path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        listed = lambda pattern: [str(s.getPath()) for s in files.globStatus(hadoop.Path(f"{self.path}/{pattern}")) or []]
        number = lambda path, name: int(path.split(f"/{name}=")[1].split("/")[0])
        done = {number(path, "version") for path in listed("version=*/_SUCCESS")}
        current = {}
        for path in sorted(listed("version=*/bucket=*"), key=lambda p: number(p, "version")):
            if number(path, "version") in done:
                current[number(path, "bucket")] = path
        return max((number(path, "version") for path in listed("version=*")), default=-1) + 1, current

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def stored(self) -> bool:
        """Whether anything has been written yet."""
        return bool(self._folders()[1])

    def read(self, only: Collection[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        folders = [path for bucket, path in self._folders()[1].items() if only is None or bucket in only]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders).where(F.col(self.key).isNotNull())

    def replace(self, keys: DataFrame, rows: DataFrame) -> int:
        """Put ``rows`` in the place of all rows whose key is in ``keys``; returns how many buckets were rewritten.

        Both frames are read more than once. Keys without a row are removed.
        """
        keys = keys.select(self.key).where(F.col(self.key).isNotNull())
        rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema])
        touched = [r[0] for r in keys.unionAll(rows.select(self.key)).select(self._bucket()).distinct().collect()]
        if not touched and self.stored():
            return 0
        touched = touched or [0]  # a new table is written even if it is empty
        kept = self.read(touched).join(keys, self.key, "left_anti").select(*self.schema.names)
        # A row without a key marks each touched bucket, so that emptied ones are written too.
        marks = self.spark.createDataFrame([(b,) for b in touched], "bucket int").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema], "bucket")
        (kept.unionAll(rows).withColumn("bucket", self._bucket()).unionAll(marks).repartition("bucket")
         .write.partitionBy("bucket").parquet(f"{self.path}/version={self._folders()[0]}"))
        return len(touched)
