"""Exact top-k search: tiled matrix products, partial selection, and a merge tree.

Vectors are packed into blocks of a few thousand rows. Every block of queries meets every
block of candidates in one tile: a matrix product gives all scores, of which only each
query's best k leave the tile. The lists of a query block are then merged eight at a time
until one is left. No task holds more than two blocks or eight lists, however many vectors there are.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored

CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 1024
FAN_IN = 8
# Whole numbers below this are exact in double precision, whatever the order of adding.
# The smallest 64-bit number stands for no row.
NONE = np.iinfo(np.int64).min
_EXACT = 1 << 53


def _pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    """One block: ids in ascending order and their vectors, filled up with zeros to one length."""
    group = group.assign(text=[np.asarray(v, np.int64).tobytes() for v in group["vector"]])
    group = group.sort_values(["id", "text"]).drop_duplicates("id")
    width = max(len(v) for v in group["vector"])
    matrix = np.zeros((len(group), width), np.int64)
    for k, vector in enumerate(group["vector"]):
        matrix[k, :len(vector)] = vector
    return pd.DataFrame({"block": [key[0]], "ids": [group["id"].to_numpy(np.int64).tobytes()],
                         "vectors": [matrix.tobytes()], "width": [width]})


def _blocks(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    number = max(1, math.ceil(vectors.count() / size))
    dealt = vectors.withColumn("block", F.expr(f"pmod(xxhash64(id), {number})"))
    return dealt.groupBy("block").applyInPandas(_pack, "block long, ids binary, vectors binary, width int"), number


def _matrix(data: bytes, width: int, rows: int) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(rows, width)


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Integer inner products; by floating-point product wherever that is exact."""
    width = min(queries.shape[1], candidates.shape[1])
    queries, candidates = queries[:, :width], candidates[:, :width]
    bound = float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(candidates.astype(float)).max(initial=0))
    if bound * max(width, 1) < _EXACT:
        return (queries.astype(np.float64) @ candidates.T.astype(np.float64)).astype(np.int64)
    return queries @ candidates.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the k highest scores, ties to the smaller id; ``ids`` ascend and may be ``NONE``."""
    picked_ids, picked_scores = [], []
    for row, own in zip(scores, ids):
        valid = own != NONE
        row, own = row[valid], own[valid]
        if len(row) > k:
            least = np.partition(row, len(row) - k)[len(row) - k]
            above = np.flatnonzero(row > least)
            kept = np.concatenate([above, np.flatnonzero(row == least)[:k - len(above)]])
            row, own = row[kept], own[kept]
        order = np.lexsort((own, -row))
        fill = k - len(order)
        picked_ids.append(np.append(own[order], np.full(fill, NONE)))
        picked_scores.append(np.append(row[order], np.zeros(fill, np.int64)))
    return np.array(picked_ids, np.int64), np.array(picked_scores, np.int64)


_LISTS = "query_block long, part long, queries binary, ids binary, scores binary"


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows of highest inner product for each query row, found by comparing all.

    ``vectors`` has ``id`` and ``vector`` (whole numbers). Returns ``query_id``,
    ``rank`` from 1, ``id`` and ``score``; equal scores rank by the smaller id and fewer than ``k``
    other rows give fewer results. A row is never its own match. Rows with a null id, vector or
    component take no part; rows that repeat an id count once; a shorter vector counts as filled
    up with zeros. Inner products must fit 64 bits.
    """
    vectors = vectors.select("id", "vector").where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    candidates, shards = _blocks(vectors, CANDIDATE_BLOCK)
    queries, query_blocks = _blocks(vectors.where(is_query), QUERY_BLOCK)
    left = stored(queries).select(F.col("block").alias("query_block"), F.col("ids").alias("queries"),
                                  F.col("vectors").alias("query_vectors"), F.col("width").alias("query_width"),
                                  F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("part"))
    right = stored(candidates).select(F.col("block").alias("part"), "ids", "vectors", "width",
                                      F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))

    def multiply(batches):
        for batch in batches:
            for row in batch.itertuples():
                own, ids = np.frombuffer(row.queries, np.int64), np.frombuffer(row.ids, np.int64)
                scores = _scores(_matrix(row.query_vectors, row.query_width, len(own)),
                                 _matrix(row.vectors, row.width, len(ids)))
                allowed = np.where(own[:, None] == ids[None, :], NONE, ids[None, :])
                best, score = _best(scores, allowed, k)
                yield pd.DataFrame({"query_block": [row.query_block], "part": [row.part], "queries": [row.queries],
                                    "ids": [best.tobytes()], "scores": [score.tobytes()]})

    def merge(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        ids = np.hstack([np.frombuffer(i, np.int64).reshape(-1, k) for i in group["ids"]])
        scores = np.hstack([np.frombuffer(s, np.int64).reshape(-1, k) for s in group["scores"]])
        order = np.argsort(ids, axis=1, kind="stable")
        best, score = _best(np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1), k)
        return pd.DataFrame({"query_block": [key[0]], "part": [key[1]], "queries": [group["queries"].iloc[0]],
                             "ids": [best.tobytes()], "scores": [score.tobytes()]})

    tiles = left.join(right.hint("merge"), ["query_block", "part"]).repartition("query_block", "part")
    lists = tiles.mapInPandas(multiply, _LISTS)
    while shards > 1:
        shards = math.ceil(shards / FAN_IN)
        lists = (lists.withColumn("part", F.expr(f"part div {FAN_IN}")).groupBy("query_block", "part")
                 .applyInPandas(merge, _LISTS))

    def unpack(batches):
        for batch in batches:
            for row in batch.itertuples():
                queries = np.frombuffer(row.queries, np.int64)
                frame = pd.DataFrame({"query_id": np.repeat(queries, k), "rank": np.tile(np.arange(1, k + 1), len(queries)),
                                      "id": np.frombuffer(row.ids, np.int64), "score": np.frombuffer(row.scores, np.int64)})
                yield frame[frame["id"] != NONE]

    return lists.mapInPandas(unpack, "query_id long, rank int, id long, score long")
