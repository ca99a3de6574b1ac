"""Exact similarity join on word shingles: documents whose sets overlap by a given share.

1. **Candidates.** If two sets are similar enough, at most D tokens are in just one of them. Each set
   is cut by token hash into more than D classes, so some class is the same in both: a hash of each
   class is a key that linked documents share. Unlike single tokens, such keys are
   hardly ever shared by documents that only hold a common line or passage. There are more classes than
   needed, so each set leaves out as many of its weakest keys, those with the fewest uncommon tokens.
2. **Groups.** Documents connected by keys form groups; no link leaves a group.
3. **Token-group matrix.** Within a group, the tokens of the documents linked last are united. A
   document can only be similar to one of them if the union covers enough of its tokens; only then are they opened and
   compared one by one. Large groups are cut into blocks, and every two blocks meet in one task.

Copies are merged within each batch, before any shuffle, so a text with very many copies costs little more than one.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.storage import joinable, stored
from marquee.llm.text import mix, rolling_sums, span_hashes, text_runs, word_spans

WORDS = 5
PERCENT = 80
TASK_BYTES = 4 << 20
BLOCK_TOKENS = 500_000
BATCH_KEYS = 500_000
SAMPLED = 8  # one in so many documents shows which shingles are common
MOST_COMMON = 200_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of a run of texts, ascending in each, and how many precede each offset."""
    data = _LOWER[data]
    starts, ends, before = word_spans(data, offsets)
    hashes = np.append(span_hashes(rolling_sums(data), starts, ends), np.zeros(words, np.uint64))
    count = np.diff(before)
    text = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(starts))
    left = before[1:][text] - at  # words from here to the end of the text
    shingles = np.zeros(len(starts), np.uint64)
    for k in range(words):
        shingles = mix(shingles + np.where(left > k, hashes[k:k + len(starts)], np.uint64(0)) + np.uint64(1))
    valid = (left >= words) | (at == before[:-1][text])  # a short text is one shingle
    text, shingles = text[valid], shingles[valid]
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(count) + 1))


@cache
def _schemes(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of size ranges such that linked sets lie in one or two next to each other; most differing tokens.

    Scheme s serves pairs within range s, and between ranges s and s + 1.
    """
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(bounds[-1] * 100 // percent + 1)
    bounds = np.array(bounds)
    return bounds, (100 - percent) * (bounds[1:-1] + bounds[2:] - 2) // (100 + percent)


def class_keys(tokens: np.ndarray, cuts: np.ndarray, percent: int,
               common: np.ndarray = np.zeros(0, np.uint64)) -> tuple[np.ndarray, np.ndarray]:
    """Keys such that any two linked sets share one: (number of the set, key).

    Linked sets agree in more than ``spare`` classes. So when all sets leave out their ``spare`` weakest classes by one
    order, the strongest class in which two agree is left in both. ``common`` (ascending) only sets that order;
    it must be the same for all sets.
    """
    bounds, differing = _schemes(percent)
    sizes = np.diff(cuts)
    owners, keys = [], []
    owner = np.repeat(np.arange(len(sizes)), sizes)
    sparse = np.zeros(len(sizes), bool)
    uncommon = np.ones(len(tokens), np.int64)
    if len(common):
        uncommon -= common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] == tokens
    bucket = np.searchsorted(bounds, sizes, side="right") - 1
    for lower in (0, 1):
        scheme = bucket - lower
        used = (scheme >= 0) & (sizes > 0)
        most = differing[np.maximum(scheme, 0)]
        spare = np.where(most > 0, 1 + most // 10, 0)
        classes = most + 1 + spare
        chosen = used[owner]
        own, token = owner[chosen], tokens[chosen]
        place = ((token >> np.uint64(32)) * classes[own].astype(np.uint64)) >> np.uint64(32)  # ascends with the token
        new = np.ones(len(own), bool)
        new[1:] = (own[1:] != own[:-1]) | (place[1:] != place[:-1])
        first = np.flatnonzero(new)
        if len(first):
            sums = np.add.reduceat(mix(token), first)
            strength = np.add.reduceat(uncommon[chosen], first)
            own = own[first]
            key = mix(sums + mix(place[first] + (scheme[own].astype(np.uint64) << np.uint64(32))))
            filled = np.bincount(own, minlength=len(sizes))
            order = np.lexsort((key, strength, own))
            rank = np.arange(len(own)) - (np.cumsum(filled) - filled)[own]
            kept = order[rank >= (spare - (classes - filled))[own]]  # empty classes are the weakest
            keys.append(key[kept])
            owners.append(own[kept])
            # With no more filled classes than differing tokens, the equal classes may all be empty.
            sparse |= used & (filled <= most)
    for k in np.flatnonzero(sparse):  # then the lowest tokens, of which linked sets share one
        own = tokens[cuts[k]:cuts[k + 1]]
        own = own[:len(own) - -(-percent * len(own) // 100) + 1]
        keys.append(mix(own + np.uint64(12345)))
        owners.append(np.full(len(own), k))
    return (np.concatenate(owners), np.concatenate(keys)) if keys else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _first_of_key(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key once with its lowest document, and the distinct links from the others to it."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    lowest = docs[new][np.cumsum(new) - 1]
    links = np.stack([docs, lowest], 1)[docs != lowest]
    return keys[new], docs[new], np.unique(links, axis=0) if len(links) else links


_PACKED = pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("docs", pa.binary())])


def _pack_keys(batches, parts: int, words: int, percent: int, common: np.ndarray):
    """Keys packed by part; links found within a batch have part -1."""

    def flush(keys, docs):
        keys, docs, links = _first_of_key(np.concatenate(keys), np.concatenate(docs))
        part = (mix(keys) % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((docs, part))
        part, keys, docs = part[order], keys[order], docs[order]
        cuts = np.flatnonzero(np.append(np.append(True, part[1:] != part[:-1]), True)).tolist()
        rows = [(int(part[a]), keys[a:b].tobytes(),
                 pa.compress(np.diff(docs[a:b], prepend=0).tobytes(), "zstd", asbytes=True)) for a, b in zip(cuts, cuts[1:])]
        rows.append((-1, links[:, 0].tobytes(), links[:, 1].tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PACKED)], schema=_PACKED)

    for batch in batches:
        ids = batch.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
        keys, docs, held = [], [], 0
        for first, data, offsets in text_runs(batch.column("text")):
            owner, key = class_keys(*shingle_sets(data, offsets, words), percent, common)
            keys.append(key)
            docs.append(ids[first + owner])
            held += len(key)
            if held > BATCH_KEYS:
                yield flush(keys, docs)
                keys, docs, held = [], [], 0
        if held:
            yield flush(keys, docs)


def _match_keys(group: pd.DataFrame, parts: int) -> pd.DataFrame:
    """Links of documents that share a key in this part, packed by the part that collects the document's links."""
    if group["part"].iloc[0] < 0:
        links = np.stack([np.frombuffer(b"".join(group[c]), np.int64) for c in ("keys", "docs")], 1)
    else:
        keys = [np.frombuffer(k, np.uint64) for k in group["keys"]]
        docs = [np.cumsum(np.frombuffer(pa.decompress(d, len(k) * 8, "zstd"), np.int64)) for d, k in zip(group["docs"], keys)]
        _, _, links = _first_of_key(np.concatenate(keys), np.concatenate(docs))
    part = (mix(links[:, 0].astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    numbers, cuts = np.unique(part[order], return_index=True)
    return pd.DataFrame({"part": numbers, "links": [x.tobytes() for x in np.split(links[order], cuts[1:])][:len(numbers)]})


def _distinct_links(group: pd.DataFrame) -> pd.DataFrame:
    links = np.unique(np.frombuffer(b"".join(group["links"]), np.int64).reshape(-1, 2), axis=0)
    return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})


def common_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """Hashes, ascending, of the shingles that most documents of a sample share."""

    def read(batches):
        for batch in batches:
            for _, data, offsets in text_runs(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(data, offsets, words)[0].view(np.int64))], ["token"])

    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text")
    counts = sample.mapInArrow(read, "token long").groupBy("token").count().where("count > 2")
    most = counts.orderBy(F.desc("count"), "token").limit(MOST_COMMON).select("token").toPandas()
    return np.sort(most["token"].to_numpy(np.int64).view(np.uint64))


def candidate_groups(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id`` and ``group`` of the documents that may have links: all links lie within a group."""
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    parts = max(1, (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TASK_BYTES)
    common = common_shingles(texts, words)
    packed = texts.mapInArrow(lambda batches: _pack_keys(batches, parts, words, percent, common), "part int, keys binary, docs binary")
    task = F.when(F.col("part") < 0, -1 - F.pmod(F.xxhash64("keys"), F.lit(parts))).otherwise(F.col("part").cast("long"))
    links = packed.withColumn("task", task).groupBy("task").applyInPandas(
        lambda group: _match_keys(group, parts), "part long, links binary").groupBy("part").applyInPandas(
        _distinct_links, "a long, b long")
    found = connected_components(links)
    return found.select(F.col("node").alias("doc_id"), F.col("component").alias("group")).union(
        found.select("component", "component").distinct())


def link_group(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the number of the first set it is connected with by links."""
    sizes = np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    cuts = np.append(0, np.cumsum(sizes)).tolist()
    sets = [numbers[a:b] for a, b in zip(cuts, cuts[1:])]
    marked = np.zeros(numbers.max() + 1, bool)
    component = np.arange(len(sets))

    def overlap(of: list[int], others: np.ndarray) -> np.ndarray:
        for k in of:
            marked[sets[k]] = True
        ends = np.cumsum(sizes[others])
        counts = np.add.reduceat(marked[np.concatenate([sets[k] for k in others])], ends - sizes[others], dtype=np.int64)
        for k in of:
            marked[sets[k]] = False
        return counts

    left = np.arange(len(sets))
    while len(left) > 1:
        seed, left = left[0], left[1:]
        latest = [seed]
        while latest and len(left):
            covered = overlap(latest, left)
            open_for = left[100 * covered >= percent * sizes[left]]
            found = []
            for k in latest:
                if not len(open_for):
                    break
                shared = overlap([k], open_for)
                linked = 100 * shared >= percent * (sizes[open_for] + sizes[k] - shared)
                found += open_for[linked].tolist()
                open_for = open_for[~linked]
            component[found] = seed
            left = np.setdiff1d(left, found, assume_unique=True)
            latest = found
    return component


def _read_sets(batches, words: int):
    """Sets of the grouped documents; of equal sets in a batch, only the lowest id keeps the tokens."""
    for batch in batches:
        ids, groups = (batch.column(c).to_numpy() for c in ("doc_id", "group"))
        first_with, rows = {}, []
        sets = {}
        for first, data, offsets in text_runs(batch.column("text")):
            tokens, cuts = shingle_sets(data, offsets, words)
            for k in range(len(cuts) - 1):
                own = tokens[cuts[k]:cuts[k + 1]].tobytes()
                row = first + k
                best = first_with.setdefault(own, row)
                if ids[row] < ids[best]:
                    first_with[own] = row
                sets[row] = own
        for row, own in sets.items():
            same = first_with[own]
            alone = same == row
            rows.append((ids[row], groups[row], len(own) // 8, own if alone else None, None if alone else ids[same]))
        yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=_SETS.names), schema=_SETS, preserve_index=False)


_SETS = pa.schema([("doc_id", pa.int64()), ("group", pa.int64()), ("size", pa.int32()), ("tokens", pa.binary()),
                   ("same_as", pa.int64())])


def similar_components(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id`` and ``component_id``, the smallest id reachable by links, of all documents that have links but that smallest.

    Two documents link when their sets of ``words``-word shingles (letters A to Z in lower case) share at
    least ``percent`` percent of their union. A text with fewer words is one shingle. Null texts and texts without
    words link with nothing, nor do rows without an id; rows that repeat an id count as one document.
    The result is exact up to collisions of 64-bit hashes.
    """
    groups = stored(candidate_groups(documents, words, percent))
    texts = documents.select("doc_id", "text").where("text IS NOT NULL")
    grouped = texts.join(joinable(groups), "doc_id")
    sets = stored(grouped.mapInArrow(lambda batches: _read_sets(batches, words),
                                     "doc_id long, group long, size int, tokens binary, same_as long"))
    held = sets.where("tokens IS NOT NULL")
    total = held.agg(F.sum("size")).first()[0] or 0
    bins = total // BLOCK_TOKENS + 1
    blocks = (held.groupBy("group").agg(F.sum("size").alias("tokens_in")).where(F.col("tokens_in") > BLOCK_TOKENS)
              .select("group", F.expr(f"tokens_in div {BLOCK_TOKENS} + 1").alias("blocks")))
    # Small groups share a task; a large one has a task for every two of its blocks. Few groups can be large.
    block = F.pmod(F.xxhash64("tokens"), F.col("blocks"))
    tiles = (held.join(F.broadcast(blocks), "group", "left").withColumn("block", block)
             .withColumn("other", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long")))
                                            .otherwise(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
             .withColumn("task", F.when(F.col("blocks").isNull(), F.pmod(F.xxhash64("group"), F.lit(bins)))
                         .otherwise(F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")))))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in rows.sort_values(["group", "doc_id"]).groupby("group", sort=False):
            ids = group["doc_id"].to_numpy()
            if len(ids) > 1:
                component = link_group([np.frombuffer(t, np.uint64) for t in group["tokens"]], percent)
                found.append(np.stack([ids, ids[component]], 1)[component != np.arange(len(ids))])
        found = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    links = tiles.select("task", "group", "doc_id", "tokens").groupBy("task").applyInPandas(link, "a long, b long")
    copies = sets.where("same_as IS NOT NULL").select(F.col("doc_id").alias("a"), F.col("same_as").alias("b"))
    return connected_components(links.union(copies)).toDF("doc_id", "component_id")


def count_shingles(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id`` and ``n_shingles``, the size of the set of each whole ``text``."""

    def count(batches):
        for batch in batches:
            sizes = [np.diff(shingle_sets(data, offsets, words)[1]) for _, data, offsets in text_runs(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(sizes) if sizes else [], pa.int64())], ["doc_id", "n_shingles"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_shingles long")


def join_similar(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``; see ``similar_components``."""
    components = similar_components(documents, words, percent)
    return (count_shingles(documents, words).join(components, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
