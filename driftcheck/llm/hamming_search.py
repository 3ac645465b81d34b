"""Nearest neighbours by multi-index hashing of learned binary codes.

Several rotations, learned on a bounded sample so that the sign of each
rotated coordinate loses as little as possible, give every vector a binary
code.  Codes are cut into bytes, and each byte position has an index from its
values to the codes that have them.  If two codes differ in at most
``radius`` bits, then at least one of the bytes differs in at most ``radius``
divided by the number of bytes; probing those values in every index finds
every code within the radius.  What is found is ranked by the exact distance.

Queries are searched in blocks of bounded size against all rows.  The radius
is learned so that it holds nearly all true neighbours in the sample, in which
every id counts once; a query with too few vectors within it is searched again
without a radius.

Vectors that are null or zero or hold null or non-finite components take no
part, nor do those of another length than most.  Rows that repeat a query's id
are not its neighbours; rows that repeat another id and vector are one neighbour.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftcheck.llm.rows import ship_by_value, stored

ship_by_value(__name__)

# Rotations stacked into one code, vectors to learn from, and queries searched at once.
ROTATIONS, SAMPLE, QUERY_BLOCK = 4, 5000, 2048
# Share of the sample's true neighbours that the radius must hold.
HELD = 0.98
NEAR_BYTES = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])


def learn_rotations(x: np.ndarray, seed: int = 5, steps: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """The mean, and ROTATIONS orthogonal matrices side by side that bring vectors close to their signs."""
    mean, random, found = x.mean(axis=0), np.random.default_rng(seed), []
    for _ in range(ROTATIONS):
        turn = np.linalg.qr(random.normal(size=(x.shape[1], x.shape[1])))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(np.where((x - mean) @ turn >= 0, 1.0, -1.0).T @ (x - mean))
            turn = (left @ right).T
        found.append(turn)
    return mean, np.concatenate(found, axis=1)


def codes_of(x: np.ndarray, mean: np.ndarray, turns: np.ndarray) -> np.ndarray:
    return np.packbits((x - mean) @ turns >= 0, axis=1)


def learn_radius(x: np.ndarray, codes: np.ndarray, k: int) -> int:
    """The number of bits that HELD of the k nearest neighbours within the sample differ by at most."""
    some = np.arange(min(200, len(x)))
    far = (x**2).sum(axis=1) - 2 * x[some] @ x.T
    far[some, some] = np.inf
    near = np.argsort(far, axis=1)[:, :k]
    bits = np.bitwise_count(codes[some, None] ^ codes[near]).sum(axis=2, dtype=np.int64)
    return int(np.quantile(bits, HELD)) + 1


def probe(query: np.ndarray, codes: np.ndarray, index: list, radius: int) -> np.ndarray:
    """Places of all codes within ``radius`` bits of the query's."""
    reach = radius // codes.shape[1]
    found = np.zeros(len(codes), dtype=bool)
    for at, (order, bounds) in enumerate(index):
        for value in np.flatnonzero(NEAR_BYTES[query[at]] <= reach).tolist():
            found[order[bounds[value] : bounds[value + 1]]] = True
    places = np.flatnonzero(found)
    return places[np.bitwise_count(codes[places] ^ query).sum(axis=1, dtype=np.int64) <= radius]


def search_block(rows: DataFrame, queries: list, mean: np.ndarray, turns: np.ndarray, radius: int | None, k: int) -> DataFrame:
    """Of every batch of rows, each query's k nearest within the radius: query_id, vec_id, score."""
    ids = np.array([q[0] for q in queries], dtype=np.int64)
    vectors = np.array([q[1] for q in queries], dtype=np.float64)
    shared = rows.sparkSession.sparkContext.broadcast((ids, vectors, codes_of(vectors, mean, turns)))

    def run(batches):
        import pyarrow as pa

        query_ids, query_vectors, query_codes = shared.value
        for batch in batches:
            own = batch.column("vec_id").to_numpy()
            x = batch.column("vector").flatten().to_numpy().reshape(len(own), -1).astype(np.float64)
            codes = codes_of(x, mean, turns)
            orders = [np.argsort(codes[:, at], kind="stable") for at in range(codes.shape[1])]
            index = [(o, np.searchsorted(codes[o, at], np.arange(257))) for at, o in enumerate(orders)]
            out: list = [[], [], []]
            for query_id, vector, code in zip(query_ids.tolist(), query_vectors, query_codes):
                places = np.arange(len(own)) if radius is None else probe(code, codes, index, radius)
                places = places[own[places] != query_id]
                score = np.sqrt(((x[places] - vector) ** 2).sum(axis=1))
                best = np.lexsort((own[places], score))
                near, far = own[places][best], score[best]
                # Repeated rows are one neighbour, so they go before the cut to k.
                new = np.ones(len(best), dtype=bool)
                new[1:] = (near[1:] != near[:-1]) | (far[1:] != far[:-1])
                best = best[new][:k]
                for column, values in zip(out, (np.full(len(best), query_id), own[places][best], score[best])):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], names=["query_id", "vec_id", "score"])

    return rows.mapInArrow(run, "query_id long, vec_id long, score double")


def nearest(df: DataFrame, is_query, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's k nearest other rows by Euclidean distance: query_id, rank (from 1), vec_id, score.

    ``is_query`` is a condition on the column vec_id.  Ties go to the smaller
    vec_id.
    """
    values = F.col(vector).cast("array<double>")
    usable = df.select(F.col(vec_id).cast("long").alias("vec_id"), values.alias("vector")).where(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
        & F.exists("vector", lambda v: v != 0)
    )
    sizes = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").head()
    empty = df.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if sizes is None:
        return empty
    rows = usable.where(F.size("vector") == sizes["n"])
    place = F.xxhash64("vec_id")
    last = rows.select(place.alias("at")).distinct().orderBy("at").limit(SAMPLE).agg(F.max("at")).head()[0]
    picked = rows.where(place <= last).dropDuplicates(["vec_id"]).orderBy(place)
    sample = np.array([r[0] for r in picked.select("vector").collect()])
    mean, turns = learn_rotations(sample)
    radius = learn_radius(sample, codes_of(sample, mean, turns), k)
    queries = stored(rows.where(is_query).dropDuplicates(["vec_id"]), "queries")
    blocks = -(-queries.count() // QUERY_BLOCK)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = lambda found: found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    out = empty
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        if not own:
            continue
        found = stored(ranked(search_block(rows, own, mean, turns, radius, k)), "neighbours")
        full = {r[0] for r in found.groupBy("query_id").count().where(F.col("count") >= k).collect()}
        short = [q for q in own if q[0] not in full]
        if short:
            again = ranked(search_block(rows, short, mean, turns, None, k))
            found = found.where(~F.col("query_id").isin([q[0] for q in short])).unionByName(again)
        out = out.unionByName(found.select(*out.columns))
    return out
