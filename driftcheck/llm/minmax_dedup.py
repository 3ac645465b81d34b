"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles.  Every hash function contributes
both the smallest and the largest value that it takes on the set, so half as
many functions fill a signature.  The signature is cut into bands; documents
that agree on a band may be near copies, and every link between them is
confirmed on their full shingle sets before it counts.

Documents with equal sets are one class from the start, represented by their
smallest id, so a group of copies of any size is one member afterwards.
Within a band value, members are compared with one pivot first; only members
of different components are compared further.  Where very many are left, such as
different documents around the same boilerplate, they meet by rare shingles.

Null, empty and wordless texts have no shingles and no links.  Rows without an
id are left out.  Repeated rows are rows of one class; an id with several
texts belongs to the component that its texts connect.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftcheck.llm.components import components
from driftcheck.llm.rows import over_texts, ship_by_value, stored
from driftcheck.llm.word_hashes import hash_runs, hash_words, mix

ship_by_value(__name__)

# Rounds in which each band value's members are compared with one pivot only.
PIVOT_ROUNDS = 4
# Members of a band value up to which they are then compared each with each.
CROWD = 64
# Buckets of shingle hashes whose counts give the order of shingles in crowds,
# and how much larger the sets of each size class are than those of the one below.
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
SIZE_STEP = 1.1
# Text bytes hashed at once; the arrays beside them are some fifty times as large.
HASHED_BYTES = 1 << 20
# 80 functions give 160 values, 32 bands of 5.  Sets with a similarity of 0.8
# share no band with a probability of 3 in a million.
FUNCTIONS, BAND, BANDS = 80, 5, 32
_random = np.random.default_rng(11)
FACTORS = _random.integers(1, 2**63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 2**63, FUNCTIONS, dtype=np.uint64)
BAND_FACTORS = _random.integers(1, 2**63, (BANDS, BAND), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a text with fewer words is one shingle."""
    words, bounds = hash_words(texts, lower=True)
    runs, out = hash_runs(words, width), []
    for start, stop in zip(bounds.tolist(), bounds[1:].tolist()):
        if stop - start >= width:
            out.append(np.unique(runs[start : stop - width + 1]))
        else:
            out.append(hash_runs(words[start:stop], stop - start) if stop > start else np.zeros(0, np.uint64))
    return out


def band_values(sets: list[np.ndarray]) -> np.ndarray:
    """A hash for each non-empty set and band of the minima and maxima in the band."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    ends = np.empty((len(sets), 2 * FUNCTIONS), dtype=np.uint64)
    for i, (factor, offset) in enumerate(zip(FACTORS, OFFSETS)):
        values = flat * factor + offset
        ends[:, 2 * i] = np.minimum.reduceat(values, starts)
        ends[:, 2 * i + 1] = np.maximum.reduceat(values, starts)
    return mix((mix(ends).reshape(len(sets), BANDS, BAND) * BAND_FACTORS).sum(axis=2, dtype=np.uint64))


def signatures(df: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """By row: doc_id, n_shingles, set_hash (equal for equal sets) and bands."""

    def work(texts: list) -> dict:
        sets = shingle_sets(texts, width)
        full = [i for i, s in enumerate(sets) if len(s)]
        bands: list = [None] * len(sets)
        if full:
            for i, values in zip(full, band_values([sets[i] for i in full]).view(np.int64)):
                bands[i] = values
        digests = [s.sum(dtype=np.uint64).tobytes() + mix(s ^ np.uint64(99)).sum(dtype=np.uint64).tobytes() for s in sets]
        return {"n_shingles": [len(s) for s in sets], "set_hash": digests, "bands": bands}

    fields = [("n_shingles", T.LongType()), ("set_hash", T.BinaryType()), ("bands", T.ArrayType(T.LongType()))]
    return over_texts(df, text, [doc_id], work, fields, HASHED_BYTES).select(F.col(f"row.`{doc_id}`").alias("doc_id"), *[n for n, _ in fields])


def sets_of(df: DataFrame, width: int) -> DataFrame:
    """By row of (doc_id, text): doc_id and the packed sorted shingle hashes."""
    pack = lambda texts: {"shingles": [s.tobytes() for s in shingle_sets(texts, width)]}
    made = over_texts(df, "text", ["doc_id"], pack, [("shingles", T.BinaryType())], HASHED_BYTES)
    return made.select("row.doc_id", "shingles")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) with 100 * intersection >= percent * union of their full sets."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(right, "b").join(left, "a").select("a", "b", "of_a", "of_b")

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            keep = []
            for of_a, of_b in zip(batch.column("of_a"), batch.column("of_b")):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (of_a, of_b))
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                shared = int((x[at] == y).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def count_buckets(sets: DataFrame) -> np.ndarray:
    """How many sets have a shingle in each of BUCKETS buckets of hashes: an upper bound for every shingle, in fixed space."""

    def run(batches):
        import pyarrow as pa

        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for held in batch.column("shingles"):
                total += np.bincount(np.frombuffer(held.as_buffer(), dtype=np.uint64) >> np.uint64(64 - BUCKET_BITS), minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    for r in sets.select("shingles").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r["bucket"]] = r["n"]
    return counts


def most_lacking(size, other, percent: int):
    """How many shingles a set of ``size`` can lack of one of ``other`` that is alike, at most; below 0 if none can be."""
    return size + -(size + other) * percent // (100 + percent)


def beginnings(sets: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """By set, shingle near its beginning and size class: doc_id, component, size, place (from 0) and larger.

    All sets are in the same order, shingles in rare buckets first.  As the
    smaller one of a pair a set has rows in its own class only, as the larger
    one in every class that smaller alike sets can have, each time up to the
    place that it can lack of such a set.  What no other set can have needs no
    row.
    """
    known = sets.sparkSession.sparkContext.broadcast(counts)

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            for doc, component, held in zip(batch.column("doc_id").to_pylist(), batch.column("component").to_pylist(), batch.column("shingles")):
                shingles = np.frombuffer(held.as_buffer(), dtype=np.uint64)
                size, often = len(shingles), known.value[shingles >> np.uint64(64 - BUCKET_BITS)]
                least = -(-size * percent // 100)
                first = np.lexsort((shingles, often))[: most_lacking(size, least, percent) + 1]
                place = np.flatnonzero(often[first] > 1)
                own = int(np.log(size) / np.log(SIZE_STEP))
                ends = [(own, False, most_lacking(size, size, percent))]
                for at in range(int(np.log(least) / np.log(SIZE_STEP)), own + 1):
                    ends.append((at, True, most_lacking(size, max(least, int(SIZE_STEP**at)), percent)))
                held_places = [place[place <= end] for _, _, end in ends]
                lengths = [len(p) for p in held_places]
                places = np.concatenate(held_places)
                columns = [np.full(len(places), v, dtype=np.int64) for v in (doc, component, size)]
                columns += [shingles[first[places]].view(np.int64), places]
                columns += [np.repeat([at for at, _, _ in ends], lengths), np.repeat([larger for _, larger, _ in ends], lengths)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "component", "size", "shingle", "place", "class", "larger"])

    return sets.mapInArrow(run, "doc_id long, component long, size long, shingle long, place long, class long, larger boolean")


def meetings(docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``docs`` (doc_id, component), among them all of different components that are alike.

    With every set in the same order, rare shingles first, two sets that share
    enough also share a shingle near their beginnings: neither can lack more
    than their sizes allow.  Boilerplate comes late in that order, so sets meet
    by it only where little else is in them.  A document first meets the other
    components that have a shingle, then their members, so members of one
    component never meet each other.
    """
    own = sets.join(docs, "doc_id").withColumn("own", F.xxhash64("shingles")).dropDuplicates(["doc_id", "own"])
    own = stored(own.select("doc_id", "component", "shingles"), "crowded-sets")
    early = stored(beginnings(own, count_buckets(own), percent), "early-shingles")
    key = ["shingle", "class"]
    names = lambda of, side: [*key, F.col("component").alias(of), *[F.col(c).alias(f"{n}_{side}") for c, n in (("doc_id", "id"), ("size", "size"), ("place", "place"))]]
    small, large = early.where("not larger").select(*names("here", "a")), early.where("larger").select(*names("there", "b"))
    # What follows a common shingle, itself included, must hold all that the two sets need to share.
    enough = lambda rest, sizes: rest * (100 + percent) >= sizes * percent
    rest_a, rest_b = F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b")
    groups = large.groupBy(*key, "there").agg(F.min("size_b").alias("least"), F.max("size_b").alias("most"), F.max(rest_b).alias("rest"))
    fits = (F.col("here") != F.col("there")) & (F.col("size_a") <= F.col("most")) & (F.col("size_a") * 100 >= F.col("least") * percent)
    fits &= enough(F.least(rest_a, "rest"), F.col("size_a") + F.greatest("size_a", "least"))
    met = small.join(groups, key).where(fits).select(*key, "there", "id_a", "size_a", "place_a")
    fits = (F.col("size_a") <= F.col("size_b")) & (F.col("size_a") * 100 >= F.col("size_b") * percent)
    fits &= enough(F.least(rest_a, rest_b), F.col("size_a") + F.col("size_b"))
    return met.join(large, [*key, "there"]).where(fits).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def links_between(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links that connect everything connected among ``members`` (band, doc_id, size).

    In the first rounds a band value's members meet one pivot, another one
    each time.  Most groups are one component by then and drop out.  Last,
    all members of different components that still share a band value are
    compared, so that no component stays split; of more than CROWD members,
    only those that can be alike by their rare shingles.
    """
    fits = F.col("size") * 100 >= F.col("other_size") * percent
    fits &= F.col("other_size") * 100 >= F.col("size") * percent
    links = None
    for turn in range(PIVOT_ROUNDS + 1):
        if links is None:
            now = members.withColumn("component", F.col("doc_id"))
        else:
            known = components(links).withColumnRenamed("node", "doc_id")
            now = members.join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        state = F.struct(F.xxhash64("doc_id", F.lit(turn)), "doc_id", "size", "component")
        open_bands = now.groupBy("band").agg(
            F.min(state).alias("pivot"), F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")
        ).where("low < high")
        crowded = None
        if turn < PIVOT_ROUNDS:
            met = now.join(open_bands.select("band", "pivot.*").toDF("band", "_", "other", "other_size", "there"), "band")
        else:
            crowded = now.join(open_bands.where(F.col("n") > CROWD).select("band"), "band", "left_semi")
            crowded = stored(crowded.select("doc_id", "component").distinct(), "crowded")
            left = now.join(open_bands.where(F.col("n") <= CROWD).select("band"), "band", "left_semi")
            right = left.toDF(*[{"doc_id": "other", "size": "other_size", "component": "there"}.get(c, c) for c in left.columns])
            met = left.join(right, "band").where("doc_id < other")
        pairs = met.where((F.col("component") != F.col("there")) & fits)
        pairs = pairs.select(F.col("doc_id").alias("a"), F.col("other").alias("b"))
        if crowded is not None and not crowded.isEmpty():
            pairs = pairs.unionByName(meetings(crowded, sets, percent))
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        found = stored(confirmed(pairs, sets, percent), "confirmed")
        links = found if links is None else links.unionByName(found)
    return links


def near_duplicates(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """By row with an id: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their sets of ``width``-word shingles share at
    least ``percent`` hundredths of their union.  ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks the row's id as that one.
    """
    known = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    signed = stored(signatures(known, "doc_id", "text", width), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("n_shingles", "set_hash").agg(
        F.min("doc_id").alias("first"), F.min("bands").alias("bands")
    )
    bands = classes.select(
        F.col("first").alias("doc_id"), F.col("n_shingles").alias("size"), F.posexplode("bands").alias("at", "value")
    ).select("doc_id", "size", F.xxhash64("at", "value").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    members = stored(bands.join(shared.select("band"), "band", "left_semi"), "members")
    candidates = known.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    links = links_between(members, stored(sets_of(candidates, width), "shingles"), percent)
    same_id = signed.where("n_shingles > 0").join(classes.drop("bands"), ["n_shingles", "set_hash"])
    copies = same_id.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    found = components(links.unionByName(copies)).withColumnRenamed("node", "doc_id")
    out = signed.select("doc_id", "n_shingles").join(found, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
