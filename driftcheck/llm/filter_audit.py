"""What each quality filter adds in every order in which a set of filters can be applied.

Every document is reduced to the set of filters that it fails, one bit each,
and the documents of a part to one count per such set (at most 32).  A
recursive query then walks through all orders: it extends a prefix of filters
by each filter not yet used, joins the counts of the part and carries the bits
applied so far, so every level of the recursion yields the figures of one step.
Orders with a common beginning share its figures, and no document is read
again, whatever the number of orders.

Null texts count as empty, null sources as the empty part.  Rows without an id
are documents too; they repeat nothing and nothing repeats them.  Repeated rows
of one id each count, but do not fail as copies of each other.  Texts of any
length are judged whole.  An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftcheck.llm.rows import stored

# ASCII white space separates words.
SPACE = "[ \\t-\\r]+"
FILTERS = 5
UPPER_CASE = "[^A-Z]+"
MARKS = "[#$%&*|]"
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

WALK = """
WITH RECURSIVE walk (part, filter_order, applied, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
  SELECT part, '', 0, 0, 0L, 0L, 0L, 0L, 0L, 0L FROM {parts}
  UNION ALL
  SELECT part, filter_order || letter, applied | bit, step + 1,
    aggregate(cells, 0L, (s, c) -> s + if(c.mask & (applied | bit) = 0, c.n, 0L)),
    aggregate(cells, 0L, (s, c) -> s + if(c.mask & (applied | bit) = bit, c.n, 0L)),
    aggregate(cells, 0L, (s, c) -> s + if(c.mask & bit > 0 AND c.mask & applied > 0, c.n, 0L)),
    aggregate(cells, 0L, (s, c) -> s + if(c.mask = bit, c.n, 0L)),
    aggregate(cells, 0L, (s, c) -> s + if(c.mask & (applied | bit) = bit, c.good, 0L)),
    aggregate(cells, 0L, (s, c) -> s + if(c.mask & (applied | bit) = bit, c.toxic, 0L))
  FROM (
    SELECT w.part, w.filter_order, w.applied, w.step, p.cells, letter, shiftleft(1, place) AS bit
    FROM walk w JOIN {parts} p ON w.part = p.part
    LATERAL VIEW posexplode(array('A', 'B', 'C', 'D', 'E')) AS place, letter
    WHERE w.applied & shiftleft(1, place) = 0
  )
)
SELECT * FROM walk WHERE step > 0
"""


def content_failures(text: Column) -> Column:
    """Bits of the filters that look at the text alone.

    A: under 200 words; B: under half of the words are different; C: over 2%
    upper-case ASCII letters; D: one of the characters # $ % & * |.
    """
    words = F.array_remove(F.split(text, SPACE), "")
    upper = F.length(F.regexp_replace(text, UPPER_CASE, ""))
    tests = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * upper.cast("long") > 2 * F.length(text).cast("long"),
        text.rlike(MARKS),
    ]
    return sum(F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests))


def failures(documents: DataFrame) -> DataFrame:
    """By document: doc_id, part and ``mask``, the bits of all filters that it fails.

    The last one, E, fails texts that a smaller id has too.  The first id of
    each text is found with partial aggregates, and documents meet it by text
    and id together, so a text that very many documents repeat is no hot key.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    own = F.unhex(F.sha2(text.cast("binary"), 256))
    known = stored(
        documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), own.alias("own"), content_failures(text).alias("mask")),
        "text-failures",
    )
    first = known.where("doc_id is not null").groupBy("own").agg(F.min("doc_id").alias("doc_id"))
    found = known.join(first.withColumn("is_first", F.lit(True)), ["own", "doc_id"], "left")
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return found.select("doc_id", "part", (F.col("mask") + F.when(copy, 16).otherwise(0)).alias("mask"))


def cells(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """By part: ``cells``, the documents per set of failed filters, and how many of them are labelled good or toxic."""
    marks = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    counted = failed.join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    return counted.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))


def steps(parts: DataFrame) -> DataFrame:
    """The figures of every prefix of filters, by part, from the recursive query.

    Its number of rows is known (325 a part), so Spark's limit for runaway
    recursions is lifted while the result is written.
    """
    spark = parts.sparkSession
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        return stored(spark.sql(WALK, parts=parts), "filter-steps")
    finally:
        spark.conf.set(ROW_LIMIT, before)


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of all filters and step: what the step's filter removes there, and what it costs.

    kept: documents left after the step; removed: by it; redundant: failing
    its filter but gone before; unique_fails: failing no other filter;
    good_lost and toxic_lost: removed here with that label; shapley: removed by
    its filter summed over all orders.
    """
    walked = steps(stored(cells(failures(documents), labels), "filter-cells"))
    orders = walked.where(F.col("step") == FILTERS).select("part", F.col("filter_order").alias("full"))
    places = orders.select("part", "full", F.explode(F.sequence(F.lit(1), F.lit(FILTERS))).alias("step"))
    prefixes = places.withColumn("filter_order", F.expr("left(full, step)"))
    rows = prefixes.join(walked.drop("step", "applied"), ["part", "filter_order"]).withColumn("letter", F.expr("right(filter_order, 1)"))
    total = rows.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    out = rows.join(total, ["part", "letter"])
    figures = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return out.select("part", F.col("full").alias("filter_order"), "step", *figures)
