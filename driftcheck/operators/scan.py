"""Text lines of workflow files that look like ``uses:`` lines.

Runs fully inside the JVM: the file is split into lines with a regular
expression, exploded with positions and matched once per line for all
actions at the same time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftcheck.functions.refs import LINE_BREAK, USES_LINE_PATTERN


def scan_reference_lines(corpus: DataFrame) -> DataFrame:
    """One row per line that matches the uses-line pattern.

    Lines are split at CRLF or any single break character and numbered from
    1; a final break adds no line.  The leftmost match of a line gives the
    action name and the ref.  Columns: repo_full_name, path, line_number,
    action_name, action_version.
    """
    lines = corpus.select(
        "repo_full_name",
        "path",
        F.posexplode(F.split(F.col("content"), LINE_BREAK, -1)).alias("pos", "line"),
    )
    candidates = lines.where(F.col("line").contains("uses:"))
    matched = candidates.select(
        "repo_full_name",
        "path",
        (F.col("pos") + 1).cast("int").alias("line_number"),
        F.regexp_extract("line", USES_LINE_PATTERN, 1).alias("action_name"),
        F.regexp_extract("line", USES_LINE_PATTERN, 2).alias("action_version"),
    )
    return matched.where(F.col("action_name") != "")


def reference_lines(text: Column) -> Column:
    """The rows of scan_reference_lines for one text, as an array of (line_number, action_name, action_version).

    Jobs over many versions of a file use it on the raw rows, so that only
    these short arrays are shuffled and never the texts.
    """
    found = F.transform(
        F.split(text, LINE_BREAK, -1),
        lambda line, i: F.when(
            line.contains("uses:"),
            F.struct(
                (i + 1).alias("line_number"),
                F.regexp_extract(line, USES_LINE_PATTERN, 1).alias("action_name"),
                F.regexp_extract(line, USES_LINE_PATTERN, 2).alias("action_version"),
            ),
        ),
    )
    return F.filter(found, lambda r: r.action_name != "")
