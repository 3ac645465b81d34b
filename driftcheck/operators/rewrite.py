"""Rewriting workflow files: bumping outdated references or pinning them to SHAs.

Default (safe) mode edits each line at most once.  A line's candidates are
the ``uses:`` positions it holds; they are joined to the file's mentions by
(action, version), and the earliest mention whose pattern occurs edits the
leftmost occurrence.  The join replaces a mentions-by-lines product, and
only files with mentions are touched.  Literal mode reproduces a plain
whole-text replacement, mention by mention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcheck.functions.refs import REWRITE_CANDIDATE_PATTERN, line_break, split_lines, strip_break
from driftcheck.sources.corpus import FILE_KEY

BUMP, PIN = "bump", "pin"
MODES = (BUMP, PIN)
PATCH_COLUMNS = ["repo_full_name", "path", "new_content", "changed"]


def mode_mentions(queue: DataFrame, mode: str) -> DataFrame:
    """Queue rows a mode can act on, with the new ref: the full latest tag, or the SHA."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    new_ref = F.col("latest_version") if mode == BUMP else F.col("commit_sha")
    return queue.select(*FILE_KEY, "line_number", "action_name", "action_version", new_ref.alias("new_ref")).where(
        F.col("new_ref").isNotNull()
    )


def _safe_rewrite(files: DataFrame, mentions: DataFrame, mode: str) -> DataFrame:
    per_ref = mentions.groupBy(*FILE_KEY, "action_name", "action_version").agg(
        F.min("line_number").alias("first_line"), F.min("new_ref").alias("new_ref")
    )
    lines = files.select(*FILE_KEY, F.posexplode(split_lines(F.col("content"))).alias("idx", "line"))
    cands = lines.where(F.col("line").contains("uses:")).select(
        *FILE_KEY,
        "idx",
        "line",
        F.explode(F.array_distinct(F.regexp_extract_all("line", F.lit(REWRITE_CANDIDATE_PATTERN), 1))).alias("ref"),
    )
    cands = cands.select(
        *FILE_KEY,
        "idx",
        "line",
        F.substring_index("ref", "@", 1).alias("action_name"),
        F.substring_index("ref", "@", -1).alias("action_version"),
    )
    hits = cands.join(per_ref, [*FILE_KEY, "action_name", "action_version"], "inner")
    chosen = hits.groupBy(*FILE_KEY, "idx").agg(
        F.min_by(F.struct("line", "action_name", "action_version", "new_ref"), "first_line").alias("m")
    )
    pattern = F.concat(
        F.lit("(?s)^(.*?uses:[ \\t]+\\Q"),
        F.col("m.action_name"),
        F.lit("@\\E)\\Q"),
        F.col("m.action_version"),
        F.lit("\\E(?![A-Za-z0-9_.-])"),
    )
    chosen = chosen.select(*FILE_KEY, "idx", "m", pattern.alias("pattern"))
    prefix = F.expr("regexp_extract(m.line, pattern, 1)")
    rest_start = F.length(prefix) + F.length(F.col("m.action_version")) + 1
    if mode == BUMP:
        new_line = F.concat(prefix, F.col("m.new_ref"), F.substring(F.col("m.line"), rest_start, 1 << 30))
    else:
        body = strip_break(F.col("m.line"))
        new_line = F.concat(
            prefix,
            F.col("m.new_ref"),
            F.substring(body, rest_start, 1 << 30),
            F.lit(" #"),
            F.col("m.action_version"),
            line_break(F.col("m.line")),
        )
    edits = chosen.select(*FILE_KEY, "idx", new_line.alias("new_line"))
    per_file = edits.groupBy(*FILE_KEY).agg(F.map_from_entries(F.collect_list(F.struct("idx", "new_line"))).alias("edits"))
    joined = files.join(per_file, FILE_KEY, "left")
    rebuilt = F.array_join(
        F.transform(split_lines(F.col("content")), lambda l, i: F.coalesce(F.try_element_at(F.col("edits"), i), l)),
        "",
    )
    return joined.select(
        *FILE_KEY, "content", F.when(F.col("edits").isNull(), F.col("content")).otherwise(rebuilt).alias("new_content")
    )


def _literal_rewrite(files: DataFrame, mentions: DataFrame, mode: str) -> DataFrame:
    search = F.concat(F.lit("uses: "), F.col("action_name"), F.lit("@"), F.col("action_version"))
    if mode == BUMP:
        repl = F.concat(F.lit("uses: "), F.col("action_name"), F.lit("@"), F.col("new_ref"))
    else:
        repl = F.concat(
            F.lit("uses: "), F.col("action_name"), F.lit("@"), F.col("new_ref"), F.lit(" #"), F.col("action_version")
        )
    steps = mentions.groupBy(*FILE_KEY).agg(
        F.sort_array(F.collect_list(F.struct("line_number", search.alias("s"), repl.alias("r")))).alias("steps")
    )
    joined = files.join(steps, FILE_KEY, "inner")
    folded = F.aggregate("steps", F.col("content"), lambda acc, x: F.replace(acc, x["s"], x["r"]))
    return joined.select(*FILE_KEY, "content", folded.alias("new_content"))


def rewrite_files(corpus: DataFrame, queue: DataFrame, mode: str = BUMP, literal: bool = False) -> DataFrame:
    """Patches: one row per current file with at least one actionable mention.

    ``corpus`` is the current corpus (repo_full_name, path, content);
    ``queue`` the work queue.  In bump mode the mention's version becomes the
    action's full latest tag; in pin mode the commit SHA of the old tag, with
    " #old" added at the end of the line.  Columns: repo_full_name, path,
    new_content, changed.
    """
    mentions = mode_mentions(queue, mode)
    files = corpus.select(*FILE_KEY, "content").join(mentions.select(*FILE_KEY).distinct(), FILE_KEY, "left_semi")
    out = _literal_rewrite(files, mentions, mode) if literal else _safe_rewrite(files, mentions, mode)
    return out.select(
        *FILE_KEY, "new_content", (~F.col("new_content").eqNullSafe(F.col("content"))).alias("changed")
    )


def modified_files(patches: DataFrame) -> DataFrame:
    """Per repository with a changed file: the sorted distinct changed paths and their count."""
    changed = patches.where(F.col("changed")).groupBy("repo_full_name").agg(
        F.sort_array(F.collect_set("path")).alias("paths")
    )
    return changed.select("repo_full_name", "paths", F.size("paths").cast("int").alias("n_files"))
