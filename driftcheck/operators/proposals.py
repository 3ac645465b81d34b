"""From the work queue to one proposal per repository, and the state that follows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcheck.functions.text import py_strip
from driftcheck.operators.rewrite import BUMP, MODES, PIN
from driftcheck.operators.tables import insert_set

DEFAULT_OWN_LOGINS = ("audit-bot",)
BRANCH_PREFIX = {BUMP: "audit/update-actions", PIN: "audit/pin-actions-to-sha"}
DEFAULT_BASE_BRANCH = "main"
OUTCOMES = ("no_change", "competing_pr", "declined", "proposed")

MENTION_FIELDS = ["path", "line_number", "action_name", "action_version", "latest_version", "commit_sha"]

# Titles, commit messages and bullet formats of the proposed changes.
BUMP_TITLE_MANY = "chore: Update outdated GitHub Actions versions"
BUMP_TITLE_ONE = "chore: Update outdated GitHub Actions version"
BUMP_COMMIT = "chore: Update outdated GitHub Actions versions"
BUMP_BULLET = "- Updated `%s` from `%s` to `%s` in `%s`\n"
PIN_TITLE_MANY = "chore: Pin GitHub Actions to commit SHAs"
PIN_TITLE_ONE = "chore: Pin GitHub Action to commit SHA"
PIN_COMMIT = "chore: Pin GitHub Actions to commit SHAs"
PIN_BULLET = "- Pinned `%s` from `%s` to `%s` in `%s`\n"

BUMP_INTRO = (
    "This change moves GitHub Actions whose major version is behind their latest release "
    "to that release."
)
PIN_INTRO = (
    "This change pins GitHub Actions to full commit SHAs. A tag can be moved or re-created, "
    "a commit SHA cannot, so pinned workflows keep running exactly the reviewed code."
)


def group_mentions(queue: DataFrame) -> DataFrame:
    """Each queued repository's mentions as one batch ordered by path, then line_number.

    Columns: repo_full_name, mentions (array of structs), n_mentions.
    """
    grouped = queue.groupBy("repo_full_name").agg(F.sort_array(F.collect_list(F.struct(*MENTION_FIELDS))).alias("mentions"))
    return grouped.select("repo_full_name", "mentions", F.size("mentions").cast("int").alias("n_mentions"))


def change_summaries(groups: DataFrame, modes: tuple[str, ...] = MODES) -> DataFrame:
    """Per repository and mode: title, body and commit message of the change.

    The title is plural above one mention, counting unresolved pins too.  Pin
    bodies list only mentions with a SHA, shortened to seven characters.
    """
    out = None
    for mode in modes:
        many = F.col("n_mentions") > 1
        if mode == BUMP:
            title = F.when(many, F.lit(BUMP_TITLE_MANY)).otherwise(F.lit(BUMP_TITLE_ONE))
            commit = F.lit(BUMP_COMMIT)
            bullets = F.transform(
                "mentions",
                lambda m: F.format_string(BUMP_BULLET, m.action_name, m.action_version, m.latest_version, m.path),
            )
            intro = F.lit(BUMP_INTRO)
        else:
            title = F.when(many, F.lit(PIN_TITLE_MANY)).otherwise(F.lit(PIN_TITLE_ONE))
            commit = F.lit(PIN_COMMIT)
            pinned = F.filter("mentions", lambda m: m.commit_sha.isNotNull())
            bullets = F.transform(
                pinned,
                lambda m: F.format_string(
                    PIN_BULLET, m.action_name, m.action_version, F.substring(m.commit_sha, 1, 7), m.path
                ),
            )
            intro = F.lit(PIN_INTRO)
        body = F.concat(intro, F.lit("\n\n"), F.array_join(bullets, ""))
        rows = groups.select(
            "repo_full_name", F.lit(mode).alias("mode"), title.alias("title"), body.alias("body"), commit.alias("commit_message")
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def competing_title(title, mode: str):
    """Whether a PR title competes with a change of ``mode`` (trimmed, lower-cased substring tests)."""
    t = F.lower(py_strip(title))
    if mode == BUMP:
        return t.contains("bump ") | t.contains("chore(deps): update ")
    return (
        (t.contains("pin") & t.contains("sha"))
        | (t.contains("pin") & t.contains("hash"))
        | t.contains("commit sha")
        | t.contains("pin to exact")
    )


def drop_competing(
    repositories: DataFrame, workflow_prs: DataFrame, own_logins: tuple[str, ...] = DEFAULT_OWN_LOGINS
) -> DataFrame:
    """Per repository: whether an open workflow PR blocks a bump and whether one blocks a pin.

    A PR by one of ``own_logins`` blocks both.  No counting PR means not
    blocked.  Columns: repo_full_name, blocked_bump, blocked_pin.
    """
    own = F.coalesce(F.col("author").isin(list(own_logins)), F.lit(False)) if own_logins else F.lit(False)
    flags = workflow_prs.select(
        "repo_full_name",
        F.coalesce(competing_title(F.col("title"), BUMP) | own, own).alias("b"),
        F.coalesce(competing_title(F.col("title"), PIN) | own, own).alias("p"),
    )
    per_repo = flags.groupBy("repo_full_name").agg(F.bool_or("b").alias("bb"), F.bool_or("p").alias("bp"))
    joined = repositories.select("repo_full_name").join(per_repo, "repo_full_name", "left")
    return joined.select(
        "repo_full_name",
        F.coalesce("bb", F.lit(False)).alias("blocked_bump"),
        F.coalesce("bp", F.lit(False)).alias("blocked_pin"),
    )


def latest_sessions(review_log: DataFrame) -> DataFrame:
    """Each repository's latest confirmation session: answer, pr_url, pr_state, branch_name, asked_at."""
    best = review_log.groupBy("repo_full_name").agg(
        F.max_by(F.struct("asked_at", "answer", "pr_url", "pr_state", "branch_name"), "asked_at").alias("s")
    )
    return best.select("repo_full_name", "s.*")


def branch_name(mode: str, as_of: dt.date):
    """Branch of a change: the mode's prefix and the audit date in epoch seconds."""
    epoch = int(dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc).timestamp())
    return F.lit(f"{BRANCH_PREFIX[mode]}-{epoch}")


def plan_proposals(
    queued: DataFrame,
    patches: DataFrame,
    competition: DataFrame,
    summaries: DataFrame,
    repositories: DataFrame,
    review_log: DataFrame,
    mode: str = BUMP,
    as_of: dt.date = dt.date(2026, 2, 1),
    interactive: bool = True,
) -> DataFrame:
    """One outcome per queued repository: no_change, competing_pr, declined or proposed.

    The first that applies wins: no file of the mode's rewrite changed; an
    open workflow PR competes; the latest confirmation answer, lower-cased
    only, is not "y" (or there is none), unless ``interactive`` is false.
    Columns: repo_full_name, mode, outcome, branch_name, base_branch, title,
    body, commit_message; the summary columns are null for no_change.
    """
    changed = patches.groupBy("repo_full_name").agg(F.bool_or("changed").alias("any_changed"))
    blocked_col = "blocked_bump" if mode == BUMP else "blocked_pin"
    blocked = competition.select("repo_full_name", F.col(blocked_col).alias("blocked"))
    sessions = latest_sessions(review_log).select("repo_full_name", "answer")
    summary = summaries.where(F.col("mode") == mode).select("repo_full_name", "title", "body", "commit_message")
    base = repositories.select("repo_full_name", "default_branch")
    j = (
        queued.select("repo_full_name")
        .join(changed, "repo_full_name", "left")
        .join(blocked, "repo_full_name", "left")
        .join(sessions, "repo_full_name", "left")
        .join(summary, "repo_full_name", "left")
        .join(base, "repo_full_name", "left")
    )
    approved = F.coalesce(F.lower(F.col("answer")) == "y", F.lit(False))
    outcome = (
        F.when(~F.coalesce(F.col("any_changed"), F.lit(False)), F.lit("no_change"))
        .when(F.coalesce(F.col("blocked"), F.lit(False)), F.lit("competing_pr"))
        .when(F.lit(interactive) & ~approved, F.lit("declined"))
        .otherwise(F.lit("proposed"))
    )
    j = j.withColumn("outcome", outcome)
    keep = F.col("outcome") != "no_change"
    return j.select(
        "repo_full_name",
        F.lit(mode).alias("mode"),
        "outcome",
        branch_name(mode, as_of).alias("branch_name"),
        F.coalesce(F.col("default_branch"), F.lit(DEFAULT_BASE_BRANCH)).alias("base_branch"),
        F.when(keep, F.col("title")).alias("title"),
        F.when(keep, F.col("body")).alias("body"),
        F.when(keep, F.col("commit_message")).alias("commit_message"),
    )


def receipts(review_log: DataFrame) -> DataFrame:
    """Submission receipts: each repository's latest session when it carries a PR URL (ledger schema)."""
    s = latest_sessions(review_log).where(F.col("pr_url").isNotNull())
    return s.select(
        "repo_full_name",
        "pr_url",
        "branch_name",
        F.col("asked_at").alias("created_at"),
        F.col("pr_state").alias("status"),
    )


def record_outcomes(
    proposals: DataFrame, exclusions: DataFrame, review_log: DataFrame, as_of: dt.date = dt.date(2026, 2, 1)
) -> DataFrame:
    """Exclusions after a run: prior rows plus every finished repository.

    Finished means no_change, competing_pr or declined, or proposed with a
    receipt; a proposed repository without one stays open for the next run.
    Columns: repo_full_name, source ('prior' or the outcome), excluded_at.
    """
    stamp = F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz")
    have_receipt = receipts(review_log).select("repo_full_name", F.lit(True).alias("receipt"))
    outcomes = proposals.select("repo_full_name", "outcome").join(have_receipt, "repo_full_name", "left")
    finished = outcomes.where((F.col("outcome") != "proposed") | F.coalesce(F.col("receipt"), F.lit(False)))
    added = finished.select("repo_full_name", F.col("outcome").alias("source"), stamp.alias("excluded_at"))
    prior = exclusions.select("repo_full_name", F.lit("prior").alias("source"), "excluded_at")
    return insert_set(prior, added, ["repo_full_name"])


def template_fill_inputs(proposals: DataFrame, templates: DataFrame) -> DataFrame:
    """Proposed repositories that have a PR template: the template and the change description."""
    proposed = proposals.where(F.col("outcome") == "proposed").select("repo_full_name", "body")
    joined = proposed.join(templates, "repo_full_name", "inner")
    return joined.select("repo_full_name", F.col("path").alias("template_path"), F.col("content").alias("template"), "body")
