"""Declared schemas: landed payload bodies and the tables the jobs write.

Nothing is ever inferred; every JSON body is parsed with one of these.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Marketplace listing page: {"page", "results": [{"name", "slug", ...}]}
LISTING_PAGE = _struct(("page", I), ("results", T.ArrayType(_struct(("name", S), ("slug", S)))))

# Marketplace detail: {"error"} or {"payload": {repository, action, releaseData}}
ACTION_DETAIL = _struct(
    (
        "payload",
        _struct(
            ("repository", _struct(("owner", S), ("name", S))),
            ("action", _struct(("stars", I))),
            ("releaseData", _struct(("latestRelease", _struct(("tagName", S))))),
        ),
    ),
)

# Repository search page: {"total_count", "items": [...]}
SEARCH_ITEM = _struct(
    ("full_name", S),
    ("clone_url", S),
    ("stargazers_count", I),
    ("archived", B),
    ("fork", B),
    ("pushed_at", S),
    ("size", I),
    ("default_branch", S),
)
SEARCH_PAGE = _struct(("items", T.ArrayType(SEARCH_ITEM)))

# Tag list page: [{"name", "commit": {"sha"}}]
TAG_PAGE = T.ArrayType(_struct(("name", S), ("commit", _struct(("sha", S)))))

# Single lookups: a ref ({"object": {"sha"}}) or a tag ({"commit": {"sha"}}).
REF_LOOKUP = _struct(("object", _struct(("sha", S))), ("commit", _struct(("sha", S))))

# Open-PR list page: [{"number", "title", "html_url", "user": {"login"}}]
OPEN_PR_PAGE = T.ArrayType(
    _struct(("number", I), ("title", S), ("html_url", S), ("user", _struct(("login", S))))
)

# Changed files of a PR: [{"filename"}]
PR_FILE_PAGE = T.ArrayType(_struct(("filename", S)))

# PR status lookup: {"merged", "state"}
PR_DETAIL = _struct(("merged", B), ("state", S))

# Release list page: [{"tag_name", "draft", "prerelease", "published_at"}]
RELEASE_PAGE = T.ArrayType(_struct(("tag_name", S), ("draft", B), ("prerelease", B), ("published_at", S)))

# Single repository lookup: {"default_branch", "archived"}
REPOSITORY_DETAIL = _struct(("default_branch", S), ("archived", B))

# Tables written by the jobs.
ACTIONS = _struct(
    ("name", S),
    ("owner", S),
    ("repo", S),
    ("stars", I),
    ("latest_version", S),
    ("latest_major_version", S),
    ("commit_sha", S),
    ("checked_at", TS),
)
REPOSITORIES = _struct(
    ("repo_full_name", S),
    ("clone_url", S),
    ("stars", I),
    ("archived", B),
    ("pushed_at", TS),
    ("fork", B),
    ("size", I),
    ("default_branch", S),
    ("checked_at", TS),
)
TAGS = _struct(("action_name", S), ("tag", S), ("commit_sha", S))
USAGE = _struct(
    ("repo_full_name", S),
    ("path", S),
    ("action_raw", S),
    ("action_name", S),
    ("action_version", S),
    ("line_number", I),
)
FINDINGS = _struct(
    ("repo_full_name", S),
    ("path", S),
    ("line_number", I),
    ("action_name", S),
    ("action_version", S),
    ("latest_major_version", S),
    ("is_outdated", B),
)
LEDGER = _struct(
    ("repo_full_name", S),
    ("pr_url", S),
    ("branch_name", S),
    ("created_at", TS),
    ("status", S),
)
EXCLUSIONS = _struct(("repo_full_name", S), ("excluded_at", TS))
REFERENCES = _struct(
    ("repo_full_name", S),
    ("path", S),
    ("job_id", S),
    ("step_index", I),
    ("action_raw", S),
    ("error", S),
)
DOCUMENTS = _struct(("repo_full_name", S), ("path", S), ("kind", S), ("value", S), ("error", S))

USAGE_COLUMNS = [f.name for f in USAGE.fields]
FINDINGS_COLUMNS = [f.name for f in FINDINGS.fields]
REPOSITORY_COLUMNS = [f.name for f in REPOSITORIES.fields]
