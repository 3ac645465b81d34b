"""Action references, workflow lines and repository names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks recognised when a file is split into lines: CRLF as one break,
# or any one of LF, CR, VT, FF, FS, GS, RS, NEL, LINE SEPARATOR and
# PARAGRAPH SEPARATOR.
LINE_BREAK = "\\r\\n|[\\n\\r\\x0B\\f\\x1C\\x1D\\x1E\\x85\\u2028\\u2029]"

# Where a line begins inside a text: behind a break, but not between CR and LF
# and not at the end of the text.
LINE_START = "(?:(?<=[\\n\\x0B\\f\\x1C\\x1D\\x1E\\x85\\u2028\\u2029])|(?<=\\r)(?!\\n))(?!\\z)"

# White space after "uses:": the characters Python's str.isspace() accepts
# that can still occur inside a line.
USES_SPACE = (
    "[\\t\\x0B\\f \\x1C-\\x1F\\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

# Characters of an owner or repository name, and of a ref.
NAME_CHARS = "[A-Za-z0-9_-]"
REF_CHARS = "[A-Za-z0-9_.-]"

# A "uses:" line: "uses:", white space, owner/repo, "@", ref.  Unanchored, the
# leftmost match of a line counts.
USES_LINE_PATTERN = f"uses:{USES_SPACE}+({NAME_CHARS}+/{NAME_CHARS}+)@({REF_CHARS}+)"

# Every "uses:" position of a line at which a rewrite could apply: "uses:",
# spaces or tabs, owner/repo@ref.  The lookahead lets matches overlap, so each
# position is seen even inside an earlier match.
REWRITE_CANDIDATE_PATTERN = f"(?=uses:[ \\t]+({NAME_CHARS}+/{NAME_CHARS}+@{REF_CHARS}+))"


def lookup_name(action_raw: Column) -> Column:
    """The text of a raw reference before its first "@"; null without an "@"."""
    return F.when(action_raw.contains("@"), F.substring_index(action_raw, "@", 1))


def action_key(owner: Column, repo: Column) -> Column:
    """The "owner/repo" key of a catalogue row; null if either part is null."""
    return F.concat(owner, F.lit("/"), repo)


def dir_name(repo_full_name: Column) -> Column:
    """Checkout directory of a repository: every "/" becomes "_"."""
    return F.replace(repo_full_name, F.lit("/"), F.lit("_"))


def split_lines(text: Column) -> Column:
    """The lines of a text, each with its own line break, in order.

    Concatenating the elements gives the text back byte for byte; a final
    break adds no empty line.
    """
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, LINE_START, -1))


def strip_break(line: Column) -> Column:
    """A line from split_lines without its trailing break."""
    return F.regexp_replace(line, F.lit(f"(?:{LINE_BREAK})\\z"), F.lit(""))


def line_break(line: Column) -> Column:
    """The trailing break of a line from split_lines, or ""."""
    return F.regexp_extract(line, f"((?:{LINE_BREAK})\\z)", 1)
