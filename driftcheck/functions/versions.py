"""Version tags and major-version comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A catalogue tag that has a major version: optional "v", ASCII digits, then
# any number of ".digits" groups, matched against the whole value.
CATALOGUE_TAG_PATTERN = r"^v?([0-9]+)(\.[0-9]+)*\z"

# A comparable major: between 1 and 18 ASCII digits, so it fits in a bigint.
MAJOR_DIGITS_PATTERN = r"^[0-9]{1,18}\z"


def catalogue_major(tag: Column) -> Column:
    """Major version of a catalogue tag, such as "v4" for "v4.2.0" or "3.1".

    Tags that are not plain dotted numbers ("nightly", "v2.1-beta") and null
    tags give null.
    """
    return F.when(
        tag.rlike(CATALOGUE_TAG_PATTERN),
        F.concat(F.lit("v"), F.regexp_extract(tag, CATALOGUE_TAG_PATTERN, 1)),
    )


def detected_major(version: Column) -> Column:
    """Numeric major of a detected or latest version, else null.

    All leading "v"s are removed and the text before the first "." is read as
    a number when it is 1 to 18 ASCII digits: "v2.1-beta" is 2, "vv2" is 2,
    "v007" is 7, while "v2-beta", "main" and "" have no major.
    """
    head = F.substring_index(F.ltrim(version, F.lit("v")), ".", 1)
    return F.when(head.rlike(MAJOR_DIGITS_PATTERN), head.cast("bigint"))


def is_major_outdated(detected: Column, latest: Column) -> Column:
    """True when the detected major is numerically below the latest major.

    Only majors are compared, so "v4.0" is current against "v4.9" and "v9" is
    behind "v10".  Any value without a major, or null, gives false.
    """
    return F.coalesce(detected_major(detected) < detected_major(latest), F.lit(False))


def is_comparable(version: Column, line_number: Column) -> Column:
    """A usage row whose version starts with a lower-case "v" on a located line."""
    return F.coalesce(version.startswith("v") & (line_number != -1), F.lit(False))


def is_full_sha(version: Column) -> Column:
    """The ref is a full commit SHA: exactly 40 lower-case hex characters."""
    return F.coalesce(version.rlike(r"^[0-9a-f]{40}\z"), F.lit(False))
