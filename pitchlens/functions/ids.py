"""UUID checks and canonical forms as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX = "[0-9a-fA-F]"
_HYPHENATED = f"{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}}"
# Accepted spellings: hyphenated 8-4-4-4-12, the same in braces or after a
# case-insensitive "urn:uuid:" prefix, or 32 bare hex digits.
UUID_PATTERN = (
    rf"\A(?:{_HYPHENATED}|\{{{_HYPHENATED}\}}|(?i:urn:uuid:){_HYPHENATED}|{_HEX}{{32}})\z"
)


def is_uuid(col: Column) -> Column:
    """True when ``col`` is a UUID in any accepted spelling (false for null)."""
    return F.coalesce(col.rlike(UUID_PATTERN), F.lit(False))


def canonical_uuid(col: Column) -> Column:
    """Lower-case hyphenated form of a valid UUID; null for anything else.

    Two regex passes: one strips the prefix, braces and hyphens (leaving the
    32 hex digits), one re-inserts the hyphens.
    """
    hexdigits = F.lower(F.regexp_replace(col, r"(?i)\Aurn:uuid:|[{}-]", ""))
    formatted = F.regexp_replace(hexdigits, r"\A(.{8})(.{4})(.{4})(.{4})(.{12})\z", "$1-$2-$3-$4-$5")
    return F.when(is_uuid(col), formatted)


def name_uuid(namespace: str, col: Column) -> Column:
    """A stable name-based UUID (version 3 layout) of ``namespace:col``.

    The same input always gives the same id, so re-running a load never mints
    new ids for old rows.
    """
    h = F.md5(F.concat(F.lit(namespace + ":"), col.cast("string")))
    variant = F.lower(F.conv(((F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 8).cast("string"), 10, 16))
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-3"), F.substring(h, 14, 3),
        F.lit("-"), variant, F.substring(h, 18, 3), F.lit("-"), F.substring(h, 21, 12),
    )
