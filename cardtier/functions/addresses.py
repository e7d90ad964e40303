"""Column expressions for email addresses.

Two normalisations exist because the two routes into a list differ: the
report query trims ASCII spaces only, while the sync trims every Unicode
whitespace character.  All expressions are built-in Spark functions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
_WHITESPACE_RANGES = [
    (0x0009, 0x000D), (0x001C, 0x0020), (0x0085, 0x0085), (0x00A0, 0x00A0),
    (0x1680, 0x1680), (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F),
    (0x205F, 0x205F), (0x3000, 0x3000),
]
WHITESPACE = "".join(chr(c) for lo, hi in _WHITESPACE_RANGES for c in range(lo, hi + 1))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_address(c: Column | str) -> Column:
    """Strip Unicode whitespace at both ends, then lower-case; null stays null.

    ``btrim`` with an explicit character set walks the whole string, so it
    runs only when the first or last character is whitespace (rare): the
    guard keeps the common case to two one-character probes.
    """
    c = _col(c)
    ws = list(WHITESPACE)
    edge = F.left(c, F.lit(1)).isin(ws) | F.right(c, F.lit(1)).isin(ws)
    return F.lower(F.when(edge, F.btrim(c, F.lit(WHITESPACE))).otherwise(c))


def normalize_sql(c: Column | str) -> Column:
    """Trim U+0020 spaces only at both ends, then lower-case."""
    return F.lower(F.trim(_col(c)))


def is_blank_sql(c: Column | str) -> Column:
    """True for null or for a value that is empty once trailing spaces go.

    This is how a padded SQL comparison with '' behaves: a tab or no-break
    space counts as content.
    """
    c = _col(c)
    return c.isNull() | (F.rtrim(c) == F.lit(""))


def staff_suffix(domain: str) -> str:
    return "@" + domain.strip().lower()


def is_staff(c: Column | str, domain: str) -> Column:
    """The normalised address is in the staff domain exactly (no wildcards)."""
    return _col(c).endswith(F.lit(staff_suffix(domain)))


def is_staff_subdomain(c: Column | str, domain: str) -> Column:
    """The normalised address is in a subdomain of the staff domain."""
    return _col(c).endswith(F.lit("." + domain.strip().lower()))


def has_at_sign(c: Column | str) -> Column:
    return F.coalesce(_col(c).contains("@"), F.lit(False))


def is_list_address(c: Column | str, domain: str) -> Column:
    """The sync's acceptance test on a normalised value: has '@', not staff."""
    c = _col(c)
    return c.isNotNull() & c.contains("@") & ~is_staff(c, domain)


def sender_address(sender: Column | str = "sender") -> Column:
    """Raw From address of a nested ``sender`` struct (``sender.email.email``)."""
    return _col(sender).getField("email").getField("email")


def email_domain(c: Column | str) -> Column:
    """Text after the last '@'."""
    return F.substring_index(_col(c), "@", -1)
