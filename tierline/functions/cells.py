"""Parse typed values from the string cells of manually edited files.

A null cell means the column was missing from the file; a blank cell is an empty string. Leading
and trailing ASCII whitespace is always ignored.
"""

import string

from tierline import policy
from tierline.functions.numeric import is_finite

# Stricter than a cast, which would also accept "12d", "0x1p3" and "Infinity".
_DECIMAL = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def trimmed(cell: str) -> str:
    """Strip leading and trailing ASCII whitespace."""
    return f"btrim({cell}, '{string.whitespace}')"


def text(cell: str, absent: str = "") -> str:
    """Return the trimmed cell, or ``absent`` if it is null."""
    return f"coalesce({trimmed(cell)}, '{absent}')"


def number_or_null(cell: str) -> str:
    """Parse a finite decimal number, returning null if the cell is missing or invalid."""
    parsed = f"double(if({cell} RLIKE r'{_DECIMAL}', {cell}, NULL))"
    # The lambda makes Spark parse the cell once, and stops codegen from compiling the parsing of
    # a whole record into a single method that is too large for the JVM to JIT-compile.
    return f"get(filter(array({parsed}), number -> {is_finite('number')}), 0)"


def number(cell: str) -> str:
    """Parse a finite decimal number, defaulting to 0."""
    return f"coalesce({number_or_null(cell)}, 0D)"


def tier(cell: str) -> str:
    """Floor the cell's value to a tier number, defaulting to the worst tier if none matches."""
    map_entries = ", ".join(f"{t.number}L, {t.number}" for t in policy.TIERS)
    matched_tier = f"try_element_at(map({map_entries}), floor({number(cell)}))"
    return f"coalesce({matched_tier}, {policy.WORST_TIER.number})"


def action(cell: str) -> str:
    """Return the credit action without validating it, or the worst tier's action if null."""
    return text(cell, policy.WORST_TIER.action)


def flag(cell: str) -> str:
    """Parse a boolean, treating only "true" (case-insensitive) as true."""
    return rf"coalesce({cell} RLIKE r'(?i)^\s*+true\s*+\z', false)"


def comma_list(cell: str) -> str:
    """Split a comma-separated list into trimmed, non-blank entries, preserving order."""
    return rf"regexp_extract_all(coalesce({cell}, ''), r'[^,\s](?:[^,]*[^,\s])?', 0)"
