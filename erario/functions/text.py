"""Text functions that handle Unicode whitespace, which Spark's ``trim`` and ``\\s`` only partly cover."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Character classes for Java regular expressions.
SPACE = r"\p{IsWhite_Space}"
WORD = r"[\p{L}\p{N}_]"

# Placeholders that spreadsheet tools produce when they convert a missing label to a string.
MISSING_LABELS = ("", "nan", "None")


def trim(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_text(text: Column) -> Column:
    """Lowercase the text, collapse consecutive whitespace to a single space, and trim it."""
    # The pattern skips single ASCII spaces, so most labels need no replacement.
    return F.trim(F.regexp_replace(F.lower(text), f"{SPACE}(?:{SPACE}++|(?<! ))", " "))


def extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, returning null instead of an empty string."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def label_or_null(label: Column) -> Column:
    """Replace missing-label placeholders with null."""
    return F.when(~label.isin(*MISSING_LABELS), label)
