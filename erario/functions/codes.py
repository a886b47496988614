"""Parse the code prefixes of statement line labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions.text import SPACE, extract_or_null, trim

# Concept codes for the budget balance detail lines: revenue, spending, carry-over, interest, debt.
CONCEPTS = (
    "A1",
    "A2",
    "A3",
    "B1",
    "B2",
    "C1",
    "C2",
    "E1",
    "E2",
    "F1",
    "F2",
    "G1",
    "G2",
)

# Label formats: "A1. text" for balance concepts, "a1) text" for items, "A. text" for headings.
_CONCEPT = rf"\A({'|'.join(CONCEPTS)})\."
_ITEM = rf"\A{SPACE}*+([A-Za-z][0-9]++)\)"
_HEADING = rf"\A{SPACE}*+([A-Z]\.)"
_DETAIL = rf"\A{SPACE}*+([a-z][0-9]++)\)"
_HEADING_OR_DETAIL = rf"\A{SPACE}*+(?:[A-Z]\.|[a-z][0-9]++\))"


def concept(label: Column) -> Column:
    """Extract the concept code, e.g. ``A1`` from ``A1. Text`` or ``A3`` from ``A3.1``. The label is not trimmed."""
    return extract_or_null(label, _CONCEPT)


def sublabel(label: Column) -> Column:
    """Return the first line of text after the concept code, or the whole label if it has no concept code."""
    text = F.regexp_extract(label, rf"{_CONCEPT}{SPACE}*+([^\n]*+)", 2)
    return F.when(label.rlike(_CONCEPT), text).otherwise(label)


def item_code(label: Column) -> Column:
    """Extract the item code in upper case, e.g. ``B01`` from ``b01) Text``."""
    return F.upper(extract_or_null(label, _ITEM))


def strip_item_code(label: Column) -> Column:
    """Remove the item code from a label and trim the result."""
    return trim(F.regexp_replace(label, _ITEM, ""))


def chapter(code: Column | str) -> Column:
    """Return the spending chapter, which is the leading letter of the item code."""
    return F.substring(code, 1, 1)


def heading_key(label: Column) -> Column:
    """Extract the heading key, e.g. ``A.`` from ``A. Text``."""
    return extract_or_null(label, _HEADING)


def detail_key(label: Column) -> Column:
    """Extract the detail key, e.g. ``a1`` from ``a1) Text``."""
    return extract_or_null(label, _DETAIL)


def has_outline_key(label: Column) -> Column:
    """Return whether the label starts with a heading key or a detail key."""
    return label.rlike(_HEADING_OR_DETAIL)


def has_any_code(label: Column) -> Column:
    """Return whether the label starts with a concept code, an item code or an outline key."""
    return label.rlike(rf"\A(?:{_CONCEPT}|{_ITEM}|{_HEADING})")
