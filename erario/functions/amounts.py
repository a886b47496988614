"""Parse accounting-style text such as ``($1,000.50)`` or ``50-`` into signed numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions.text import SPACE, WHITE_SPACE, trim

MINUS_SIGN = "−"

# Characters ignored around or between digits: no-break spaces, space, currency symbol, thousands separator.
FORMATTING_CHARS = "   $,"

_MINUS = f"[-{MINUS_SIGN}]"
_FORMATTING = f"[{FORMATTING_CHARS}]*+"
_PADDING = f"[{FORMATTING_CHARS}{SPACE}]*+"
_DIGITS = f"[0-9][0-9{FORMATTING_CHARS}]*+"
_SIGN = f"(?:[-+{MINUS_SIGN}]{_FORMATTING})?"
_MAGNITUDE = rf"(?:{_DIGITS}(?:\.[0-9{FORMATTING_CHARS}]*+)?|\.{_FORMATTING}{_DIGITS})(?:[eE]{_FORMATTING}{_SIGN}{_DIGITS})?"

# Supported formats: plain numbers, formatted numbers, and accounting negatives (parentheses or trailing minus).
_PLAIN = r"\A-?[0-9]++\.?[0-9]*+\z"
_FORMATTED = rf"\A{_PADDING}{_SIGN}{_MAGNITUDE}{_PADDING}\z"
_UNSIGNED = f"{SPACE}*+{_FORMATTING}{_MAGNITUDE}{_PADDING}"
_NEGATED = rf"\A(?:{SPACE}*+\({_UNSIGNED}\)|{_UNSIGNED}{_MINUS}){SPACE}*+\z"


def normalize_signs(cell: Column) -> Column:
    """Trim a cell and normalize ``(x)``, ``x-`` and U+2212 to a leading ``-``. Blank cells become null."""
    text = F.replace(trim(cell), F.lit(MINUS_SIGN), F.lit("-"))
    length = F.length(text)

    def prepend_minus(start: int) -> Column:
        return F.concat(F.lit("-"), trim(text.substr(F.lit(start), length - start)))

    return (
        F.when((text == "") | text.rlike(r"\A(?i)nan\z"), None)
        .when(text.startswith("(") & text.endswith(")"), prepend_minus(2))
        .when(text.endswith("-") & ~text.startswith("-"), prepend_minus(1))
        .otherwise(text)
    )


def parse_amount(cell: Column) -> Column:
    """Parse a cell as a finite double, ignoring formatting characters and treating signs as :func:`normalize_signs` does.

    Invalid or non-finite values become null. Commas are never treated as decimal separators.
    """
    return _finite_or_null(_parse_number(cell))


def parse_amount_array(cells: Column) -> Column:
    """Apply :func:`parse_amount` to every element of an array."""
    return F.transform(F.transform(cells, _parse_number), _finite_or_null)


def _parse_number(cell: Column) -> Column:
    """Parse a cell as a double. Patterns match the raw value, so plain numbers and free text are never rewritten."""
    cleaned = F.translate(cell, f"{MINUS_SIGN}(){FORMATTING_CHARS}{WHITE_SPACE}", "-")
    return (
        F.when(cell.rlike(_PLAIN), cell.cast("double"))
        .when(cell.rlike(_FORMATTED), cleaned.cast("double"))
        .when(cell.rlike(_NEGATED), -F.rtrim(cleaned, F.lit("-")).cast("double"))
    )


def _finite_or_null(number: Column) -> Column:
    # Adding zero turns -0.0 into 0.0.
    return F.when((number > float("-inf")) & (number < float("inf")), number + 0.0)
