"""Arithmetic on monetary amounts. Sums use decimals rounded to cents, so they do not depend on row order."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(30,2)"
MONEY_OVERFLOW_LIMIT = 1e28

# Statements report rounded values, so totals match within one unit and individual amounts within half a cent.
TOTAL_TOLERANCE = 1
FIGURE_TOLERANCE = 0.005


@dataclass(frozen=True, eq=False)
class Money:
    """An amount of any magnitude, stored as the decimal ``cents`` (null if missing) plus the double ``excess``.

    Only values that would overflow the decimal go into ``excess``. The two components are summed separately and
    combined at the end, so very large values count towards a total without losing cent precision when they cancel out.
    """

    cents: Column
    excess: Column

    @classmethod
    def of(cls, amount: Column | str) -> "Money":
        """Convert a double, rounding to cents with ties away from zero. Non-finite values are treated as missing."""
        amount = finite(amount)
        is_overflow = F.abs(amount) >= MONEY_OVERFLOW_LIMIT
        return cls(
            F.when(is_overflow, 0.0).otherwise(amount).cast(MONEY_TYPE),
            F.when(is_overflow, amount).otherwise(0.0),
        )

    @classmethod
    def named(cls, name: str) -> "Money":
        """Read an amount from the column pair that :func:`columns` created for ``name``."""
        return cls(*map(F.col, column_names(name)))

    def __add__(self, other: "Money") -> "Money":
        return Money(self.cents + other.cents, self.excess + other.excess)

    def __sub__(self, other: "Money") -> "Money":
        return Money(self.cents - other.cents, self.excess - other.excess)

    def each(self, func: Callable[[Column], Column]) -> "Money":
        """Apply a function, such as an aggregate, to both components."""
        return Money(func(self.cents), func(self.excess))

    def double(self) -> Column:
        return self.cents.cast("double") + self.excess

    def descending(self) -> Column:
        """Return a descending sort key that uses the exact decimal to break ties between equal doubles."""
        return F.struct(-self.double(), -self.cents)


def column_names(*names: str) -> list[str]:
    return [column for name in names for column in (name, f"{name}_excess")]


def columns(**amounts: Money) -> dict[str, Column]:
    """Return the cents and excess columns of each amount, keyed by column name."""
    components = (
        component
        for amount in amounts.values()
        for component in (amount.cents, amount.excess)
    )
    return {
        name: component.alias(name)
        for name, component in zip(column_names(*amounts), components)
    }


def finite(amount: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.when(F.abs(amount) < float("inf"), amount)


def total(amount: Column | str) -> Money:
    """Aggregate amounts into a sum that is exact to the cent, treating missing values as 0."""
    return Money.of(amount).each(F.sum).each(F.zeroifnull)


def safe_divide(dividend: Money, divisor: Money) -> Column:
    """Return the quotient as a double, or null if the divisor is not positive."""
    return F.when(
        divisor.double() > 0, F.try_divide(dividend.double(), divisor.double())
    )


def differ(left: Column, right: Column) -> Column:
    """Return whether exactly one value is null or the two differ by more than half a cent."""
    return F.coalesce(
        F.abs(left - right) > FIGURE_TOLERANCE, left.isNull() != right.isNull()
    )


def as_doubles(*names: str, **derived: Money) -> list[Column]:
    """Convert the named and derived amounts to double columns for output."""
    amounts = {name: Money.named(name) for name in names} | derived
    return [amount.double().alias(name) for name, amount in amounts.items()]
