"""The three annual statements: their file locations and the rules that transform their sheets into line items."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.cases import case_when
from erario.statements.balance import BALANCE
from erario.statements.base import Statement
from erario.statements.expenditure import EXPENDITURE
from erario.statements.revenue import REVENUE

STATEMENTS = (BALANCE, EXPENDITURE, REVENUE)


def classify_all(df: DataFrame) -> DataFrame:
    """Classify the rows of each statement with that statement's rules and union the results."""
    return reduce(
        DataFrame.unionByName, (statement.classify(df) for statement in STATEMENTS)
    )


def first_matching_dataset(predicate: Callable[[Statement], Column]) -> Column:
    """Return the name of the first statement that satisfies ``predicate``, or null if none does."""
    return case_when((predicate(statement), statement.name) for statement in STATEMENTS)


def select_by_dataset(get_value: Callable[[Statement], object]) -> Column:
    """Return the result of ``get_value`` for the statement matching each row's ``dataset``."""
    return case_when(
        (F.col("dataset") == statement.name, get_value(statement))
        for statement in STATEMENTS
    )
