"""Recompute balance sheet totals from the formulas printed in their labels."""

import math
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from erario.execution import ship_package
from erario.functions import amounts, money
from erario.functions.text import SPACE, extract_or_null
from erario.operators import grid
from erario.sources.tables import read_sheet_rows
from erario.statements import BALANCE

# Match labels such as "II.Text(II=I-A3)" after all whitespace is removed.
_TERM_PATTERN = "[A-Z]++[0-9]*+"
_TOTAL_PATTERN = (
    rf"(?s)\A([A-Z]++)\..*\(\1=({_TERM_PATTERN}(?:[+-]{_TERM_PATTERN})*+)\)\z"
)

_AMOUNT_FIELDS = dict.fromkeys(("computed", "printed", "gap"), pa.float64())
_RESULT_TYPE = pa.list_(
    pa.struct(
        {
            "name": pa.string(),
            "row_idx": pa.int32(),
            "depth": pa.int32(),
            **_AMOUNT_FIELDS,
        }
    )
)


def formula_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each printed total with the accrued value computed from its formula, resolving nested references.

    Formulas only reference their own sheet, so each sheet is evaluated locally, in one step per term regardless
    of nesting depth. A total that depends on an undefined term or a circular reference evaluates to null.
    """
    ship_package(spark)
    rows_df = BALANCE.classify(read_sheet_rows(spark, data_dir)).where(
        F.col("rejected").isNull()
    )
    compact_label = F.regexp_replace("label", f"{SPACE}++", "")
    accrued_col_idx = F.get("amount_cols", BALANCE.amount_names.index("devengado"))
    is_concept = F.col("dropped").isNull()
    terms = F.regexp_extract_all(
        F.regexp_extract("compact", _TOTAL_PATTERN, 2),
        F.lit(f"[+-]?{_TERM_PATTERN}"),
        0,
    )
    total_struct = F.struct("name", "row_idx", "printed", terms.alias("terms"))
    sheets_df = (
        rows_df.where(is_concept | F.col("label").contains("="))
        .withColumns(
            {
                "compact": compact_label,
                "accrued": amounts.parse_amount(grid.cell(accrued_col_idx)),
            }
        )
        .withColumns(
            {
                "name": extract_or_null(F.col("compact"), _TOTAL_PATTERN),
                "printed": money.finite("accrued"),
            }
        )
        .withColumn("is_first", F.col("row_idx") == grid.first_row_per_key("name"))
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(is_concept, F.struct("code", "printed"))).alias(
                "concepts"
            ),
            F.collect_list(
                F.when(F.col("name").isNotNull() & F.col("is_first"), total_struct)
            ).alias("totals"),
        )
    )
    evaluate_udf = F.arrow_udf(_evaluate_sheets, from_arrow_type(_RESULT_TYPE))
    return sheets_df.select("doc_id", F.inline(evaluate_udf("concepts", "totals")))


def _evaluate_sheets(concepts: pa.Array, totals: pa.Array) -> pa.Array:
    return pa.array(
        map(_evaluate_formulas, concepts.to_pylist(), totals.to_pylist()), _RESULT_TYPE
    )


def _evaluate_formulas(concepts: list[dict], totals: list[dict]) -> list[dict]:
    """Evaluate totals in topological order, using arbitrary-precision integer cents."""
    values = {
        concept["code"]: _to_cents(concept["printed"]) or 0 for concept in concepts
    }
    depths = dict.fromkeys(values, 0)
    unresolved_counts = {total["name"]: len(total["terms"]) for total in totals}
    dependents = defaultdict(list)
    for total in totals:
        for term in total["terms"]:
            dependents[term.lstrip("+-")].append(total)

    newly_resolved = list(values)
    while newly_resolved:
        for total in dependents[newly_resolved.pop()]:
            name, terms = total["name"], total["terms"]
            unresolved_counts[name] -= 1
            if not unresolved_counts[name]:
                values[name] = sum(
                    values[term.lstrip("+-")] * (-1 if term[0] == "-" else 1)
                    for term in terms
                )
                depths[name] = 1 + max(depths[term.lstrip("+-")] for term in terms)
                newly_resolved.append(name)

    def build_result(total: dict) -> dict:
        computed = values.get(total["name"])
        printed = _to_cents(total["printed"])
        diff = None if None in (computed, printed) else printed - computed
        amount_fields = {
            "computed": _from_cents(computed),
            "printed": _from_cents(printed),
            "gap": _from_cents(diff),
        }
        return total | {"depth": depths.get(total["name"])} | amount_fields

    return [build_result(total) for total in totals]


def _to_cents(amount: float | None) -> int | None:
    """Convert an amount to cents from its shortest decimal representation, rounding half away from zero."""
    if amount is None:
        return None
    abs_cents = math.floor(Fraction(repr(abs(amount))) * 100 + Fraction(1, 2))
    return -abs_cents if amount < 0 else abs_cents


def _from_cents(cents: int | None) -> float | None:
    return None if cents is None else float(Decimal(cents) / 100)
