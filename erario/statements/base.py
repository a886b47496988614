"""Base class and constants shared by the three statements."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.definition import FinalColumns, TableDefinition
from erario.functions import amounts, dates
from erario.functions.keys import surrogate_key
from erario.operators import grid

# The period tag of an annual public account.
ANNUAL_PERIOD = "CP"

CLASSIFICATION_COLUMNS = (
    "seccion",
    "label_col",
    "label",
    "code",
    "kept_row",
    "amount_cols",
    "amounts",
    "period_end",
    "rejected",
    "dropped",
)


class Statement(ABC):
    """Base class for a statement type.

    A sheet is processed in two steps: :meth:`classify` annotates every row without filtering, then
    :meth:`to_lines` transforms the valid rows to the table schema. Loads and quality reports share the
    same classification, so a report always reflects what the load actually did.
    """

    name: str
    job_prefix: str

    # The folder that entities upload to, the workbook's file name prefix, and the sheet containing the statement.
    folder: str
    file_stem: str
    sheet_name: str

    amount_names: tuple[str, ...]
    table: TableDefinition
    # The columns passed to :meth:`line_key`: a table column, followed by another table column or ``row_idx``.
    grain: tuple[str, str]
    lines_per_row = 1

    @property
    def table_name(self) -> str:
        return f"{self.name}_lines"

    def own(self, df: DataFrame) -> DataFrame:
        """Filter to the rows whose ``dataset`` matches this statement."""
        return df.filter(F.col("dataset") == self.name)

    def classify(self, df: DataFrame) -> DataFrame:
        """Return this statement's sheet rows with the classification columns appended.

        ``rejected`` is the reason the whole sheet is invalid and ``dropped`` the reason this row is excluded; both
        are null for valid rows. ``kept_row`` is the row retained when deduplicating on ``code``. ``label`` and
        ``amounts`` (in ``amount_names`` order) are read from the positions in ``label_col`` and ``amount_cols``.
        """
        return self._apply_rules(self.own(df)).select(
            *df.columns, *CLASSIFICATION_COLUMNS
        )

    def to_lines(self, classified_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Transform the valid classified rows into table rows, with ``passthrough_cols`` as the leading columns."""
        return self._shape(classified_df.filter(F.col("dropped").isNull())).select(
            *passthrough_cols, *self.table.columns
        )

    def lines(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Classify raw sheet rows and transform them into table rows."""
        return self.to_lines(self.classify(df), *passthrough_cols)

    def rejects(self, df: DataFrame) -> DataFrame:
        """Return the sheets that :meth:`lines` rejects, with the rejection ``reason``."""
        rejected_df = self.classify(df).filter(F.col("rejected").isNotNull())
        return rejected_df.select(
            *grid.SHEET_COLUMNS, F.col("rejected").alias("reason")
        ).distinct()

    def accrued(self) -> Column:
        """Return the accrued amount of a table row."""
        return F.col("devengado")

    def line_key(self, *grain: Column) -> Column:
        """Build a line item's surrogate key from the statement name, entity, fiscal year and ``grain`` columns."""
        return surrogate_key(
            F.lit(self.name), F.col("entity"), F.col("fiscal_year"), *grain
        )

    def defer_keys(self, lines_df: DataFrame) -> tuple[DataFrame, FinalColumns]:
        """Return table rows with placeholder keys, and the expression that computes the final surrogate keys.

        The input includes ``row_idx``, which is dropped. Keys are deferred because hashes do not compress:
        a key adds about as many shuffle bytes as the rest of its row.
        """
        group_col, item_col = map(F.col, self.grain)
        placeholder_df = lines_df.withColumn(
            "surrogate_key", item_col.cast("string")
        ).drop("row_idx")
        return placeholder_df, {
            "surrogate_key": self.line_key(group_col, F.col("surrogate_key"))
        }

    def code_of(self, label: Column) -> Column:
        """Return the code used to deduplicate a section, keeping the first row; null if duplicates are allowed."""
        return F.lit(None).cast("string")

    def _read_fixed_layout(self, df: DataFrame, label_col: int) -> DataFrame:
        """Parse rows whose amounts directly follow the label and whose period ends at fiscal year end.

        Each row is parsed independently, so this runs before the shuffle, which then moves numbers instead of cells.
        """
        label = grid.cell(label_col)
        num_amounts = len(self.amount_names)
        raw_amounts = F.when(
            F.col("code").isNotNull(), grid.cell_range(label_col + 1, num_amounts)
        )
        return df.withColumns(
            {"label": label, "code": self.code_of(label)}
        ).withColumns(
            {
                "row_width": F.size("cells"),
                "label_col": F.lit(label_col),
                "amount_cols": F.sequence(
                    F.lit(label_col + 1), F.lit(label_col + num_amounts)
                ),
                "amounts": amounts.parse_amount_array(raw_amounts),
                "period_end": dates.year_end(F.col("fiscal_year")),
            }
        )

    def _named_amounts(self) -> dict[str, Column]:
        return {
            name: F.get("amounts", position)
            for position, name in enumerate(self.amount_names)
        }

    @abstractmethod
    def _apply_rules(self, df: DataFrame) -> DataFrame:
        """Add the columns listed in ``CLASSIFICATION_COLUMNS``."""

    @abstractmethod
    def _shape(self, valid_df: DataFrame) -> DataFrame:
        """Add the target table's columns."""
