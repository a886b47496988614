"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.execution import broadcast_if_small, ship_package, store, store_briefly
from erario.llm.arrays import CHUNK_BYTES, chunk_slices

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_TOP_K_SALT_BUCKETS = 256


class ScratchTables(ExitStack):
    """Context manager for intermediate tables, which are deleted on release or when the context exits."""

    def __init__(self):
        super().__init__()
        self._lifetimes: dict[DataFrame, ExitStack] = {}

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        table_stack = self.enter_context(ExitStack())
        table = table_stack.enter_context(store_briefly(rows, label))
        self._lifetimes[table] = table_stack
        return table

    def release(self, *tables: DataFrame) -> None:
        for table in tables:
            self._lifetimes.pop(table).close()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size unless it is already configured.

    Batches are kept small because the executor and its worker hold several off-heap copies of each one.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, CHUNK_BYTES)


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that calls it in chunks of a few megabytes, measured on its first argument."""
    prepare_workers(spark)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(*(c[chunk] for c in columns)) for chunk in chunk_slices(columns[0])]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def set_aside(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so their names cannot collide with temporary columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items()),
    )


def unnest_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing any columns of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    input_cols = (F.col("row")[name].alias(name) for name in names)
    return rows.select(
        *input_cols, *(value.alias(name) for name, value in result_cols.items())
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    nested_df = set_aside(rows, result=struct_col)
    return unnest_columns(
        nested_df,
        **{
            name: F.col("result")[name]
            for name in nested_df.schema["result"].dataType.names
        },
    )


def draw(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def bounded_sample(
    rows: DataFrame, total_rows: int, limit: int, sample_key: Column
) -> DataFrame:
    """Sample up to ``limit`` rows by a key from :func:`draw`, prefiltering to about twice that many in the tasks."""
    return (
        rows.filter(sample_key < (2 * limit + 20) / max(total_rows, 1))
        .orderBy(sample_key)
        .limit(limit)
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their ``rank``. Intended for a few very large groups.

    Rows are ranked within salt buckets first, so the task that ranks a group sees only each bucket's top rows.
    """

    def take_top_k(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return df.withColumn("rank", rank).filter(F.col("rank") <= limit)

    return take_top_k(
        take_top_k(
            rows, *keys, F.pmod(F.xxhash64(*order_by), F.lit(_TOP_K_SALT_BUCKETS))
        ),
        *keys,
    )


def compare_in_tiles(
    rows: DataFrame,
    keys: Sequence[str],
    id_col: str,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    output_schema: str,
    block_rows: int,
    num_passes: int = 1,
) -> DataFrame:
    """Compare each query row (``guest`` is true) with every candidate row (``guest`` is false) with the same keys.

    Both sides are hash-partitioned into blocks of about ``block_rows``. A tile pairs one block from each side and
    is handled by one ``compare(queries, candidates)`` call, so a skewed key is split into many normal-sized tasks.

    Keys are processed in ``num_passes`` passes. Each rereads ``rows``, stores its results and releases its shuffle,
    so executor disks hold only one pass at a time and losing an executor costs at most one pass.
    """
    is_query = F.col("guest")
    block_counts = rows.groupBy(*keys).agg(
        F.ceil(F.count_if(is_query) / block_rows).alias("guest_blocks"),
        F.ceil(F.count_if(~is_query) / block_rows).alias("host_blocks"),
    )
    block_counts = broadcast_if_small(
        block_counts.filter(F.least("guest_blocks", "host_blocks") > 0)
    )

    def select_by_side(query_col: str, candidate_col: str) -> Column:
        return F.when(is_query, F.col(query_col)).otherwise(F.col(candidate_col))

    def compare_sides(tile: pa.Table) -> pa.Table:
        return compare(tile.filter(pc.field("guest")), tile.filter(~pc.field("guest")))

    def run_pass(pass_index: int) -> DataFrame:
        pass_df = rows.filter(
            F.pmod(F.xxhash64(*keys), F.lit(num_passes)) == pass_index
        ).join(block_counts, list(keys))
        replicated_df = pass_df.select(
            *rows.columns,
            F.pmod(
                F.xxhash64(id_col), select_by_side("guest_blocks", "host_blocks")
            ).alias("own"),
            F.explode(
                F.sequence(F.lit(0), select_by_side("host_blocks", "guest_blocks") - 1)
            ).alias("other"),
        )
        tile_keys = {
            "guest_block": select_by_side("own", "other"),
            "host_block": select_by_side("other", "own"),
        }
        tiles = (
            replicated_df.withColumns(tile_keys)
            .drop("own", "other")
            .groupBy(*keys, *tile_keys)
        )
        return store(tiles.applyInArrow(compare_sides, output_schema), "compared-tiles")

    return reduce(DataFrame.unionByName, map(run_pass, range(num_passes)))
