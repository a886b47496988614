"""Tests for the query plan properties that the jobs rely on at scale."""

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from erario.execution import broadcast_if_small, get_checkpoint_dir
from erario.operators import grid
from erario.operators.membership import probably_among
from erario.plans.audit import audited_reload
from erario.plans.extract import read_sheets, workbook_rejects
from erario.plans.loads import FullReload, LatestUpsert
from erario.quality.formulas import formula_totals
from erario.quality.sheets import chapter_total_checks, dropped_rows, sheet_rejects
from erario.reports.revenue import revenue_outline
from erario.reports.spending import top_underspent_lines
from erario.session import configure_shuffle_partitions
from erario.sources import catalog, workbooks
from erario.sources.folders import read_folders
from erario.sources.tables import read_table, read_workbooks
from erario.statements import BALANCE, STATEMENTS
from tests.support.compare import values
from tests.support.sheets import make_sheet_rows, make_workbook_row, write_file_tree
from tests.support.tables import append_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("statement", STATEMENTS, ids=lambda statement: statement.name)
def test_statement_plan_has_one_scan_one_shuffle_and_no_python_udfs(
    spark, data_dir, plan_of, statement
):
    plan = plan_of(statement.lines(read_table(spark, data_dir, "sheet_rows")))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "Python" not in plan
    assert f"EqualTo(dataset,{statement.name})" in plan


@pytest.mark.parametrize(
    "query", [chapter_total_checks, formula_totals, revenue_outline]
)
def test_sheet_checks_reuse_statement_shuffle(spark, data_dir, plan_of, query):
    assert plan_of(query(spark, data_dir)).count("Exchange") == 1


@pytest.fixture
def misshapen_sheets(tmp_path):
    """Write malformed sheets that every statement rejects: too wide, no section title and a misplaced amount."""
    cells = [["A. Text", *[None] * 8, "5"]] * 9
    rows = [
        row
        for s in STATEMENTS
        for n in range(200)
        for row in make_sheet_rows(f"{s.name}-{n}", s, cells)
    ]
    return append_rows(tmp_path, "sheet_rows", rows)


def patch_sheet_task_count(monkeypatch, data_dir, num_tasks):
    size_bytes = os.path.getsize(f"{data_dir}/sheet_rows.parquet/part-0.parquet")
    monkeypatch.setattr(
        grid, "STORED_BYTES_PER_TASK", size_bytes // num_tasks, raising=False
    )


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_dropped_rows_parallelism_scales_with_table_size(
    spark, misshapen_sheets, monkeypatch
):
    expected = values(dropped_rows(spark, misshapen_sheets))
    patch_sheet_task_count(monkeypatch, misshapen_sheets, 60)
    result_df = dropped_rows(spark, misshapen_sheets)
    assert len(expected) == 5_400 and values(result_df) == expected
    assert get_max_partition_rows(result_df) <= len(expected) / 20


def test_sheet_rejects_parallelism_scales_with_table_size(
    spark, misshapen_sheets, monkeypatch
):
    expected = values(sheet_rejects(spark, misshapen_sheets))
    patch_sheet_task_count(monkeypatch, misshapen_sheets, 60)
    result_df = sheet_rejects(spark, misshapen_sheets)
    assert len(expected) == 600 and values(result_df) == expected
    assert get_max_partition_rows(result_df) <= len(expected) / 20


def test_highly_compressed_sheets_are_partitioned_by_row_count(
    spark, misshapen_sheets, monkeypatch
):
    expected = values(sheet_rejects(spark, misshapen_sheets))
    monkeypatch.setattr(grid, "STORED_ROWS_PER_TASK", 90, raising=False)
    result_df = sheet_rejects(spark, misshapen_sheets)
    assert len(expected) == 600 and values(result_df) == expected
    assert get_max_partition_rows(result_df) <= len(expected) / 20


def test_small_file_with_millions_of_rows_has_no_oversized_partition(spark, tmp_path):
    blank_forms = spark.range(4_000_000).selectExpr(
        "string(id div 50) AS doc_id", "array('A1. Text', '0') AS cells"
    )
    blank_forms.write.parquet(f"{tmp_path}/forms")
    assert (
        sum(part.stat().st_size for part in tmp_path.glob("forms/*.parquet"))
        < grid.STORED_BYTES_PER_TASK
    )
    partitioned_df = grid.gather_sheets(spark.read.parquet(f"{tmp_path}/forms"))
    assert get_max_partition_rows(partitioned_df) <= 300_000


@pytest.mark.parametrize("statement", STATEMENTS, ids=lambda statement: statement.name)
def test_large_statement_is_shuffled_once(
    spark, misshapen_sheets, monkeypatch, plan_of, statement
):
    patch_sheet_task_count(monkeypatch, misshapen_sheets, 60)
    nodes = plan_of(
        statement.lines(read_table(spark, misshapen_sheets, "sheet_rows")), "formatted"
    ).split("\n\n")
    (shuffle,) = (node for node in nodes if "hashpartitioning" in node)
    assert ("cells#" in shuffle) == (statement.name == "revenue")


def test_discovery_never_reads_file_contents(spark, data_dir, plan_of):
    assert "content" not in plan_of(catalog.file_resolve(spark, data_dir))


def test_folder_source_fetches_files_only_after_selection(spark, tmp_path, plan_of):
    files = catalog.catalog(
        read_folders(
            spark,
            write_file_tree(tmp_path, [make_workbook_row(BALANCE, "town", 2024, [1])]),
        )
    )
    plan = plan_of(read_sheets(files, catalog.deduplicate_filings(files)))
    assert "Broadcast" not in plan and "content" not in plan
    assert plan.index("MapInArrow") < plan.index("LeftSemi")


@pytest.mark.parametrize(
    "job", [FullReload(BALANCE), LatestUpsert(BALANCE)], ids=lambda job: job.name
)
def test_workbook_content_reaches_decoder_without_shuffle(
    spark, data_dir, mounted, plan_of, job
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    files = catalog.catalog(read_workbooks(session, mounted(data_dir)))
    nodes = plan_of(read_sheets(files, job.choose(files)), "formatted").split("\n\n")
    content_operators = [node.split()[1] for node in nodes if "content#" in node]
    assert content_operators.count("Scan") == 1
    assert set(content_operators) == {"Scan", "Filter", "Project", "MapInArrow"}


@pytest.mark.parametrize(
    "job", [FullReload(BALANCE), LatestUpsert(BALANCE)], ids=lambda job: job.name
)
def test_plan_omits_content_column_when_decoder_can_fetch_it(
    spark, data_dir, plan_of, job
):
    files = catalog.catalog(read_workbooks(spark, data_dir))
    assert "content#" not in plan_of(read_sheets(files, job.choose(files)), "formatted")


@pytest.mark.parametrize("query", [audited_reload, workbook_rejects])
def test_multi_statement_jobs_read_workbooks_once(spark, data_dir, monkeypatch, query):
    decoded_count = spark.sparkContext.accumulator(0)
    original_decode = workbooks.decode

    def count_rows(batches):
        for batch in batches:
            decoded_count.add(batch.num_rows)
            yield batch

    def counting_decode(files, *passthrough_columns):
        return original_decode(
            files.mapInArrow(count_rows, files.schema), *passthrough_columns
        )

    monkeypatch.setattr(workbooks, "decode", counting_decode)
    query(spark, data_dir).collect()
    get_expected_files = (
        catalog.file_resolve if query is audited_reload else catalog.file_catalog
    )
    assert decoded_count.value == get_expected_files(spark, data_dir).count()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = probably_among(spark.range(200_000), spark.range(0, 200_000, 2), "id")
    assert filtered_df.filter("id % 2 = 0").count() == 100_000
    assert filtered_df.count() < 100_100


def test_top_lines_apply_partial_limit_before_shuffle(spark, data_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(top_underspent_lines(spark, data_dir))


def test_lookup_is_broadcast_only_within_size_limit(spark, plan_of):
    lookup_df = spark.range(100)
    assert "strategy=broadcast" in plan_of(broadcast_if_small(lookup_df), "extended")
    assert "strategy=broadcast" not in plan_of(
        broadcast_if_small(lookup_df, max_bytes=100), "extended"
    )


def test_shuffle_partitions_scale_with_input_size(spark):
    session = spark.newSession()
    configure_shuffle_partitions(
        session.range(2**10).selectExpr(f"{2**30} AS size_bytes")
    )
    assert session.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    ) == str(2**14)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
