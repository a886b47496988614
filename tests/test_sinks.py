import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from erario.definition import TableDefinition
from erario.operators import batches
from erario.operators.batches import BATCH_COLUMN
from erario.operators.sweep import Claim, accepted_batches
from erario.sinks.jdbc import default_database
from erario.sinks.loader import KeyViolation, load
from erario.sinks.warehouse import Warehouse
from erario.sources.tables import read_table
from tests.support.compare import sort_rows, values
from tests.support.tables import make_df

ITEMS = TableDefinition(
    {"id": "string", "note": "string", "year": "int"},
    key=("id",),
    partition_by=("year",),
)


@pytest.fixture(scope="module")
def database(spark):
    return Warehouse(spark, default_database(spark).url)


@pytest.fixture(params=["warehouse", "database"])
def table(request):
    return request.getfixturevalue(request.param).table(
        request.function.__name__, ITEMS
    )


@pytest.fixture
def items(spark):
    return lambda *rows: make_df(spark, rows, ITEMS.ddl)


def test_missing_table_reads_as_empty_until_created(table):
    assert not table.exists()
    assert table.read().dtypes == list(ITEMS.columns.items())
    table.create()
    assert table.exists()
    assert table.read().isEmpty()


def test_reload_then_upsert_then_insert(table, items):
    table.reload(items(("gone", "x", 2020)))
    table.reload(items(("k1", "año", 2020), ("k2", "old", 2021)))
    load(
        items(("k2", None, None), ("k3", "", 2022)).select("year", "id", "note"),
        table,
        "upsert",
    )
    load(items(("k4", "new", 2022)).drop("note"), table, "insert")
    assert values(table.read()) == [
        ("k1", "año", 2020),
        ("k2", None, None),
        ("k3", "", 2022),
        ("k4", None, 2022),
    ]


def test_delete_removes_only_matching_rows(table, items):
    table.reload(items(("k1", "a", 2020), ("k2", "a", 2021), ("k3", "b", 2021)))
    table.delete(items(("k2",), ("unknown",)).select("id"))
    assert values(table.read(), "id") == [("k1",), ("k3",)]


def test_jdbc_merge_rejects_padded_key_when_database_ignores_trailing_spaces(
    database, items
):
    table = database.table("padded", ITEMS)
    table.reload(items(("k", "stored", 2020)))
    with pytest.raises(Exception, match="duplicate key"):
        table.merge(items(("k ", "other", 2020), ("new", "x", 2020)))
    assert values(table.read()) == [("k", "stored", 2020)]


def test_jdbc_read_partitions_single_year_table_evenly(database, items):
    table = database.table("ranges", ITEMS)
    rows = [(f"k'{n:02}", None, 2020) for n in range(40)]
    table.reload(items(*rows))
    table.rows_per_connection = 10
    assert (
        values(table.read().groupBy(F.spark_partition_id()).count(), "count")
        == [(10,)] * 4
    )
    assert values(table.read()) == rows


def test_overwrite_replaces_schema(spark, table, items):
    load(items(("k1", "a", 2020)), table, "overwrite")
    load(make_df(spark, [("k2", 1.5)], "id string, amount double"), table, "overwrite")
    assert table.read().dtypes == [("id", "string"), ("amount", "double")]
    assert values(table.read()) == [("k2", 1.5)]


def test_failed_write_preserves_stored_rows(table, items):
    stored_rows = [("k1", "a", 2020), ("k2", "b", 2021)]
    table.reload(items(*stored_rows))
    note = F.when(F.col("id") == "k2", F.raise_error("disk on fire")).otherwise(
        "changed"
    )
    failing_df = items(*stored_rows).repartition(2, "id").withColumn("note", note)
    for write in (table.reload, table.merge, table.append, table.overwrite):
        with pytest.raises(Exception, match="disk on fire"):
            write(failing_df)
    assert values(table.read()) == stored_rows


def test_jdbc_reload_rolls_back_on_primary_key_violation(database, items):
    table = database.table("rolled_back", ITEMS)
    table.reload(items(("k1", "a", 2020)))
    with pytest.raises(Exception, match="duplicate key"):
        table.reload(items(("k2", "a", 2020), ("k2", "b", 2020)))
    assert values(table.read()) == [("k1", "a", 2020)]


def test_jdbc_merge_deduplicates_rows_staged_by_retried_task(database, items):
    table = database.table("retried", ITEMS)
    rows = [("k1", None, 2020), ("k2", "b", 2021)]
    table.merge(items(*rows, *rows))
    assert values(table.read()) == rows


def test_merge_rewrites_only_affected_partitions_and_keeps_old_snapshot_readable(
    warehouse, items
):
    table = warehouse.table("items", ITEMS)
    table.reload(items(("k1", "a", 2020), ("k2", "b", 2021)))
    before_df = table.read()
    table.merge(items(("k2", "c", 2021)))
    after_df = warehouse.table("items", ITEMS).read()
    (shared_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "year=2020" in shared_file
    assert values(before_df, "note") == [("a",), ("b",)]
    assert values(after_df, "note") == [("a",), ("c",)]


def test_frequent_small_appends_are_compacted(warehouse, items):
    table = warehouse.table("items", ITEMS)
    rows = [(f"k{n}", "a", 2020) for n in range(6)]
    for row in rows:
        table.append(items(row))
    assert len(table.read().inputFiles()) == 1
    assert values(table.read()) == rows


def test_single_key_touches_one_bucket_and_bucket_count_doubles_as_table_grows(
    warehouse, items
):
    table = warehouse.table("items", ITEMS)
    table.rows_per_bucket, rows = 25, [(f"k{n:03}", "a", 2020) for n in range(200)]
    for batch, bucket_count in [(rows[:100], 4), (rows[100:], 8)]:
        table.append(items(*batch))
        files_before = set(table.read().inputFiles())
        table.merge(items(rows[7]))
        assert (
            len(files_before) == bucket_count
            and len(files_before - set(table.read().inputFiles())) == 1
        )
    assert len(table.read_around(items(rows[7]).select("id")).inputFiles()) == 1
    assert values(warehouse.table("items", ITEMS).read()) == rows


def test_random_merges_and_deletes_match_dict_model(spark, warehouse):
    definition = replace(ITEMS, partition_by=("note", "year"))
    table, model, rng = warehouse.table("items", definition), {}, random.Random(3)
    table.rows_per_bucket = 8
    for step in range(6):
        keys = [f"k{n}" for n in rng.sample(range(20), 7)]
        rows = [
            (key, rng.choice([None, "a/b=c", "50% año+", "*"]), rng.choice([None, -1]))
            for key in keys
        ]
        if step % 3 == 2:
            table.delete(make_df(spark, rows, ITEMS.ddl).select("id"))
            model = {key: row for key, row in model.items() if key not in keys}
        else:
            table.merge(make_df(spark, rows, ITEMS.ddl))
            model |= dict(zip(keys, rows))
        assert values(table.read()) == sort_rows(model.values())


def test_nondeterministic_input_cannot_overwrite_partition(
    spark, warehouse, items, tmp_path
):
    table = warehouse.table("items", ITEMS)
    marker = tmp_path / "was read"
    table.reload(items(("k1", "a", 2020)))

    def get_nondeterministic_year(_):
        year = 2020 if marker.exists() else 2021
        marker.touch()
        return year

    with pytest.raises(RuntimeError, match="store them first"):
        table.append(
            items(("k2", "b", None)).withColumn(
                "year", F.udf(get_nondeterministic_year, "int")("id")
            )
        )
    assert values(table.read()) == [("k1", "a", 2020)]


def test_read_matching_pushes_filter_down_to_source(table, items, capsys):
    table.reload(items(("k1", "a", 2020), ("k2", "a", 2021), ("k3", "b", 2021)))
    matching_df = table.read_matching(
        items(("k2", None, 2021), ("k2", None, 2021), ("k3", None, 1)).select(
            "id", "year"
        )
    )
    matching_df.explain("formatted")
    assert "In(id, [k2,k3])" in capsys.readouterr().out
    assert values(matching_df) == [("k2", "a", 2021)]


def test_append_retries_and_merge_fails_on_concurrent_write(
    warehouse, items, monkeypatch
):
    table = warehouse.table("items", ITEMS)
    concurrent_writer = warehouse.table("items", ITEMS)
    original_write = table._write
    concurrent_keys = ["r1"]

    def write_after_concurrent_append(*args):
        while concurrent_keys:
            concurrent_writer.append(items((concurrent_keys.pop(), "a", 2020)))
        return original_write(*args)

    monkeypatch.setattr(table, "_write", write_after_concurrent_append)
    table.append(items(("k1", "a", 2020)))
    concurrent_keys.append("r2")
    with pytest.raises(FileExistsError):
        table.merge(items(("k2", "a", 2020)))
    assert values(table.read(), "id") == [("k1",), ("r1",), ("r2",)]


def test_postgresql_merge_stages_rows_then_upserts_in_one_transaction(
    spark, items, monkeypatch
):
    table = Warehouse(spark, "jdbc:postgresql://nowhere/finance").table("items", ITEMS)
    transactions = []
    monkeypatch.setattr(table, "exists", lambda: False)
    monkeypatch.setattr(
        table,
        "_transact",
        lambda *sql: transactions.append(re.sub(r"_\w{32}", "", "; ".join(sql))),
    )
    monkeypatch.setattr(DataFrameWriter, "save", lambda _: None)
    table.merge(items(("k1", "a", 2020)))
    assert transactions == [
        'CREATE TABLE "items" ("id" TEXT NOT NULL, "note" TEXT, "year" INTEGER, PRIMARY KEY ("id"))',
        'CREATE TABLE "stage" ("id" TEXT, "note" TEXT, "year" INTEGER, "id_is_set" BOOLEAN, "note_is_set" BOOLEAN)',
        'CREATE INDEX "stage_on" ON "stage" ("id"); '
        'DELETE FROM "items" WHERE EXISTS (SELECT 1 FROM "stage" s '
        'WHERE s."id" = "items"."id" AND LENGTH(s."id") = LENGTH("items"."id")); '
        'INSERT INTO "items" ("id", "note", "year") SELECT DISTINCT '
        'CASE WHEN "id_is_set" THEN "id" END, CASE WHEN "note_is_set" THEN "note" END, "year" FROM "stage"',
        'DROP TABLE "stage"',
    ]


def test_loader_rejects_invalid_input_before_writing(warehouse, items):
    table = warehouse.table("items", ITEMS)
    table.reload(items(("k1", "a", 2020)))
    with pytest.raises(ValueError, match="insert, upsert, overwrite"):
        load(items(), table, "replace")
    with pytest.raises(ValueError, match="no column extra"):
        load(items(("k2", "b", 2020)).withColumn("extra", F.lit(1)), table, "upsert")
    violations = [
        ("upsert", None, "null"),
        ("upsert", "k2", "repeated"),
        ("insert", "k1", "existing"),
    ]
    for method, invalid_key, reason in violations:
        with pytest.raises(KeyViolation, match=f"{reason}_key"):
            load(items(("k2", "b", 2020), (invalid_key, "b", 2020)), table, method)
    assert values(table.read()) == [("k1", "a", 2020)]


def simulate_sequential_inserts(existing_keys, batch_keys):
    """Simulate inserting (batch id, key) pairs in batch order and return the ids of the rejected batches."""
    existing_keys = set(existing_keys)
    rejected_ids = set()
    for batch_id in sorted({batch_id for batch_id, _ in batch_keys}):
        keys = [key for key_batch_id, key in batch_keys if key_batch_id == batch_id]
        if (
            None in keys
            or len(set(keys)) < len(keys)
            or existing_keys.intersection(keys)
        ):
            rejected_ids.add(batch_id)
        else:
            existing_keys.update(keys)
    return rejected_ids


@pytest.mark.parametrize("keys", [20, 90, 400])
def test_rejected_batch_releases_its_keys(spark, keys):
    rng = random.Random(2)
    batch_keys = [
        (batch_id, key) for batch_id in range(60) for key in rng.sample(range(keys), 2)
    ]
    batch_keys += [
        (batch_id, batch_id + offset)
        for batch_id in [*range(1000, 1006), *range(2000, 2040)]
        for offset in (0, 1)
    ]
    stored_df = make_df(spark, [(0,), (1,), (2,)], "id int")
    rejected_df = batches.find_conflicting_batches(
        make_df(spark, batch_keys, f"{BATCH_COLUMN} bigint, id int"), stored_df, ["id"]
    )
    assert values(rejected_df, BATCH_COLUMN) == [
        (batch_id,)
        for batch_id in sorted(simulate_sequential_inserts({0, 1, 2}, batch_keys))
    ]


def test_chained_hot_key_conflicts_resolve_without_sweep(spark, monkeypatch):
    batch_keys = [(batch_id, batch_id // 50) for batch_id in range(150)] + [
        (49, 1),
        (99, 2),
    ]
    monkeypatch.setattr(
        batches, "_swept", lambda *_: pytest.fail("A crowd was left to one task")
    )
    rejected_df = batches.find_conflicting_batches(
        make_df(spark, batch_keys, f"{BATCH_COLUMN} bigint, id int"),
        make_df(spark, [], "id int"),
        ["id"],
    )
    assert values(rejected_df, BATCH_COLUMN) == [
        (batch_id,) for batch_id in sorted(simulate_sequential_inserts((), batch_keys))
    ]


def test_sweep_of_long_conflict_chain_keeps_only_two_keys_in_memory():
    claims = (
        Claim(0, batch_id, key, key == batch_id)
        for batch_id in range(50_000)
        for key in (batch_id + 1, batch_id)
    )
    assert list(accepted_batches(claims, max_held=2)) == list(range(0, 50_000, 2))


def test_conflict_chain_exceeding_sweep_key_limit_resolves_in_multiple_passes(
    spark, monkeypatch
):
    batch_keys = [
        (batch_id, batch_id + offset) for batch_id in range(60) for offset in (0, 1)
    ]
    batch_keys += [
        (batch_id, 100 + later_id)
        for later_id in range(41, 47)
        for batch_id in (20, later_id)
    ]
    original_sweep, sweep_calls = batches._swept, []
    monkeypatch.setattr(
        batches, "_swept", lambda *args: sweep_calls.append(1) or original_sweep(*args)
    )
    incoming_df = make_df(spark, batch_keys, f"{BATCH_COLUMN} bigint, id int")
    stored_df = make_df(spark, [], "id int")
    rejected_df = batches.find_conflicting_batches(
        incoming_df, stored_df, ["id"], max_held=4
    )
    assert values(rejected_df, BATCH_COLUMN) == [
        (batch_id,) for batch_id in sorted(simulate_sequential_inserts((), batch_keys))
    ]
    assert len(sweep_calls) == 2


@pytest.mark.parametrize(
    "method, note, refusals", [("insert", "first", 3), ("upsert", "second", 2)]
)
def test_batch_load_is_idempotent(spark, warehouse, method, note, refusals):
    rows = [
        (1, "k", "first"),
        (2, "k", "second"),
        (3, "k", "x"),
        (3, "k", "x"),
        (4, None, "x"),
        (4, "k", "x"),
    ]
    incoming_df = make_df(spark, rows, "batch_id bigint, id string, note string")
    table = warehouse.table("items", ITEMS)
    rejected_df = load(incoming_df, table, method, batch_column="batch_id")
    assert (
        values(rejected_df)
        == [(2, "existing_key"), (3, "repeated_key"), (4, "null_key")][-refusals:]
    )
    load(incoming_df, table, method, batch_column="batch_id")
    assert values(table.read()) == [("k", note, None)]
