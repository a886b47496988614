"""Publishing a file commits a table write, so exactly one concurrent writer must succeed."""

import io
import os
import threading
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from types import SimpleNamespace

import pytest

from erario.definition import TableDefinition
from erario.execution import run_concurrently
from erario.filesystem import CONDITIONAL_CREATE, FileSystem
from tests.support.compare import values
from tests.support.tables import make_df


class FakeObjectStore:
    """Fake Hadoop object store client that commits writes on close and does not support rename."""

    def __init__(self, loses_answers=False):
        self.objects = {}
        self.loses_answers = loses_answers

    def hasPathCapability(self, path, capability):
        return capability == CONDITIONAL_CREATE

    def exists(self, path):
        return path.getName() in self.objects

    def open(self, path):
        return SimpleNamespace(
            readAllBytes=lambda: self.objects[path.getName()], close=lambda: None
        )

    def createFile(self, path):
        buffer = io.BytesIO()

        def close():
            already_exists = self.exists(path)
            self.objects.setdefault(path.getName(), buffer.getvalue())
            if already_exists or self.loses_answers:
                raise OSError("Precondition failed")

        builder = SimpleNamespace(
            build=lambda: SimpleNamespace(write=buffer.write, close=close)
        )
        return SimpleNamespace(
            must=lambda *option: {(CONDITIONAL_CREATE, True): builder}[option]
        )


def test_exactly_one_concurrent_publish_succeeds(spark, tmp_path, monkeypatch):
    fs = FileSystem(spark, str(tmp_path / "año 100%"))
    barrier = threading.Barrier(8)
    original_link = os.link

    def link_after_barrier(*paths):
        barrier.wait(timeout=60)
        original_link(*paths)

    monkeypatch.setattr(os, "link", link_after_barrier)
    with ThreadPoolExecutor(8) as pool:
        futures = [
            pool.submit(fs.publish_text, "versions/1.json", str(writer_id))
            for writer_id in range(8)
        ]
    winner_id = int(fs.read_text("versions/1.json"))
    assert futures.pop(winner_id).exception() is None
    assert all(isinstance(future.exception(), FileExistsError) for future in futures)
    assert fs.data_in("versions") == ["1.json"]


def test_publish_falls_back_to_rename_without_hard_links(spark, tmp_path, monkeypatch):
    def raise_permission_error(*paths):
        raise PermissionError("No links on this disk")

    monkeypatch.setattr(os, "link", raise_permission_error)
    fs = FileSystem(spark, str(tmp_path))
    fs.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        fs.publish_text("1.json", "second")
    assert fs.read_text("1.json") == "first" and fs.data_in(".") == ["1.json"]


@pytest.mark.parametrize("loses_answers", [False, True])
def test_object_store_publish_uses_conditional_write_without_rename(
    spark, tmp_path, loses_answers
):
    fs = FileSystem(spark, str(tmp_path))
    fs._store = FakeObjectStore(loses_answers)
    fs.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        fs.publish_text("1.json", "second")
    assert fs._store.objects == {"1.json": b"first"}


def test_conditional_create_matches_hadoop_option_key(spark):
    options = getattr(spark._jvm, "org.apache.hadoop.fs.Options$CreateFileOptionKeys")
    assert options.FS_OPTION_CREATE_CONDITIONAL_OVERWRITE == CONDITIONAL_CREATE


def test_concurrent_appends_preserve_all_rows(spark, warehouse):
    definition = TableDefinition({"id": "int"}, key=("id",))
    rows = [(n,) for n in range(4)]
    appends = (
        partial(
            warehouse.table("items", definition).append, make_df(spark, [row], "id int")
        )
        for row in rows
    )
    run_concurrently(spark, *appends)
    assert values(warehouse.table("items", definition).read()) == rows
