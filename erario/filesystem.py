"""Read and write small control files on any storage supported by the session's Hadoop configuration."""

import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Hadoop uses this key for both the create option and the corresponding path capability.
CONDITIONAL_CREATE = "fs.option.create.conditional.overwrite"


class FileSystem:
    """Hadoop FileSystem wrapper that resolves paths relative to a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._store = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._store.makeQualified(self._path(root)).toString().rstrip("/")

    def exists(self, path: str) -> bool:
        return self._store.exists(self._at(path))

    def data_in(self, folder: str) -> list[str]:
        """List a folder's entries, excluding hidden ones such as ``_SUCCESS``. A missing folder counts as empty."""
        entries = (
            self._store.listStatus(self._at(folder)) if self.exists(folder) else []
        )
        return [
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith(("_", "."))
        ]

    def data_below(self, folder: str, depth: int) -> list[str]:
        """Like :meth:`data_in`, but list the relative paths exactly ``depth`` levels below a folder."""
        names = self.data_in(folder)
        if depth == 1:
            return names
        return [
            f"{name}/{subpath}"
            for name in names
            for subpath in self.data_below(f"{folder}/{name}", depth - 1)
        ]

    def rename(self, src: str, dst: str) -> None:
        """Move a file or folder. The destination must not exist."""
        self._store.mkdirs(self._at(dst).getParent())
        if self.exists(dst) or not self._store.rename(self._at(src), self._at(dst)):
            raise OSError(f"The storage refused to move {self.root}/{src} to {dst}")

    def read_text(self, path: str) -> str:
        stream = self._store.open(self._at(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Write a file that must not exist yet."""
        stream = self._store.create(self._at(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._store.mkdirs(self._at(name))
        self._store.deleteOnExit(self._at(name))
        return f"{self.root}/{name}"

    @contextmanager
    def scratch_folder(self, prefix: str) -> Iterator[str]:
        """Yield a :meth:`temporary_folder` and delete it on context exit."""
        folder = self.temporary_folder(prefix)
        try:
            yield folder
        finally:
            self._store.delete(self._path(folder), True)
            self._store.cancelDeleteOnExit(self._path(folder))

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically. If concurrent writers conflict, all but one get ``FileExistsError``.

        This requires an operation that never overwrites: a conditional write on an object store that supports it, a
        hard link on a mounted disk, or a rename on HDFS. On other storage, two racing writers may both succeed.
        """
        supports_conditional_create = self._store.hasPathCapability(
            self._at(path), CONDITIONAL_CREATE
        )
        try:
            (self._put_if_absent if supports_conditional_create else self._move_in)(
                path, text.encode()
            )
        except (OSError, Py4JJavaError) as error:
            if not self.exists(path):
                raise OSError(
                    f"The storage refused to publish {self.root}/{path}"
                ) from error
            # A request retried after a lost response fails on the file it created, so matching content means success.
            if self.read_text(path) != text:
                raise FileExistsError(
                    f"Another writer has published {self.root}/{path}"
                ) from error

    def _put_if_absent(self, path: str, content: bytes) -> None:
        with closing(
            self._store.createFile(self._at(path))
            .must(CONDITIONAL_CREATE, True)
            .build()
        ) as stream:
            stream.write(content)

    def _move_in(self, path: str, content: bytes) -> None:
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.create(temp_path, content)
        try:
            if not (self.root.startswith("file:") and self._link(temp_path, path)):
                self.rename(temp_path, path)
        finally:
            self._store.delete(self._at(temp_path), False)

    def _link(self, src: str, dst: str) -> bool:
        """Hard-link a local file. Return False if ``dst`` exists or the filesystem does not support hard links."""
        try:
            os.link(*(self._at(path).toUri().getPath() for path in (src, dst)))
        except OSError:
            return False
        return True

    def _at(self, path: str):
        return self._path(self.root if path == "." else f"{self.root}/{path}")
