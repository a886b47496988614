"""List and fetch files on executors. This module has no imports from the rest of the package."""

import errno
import posixpath
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

CONTENT_BYTES_PER_BATCH = 16 * 1024 * 1024
ENTRY_SCHEMA = pa.schema(
    {
        "root": pa.string(),
        "path": pa.string(),
        "doc_id": pa.string(),
        "is_folder": pa.bool_(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
    }
)


def list_below(
    folders: Iterator[pa.RecordBatch], descents: int
) -> Iterator[pa.RecordBatch]:
    """List the entries under each directory, whose ``path`` is relative to its ``root``.

    Each batch traverses up to ``descents`` subdirectories and yields the rest to be redistributed across tasks.
    """
    for batch in folders:
        filesystems = _open_filesystems(batch["root"])
        queue = deque(batch.to_pylist())
        remaining_descents = descents
        while queue:
            folder, entries = queue.popleft(), []
            filesystem, base_path = filesystems[folder["root"]]
            for child in filesystem.get_file_info(
                fs.FileSelector(posixpath.join(base_path, folder["path"]))
            ):
                child_paths = {
                    column: posixpath.join(folder[column], child.base_name)
                    for column in ("path", "doc_id")
                }
                entry = folder | child_paths | _entry_metadata(child)
                if entry["is_folder"] and remaining_descents:
                    queue.append(entry)
                    remaining_descents -= 1
                else:
                    entries.append(entry)
            yield pa.RecordBatch.from_pylist(entries, ENTRY_SCHEMA)


def look_up(places: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield entries for the candidate paths in ``places`` that point to existing files."""
    for batch in places:
        filesystems = _open_filesystems(batch["root"])
        entries = []
        for candidate in batch.to_pylist():
            filesystem, base_path = filesystems[candidate["root"]]
            try:
                file_info = filesystem.get_file_info(
                    posixpath.join(base_path, candidate["path"])
                )
            except OSError as error:
                # Treat a name that is invalid on this file system as a missing file. All other errors must propagate.
                if error.errno not in (errno.ENAMETOOLONG, errno.EINVAL):
                    raise
                continue
            if file_info.is_file:
                entries.append(candidate | _entry_metadata(file_info))
        yield pa.RecordBatch.from_pylist(entries, ENTRY_SCHEMA)


def fetch(
    files: Iterator[pa.RecordBatch], max_bytes: int = CONTENT_BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Replace ``root`` and ``path`` with the file's ``content``, which is null if it was deleted after listing.

    An output batch is flushed once its content reaches ``max_bytes``, so its last file may exceed the limit.
    """
    for batch in files:
        filesystems = _open_filesystems(batch["root"])
        metadata = batch.drop_columns(["root", "path"])
        contents, buffered_bytes = [], 0
        for end, (root, path) in enumerate(
            zip(batch["root"].to_pylist(), batch["path"].to_pylist()), start=1
        ):
            filesystem, base_path = filesystems[root]
            contents.append(_read(filesystem, posixpath.join(base_path, path)))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= max_bytes or end == len(batch):
                yield metadata[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.large_binary())
                )
                contents, buffered_bytes = [], 0


def _read(filesystem: fs.FileSystem, path: str) -> bytes | None:
    try:
        with filesystem.open_input_file(path) as file:
            return file.read()
    except FileNotFoundError:
        return None


def _entry_metadata(file_info: fs.FileInfo) -> dict:
    is_folder = file_info.type == fs.FileType.Directory
    return {
        "is_folder": is_folder,
        "modified_at": file_info.mtime,
        "size_bytes": file_info.size,
    }


def _open_filesystems(roots: pa.Array) -> dict[str, tuple[fs.FileSystem, str]]:
    # Hadoop uses the s3a:// scheme for S3, while Arrow expects s3://.
    return {
        root: fs.FileSystem.from_uri(root.replace("s3a://", "s3://"))
        for root in set(roots.to_pylist())
    }
