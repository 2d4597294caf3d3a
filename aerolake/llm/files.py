"""Binary files in the storage that executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file, and its path there."""
    return fs.FileSystem.from_uri(uri) if ":/" in uri else (fs.LocalFileSystem(), uri)


def new_file(folder: str, suffix: str) -> str:
    """An unused name; a task that runs again writes another file, and only files that its result names count."""
    store, path = located(folder)
    store.create_dir(path, recursive=True)
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
