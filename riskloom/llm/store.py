"""Binary files in shared folders, opened by the tasks that read and write them."""

from __future__ import annotations

from pyarrow import fs

#: Scheme names of Hadoop's connectors and the names that PyArrow has for the same stores.
SCHEMES = {"s3a": "s3", "s3n": "s3", "abfs": "abfss"}


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder`` and the folder's path in it; a path without a scheme is a local one."""
    scheme, found, rest = folder.partition(":")
    if found and "/" not in scheme:
        return fs.FileSystem.from_uri(f"{SCHEMES.get(scheme, scheme)}:{rest}")
    return fs.LocalFileSystem(), folder
