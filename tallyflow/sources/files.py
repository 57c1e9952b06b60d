"""Files that tasks open themselves, in any store that pyarrow reaches."""

from __future__ import annotations

import re

from pyarrow import fs


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it.

    Hadoop's names are accepted: ``file:/folder`` and ``s3a://bucket/folder``.
    """
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
