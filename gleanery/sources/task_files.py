"""Shared storage access for code that runs without a SparkSession, such as tasks and data sources."""

from __future__ import annotations

import os
import re

from pyarrow import fs


def resolve_path(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow file system and path."""
    if scheme := re.match(r"(?!file:)(\w+)://", location):
        return fs.FileSystem.from_uri(
            location.replace("s3a", "s3", 1) if scheme[1] == "s3a" else location
        )
    return fs.LocalFileSystem(), os.path.abspath(re.sub(r"\Afile:(//)?", "", location))
