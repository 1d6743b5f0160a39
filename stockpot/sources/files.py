"""File system access without a Spark session, for use in tasks or in programs that only have PyArrow."""

from __future__ import annotations

import io
import os
import re
from collections.abc import Iterable

from pyarrow.fs import FileSelector, FileSystem

SUCCESS_MARKER = "_SUCCESS"


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve an absolute URI or local path to a file system and a path within it."""
    match = re.fullmatch(r"(\w+):(?://([^/]*))?(/.*)", uri, re.DOTALL)
    scheme, authority, path = (
        match.groups("") if match else ("file", "", os.path.abspath(uri))
    )
    file_system, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, root.rstrip("/") + path


def open_file(uri: str) -> io.BufferedReader:
    """Open a file of any size for buffered random-access reads."""
    file_system, path = resolve_file_system(uri)
    return io.BufferedReader(file_system.open_input_file(path), 2**16)


def list_dir(folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if the folder is missing.

    The listing is held in memory, so the folder should be of moderate size.
    """
    file_system, path = resolve_file_system(folder)
    return [
        entry.base_name
        for entry in file_system.get_file_info(FileSelector(path, allow_not_found=True))
    ]


def parse_version_numbers(names: Iterable[str]) -> list[int]:
    """Parse version numbers from ``v<n>`` folder names, newest first. Other names are ignored."""
    return sorted(
        (int(name[1:]) for name in names if re.fullmatch(r"v[0-9]+", name)),
        reverse=True,
    )


def version_path(result_dir: str, version: int) -> str:
    """Return the path of a version under ``result_dir``."""
    return f"{result_dir}/v{version:05d}"


def latest_version_path(result_dir: str) -> str:
    """Return the path of the latest version with a success marker, or raise ``FileNotFoundError`` if there is none."""
    for version in parse_version_numbers(list_dir(result_dir)):
        if SUCCESS_MARKER in list_dir(version_path(result_dir, version)):
            return version_path(result_dir, version)
    raise FileNotFoundError(f"No complete version in {result_dir}")
