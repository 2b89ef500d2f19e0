"""File I/O for tasks on any filesystem Arrow supports: a shared mount, HDFS, S3 or GCS."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

BUFFER_BYTES = 1 << 20


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", path):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, resolved_path = _resolve_filesystem(path)
    return file_system.open_input_file(resolved_path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``path`` on success, so task retries are safe."""
    file_system, resolved_path = _resolve_filesystem(path)
    folder = resolved_path.rpartition("/")[0]
    temp_path = f"{folder}/_draft-{uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, None, BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, resolved_path)
