"""Hadoop FileSystem helpers for small files such as reports, settings and completion markers."""

from __future__ import annotations

import json
import math
import uuid
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    return bool(glob_paths(spark, path))


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return ``path`` if it exists, otherwise raise ``FileNotFoundError`` with ``what`` as the description."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} not found at {path}")
    return path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def fingerprint(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the total size and latest modification time of the matching paths, for change detection."""
    fs, path = _get_fs_and_path(spark, pattern)
    statuses = list(fs.globStatus(path) or ())
    return {
        "bytes": sum(
            fs.getContentSummary(status.getPath()).getLength() for status in statuses
        ),
        "modified": max(
            (status.getModificationTime() for status in statuses), default=0
        ),
    }


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, overwriting any existing one."""
    fs, target_path = _get_fs_and_path(spark, path)
    fs.create(target_path, True).close()


def read_json(spark: SparkSession, path: str, what: str) -> Any:
    """Read and parse a single JSON document."""
    fs, source_path = _get_fs_and_path(spark, require_path(spark, path, what))
    stream = fs.open(source_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document to a temporary file and rename it, so that readers do not see a partial write."""
    text = json.dumps(
        _to_json_safe(document), indent=2, ensure_ascii=False, default=str
    )
    parent_dir, _, name = path.rpartition("/")
    fs, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{parent_dir or '.'}/_{name}.{uuid.uuid4().hex}.draft"
    )
    _write(fs, temp_path, text)
    if not fs.rename(temp_path, target_path):
        # Some file systems cannot rename over an existing file, so fall back to overwriting it in place.
        _write(fs, target_path, text)
        fs.delete(temp_path, False)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _write(fs: Any, path: Any, text: str) -> None:
    stream = fs.create(path, True)
    try:
        stream.write(f"{text}\n".encode())
    finally:
        stream.close()


def _to_json_safe(value: Any) -> Any:
    """Recursively replace NaN and infinities, which JSON cannot represent, with ``None``."""
    if isinstance(value, dict):
        return {key: _to_json_safe(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_to_json_safe(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value
