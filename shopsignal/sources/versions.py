"""Atomic publishing of versioned output using commit markers, without renames or deletes."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shopsignal.sources.files import create_empty_file, list_names_descending

_PUBLISHED_MARKER = "_published"


def iter_published_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """Iterate over the paths of a folder's published versions, newest first."""
    return (
        f"{folder}/{name}"
        for name in list_names_descending(spark, f"{folder}/{_PUBLISHED_MARKER}")
    )


@contextmanager
def new_version(spark: SparkSession, folder: str, suffix: str = "") -> Iterator[str]:
    """Yield a new version path and publish it on successful exit. Failed writes are never visible to readers.

    Concurrent writers to the same folder are not supported.
    """
    latest_version = next(
        list_names_descending(spark, f"{folder}/{_PUBLISHED_MARKER}"), "0"
    )
    version_number = int(latest_version.partition("-")[0]) + 1
    version_name = f"{version_number:09d}-{uuid.uuid4().hex[:12]}{suffix}"
    yield f"{folder}/{version_name}"
    create_empty_file(spark, f"{folder}/{_PUBLISHED_MARKER}/{version_name}")
