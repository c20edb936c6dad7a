"""Direct file system access for files that need exact names, which Spark's writers cannot produce.

Locations use Spark's URI format (`s3a://bucket/key`, `hdfs://host/path`, `file:/path`) and are
never percent-decoded. Like Spark, a `Folder` connects to S3 using the session's `fs.s3a.*`
settings, and it retains them when serialized to a task.
"""

import io
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

URI_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Maps Hadoop S3A settings to the equivalent Arrow S3 client options.
S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}

STAGING_FOLDER = "_staging"


class StoredFile(NamedTuple):
    path: str
    size: int
    last_modified: datetime


def hadoop_setting(spark: SparkSession, key: str) -> str | None:
    """Read a Hadoop setting from the session, falling back to the cluster config as Spark does."""
    return spark.conf.get(
        key, None
    ) or spark.sparkContext._jsc.hadoopConfiguration().get(key)


def s3_options(spark: SparkSession, bucket: str) -> dict[str, str | bool]:
    """Build Arrow S3 options from the endpoint, region and credentials Spark uses for a bucket."""

    def get_setting(name: str) -> str:
        keys = (f"fs.s3a.bucket.{bucket}.{name}", f"fs.s3a.{name}")
        return next(
            filter(None, (hadoop_setting(spark, key) for key in keys)), ""
        ).strip()

    options = {
        option: value
        for name, option in S3_OPTIONS.items()
        if (value := get_setting(name))
    }
    if get_setting("connection.ssl.enabled").lower() == "false":
        options["scheme"] = "http"
    if "endpoint_override" in options:
        options["force_virtual_addressing"] = (
            get_setting("path.style.access").lower() != "true"
        )
    elif "region" not in options:
        options["region"] = fs.resolve_s3_region(bucket)
    if "access_key" not in options:
        if role := get_setting("assumed.role.arn"):
            options["role_arn"] = role
        elif "Anonymous" in get_setting("aws.credentials.provider").partition(",")[0]:
            options["anonymous"] = True
    return options


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI so that Spark and Arrow resolve the same location."""
    if URI_PATTERN.fullmatch(location):
        return location
    default_fs = hadoop_setting(spark, "fs.defaultFS")
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(location)}"
    if not location.startswith("/"):
        raise ValueError(f"{location!r} must be an absolute path or a URI")
    return default_fs.rstrip("/") + location


def join(base: str, path: str) -> str:
    """Join `path` to `base`, rejecting path traversal because paths may come from input data."""
    if path.startswith("/") or ".." in path.split("/"):
        raise ValueError(f"{path!r} does not lie below {base}")
    return f"{base.rstrip('/')}/{path}".rstrip("/")


class Folder:
    """A directory in a file system or object store. Paths are relative to this directory."""

    def __init__(self, location: str) -> None:
        self.location = location
        match = URI_PATTERN.fullmatch(location)
        scheme, authority, path = match.groups("") if match else ("file", "", location)
        if scheme == "file":
            self._files = fs.LocalFileSystem()
            self._base = os.path.abspath(path)
        elif ARROW_SCHEMES.get(scheme, scheme) == "s3":
            self._files = fs.S3FileSystem(
                **s3_options(SparkSession.active(), authority)
            )
            self._base = (authority + path).rstrip("/")
        else:
            self._files, bucket = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
            self._base = (bucket.rstrip("/") + path).rstrip("/")

    @property
    def has_folders(self) -> bool:
        """Whether real directories exist. False for object stores, which only have key prefixes."""
        return self._files.type_name in ("local", "hdfs")

    def files(self, subdir: str = "") -> list[StoredFile]:
        """Recursively list the files under `subdir`, sorted by path."""
        prefix_length = len(self._base) + 1
        return sorted(
            StoredFile(info.path[prefix_length:], info.size, info.mtime)
            for info in self._list(subdir, recursive=True)
            if info.is_file
        )

    def folders(self, subdir: str = "") -> list[str]:
        """Return the sorted names of the immediate subdirectories of `subdir`."""
        entries = self._list(subdir, recursive=False)
        return sorted(
            info.base_name for info in entries if info.type == fs.FileType.Directory
        )

    def has_file(self, path: str) -> bool:
        return self._files.get_file_info(join(self._base, path)).is_file

    def open(self, path: str) -> pa.NativeFile:
        return self._files.open_input_file(join(self._base, path))

    def read(self, path: str) -> bytes:
        with self.open(path) as stream:
            return stream.read()

    def lines(self, path: str) -> Iterator[str]:
        with io.TextIOWrapper(self.open(path), encoding="utf-8") as stream:
            for line in stream:
                yield line.rstrip("\n")

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically, so that it appears at `path` only once complete.

        The file is first written to `_staging`, which data listings do not cover, so a retried
        or failed task never leaves a corrupt file.
        """
        target = join(self._base, path)
        staging_path = join(self._base, f"{STAGING_FOLDER}/{uuid.uuid4().hex}")
        try:
            with self._open_new(staging_path) as stream:
                yield stream
            self._make_parent(target)
            self._files.move(staging_path, target)
        except BaseException:
            with suppress(OSError):
                self._files.delete_file(staging_path)
            raise

    def write(self, path: str, content: bytes) -> None:
        with self.create(path) as stream:
            stream.write(content)

    def move(self, path: str, new_path: str) -> None:
        target = join(self._base, new_path)
        self._make_parent(target)
        self._files.move(join(self._base, path), target)

    @contextmanager
    def marker(self, subdir: str) -> Iterator[str]:
        """Create an empty, uniquely named marker file in `subdir` and delete it on exit."""
        path = f"{subdir}/{uuid.uuid4().hex}"
        self._open_new(join(self._base, path)).close()
        try:
            yield path
        finally:
            self._files.delete_file(join(self._base, path))

    def _list(self, subdir: str, recursive: bool) -> list[fs.FileInfo]:
        selector = fs.FileSelector(
            join(self._base, subdir), allow_not_found=True, recursive=recursive
        )
        return self._files.get_file_info(selector)

    def _open_new(self, path: str) -> pa.NativeFile:
        self._make_parent(path)
        return self._files.open_output_stream(path, compression=None)

    def _make_parent(self, path: str) -> None:
        if self.has_folders:
            self._files.create_dir(path.rpartition("/")[0])
