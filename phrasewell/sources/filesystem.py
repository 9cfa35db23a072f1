"""File operations that the DataFrame API does not provide, for any Hadoop file system."""

import re
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

# Returns a PyArrow file system and a directory path within it. Serializable for use in tasks.
Opener = Callable[[], tuple[fs.FileSystem, str]]

_SPARK_OUTPUT_GLOB = (
    "{part-*,_SUCCESS,_draft-*,_temporary,.*.crc,.spark-staging-*,__magic*}"
)

# Maps each PyArrow S3 option to the suffix of the equivalent Hadoop S3A config key.
_S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


def literal_path(path: str) -> str:
    """Escape glob characters such as ``[``, ``{`` and ``*`` so Spark reads the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def arrow_storage(path: str, **options: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `Folder.path` to a PyArrow file system and path, for use inside a task."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), path.removeprefix("file:")
    scheme, location = path.split("://", 1)
    if options and scheme == "hdfs":
        host, _, root = location.partition("/")
        return fs.HadoopFileSystem(f"hdfs://{host}", 0, extra_conf=options), f"/{root}"
    if options:
        return fs.S3FileSystem(**options), location
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def get_arrow_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the session's S3 or HDFS settings for a path as `arrow_storage` options."""
    scheme, _, location = path.partition("://")
    hadoop_conf = _get_hadoop_conf(spark)
    if scheme == "hdfs":
        return dict(
            hadoop_conf.getValByRegex(
                r"^dfs\.(nameservices|ha\.|namenode\.rpc|client\.)"
            )
        )
    if scheme not in ("s3", "s3a"):
        return {}
    bucket = location.split("/")[0]
    options = {
        option: hadoop_conf.get(f"fs.s3a.bucket.{bucket}.{suffix}")
        or hadoop_conf.get(f"fs.s3a.{suffix}")
        for option, suffix in _S3_OPTIONS.items()
    }
    return {option: value for option, value in options.items() if value}


def _get_hadoop_conf(spark: SparkSession):
    """Return the context's Hadoop config with session overrides, as used by Spark's readers."""
    return spark._jsparkSession.sessionState().newHadoopConf()


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        location = self._hadoop.Path(str(path))
        self._fs = location.getFileSystem(_get_hadoop_conf(spark))
        self._location = self._fs.makeQualified(location)
        self.path: str = self._location.toString().rstrip("/")

    @property
    def is_mounted(self) -> bool:
        """Whether the directory is on a locally mounted file system, which needs no config."""
        return self.path.startswith("file:")

    def opener(self) -> Opener:
        """Return an `Opener` for Python tasks, which lack Hadoop access. The directory must exist.

        Mount tables are resolved here, and the session's endpoints and credentials are included.
        """
        path = self._fs.resolvePath(self._location).toString()
        return partial(arrow_storage, path, **get_arrow_options(self._spark, path))

    def files_ending(self, suffix: str) -> Iterator[tuple[str, int]]:
        """Lazily yield the name and size of each top-level file ending in ``suffix``."""
        statuses = self._fs.listStatusIterator(self._location)
        while statuses.hasNext():
            status = statuses.next()
            name = status.getPath().getName()
            if name.endswith(suffix) and status.isFile():
                yield name, status.getLen()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._location)

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._fs.getContentSummary(self._location)
        return summary.getFileCount(), summary.getLength()

    def finished_tables(self) -> list[str]:
        """Return the sorted names of subdirectories that contain a ``_SUCCESS`` marker."""
        return sorted(
            status.getPath().getParent().getName()
            for status in self._glob("*/_SUCCESS")
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last name matching a glob pattern, or None if there is no match."""
        matches = self._glob(pattern)
        return matches[-1].getPath().getName() if matches else None

    def _glob(self, pattern: str):
        return (
            self._fs.globStatus(
                self._hadoop.Path(f"{literal_path(self.path)}/{pattern}")
            )
            or []
        )

    def check_replaceable(self) -> None:
        """Raise if overwriting the directory would delete anything other than Spark output."""
        if not self.exists():
            return
        spark_outputs = self._fs.listStatus(
            self._location, self._hadoop.GlobFilter(_SPARK_OUTPUT_GLOB)
        )
        if len(spark_outputs) < len(self._fs.listStatus(self._location)):
            raise FileExistsError(f"{self.path} holds other files than earlier output")

    def read_note(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._hadoop.Path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_note(self, name: str, content: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        target_path = self._hadoop.Path(self._location, name)
        temp_path = self._hadoop.Path(self._location, f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path)
        try:
            stream.write(bytearray(content.encode()))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
