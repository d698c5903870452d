"""Directory and metadata file operations on cluster storage, using the Hadoop FileSystem API."""

import json
import re
import uuid
from typing import Any
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._filesystem = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def path(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._filesystem.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The absolute, percent-encoded URI, in the format Spark uses to report file paths."""
        return self._new_path(self.path).toUri().toString()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._filesystem.mkdirs(self._path)

    def size(self) -> int:
        """Return the total size in bytes of the files at or under the path."""
        return self._filesystem.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self._filesystem.exists(self._path):
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._filesystem.listStatus(self._path)
        )
        names = (path.getName() for path in paths)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file in this directory."""
        stream = self._filesystem.open(self._new_path(self._path, name))
        try:
            return json.loads(
                getattr(self._jvm, "org.apache.commons.io.IOUtils").toByteArray(stream)
            )
        finally:
            stream.close()

    def publish_json(self, name: str, value: Any) -> None:
        """Atomically create a JSON file by writing a temporary file and renaming it."""
        final_path = self._new_path(self._path, name)
        temp_path = self._new_path(self._path, f".{name}.{uuid.uuid4().hex}")
        stream = self._filesystem.create(temp_path)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if self._filesystem.exists(final_path) or not self._filesystem.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"another writer has already published {final_path}")


class TemporaryFolder(Folder):
    """A uniquely named directory under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/pitchlake-{uuid.uuid4().hex}")
        self.create()
        self._filesystem.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)


def resolve_filesystem_on_executor(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `Folder.uri` to a PyArrow filesystem and path, for Python code running on an executor."""
    # Arrow only accepts the s3 scheme for S3 and, unlike Hadoop, needs non-ASCII characters percent-encoded.
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", uri), safe=":/@%"))


class Journal:
    """An append-only log of small JSON entries, each stored in a sequentially numbered file."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)
        self._names = self._folder.names()

    def entries(self) -> list[Any]:
        """Return all entries, oldest first."""
        return [self._folder.read_json(name) for name in self._names]

    def latest(self) -> Any:
        """Return the latest entry, or None if the journal is empty."""
        return self._folder.read_json(self._names[-1]) if self._names else None

    def append(self, value: Any) -> None:
        """Append an entry. Fails if another writer has appended since this journal was opened."""
        sequence_number = (
            int(self._names[-1].removesuffix(".json")) + 1 if self._names else 1
        )
        name = f"{sequence_number:012d}.json"
        self._folder.publish_json(name, value)
        self._names.append(name)
