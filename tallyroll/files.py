"""Directory utilities for any file system Spark is configured to use: local, HDFS or an object store."""

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """Hadoop FileSystem wrapper for a directory, providing operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.location)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_own_temporary = False

    def _path(self, name: str):
        return self._path_class(self._root, name)

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._fs.makeQualified(self._root).toString()

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._path(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        stream = self._fs.create(self._path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry in this folder. Fails if the destination already exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._path(old_name), self._path(new_name)
        ):
            raise FileExistsError(
                f"Cannot rename {old_name} to {new_name} in {self.location}"
            )

    def create_temporary(self) -> None:
        """Create this folder and mark it for deletion on application exit. Fails if it already exists."""
        if self._fs.exists(self._root):
            raise FileExistsError(self.location)
        self.create()
        self._fs.deleteOnExit(self._root)
        self._is_own_temporary = True

    def discard_temporary(self) -> None:
        """Delete this folder immediately. Only allowed if this instance created it with `create_temporary`."""
        if not self._is_own_temporary:
            raise PermissionError(
                f"{self.location} was not made here as a temporary folder"
            )
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)


def get_input_bytes(df: DataFrame) -> int | None:
    """Return the total size in bytes of the input files of `df`, or None if it has a non-file source.

    Uses Spark's cached file listing, so it makes no file system calls and stays fast for large numbers of files.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = []
    for leaf in map(leaves.apply, range(leaves.size())):
        node_name = leaf.nodeName()
        if node_name == "LogicalRelation":
            sizes.append(leaf.relation().sizeInBytes())
        elif node_name != "OneRowRelation":
            return None
    return sum(sizes)
