"""File operations that Spark does not expose, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

MIB = 1024 * 1024


class HadoopFiles:
    """Wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def any_match(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        fs, hadoop_path = self._resolve(pattern)
        return bool(fs.globStatus(hadoop_path))

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.draft"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def touch(self, path: str) -> None:
        """Create an empty file if it does not already exist."""
        fs, hadoop_path = self._resolve(path)
        fs.createNewFile(hadoop_path)

    def rename(self, path: str, new_path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        if not fs.rename(hadoop_path, self._path(new_path)):
            raise OSError(f"could not rename {path} to {new_path}")

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
