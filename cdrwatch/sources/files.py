"""Helpers for small files and directories on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop FileSystem API for operations other than DataFrame reads and writes."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing and renaming a temporary file. Never overwrites an existing file."""
        if self.exists(path):
            raise FileExistsError(path)
        directory, _, name = path.rpartition("/")
        temp_path = f"{directory}/_{name}.{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def pin_text(self, path: str, text: str) -> str:
        """Return the file's contents, first creating it with `text` if it doesn't exist."""
        if not self.exists(path):
            self.write_text(path, text)
        return self.read_text(path)

    def move(self, source: str, target: str) -> None:
        fs, hadoop_path = self._locate(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"Could not move {source} to {target}")

    def new_folder(self, parent: str, prefix: str) -> "NewFolder":
        """Create an empty directory with a unique name under `parent`."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"Could not create {path}")
        return NewFolder(path, fs, hadoop_path)


class NewFolder:
    """Handle to a newly created directory. The application may only delete directories it created itself."""

    def __init__(self, path: str, fs, hadoop_path):
        self.path = path
        self._system = fs
        self._located = hadoop_path

    def remove(self) -> None:
        self._system.delete(self._located, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._located)
