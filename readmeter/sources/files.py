"""File operations that the DataFrame API lacks, for any file system that Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _entry(self, name: str):
        return self._hadoop.Path(self._path, name)

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def has(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def uri(self, name: str) -> str:
        return self._system.makeQualified(self._entry(name)).toString()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file by renaming a temporary file. An existing file is never overwritten."""
        temp_name = f".{name}.{uuid4().hex}"
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or subdirectory within this directory. The destination must not already exist."""
        self._system.mkdirs(self._entry(new_name).getParent())
        if self.has(new_name) or not self._system.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(f"{self.uri(new_name)} was written by another job.")
