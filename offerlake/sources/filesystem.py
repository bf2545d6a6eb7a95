"""A minimal wrapper around the Hadoop FileSystem API. The file system is resolved from the path."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. File names are relative to its root."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._hadoop_path(path)
        self._files = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._files.makeQualified(root_path).toString()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._locate(name))

    def _name_of(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.root}/")

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._files.globStatus(self._locate(pattern)) or []
        return [self._name_of(status) for status in statuses]

    def last_match(self, pattern: str) -> str | None:
        statuses = self._files.globStatus(self._locate(pattern))
        return self._name_of(statuses[-1]) if statuses else None

    def size(self, name: str) -> int:
        return self._files.getContentSummary(self._locate(name)).getLength()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory without overwriting an existing target."""
        target = self._locate(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._locate(name), target
        ):
            raise FileExistsError(
                f"{self.path(new_name)} was written by someone else in the meantime"
            )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str, draft: str) -> None:
        """Create a file atomically by writing to the temporary file `draft` and renaming it."""
        stream = self._files.create(self._locate(draft), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(draft, name)


class TempFolder(Folder):
    """A uniquely named temporary directory. These are the only directories the library ever deletes."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, f"{prefix}{uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._locate(""), True)
