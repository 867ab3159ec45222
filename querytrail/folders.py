"""Directory operations on any file system configured for Spark: HDFS, an object store or a local disk."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory identified by a path or URI. It does not have to exist."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this directory."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def create(self) -> None:
        fs, path = self.hadoop()
        fs.mkdirs(path)

    def move_to(self, destination: Folder) -> None:
        fs, path = self.hadoop()
        if not fs.rename(path, destination.hadoop()[1]):
            raise OSError(f"could not move {self.path} to {destination.path}")

    def subfolders(self) -> list[Folder]:
        fs, path = self.hadoop()
        entries = fs.listStatus(path) if fs.exists(path) else []
        names = [entry.getPath().getName() for entry in entries if entry.isDirectory()]
        return [self / name for name in names if not name.startswith(("_", "."))]
