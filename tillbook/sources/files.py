"""Path operations on any Hadoop-compatible file system."""

import re
from dataclasses import dataclass

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path with the file system operations that tables need. No operation deletes or overwrites data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system().exists(self._hadoop_path())

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        fs = self._file_system()
        path = self._hadoop_path()
        if not fs.exists(path):
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        if len(paths) == 0:
            return []
        # Fetch the listing as a single "{path,path}" string, because one Py4J call per entry would take seconds.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        return sorted(f",{listing}".split(f",{paths[0].getParent().toString()}/")[1:])

    def create_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._file_system().mkdirs(self._hadoop_path())

    def pattern(self, name_glob: str) -> str:
        """Return a glob for the entries matching ``name_glob``, escaping glob characters in this directory's path."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path.rstrip("/"))
        return f"{escaped_path}/{name_glob}"

    def rename(self, target: "Location") -> None:
        """Rename this directory to ``target``, which must not already exist."""
        if not self._file_system().rename(self._hadoop_path(), target._hadoop_path()):
            raise OSError(f"Could not rename {self.path} to {target.path}.")

    def write_text(self, text: str) -> None:
        """Create a small text file."""
        stream = self._file_system().create(self._hadoop_path(), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        stream = self._file_system().open(self._hadoop_path())
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    def _hadoop_path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    def _file_system(self) -> JavaObject:
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())
