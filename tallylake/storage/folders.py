"""Folder operations built on the Hadoop FileSystem API, so they work wherever Spark can write."""

from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system available to the Spark session. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._location = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def url(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Check whether a folder or file exists at the path."""
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Check whether the path is a file."""
        return self._files.isFile(self._location)

    def has(self, name: str) -> bool:
        """Check whether the folder contains an entry called ``name``."""
        return (self / name).exists()

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those Spark treats as hidden ('_' or '.' prefix)."""
        statuses = self._files.listStatus(self._location) if self.exists() else []
        if not len(statuses):
            return []
        # Fetch all paths as one string, '{<parent>/a,<parent>/b}', to save three JVM calls per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        names = f",{listing[1:-1]}".split(
            f",{paths[0].getParent().toString().rstrip('/')}/"
        )[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def mark(self, name: str, content: str = "") -> None:
        """Atomically create a small file with the given ``content``. The file must not already exist."""
        output_file = self / (f"_{uuid4().hex}" if content else name)
        stream = self._files.create(output_file._location, False)
        stream.write(content.encode())
        stream.close()
        if content:
            output_file.move_to(self / name)

    def text_of(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def last_number(self, known: int = 0) -> int:
        """Find the highest consecutively numbered entry (1, 2, 3, ...), assuming those up to ``known`` exist.

        Uses exponential search to find it in a few existence checks, without listing the folder.
        """
        step = 1
        while self.has(str(known + step)):
            known, step = known + step, 2 * step
        while step := step // 2:
            known += step * self.has(str(known + step))
        return known

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def _java(self, class_name: str) -> Any:
        return getattr(self._spark._jvm, class_name)


class ManagedFolder(Folder):
    """A new folder that this object owns and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._location, True)
