"""File-system operations through Hadoop's FileSystem, so paths may be local,
HDFS or any object store the cluster is configured for."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """Thin access to the Hadoop file system that holds ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(path).getFileSystem(conf)
        self._jvm, self._spark = jvm, spark

    def qualified(self, path: str) -> str:
        """``path`` with its scheme and host, for comparing places."""
        return str(self._fs.makeQualified(self._Path(path)).toString()).rstrip("/")

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))

    def delete(self, path: str) -> None:
        """Remove ``path`` recursively; callers pass only paths they created."""
        self._fs.delete(self._Path(path), True)

    def delete_empty(self, path: str) -> None:
        """Remove a folder that holds nothing; fails if it does."""
        self._fs.delete(self._Path(path), False)

    def rename(self, src: str, dst: str) -> None:
        parent = self._Path(dst).getParent()
        if parent is not None and not self._fs.exists(parent):
            self._fs.mkdirs(parent)
        if not self._fs.rename(self._Path(src), self._Path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def _joining(self):
        """The file system without local checksums, which rule out joining."""
        return self._fs.getRawFileSystem() if self._fs.getScheme() == "file" else self._fs

    def can_join(self) -> bool:
        return bool(self._joining().hasPathCapability(self._Path("/"), "fs.capability.paths.concat"))

    def join(self, parts: list[str], dst: str) -> None:
        """Make ``parts``, in order, the one new file ``dst``. A distributed file
        system links their blocks and copies nothing."""
        first, *rest = [self._Path(p) for p in parts]
        self._fs.mkdirs(self._Path(dst).getParent())
        local = self._fs.getScheme() == "file"  # writes a new file, others extend the first
        sources = [first, *rest] if local else rest
        array = self._spark.sparkContext._gateway.new_array(self._Path, len(sources))
        for i, path in enumerate(sources):
            array[i] = path
        if sources:
            self._joining().concat(self._Path(dst) if local else first, array)
        if not local:
            self.rename(parts[0], dst)

    def list_dirs(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(p) if s.isDirectory())

    def list_files(self, path: str) -> list[tuple[str, int]]:
        """Visible data files directly in ``path`` with their sizes."""
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        out = []
        for s in self._fs.listStatus(p):
            name = str(s.getPath().getName())
            if s.isFile() and not name.startswith(("_", ".")):
                out.append((name, int(s.getLen())))
        return sorted(out)

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, visible only once complete (write, then rename)."""
        tmp = path + ".tmp"
        stream = self._fs.create(self._Path(tmp), True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if self._fs.exists(self._Path(path)):
            self._fs.delete(self._Path(path), False)
        self.rename(tmp, path)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()
