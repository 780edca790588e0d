"""Small-file I/O and directory listings on any file system accessible to the session."""

from pyspark.sql import SparkSession


class Files:
    """Wrapper for Hadoop file system calls that PySpark does not expose. Never deletes files."""

    def __init__(self, spark: SparkSession) -> None:
        self._apache = spark._jvm.org.apache
        self._path_class = self._apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def absolute(self, path: str) -> str:
        """Return the path qualified with its scheme and resolved against the working directory."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def has_partitions(self, path: str) -> bool:
        """Return True if ``path`` contains Hive-style ``column=value`` partition directories."""
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path) and bool(
            fs.globStatus(hadoop_path.suffix("/*=*"))
        )

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return self._apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a new file atomically, so that readers never see a partial write."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        temp_path = self._path_class(
            hadoop_path.getParent(), f".{hadoop_path.getName()}.draft"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, hadoop_path):
            raise OSError(f"Cannot create {path}")

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
