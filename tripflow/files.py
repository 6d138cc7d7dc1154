"""File utilities for any Hadoop-compatible file system."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str, glob: str = "*") -> list[str]:
    """List the sorted names in ``folder`` matching ``glob``; empty if it is missing or a file."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(glob)
    )
    return sorted(status.getPath().getName() for status in statuses)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = locate(spark, path)
    fs.create(hadoop_path, False).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file, overwriting it if it exists."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_parquet_schema(spark: SparkSession, path: str) -> str | None:
    """Read the schema from the footer of a Parquet file, or of one file in a directory.

    Returns None if there are no data files. Used to determine which paths can share a scan
    without triggering a Spark job.
    """
    fs, hadoop_path = locate(spark, path)
    hadoop = spark._jvm.org.apache.parquet.hadoop
    statuses = fs.listStatus(hadoop_path)
    for status in statuses:
        if status.isFile() and not status.getPath().getName().startswith(("_", ".")):
            input_file = hadoop.util.HadoopInputFile.fromStatus(status, fs.getConf())
            with closing(hadoop.ParquetFileReader.open(input_file)) as reader:
                return reader.getFileMetaData().getSchema().toString()
    return None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that is independent of the session and working directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
