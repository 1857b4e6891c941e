"""File operations not covered by DataFrame readers and writers, for any Hadoop-compatible file system."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, using the session's config."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a folder's entry names in descending order, fetching each from the JVM lazily."""
    fs, pattern = resolve_hadoop_path(spark, f"{folder}/*")
    for file_status in reversed(fs.globStatus(pattern) or []):
        yield file_status.getPath().getName()


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether an existing location is a folder."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.getFileStatus(path).isDirectory()


def create_empty_file(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it already exists. This is atomic even on object stores."""
    fs, path = resolve_hadoop_path(spark, location)
    fs.create(path, False).close()


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age. Spark's default ``maxFileAge`` is one week."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
