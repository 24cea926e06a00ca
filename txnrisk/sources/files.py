"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

# By default, file streams skip files over a week older than the newest, and moved files keep their modification time.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# Transaction data is about a third smaller with zstd than with Spark's default codec.
TABLE_COMPRESSION_OPTIONS = {"compression": "zstd"}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already; name a new folder.")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a path that does not exist yet."""
    require_path_absent(spark, target)
    file_system, target_path = resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}.")


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob pattern, or an empty list if ``folder`` does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    statuses = file_system.listStatus(
        hadoop_path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


def next_run_folder(spark: SparkSession, folder: str) -> str:
    """Return the next unused ``run=N`` subfolder path, so that reruns do not overwrite earlier output."""
    run_numbers = [
        int(name.removeprefix("run="))
        for name in list_names(spark, folder, "run=[0-9]*")
    ]
    return f"{folder.rstrip('/')}/run={max(run_numbers, default=0) + 1}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
