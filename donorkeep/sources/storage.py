"""Utilities for directories, small files and scratch storage on any Hadoop-compatible file system."""

import json
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# A page is the smallest unit Parquet can skip, so use small pages for tables that serve point lookups.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 500}

_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_lock = threading.Lock()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def required(spark: SparkSession, path: str) -> str:
    """Return ``path``, raising ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} is missing")
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as a single string, "{path,path}", to keep the number of JVM calls constant.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if len(paths) == 0:
        return []
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    parent = paths[0].toString().rpartition("/")[0]
    return sorted(f",{listing[1:-1]}".split(f",{parent}/")[1:])


def check_overwritable(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it is unused or holds complete or partial Spark output; else raise ``FileExistsError``."""
    markers = ("_SUCCESS", "_temporary")
    if exists(spark, path) and not any(
        exists(spark, f"{path}/{marker}") for marker in markers
    ):
        if not all(name.startswith("part-") for name in list_names(spark, path)):
            raise FileExistsError(
                f"{path} holds files that are no earlier output, so it is not replaced"
            )
    return path


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only for paths the caller created in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json_document(spark: SparkSession, path: str, content: dict | list) -> None:
    """Write a single small JSON file, such as a summary or a leaderboard."""
    write_bytes(spark, path, json.dumps(content, indent=2, default=str).encode())


def write_json_document_atomic(
    spark: SparkSession, path: str, content: dict | list
) -> None:
    """Create a new JSON file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json_document(spark, temp_path, content)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(_resolve_hadoop_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"Could not publish {path}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json_document(spark: SparkSession, path: str) -> dict | list:
    return json.loads(read_bytes(spark, path))


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, also setting it on the SparkContext if that has none.

    The setting is optional only in local mode: on a cluster, a node's temporary directory would be inaccessible
    to other executors and lost if the node failed.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="donorkeep-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's scratch directory, which is deleted on exit."""
    with _scratch_lock:
        checkpoint_dir = checkpoint_folder(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if cache_key not in _scratch_roots:
            fs, hadoop_path = _resolve_hadoop_path(
                spark, f"{checkpoint_dir}/donorkeep-{uuid.uuid4().hex}"
            )
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _scratch_roots[cache_key] = fs.makeQualified(hadoop_path).toString()
    return f"{_scratch_roots[cache_key]}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, label: str, **options) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    Unlike a cache, the result survives executor loss, and downstream steps get column pruning and accurate size
    statistics for join planning.
    """
    return _stored(frame, scratch_folder(frame.sparkSession, label), **options)


def _stored(frame: DataFrame, path: str, **options) -> DataFrame:
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class Scratch:
    """Temporary directory deleted on ``close`` or context exit. Store longer-lived results elsewhere."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = scratch_folder(spark, "step")
        self._latest: dict[str, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def close(self) -> None:
        delete_path(self._spark, self._folder)

    def store(self, frame: DataFrame, label: str) -> DataFrame:
        """Materialize a DataFrame in this directory. See ``materialize``."""
        path = self._latest[label] = f"{self._folder}/{label}-{uuid.uuid4().hex}"
        return _stored(frame, path)

    def replace(self, frame: DataFrame, label: str) -> DataFrame:
        """Materialize a DataFrame with ``store``, then delete the previous output for the same label."""
        previous_path = self._latest.get(label)
        materialized_df = self.store(frame, label)
        if previous_path:
            delete_path(self._spark, previous_path)
        return materialized_df


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Use instead of ``materialize`` when partitioning and row order must be preserved."""
    checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def estimated_bytes(frame: DataFrame) -> int:
    """Return the size estimate Catalyst uses for broadcast decisions. For scans, it is based on file sizes."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def output_folder(spark: SparkSession, requested: str | None) -> str:
    """Return the requested directory, falling back to a scratch path for callers that only need the returned rows."""
    return requested or scratch_folder(spark, "output")
