"""Distribute this package to executors so that it does not need to be installed on the cluster."""

import io
import threading
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from donorkeep.sources import storage

_shipped_applications: set[str] = set()
_lock = threading.Lock()


def _iter_module_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and add it with ``addPyFile``, once per application. Call before running Python on executors."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_applications:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_module_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        path = f"{storage.scratch_folder(spark, __package__)}.zip"
        storage.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_applications.add(sc.applicationId)
