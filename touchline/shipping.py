"""Distribute this library to the executors so that Python workers can import it."""

import io
import weakref
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from touchline.sources.storage import new_output_path, write_bytes

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: weakref.WeakSet = weakref.WeakSet()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's source and distribute it to the executors, once per application.

    Jobs that run NumPy inside tasks call this so they work from a source checkout. If the library
    was imported from an archive, it has already been distributed through ``--py-files``.
    """
    context = spark.sparkContext
    with _lock:
        if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        path = f"{new_output_path(spark, 'library')}.zip"
        write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(path)
        _shipped_contexts.add(context)
