"""Distribute this library's code to the Python workers on the executors."""

from __future__ import annotations

import io
import uuid
from pathlib import Path
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from marginloom.sources.files import Files
from marginloom.sources.scratch import get_shared_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the package and distribute it to all executors, unless it was imported from an archive.

    The archive is left in the shared folder so that executors added later can fetch it.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as zip_file:
        for file in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                file.relative_to(_PACKAGE_DIR.parent).as_posix(), file.read_bytes()
            )
    archive_path = (
        f"{get_shared_folder(spark)}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    )
    Files(spark).write_bytes(archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
    _shipped_contexts.add(spark.sparkContext)
