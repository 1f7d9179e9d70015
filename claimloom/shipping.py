"""Distribute this package's code to Spark executors."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from claimloom.scratch import create_scratch_folder
from claimloom.sinks.folders import write_file

_shipping_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _shipping_lock:
        # If the package is not a directory, it was submitted as an archive and the executors already have it.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        archive_path = f"{create_scratch_folder(spark)}/{package_dir.name}.zip"
        write_file(spark, archive_path, buffer.getvalue())
        sc.addPyFile(archive_path)
        _shipped_app_ids.add(sc.applicationId)
