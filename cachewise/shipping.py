"""Making this package importable in Python workers.

Pandas UDFs and ``mapInPandas`` functions defined here are pickled by reference, so
every executor's Python worker must be able to import ``cachewise``. The first call per
SparkContext zips the installed package and registers it with ``addPyFile``, which
copies it to every executor (present and future).
"""

from __future__ import annotations

import os
import shutil
import tempfile
import threading

from pyspark.sql import SparkSession

_lock = threading.Lock()
_shipped: set[str] = set()


def ensure_importable(spark: SparkSession) -> None:
    sc = spark.sparkContext
    app = sc.applicationId
    with _lock:
        if app in _shipped:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        staging = tempfile.mkdtemp(prefix="cachewise-ship-")
        archive = shutil.make_archive(
            os.path.join(staging, "cachewise"),
            "zip",
            root_dir=os.path.dirname(package_dir),
            base_dir=os.path.basename(package_dir),
        )
        sc.addPyFile(archive)
        _shipped.add(app)
