"""Making this package importable on executors.

Jobs that run Python on executors (Arrow batch functions) need ``quiver`` on
the workers' import path.  When the package is not installed there, it is
zipped once per Spark context and added with ``addPyFile``, the same thing
``spark-submit --py-files`` does.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    out_dir = tempfile.mkdtemp(prefix="quiver-pyfiles-")
    archive = os.path.join(out_dir, "quiver.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _shipped.add(key)
