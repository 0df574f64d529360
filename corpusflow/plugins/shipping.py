"""Make this package importable in executor Python workers.

Plug-in engines are Python functions of this package; executors unpickle them
by module name. When the package is not installed on the executors, it is
zipped in memory once per Spark application, written under the work root
(shared storage on a cluster) through the Hadoop filesystem API, and shipped
with ``addPyFile``.
"""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

from pyspark.sql import SparkSession

from corpusflow.sinks.workspace import work_root

_SHIPPED_CONF = "corpusflow.shipped"


def package_zip() -> bytes:
    """The package's Python files as a zip archive."""
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(pkg_dir)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if spark.conf.get(_SHIPPED_CONF, "") == sc.applicationId:
        return
    data = package_zip()
    path = f"{work_root(spark)}/corpusflow/pyfiles/{hashlib.sha1(data).hexdigest()}/corpusflow.zip"
    jvm = sc._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(target):
        out = fs.create(target, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    sc.addPyFile(path)
    spark.conf.set(_SHIPPED_CONF, sc.applicationId)
