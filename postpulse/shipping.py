"""Make this package importable in tasks without installing it on the executors."""

import threading
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's sources and distribute them with ``addPyFile``, once per application.

    The archive is stored under the ``SparkFiles`` root. Spark distributes it to every executor,
    including those that start later, and removes it when the application ends.
    """
    package_dir = Path(__file__).parent
    with _lock:
        # If imported from an archive, the package was already distributed with ``--py-files``.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_path = Path(
            SparkFiles.getRootDirectory(), uuid.uuid4().hex, "postpulse-sources.zip"
        )
        zip_path.parent.mkdir()
        with zipfile.ZipFile(zip_path, "w") as archive:
            for file in package_dir.rglob("*.py"):
                archive.writestr(
                    file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
                )
        spark.sparkContext.addPyFile(str(zip_path))
        _shipped_contexts.add(spark.sparkContext)
