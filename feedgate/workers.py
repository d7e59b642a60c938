"""Set up a Spark session's Python workers to run this package's UDFs."""

from __future__ import annotations

import io
import re
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from feedgate.storage import new_work_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = threading.Lock()


def _build_package_archive() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgt]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * ["", "k", "m", "g", "t"].index(unit)


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to the Python workers and cap the Arrow batch size.

    Call this before defining a UDF. The package is shipped once per application, through the shared work
    folder, unless it was itself submitted as an archive. The session's Arrow batches are limited to
    ``BATCH_BYTES``, because text and the arrays derived from it use many times its size in off-heap memory.
    """
    if _parse_byte_size(spark.conf.get(BATCH_BYTES_SETTING)) > BATCH_BYTES:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    with _prepare_lock:
        if spark.sparkContext not in _prepared_contexts and Path(__file__).is_file():
            archive_path = new_work_folder(spark, "library") / "feedgate.zip"
            archive_path.write_bytes(_build_package_archive())
            spark.sparkContext.addPyFile(str(archive_path))
            _prepared_contexts.add(spark.sparkContext)
