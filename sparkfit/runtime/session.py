"""SparkSession builder with the settings that the jobs are tuned for."""

from __future__ import annotations

import socket
import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative fits repeat the same stages; a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, so wide stages are better split up.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_SOCKET_DIR_LENGTH = 60


def build_session(
    app_name: str = "sparkfit",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    conf = DEFAULT_SETTINGS | _local_settings(master) | dict(settings or {})
    builder = SparkSession.builder.appName(app_name).config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()


def _local_settings(master: str | None) -> dict[str, str]:
    """Return settings that connect to Python workers over Unix domain sockets in local mode.

    This avoids a 40 ms TCP delay per task. The socket directory path must be short, which can only
    be verified on the local machine.
    """
    socket_dir = tempfile.gettempdir()
    is_local = (master or "").partition("[")[0] == "local"
    if not (
        is_local
        and hasattr(socket, "AF_UNIX")
        and len(socket_dir.encode()) <= MAX_SOCKET_DIR_LENGTH
    ):
        return {}
    return {
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.python.unix.domain.socket.dir": socket_dir,
    }
