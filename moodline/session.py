"""Session helpers: the shared work folder and a session for local runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    streaming jobs keep their checkpoints and outputs below it, so that a
    lost executor or a restarted driver finds them again.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder below the shared folder.

    Only a local session may go without a shared folder: it then gets a
    temporary one, which serves as its checkpoint folder from then on.
    """
    try:
        root = shared_dir(spark)
    except RuntimeError:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="moodline-"))
        root = shared_dir(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app_name: str = "moodline", cores: int = 8) -> SparkSession:
    """A local session configured like the tests: UTC, AQE on, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
