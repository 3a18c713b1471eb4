"""Fixed values of the domain and helpers for the Spark session.

The values below must stay as they are: the scorer, the alert texts and the
time-to-failure lookup are part of the observable behaviour of the system.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# The six metrics the scorer reads, in feature-vector order.
FEATURES = ("speed", "voltage", "current", "temp", "noise", "vibration")

# The same six columns as the gateway model names them (speed is rpm, noise is db).
GATEWAY_FEATURES = ("rpm", "voltage", "current", "temp", "db", "vibration")

# Metric value types of the payload schema, by enum number.
METRIC_TYPES = ("DOUBLE", "FLOAT", "INT64", "INT32", "BOOL", "STRING", "BYTES")

# Predicted classes: 0 healthy, 1 bad power supply, 2 rotor lock.
CLASSES = (0, 1, 2)

# Time to failure in milliseconds per class: 30 days, 4 hours, now.
TTF_MS = {0: 2_592_000_000, 1: 14_400_000, 2: 0}

# Alert event constants.
ALERT_ID = "D846E916-FA87-4ACE-97A6-D0C91C5116C6"
ALERT_DESCRIPTION = "Maintenance Required"
ALERT_TYPE = "maintenance"
ALERT_REASON_PREFIX = "Predictive Maintenance Alert: Machine predicted in state "
ALERT_REASON = {
    1: "BAD_POWER_SUPPLY with impending failure.",
    2: "ROTOR_LOCK with immediate failure.",
}
# Maintenance window per class: start offset from the alert time, then length.
ALERT_WINDOW_MS = {1: (14_400_000, 3_600_000), 2: (0, 7_200_000)}

# Debounce thresholds: a fault fires on its 4th count, 4 healthy readings re-arm.
FIRE_AFTER = 4
CLEAR_AFTER = 4

# Streaming micro-batch interval of the alert branch.
BATCH_MS = 3000
DAY_MS = 86_400_000

# Topics.
INGEST_TOPIC = "ingest"
MODEL_TOPIC = "model"


def work_dir(spark: SparkSession, job: str) -> str:
    """Return a fresh folder for one run of ``job`` under the shared checkpoint dir.

    The cluster names its shared folder in ``spark.checkpoint.dir``; every table,
    checkpoint and model a job writes goes below it, in a new subfolder per run.
    Only a local-mode session without that setting gets a folder of its own.
    """
    base = spark.sparkContext.getCheckpointDir()
    if base is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if base is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that all "
                "executors share before running rotorcast jobs on a cluster"
            )
        base = tempfile.mkdtemp(prefix="rotorcast-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    else:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(base)
    base = base.rstrip("/")
    return f"{base}/rotorcast/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the ``rotorcast`` package importable in the Python workers.

    Arrow and pandas functions defined here are pickled by reference, so the
    workers must be able to import the package; the zip is added once per
    application, as ``--py-files`` would do.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="rotorcast-pyfiles-")
    zpath = os.path.join(out_dir, "rotorcast.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(zpath)
    _SHIPPED.add(app)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one stored Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
