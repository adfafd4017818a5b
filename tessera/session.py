"""Session construction and shared working folders."""

from __future__ import annotations

import pickle
import tempfile
import uuid
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Settings every job relies on: UTC event time, adaptive execution with skew
# splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a shared file system every executor can
    reach).  In local mode a missing setting is filled with a fresh folder,
    since there the driver and the executors share one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints, stream state and intermediate tables")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``job``.

    The folder is not created here; writers create it.  Each call returns a
    fresh path, so reruns never collide with earlier output.
    """
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/tessera/{job}-{uuid.uuid4().hex[:12]}"


def share(spark: SparkSession, value: object) -> Callable[[], object]:
    """Send ``value`` to the executors once; tasks call the result to get it.

    A plain broadcast refers to classes by name, so objects of this package
    could only be read where it is installed.  Here their classes travel with them.
    """
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)
