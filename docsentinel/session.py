"""Session construction and shared working storage.

Jobs that cut lineage, save models or keep streaming state write under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Each run takes a
fresh sub-folder, so concurrent or repeated runs never share files.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "docsentinel",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from runtime sizes and splits skewed
    partitions; ``codegen.maxFields`` is raised so the 513-column embedding
    scan stays vectorized and inside whole-stage code generation.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.codegen.maxFields", "1100")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing on a local-mode session (tests, notebooks), a
    private temporary folder is created and recorded in the session.  On a
    cluster the setting is required: a machine-local folder would be invisible
    to other executors and lost with its host.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="docsentinel-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, kind: str) -> str:
    """A new, unique folder for one run of one job under the shared root."""
    return f"{shared_root(spark)}/docsentinel/{kind}-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, data: str) -> str:
    """The folder that a job on one data folder writes to, the same for every run."""
    return f"{shared_root(spark)}/docsentinel/{job}-{hashlib.sha256(data.rstrip('/').encode()).hexdigest()[:16]}"


def cut_lineage(df):
    """Reliable checkpoint of ``df`` in the shared checkpoint folder.

    Used before a table is read more than once (a quantile pass followed by
    the main pass), so upstream work such as model scoring runs only once and
    a lost executor costs a re-read instead of a recomputation.
    """
    spark = df.sparkSession
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)
