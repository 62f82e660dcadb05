"""Session settings and the shared work folder.

Jobs that must cut lineage or stage intermediate tables use the folder named by
``spark.checkpoint.dir``: on a cluster it must be shared storage that every
executor reaches (HDFS, S3, ...).  Only a local-mode session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that the jobs rely on; applied by ``configure``.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join even where that costs another shuffle behind it.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on (UTC session zone, AQE with skew-join splitting)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the session runs in local mode, a fresh folder is created
    and registered; on a cluster an unset folder is an error, because a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="bomflow-checkpoint-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set: set it to a shared folder (HDFS, S3, ...) "
        "reachable by every executor"
    )


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique sub-folder of the checkpoint folder for one run's outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def materialised(df: DataFrame, label: str, note: str | None = None) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that its uses do not compute it again.

    ``note`` is the path of a small file for jobs that can be resumed. It says where the rows were
    written and what they came from. A later call with this note reads them again if ``df`` is the
    same query over unchanged files. An empty note ends this.
    """
    spark = df.sparkSession
    source = source_digest(df) if note else ""
    folder, _, noted = read_marker(spark, note).partition("\n") if note else ("", "", "")
    if not (source and noted == source and path_exists(spark, folder)):
        folder = fresh_work_dir(spark, label)
        df.write.parquet(folder)
        if note:
            write_marker(spark, note, f"{folder}\n{source}")
    return spark.read.schema(df.schema).parquet(folder)


def source_digest(df: DataFrame) -> str:
    """A digest of the query of ``df`` and of the name, size and time of every file that it reads; '' if it reads none."""
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha256(df._jdf.queryExecution().analyzed().canonicalized().toString().encode())
    files = sorted(df.inputFiles())
    for file in files:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        status = path.getFileSystem(conf).getFileStatus(path)
        digest.update(f"\n{file} {status.getLen()} {status.getModificationTime()}".encode())
    return digest.hexdigest() if files else ""


def local_path(path: str) -> str | None:
    """The local file-system path of ``path`` when it is local, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's FileSystem so any scheme works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file at ``path`` (overwriting it)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    out = hpath.getFileSystem(conf).create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """The text of the marker file at ``path``; '' when there is none."""
    row = spark.read.text(path, wholetext=True).first() if path_exists(spark, path) else None
    return row.value if row else ""
