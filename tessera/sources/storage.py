"""Where jobs put the tables and models they write.

Jobs that must persist results (typed tables, factor tables, quarantines,
streaming checkpoints) write under a run folder inside the shared folder the
cluster names in ``spark.checkpoint.dir``.  That folder is on shared storage
on a cluster, so a lost executor never takes a written table with it, and
re-reading a written table also cuts long lineages.  Only a local session
with no such setting gets a fresh temporary folder, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for ``checkpoint()``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/tessera/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as parquet.  By default an existing path is an error."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table.

    This is the lineage cut used between expensive stages: the result is on
    shared storage, survives executor loss and is read back with statistics.
    An existing path is an error, so earlier output is never replaced.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asking the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(hadoop_conf).exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the session's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(hadoop_conf)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_source(spark: SparkSession, root: str, name: str) -> str:
    """Streaming path of table ``name``: its landing folder, or its single file.

    A file stream needs a folder or a glob; a table stored as one file is
    addressed through a glob that matches exactly that file.
    """
    base = f"{root.rstrip('/')}/{name}"
    if is_directory(spark, base):
        return base
    return f"{base}.parq[u]et"
