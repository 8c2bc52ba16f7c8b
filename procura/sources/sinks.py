"""Writing result tables.

Jobs that produce tables (new balance snapshots, ledgers, rejects) write
Parquet under a folder given by the caller.  A snapshot goes to a fresh
sub-folder named after its write time; Spark marks a finished write with a
``_SUCCESS`` file, and readers take the newest finished snapshot.  A failed
or half-written run therefore never replaces the previous snapshot.  Folder
listing goes through Hadoop's file system API, so the same code works on a
local disk, HDFS or an object store.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet; by default refuse to replace anything already at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _join(base: str, name: str) -> str:
    return base.rstrip("/") + "/" + name


def publish_snapshot(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot under ``base``; it becomes current once complete."""
    snap = _join(base, f"snapshot-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}")
    return write_table(df, snap, "errorifexists", partition_by)


def current_snapshot_path(spark: SparkSession, base: str) -> str | None:
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return None
    done = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("snapshot-") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            done.append(name)
    return _join(base, max(done)) if done else None


def current_snapshot(spark: SparkSession, base: str, schema=None) -> DataFrame | None:
    """The newest complete snapshot under ``base``, or None when nothing was published yet."""
    path = current_snapshot_path(spark, base)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def replace_partitions(df: DataFrame, base: str, by: list[str], touched: DataFrame | None = None) -> str:
    """Give some partitions of the table under ``base`` new contents; all others stay as they are, unread.

    ``by`` are the partition columns, ``touched`` the partitions to replace: one
    without rows in ``df`` becomes empty.  Without it, those that ``df`` has rows
    for are replaced.  Old files stay: rows go to a fresh version, which notes
    what it replaces, and readers take each partition from its last version.
    """
    version = f"version={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = write_table(df, _join(_join(base, "rows"), version), partition_by=by)
    noted = df.sparkSession.read.schema(df.schema).parquet(path) if touched is None else touched
    write_table(noted.select(*by).distinct().coalesce(1), _join(_join(base, "replaced"), version))
    return path


def current_partitions(spark: SparkSession, base: str, by: list[str], schema: str, wanted: DataFrame | None = None) -> DataFrame:
    """The table that ``replace_partitions`` keeps under ``base``, or only its ``wanted`` partitions; empty before the first write.

    A version counts once its note is complete, which is written last.
    """
    fs, notes = _fs(spark, _join(base, "replaced"))
    done = [st.getPath().getName() for st in fs.listStatus(notes) if fs.exists(st.getPath().suffix("/_SUCCESS"))] if fs.exists(notes) else []
    if not done:
        return spark.createDataFrame([], schema)
    read = lambda part, reader: reader.option("basePath", _join(base, part)).parquet(*[_join(_join(base, part), name) for name in done])
    last = read("replaced", spark.read).groupBy(*by).agg(F.max("version").alias("version"))
    if wanted is not None:
        last = last.join(wanted, by, "left_semi")
    # One row per partition of the table: Spark reads only the folders that it names.
    return read("rows", spark.read.schema(f"{schema}, version string")).join(F.broadcast(last), [*by, "version"], "left_semi").drop("version")


def _finished(fs, folder) -> str | None:
    """The first finished attempt under ``folder``, by name."""
    done = [st.getPath() for st in fs.listStatus(folder) if fs.exists(st.getPath().suffix("/_SUCCESS"))]
    return min((str(p.toString()) for p in done), default=None)


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` under ``path`` unless a complete write is already there.

    Used for per-batch outputs of streams: a replayed batch recomputes the
    same rows, so when an earlier attempt finished nothing is written again.
    Every attempt has a folder of its own, so files that a failed one left
    behind are never read; ``finished_writes`` finds the finished ones.
    """
    fs, p = _fs(df.sparkSession, path)
    if fs.exists(p) and _finished(fs, p):
        return False
    df.write.parquet(_join(path, f"attempt={uuid.uuid4().hex}"))
    return True


def finished_writes(spark: SparkSession, folder: str) -> dict[str, str]:
    """For each name under ``folder`` that ``write_once`` has completed: the path to read."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return {}
    found = {st.getPath().getName(): _finished(fs, st.getPath()) for st in fs.listStatus(p) if st.isDirectory()}
    return {name: path for name, path in found.items() if path}


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def is_local(spark: SparkSession) -> bool:
    """Whether every task of this session runs on this machine."""
    return spark.conf.get("spark.master", "").startswith("local")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder for cutting lineage, from ``spark.checkpoint.dir``.

    A local-mode session without one gets a fresh folder on this machine
    (all its tasks run here); on a cluster the setting is required.
    """
    root = checkpoint_dir(spark)
    if not root:
        if not is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        import tempfile
        root = tempfile.mkdtemp(prefix="procura-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root
