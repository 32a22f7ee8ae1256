"""Where jobs write their tables: a shared folder the whole cluster can reach.

Jobs that persist results write below the session's ``spark.checkpoint.dir`` (or an
explicit ``root``). Every write goes to a fresh snapshot folder, so a rerun never
removes or appends to an earlier result: readers pick the newest complete snapshot.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent in a local session (as in tests) a private folder is
    created and set as the checkpoint folder, so later ``checkpoint()`` calls work too.
    On a cluster the setting is required: a folder on one machine is not reachable
    from the executors and is lost with that machine.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    local = tempfile.mkdtemp(prefix="dinerlens-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return sc.getCheckpointDir().rstrip("/")


def new_snapshot_name() -> str:
    """A name that sorts after every earlier snapshot."""
    return f"snapshot={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty when it is missing)."""
    fs, jpath, _ = _hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def folder_version(spark: SparkSession, folder: str, names: tuple[str, ...]) -> str:
    """A digest of the sizes and times of the files below ``folder/name`` for every name."""
    digest = hashlib.sha1()
    for name in names:
        fs, jpath, _ = _hadoop_fs(spark, f"{folder}/{name}")
        files = fs.listFiles(jpath, True) if fs.exists(jpath) else None
        found = []
        while files is not None and files.hasNext():
            status = files.next()
            found.append(f"{status.getPath().getName()}:{status.getLen()}:{status.getModificationTime()}")
        digest.update("\n".join([name, *sorted(found)]).encode())
    return digest.hexdigest()[:12]


def write_snapshot(df: DataFrame, folder: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new snapshot below ``folder`` and return its path."""
    path = f"{folder.rstrip('/')}/{new_snapshot_name()}"
    writer = df.write.format(fmt).mode("errorifexists")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)
    return path


def latest_snapshot(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest committed snapshot below ``folder``, or None."""
    for name in reversed(list_names(spark, folder)):
        if name.startswith("snapshot=") and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            return f"{folder.rstrip('/')}/{name}"
    return None


def checkpoint_table(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut a long lineage with a reliable checkpoint in the shared folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=eager)


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (job state, markers) through the Hadoop file system,
    without a Spark job; the file appears whole or not at all (temp file + rename)."""
    fs, jpath, jvm = _hadoop_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, jpath):
        raise OSError(f"could not commit {path}")


def read_small_text(spark: SparkSession, path: str) -> str:
    fs, jpath, jvm = _hadoop_fs(spark, path)
    stream = fs.open(jpath)
    try:
        data = bytearray()
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        while line is not None:
            data.extend((line + "\n").encode("utf-8"))
            line = reader.readLine()
        return data.decode("utf-8")
    finally:
        stream.close()
