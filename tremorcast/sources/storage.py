"""Where jobs keep the tables, models and checkpoints they write.

Jobs write under one shared root that every executor can reach: the folder
the cluster names in ``spark.checkpoint.dir``. When a session has none (a
local test session), a fresh private folder is created and registered, so
the same code runs unchanged on a laptop and on a cluster.

Output tables live in versioned folders (``<table>/v=<n>``) so a job that
reads a table never overwrites the files it is reading; the newest version
with a ``_SUCCESS`` marker is the current one.
"""

from __future__ import annotations

import hashlib
import json
import tempfile

from pyspark.sql import DataFrame, SparkSession

_ROOT_NAME = "tremorcast"
# Bumped whenever the layout of written tables or stream state changes, so
# a new release never resumes from state written by an older one.
_LAYOUT = "layout-1"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: the session's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tremorcast-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder for one job's output, separate for each input folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return "/".join([shared_root(spark), _ROOT_NAME, _LAYOUT, digest, *parts])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _input_files(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Size and modification time of every data file at or below ``path``."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return {}
    found, files = {}, fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found[status.getPath().toString()] = [status.getLen(), status.getModificationTime()]
    return found


def resumable_dir(spark: SparkSession, base: str, *inputs: str) -> str:
    """The folder below ``base`` where a job that resumes keeps its state.

    It stays the same while the ``inputs`` (files or folders of tables) only
    gain files. If a file that an earlier run knew is gone or has changed, the
    table was replaced, and what was derived from it no longer holds: the job
    starts anew in a fresh folder. Earlier folders are left as they are.
    """
    files = {}
    for path in inputs:
        files |= _input_files(spark, path)
    number = 1
    while path_exists(spark, f"{base}/state-{number + 1}/inputs.json"):
        number += 1
    stream_fs, manifest = _fs(spark, f"{base}/state-{number}/inputs.json")
    if stream_fs.exists(manifest):
        known = json.loads("\n".join(r["value"] for r in spark.read.text(manifest.toString()).collect()))
        if any(files.get(name) != facts for name, facts in known.items()):
            number += 1
            _, manifest = _fs(spark, f"{base}/state-{number}/inputs.json")
    out = stream_fs.create(manifest, True)
    try:
        out.write(bytearray(json.dumps(files, indent=0).encode("utf-8")))
    finally:
        out.close()
    return f"{base}/state-{number}"


def list_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Committed version numbers under ``table_dir``, ascending."""
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name[2:]))
    return sorted(versions)


def latest_version_path(spark: SparkSession, table_dir: str) -> str | None:
    versions = list_versions(spark, table_dir)
    return f"{table_dir}/v={versions[-1]}" if versions else None


def write_new_version(df: DataFrame, table_dir: str, sort_cols: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the next version of ``table_dir`` and return its path.

    The new version never shares files with the one being read, so ``df``
    may be computed from the table's current version.
    """
    spark = df.sparkSession
    versions = list_versions(spark, table_dir)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{table_dir}/v={nxt}"
    out = df.sortWithinPartitions(*sort_cols) if sort_cols else df
    out.write.mode("overwrite").parquet(path)
    return path


def write_version(df: DataFrame, table_dir: str, version: int, **options: str) -> str:
    """Write ``df`` as version ``version``; rewriting the same version is idempotent."""
    path = f"{table_dir}/v={version}"
    df.write.mode("overwrite").options(**options).parquet(path)
    return path
