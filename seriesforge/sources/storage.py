"""Where jobs read their tables and write their outputs.

Jobs write into the shared folder the session names in
``spark.checkpoint.dir``.  Every run gets its own fresh sub-folder, so a job
never overwrites or removes anything it did not create in the same run.  A
local session without that setting gets a private folder under the system's
temporary directory; a cluster session must name a shared folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Up to so many files of one folder are measured one by one.
FEW_FILES = 4


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="seriesforge-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def stored_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` is read from; of a folder with many of them, the whole folder."""
    folders: dict[str, list[str]] = {}
    for file in df.inputFiles():
        folders.setdefault(file.rsplit("/", 1)[0], []).append(file)
    total = 0
    for folder, files in folders.items():
        for path in files if len(files) <= FEW_FILES else [folder]:
            # Spark gives these paths as encoded URIs
            uri = df.sparkSession.sparkContext._jvm.java.net.URI(path)
            p = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
            total += p.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength()
    return total


def fingerprint(spark: SparkSession, tables_dir: str, names: Sequence[str]) -> str:
    """Digest of the input tables' paths, sizes and modification times."""
    parts = []
    for name in names:
        fs, p = _fs(spark, table_path(tables_dir, name))
        summary = fs.getContentSummary(p)
        parts.append(f"{fs.makeQualified(p).toString()}:{summary.getLength()}:{fs.getFileStatus(p).getModificationTime()}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:16]


def materialized(
    spark: SparkSession, name: str, tables_dir: str, inputs: Sequence[str], build: Callable[[], DataFrame]
) -> DataFrame:
    """A derived table written once per version of its input tables, then read back.

    The table lives in the shared folder under a name that includes the
    inputs' fingerprint, so jobs of any session over the same inputs share
    it, and changed inputs get a new table.
    """
    path = f"{shared_dir(spark)}/materialized/{name}-{fingerprint(spark, tables_dir, inputs)}"
    if not exists(spark, f"{path}/_SUCCESS"):
        staging = f"{path}-staging-{uuid.uuid4().hex[:8]}"
        build().write.parquet(staging)
        fs, src = _fs(spark, staging)
        _, dst = _fs(spark, path)
        if not fs.rename(src, dst) and not exists(spark, f"{path}/_SUCCESS"):
            raise RuntimeError(f"could not publish {path}")
    return spark.read.parquet(path)


def published(spark: SparkSession, marker: str) -> str | None:
    """The folder a ``publish`` marker points to, or None before it is written."""
    if not exists(spark, marker):
        return None
    return spark.read.text(marker).first()[0]


def publish(spark: SparkSession, marker: str, folder: str) -> None:
    """Record ``folder`` as the finished output behind ``marker``."""
    fs, p = _fs(spark, marker)
    out = fs.create(p, False)
    out.write(bytearray(folder.encode("utf-8")))
    out.close()


def build_once(spark: SparkSession, marker: str, build: Callable[[str], None]) -> str:
    """Run ``build(folder)`` into a new folder unless ``marker`` already names one.

    A stopped attempt leaves its folder behind unpublished; the next attempt
    writes a new folder, so nothing is ever overwritten.
    """
    done = published(spark, marker)
    if done is None:
        done = f"{marker}-attempt-{uuid.uuid4().hex[:8]}"
        build(done)
        publish(spark, marker, done)
    return done
