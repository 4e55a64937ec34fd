"""Table sinks: guarded full replacement and per-gameweek partition loads.

A replaced table is a folder of versions, ``_version-<micros>-<id>/``. A new
version is written by one Spark job into an ``_incoming-*`` folder and renamed
into place only after the job committed (``_SUCCESS``). ``read_current`` takes
the newest committed version, so it sees either the old or the new rows, never
a mix, and a failed or empty write leaves the old version current.

The version folders are hidden from Spark's file listing, so reading the table's
folder itself never mixes versions. For readers without this library,
``replace_folder`` puts a plain Parquet folder in place and ``name_folder`` gives it
a name in the catalog.
Older versions are kept; ``replaced_versions`` lists those that may be removed.
A large table may be saved in buckets of a key, which its version's name then tells.
``read_current`` passes them on to Spark, so that joins and groups by this key do not
shuffle the table again. To other readers its files are plain Parquet.
All file-system calls go through Hadoop's FileSystem, so the same code works on
HDFS and object stores (where a commit is only as atomic as the committer).
"""

from __future__ import annotations

import re
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "_version-"
COMMIT_MARKER = "_SUCCESS"
BUCKETED_VERSION = re.compile(r"-in-(\d+)-by-(\w+)$")


@dataclass(frozen=True)
class Buckets:
    """Rows with equal ``key`` are in the same of ``number`` buckets."""

    number: int
    key: str


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _full_path(spark: SparkSession, path: str) -> str:
    """``path`` from the root of its file system, as the catalog has another base for relative ones."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with all it holds; only for folders that the caller made in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def committed_versions(spark: SparkSession, target: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    fs, p = _fs(spark, target)
    if not fs.exists(p):
        return []
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(VERSION_PREFIX) and _exists(spark, f"{target}/{name}/{COMMIT_MARKER}"):
            names.append(name)
    return sorted(names)


def current_version(spark: SparkSession, target: str) -> str | None:
    versions = committed_versions(spark, target)
    return f"{target.rstrip('/')}/{versions[-1]}" if versions else None


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The table's newest committed version."""
    path = current_version(spark, target)
    if path is None:
        raise FileNotFoundError(f"no committed version under {target}")
    rows = spark.read.parquet(path)
    buckets = current_buckets(spark, target)
    return _with_buckets(rows, path, buckets) if buckets else rows


def current_buckets(spark: SparkSession, target: str) -> Buckets | None:
    """The buckets in which the table's newest committed version was saved, if any."""
    found = BUCKETED_VERSION.search(current_version(spark, target) or "")
    return Buckets(int(found[1]), found[2]) if found else None


def _with_buckets(rows: DataFrame, path: str, buckets: Buckets) -> DataFrame:
    """``rows`` of the files in ``path``, read so that Spark knows their buckets.

    Only tables in the catalog can have buckets, so the folder has a name there
    until its rows are looked up. Dropping the name leaves the files.
    """
    spark, name = rows.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{column}` {kind}" for column, kind in rows.dtypes)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{buckets.key}`) "
              f"INTO {buckets.number} BUCKETS LOCATION '{_full_path(spark, path)}'")
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def replaced_versions(spark: SparkSession, target: str, keep: int = 2) -> list[str]:
    """Folders of all but the ``keep`` newest versions, which no new reader uses."""
    return [f"{target.rstrip('/')}/{name}" for name in committed_versions(spark, target)[:-keep]]


def name_folder(spark: SparkSession, folder: str, name: str) -> None:
    """Make ``name`` in the catalog show the Parquet files in ``folder``.

    Altering a view swaps its definition in one catalog call, so readers of the
    name see the old rows or the new ones.
    """
    rows = f"SELECT * FROM parquet.`{folder}`"
    exists = spark.catalog.tableExists(name)
    spark.sql(f"ALTER VIEW {name} AS {rows}" if exists else f"CREATE VIEW {name} AS {rows}")


def replace_folder(spark: SparkSession, new: str, public: str, aside: str) -> None:
    """Put the folder ``new`` in the place of ``public``, whose old content moves to ``aside``.

    Both are renames. If the second one fails, the old content is put back.
    """
    fs, target = _fs(spark, public)
    old = _fs(spark, aside)[1]
    fs.mkdirs(old.getParent())
    replaces = fs.exists(target)
    if replaces and not fs.rename(target, old):
        raise OSError(f"could not move {public} aside")
    try:
        if not fs.rename(_fs(spark, new)[1], target):
            raise OSError(f"could not move {new} to {public}")
    except Exception:
        if replaces:
            fs.rename(old, target)
        raise
    spark.catalog.refreshByPath(public)


@dataclass
class WriteResult:
    status: str  # "loaded", "skipped" or "failed"
    rows_written: int | None
    path: str | None
    error: str | None = None


def overwrite_table(df: DataFrame, target: str, skip_empty: bool = True, buckets: Buckets | None = None) -> WriteResult:
    """Replace the table at ``target`` with ``df``, keeping the old rows on failure.

    ``df`` is evaluated once: its rows are counted as they are written, so the new
    version is not read again. With ``skip_empty`` an input without
    rows leaves an existing table untouched; a new table then starts out empty,
    so that its readers find its columns. ``buckets`` is for a ``df`` with rows that is
    already partitioned in this way, so that each task writes one file.
    """
    spark = df.sparkSession
    version = f"{target.rstrip('/')}/{VERSION_PREFIX}{time.time_ns() // 1000:017d}-{uuid.uuid4().hex[:8]}"
    if buckets:
        version += f"-in-{buckets.number}-by-{buckets.key}"
    staging = f"{target.rstrip('/')}/_incoming-{uuid.uuid4().hex[:8]}"
    written = Observation()
    counted = df.observe(written, F.count(F.lit(1)).alias("rows"))
    try:
        if buckets:
            _write_buckets(counted, staging, buckets)
        else:
            counted.write.mode("errorifexists").parquet(staging)
        rows = written.get["rows"]
    except Exception as exc:
        _delete(spark, staging)
        return WriteResult("failed", None, current_version(spark, target), f"{type(exc).__name__}: {exc}"[:500])
    skipped = skip_empty and rows == 0
    if skipped and (current := current_version(spark, target)):
        _delete(spark, staging)
        return WriteResult("skipped", 0, current)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, version)
    if not fs.rename(src, dst):
        _delete(spark, staging)
        return WriteResult("failed", None, current_version(spark, target), "could not publish the new version")
    return WriteResult("skipped" if skipped else "loaded", rows, version)


def _write_buckets(df: DataFrame, path: str, buckets: Buckets) -> None:
    name = f"bucketed_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(buckets.number, buckets.key)
    writer.option("path", _full_path(df.sparkSession, path)).saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")


def _delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this module created in the same call."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def load_partitions(df: DataFrame, target: str, partition_col: str = "gameweek_id") -> None:
    """Replace only the partitions present in ``df`` of a partitioned table.

    Dynamic partition overwrite leaves every other partition alone, so loading
    the same gameweek twice leaves exactly one copy of its rows. Rows are
    rebalanced by partition first: small ones get one file, large ones several.
    """
    (
        df.hint("rebalance", partition_col).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(target)
    )
