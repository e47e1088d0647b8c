"""Session settings and the shared work area for stored models and stages.

Jobs that store a model or stage outputs write under the folder that the
cluster names in ``spark.checkpoint.dir``, which must be shared by all
executors.  Only a local session without that setting gets a fresh private
folder, as in tests and single-machine runs.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: settings every job relies on; AQE coalesces small shuffles, splits skewed
#: join partitions and turns a sort-merge join into a broadcast join only after
#: measuring the smaller side at runtime
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


#: rows of one file of a stored table; a file is read by one task at least, which may join each row with many others
FILE_ROWS = 250_000

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "shelfrank",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored models, stage outputs and stream progress.

    Read from ``spark.checkpoint.dir``.  A local session without it gets a new
    private folder, which is also set as the checkpoint folder; a cluster
    session without it is an error, since executors need a shared path.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="shelfrank-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return "{}/shelfrank/{}/{}".format(shared_dir(spark), job, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Free the shuffle files of each query that runs inside as soon as it ends."""
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def materialize(df):
    """Store ``df`` as Parquet in the shared folder and return a scan of the files.

    For a result that several later steps read (such as a full matrix that is
    both measured and joined), so it is computed once; a lost executor
    re-reads the stored files instead of recomputing the lineage.  Spark sees
    that two scans of the same files are equal, so steps that need the rows by
    the same key share one shuffle.  The shuffle files of the step itself are
    freed as soon as it is written.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "tables")
    with shuffles_freed(spark):
        df.write.option("maxRecordsPerFile", FILE_ROWS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    fs, hpath = _file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def read_small_file(spark: SparkSession, path: str) -> str:
    """The text of a file that fits into the driver with ease, such as a manifest."""
    fs, hpath = _file_system(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file so that it appears whole or not at all."""
    fs, hpath = _file_system(spark, path)
    if fs.exists(hpath):
        raise FileExistsError(path)
    partial = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("{}/_{}".format(path.rsplit("/", 1)[0], uuid.uuid4().hex))
    stream = fs.create(partial)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    if not fs.rename(partial, hpath):
        raise OSError("could not rename to " + path)
