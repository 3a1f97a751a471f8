"""A versioned Parquet table store with publish-on-commit.

Parquet has no MERGE and a path cannot be overwritten while it is read, so
every new version of a table (staged feeds, ledger snapshots, marts) is
written to its own directory ``<table>/v<NNNNNNNNNN>``. A version counts as
published only once Spark's job commit has written its ``_SUCCESS`` marker,
so readers never see a half-written table. One writer per table is assumed.

A table can also grow by additions, ``<table>/a<NNNNNNNNNN>``, each published in
the same way. It then consists of its newest whole version and all additions with
greater numbers. Nothing is ever deleted here: whole versions but the newest, and
additions up to its number, may be removed once no reader uses them.

The store lives in a shared folder: by default under the session's
``spark.checkpoint.dir``, which on a cluster names a location every executor
can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Ids make up most of a trade table, and Spark's default hardly shortens them.
_COMPRESSION = "zstd"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def store_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints of this session.

    It is the session's checkpoint directory. Only a local session without one
    (tests, a laptop) gets a fresh private folder, which is then also set as
    its checkpoint directory.
    """
    root = _conf(spark, CHECKPOINT_CONF)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder for tables and checkpoints")
    root = tempfile.mkdtemp(prefix="tradetally-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return _conf(spark, CHECKPOINT_CONF).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the store root for one run of a job."""
    return f"{store_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Versioned tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.base).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())

    def table_dir(self, name: str) -> str:
        return f"{self.base}/{name}"

    def _version_dirs(self, name: str, published_only: bool, kind: str = "v") -> list[int]:
        tdir = self._Path(self.table_dir(name))
        if not self._fs.exists(tdir):
            return []
        out = []
        for status in self._fs.listStatus(tdir):
            fname = status.getPath().getName()
            if status.isDirectory() and fname.startswith(kind) and fname[1:].isdigit():
                if not published_only or self._fs.exists(
                        self._Path(status.getPath(), "_SUCCESS")):
                    out.append(int(fname[1:]))
        return sorted(out)

    def versions(self, name: str) -> list[int]:
        """Published version numbers of a table, oldest first."""
        return self._version_dirs(name, published_only=True)

    def version_path(self, name: str, version: int) -> str:
        return f"{self.table_dir(name)}/v{version:010d}"

    def latest_path(self, name: str) -> str | None:
        vs = self.versions(name)
        return self.version_path(name, vs[-1]) if vs else None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The newest published version, or None when the table has none."""
        path = self.latest_path(name)
        if path is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def read_version_before(self, name: str, version: int,
                            schema: T.StructType | None = None) -> DataFrame | None:
        """The newest published version below ``version``, or None."""
        older = [v for v in self.versions(name) if v < version]
        if not older:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.version_path(name, older[-1]))

    def whole_and_additions(self, name: str, before: int | None = None) -> tuple[str | None, list[str]]:
        """A growing table's newest whole version, if any, and the additions since.

        With ``before``, what made up the table before that version.
        """
        def published(kind: str) -> list[int]:
            return [v for v in self._version_dirs(name, True, kind) if before is None or v < before]

        whole = max(published("v"), default=None)
        additions = [f"{self.table_dir(name)}/a{v:010d}" for v in published("a") if whole is None or v > whole]
        return None if whole is None else self.version_path(name, whole), additions

    def parts(self, name: str, before: int | None = None) -> list[str]:
        """Folders that make up a growing table, or made it up before a version."""
        whole, additions = self.whole_and_additions(name, before)
        return [whole, *additions] if whole else additions

    def _next_version(self, name: str) -> int:
        # Past every folder, also one left unpublished by a failed write.
        return 1 + max([0, *self._version_dirs(name, False), *self._version_dirs(name, False, "a")])

    def add(self, df: DataFrame, name: str, version: int | None = None) -> int:
        """Write ``df`` as an addition to a growing table and return its version.

        An explicit ``version`` works as in ``write``.
        """
        mode = "errorifexists" if version is None else "overwrite"
        version = version or self._next_version(name)
        df.write.mode(mode).parquet(f"{self.table_dir(name)}/a{version:010d}", compression=_COMPRESSION)
        return version

    def write(self, df: DataFrame, name: str, version: int | None = None,
              partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version and return its path.

        ``partition_by`` names columns whose values get a folder each.

        The version is published by Spark's commit marker only after every
        task has finished. A new version never replaces an existing folder.
        An explicit ``version`` (a streaming batch id) rewrites that version,
        which only this store's own earlier attempt at the same batch can
        have created, so a replayed batch lands in the same place.
        """
        if version is None:
            version = self._next_version(name)
            mode = "errorifexists"
        else:
            mode = "overwrite"
        path = self.version_path(name, version)
        df.write.mode(mode).parquet(path, partitionBy=partition_by, compression=_COMPRESSION)
        return path
