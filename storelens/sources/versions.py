"""Stored results that keep one home and are replaced as a whole.

A result lives in a folder of its own, the same at every call for the same
name and source. Each write goes into a new version folder, and a mark is put
there last. Readers take the newest version with a mark: a rerun replaces the
result at once, and a run that stops half-way leaves the earlier one readable.
No step needs a rename, so this works on object stores too.

Older versions stay until someone deletes their folders, since a job may still
be reading them.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import shared_dir

MARK = "_COMPLETE"


def home_of(spark: SparkSession, name: str, source: str) -> str:
    """The folder of the stored result `name` made from the data in `source`,
    under the shared folder of the session."""
    return f"{shared_dir(spark)}/{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"


def _open(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, home: str) -> list[str]:
    """Names of all version folders in `home`, complete or not, oldest first."""
    path, files = _open(spark, home)
    return sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []


def latest(spark: SparkSession, home: str, label: str | None = None) -> str | None:
    """The newest complete version in `home`, of those with `label` if given."""
    for name in reversed(_versions(spark, home)):
        if label is None or name.split("-")[1] == label:
            path, files = _open(spark, f"{home}/{name}/{MARK}")
            if files.exists(path):
                return f"{home}/{name}"
    return None


@contextmanager
def new_version(spark: SparkSession, home: str, label: str = "all") -> Iterator[str]:
    """A new folder in `home` to write to. It becomes the latest version when
    the block ends, unless it ends with an error."""
    known = _versions(spark, home)
    number = int(known[-1].split("-")[0]) + 1 if known else 1
    folder = f"{home}/{number:08d}-{label}-{uuid.uuid4().hex[:8]}"
    yield folder
    path, files = _open(spark, f"{folder}/{MARK}")
    files.create(path, False).close()


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A short text that changes when files in `paths` come, go or change. Only
    names, sizes and times of the files are read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    n, total = files.agg(F.count(F.lit(1)), F.sum(each)).first()
    return hashlib.sha256(f"{n} {total}".encode()).hexdigest()[:16]


def stored_once(spark: SparkSession, name: str, source: str, tables: Sequence[str], build: Callable[[], DataFrame]) -> DataFrame:
    """The table `name` computed from the Parquet tables `tables` in `source`.

    It is built and written when there is no version for the present state of
    those tables, and read from the stored version otherwise.
    """
    home = home_of(spark, name, source)
    state = fingerprint(spark, [f"{source.rstrip('/')}/{t}.parquet" for t in tables])
    folder = latest(spark, home, state)
    if folder is None:
        with new_version(spark, home, state) as folder:
            build().write.parquet(f"{folder}/rows")
    return spark.read.parquet(f"{folder}/rows")
