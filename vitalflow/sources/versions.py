"""Numbered versions of a small state, each published in one step, and a lease for writers.

A job that changes stored tables first writes its new files where no reader looks, then
publishes a version that names them. A reader sees the version before or the one after,
never half a change, and a job that dies on the way leaves only files that no version names.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class VersionTaken(RuntimeError):
    """Another writer published this version first."""


class WriterBusy(RuntimeError):
    """Another run is writing to the same tables."""


class VersionLog:
    """Versions of a JSON object in a folder that all machines share, one small file each.

    Files are renamed into place without replacing any, which file systems like HDFS do in
    one step, so of two writers of one version only the first succeeds.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark.sparkContext._jvm
        hadoop = self._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        path = hadoop.Path(folder)
        self._fs = path.getFileSystem(self._conf)
        self._folder = self._fs.makeQualified(path)

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._folder, name)

    def latest(self) -> tuple[int, dict]:
        """The newest version and its number; 0 and an empty object if there is none."""
        if not self._fs.exists(self._folder):
            return 0, {}
        names = [f.getPath().getName() for f in self._fs.listStatus(self._folder)]
        number = max((int(n[:-5]) for n in names if n.endswith(".json") and n[0].isdigit()), default=0)
        if not number:
            return 0, {}
        stream = self._fs.open(self._path(f"{number:012d}.json"))
        try:
            return number, json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def publish(self, number: int, state: dict) -> None:
        """Make ``state`` version ``number``; raises VersionTaken if there is one already."""
        hadoop, draft, final = self._jvm.org.apache.hadoop.fs, self._path(f"draft-{uuid.uuid4().hex}"), self._path(f"{number:012d}.json")
        stream = self._fs.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(state).encode()))
        finally:
            stream.close()
        plain = self._jvm.java.lang.reflect.Array.newInstance(self._jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename"), 0)
        try:
            hadoop.FileContext.getFileContext(self._folder.toUri(), self._conf).rename(draft, final, plain)
        except Py4JJavaError as error:
            self._fs.delete(draft, False)
            if self._fs.exists(final):
                raise VersionTaken(f"version {number} of {self._folder} exists") from error
            raise


@contextmanager
def writer_lease(spark: SparkSession, folder: str, seconds: float = 3600) -> Iterator[None]:
    """Hold the right to write to the tables of ``folder``; raises WriterBusy if another run has it.

    The lease of a run that died ends after ``seconds``. A run that takes longer may lose it,
    and then can't publish what it wrote, as its version is taken."""
    log = VersionLog(spark, f"{folder.rstrip('/')}/lease")
    number, state = log.latest()
    if state.get("until", 0) > time.time():
        raise WriterBusy(f"another run has been writing to {folder} since version {number} of its lease")
    try:
        log.publish(number + 1, {"until": time.time() + seconds})
    except VersionTaken as error:
        raise WriterBusy(f"another run has just begun to write to {folder}") from error
    try:
        yield
    finally:
        try:
            log.publish(number + 2, {"until": 0})
        except VersionTaken:
            pass  # it had run out, and another run has it now
