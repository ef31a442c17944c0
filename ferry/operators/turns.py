"""Turns at writing, for runs that work on the same tables at the same time.

Turns are numbered files in a shared folder.  Whoever creates the next number writes; the
others wait until that turn ends.  A writer shows that it is alive by touching a file, so
a turn whose writer died passes on after ``lease`` seconds.  No file is ever removed.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

#: Seconds without a sign of life after which a writer counts as dead.
LEASE = 60.0


class _Folder:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.jvm = spark.sparkContext._jvm
        self.path = self.jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self.path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.fs.mkdirs(self.path)

    def file(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(self.path, name)

    def create(self, name: str) -> bool:
        """Create an empty file; false if it exists.  Of several callers only one gets true."""
        if self.fs.getUri().getScheme() == "file":  # Hadoop's own create is not atomic on a local disk
            return self.jvm.java.io.File(self.file(name).toUri().getPath()).createNewFile()
        try:
            self.fs.create(self.file(name), False).close()
            return True
        except Py4JJavaError:
            if self.fs.exists(self.file(name)):
                return False
            raise

    def touch(self, name: str) -> None:
        self.fs.create(self.file(name), True).close()

    def last_turn(self) -> int:
        names = [s.getPath().getName() for s in self.fs.listStatus(self.path)]
        return max((int(n) for n in names if n.isdigit()), default=0)

    def touched(self, number: int) -> int:
        """When the writer of a turn was last seen."""
        alive = self.file(f"{number}.alive")
        return self.fs.getFileStatus(alive if self.fs.exists(alive) else self.file(str(number))).getModificationTime()


@contextmanager
def turn(spark: SparkSession, path: str, lease: float = LEASE) -> Iterator[int]:
    """Wait for the next turn of the folder ``path``, hold it in the ``with`` block, and give its number."""
    folder = _Folder(spark, path)
    seen, since = None, time.monotonic()
    while True:
        last = folder.last_turn()
        if last and not folder.fs.exists(folder.file(f"{last}.ended")):
            now = (last, folder.touched(last))
            if now != seen:
                seen, since = now, time.monotonic()
            if time.monotonic() - since < lease:
                time.sleep(min(1.0, lease / 10))
                continue
        if folder.create(str(last + 1)):
            break
    number, over = last + 1, threading.Event()

    def show_life() -> None:
        while not over.wait(lease / 4):
            folder.touch(f"{number}.alive")

    thread = threading.Thread(target=show_life, daemon=True)
    thread.start()
    try:
        yield number
    finally:
        over.set()
        thread.join()
        folder.create(f"{number}.ended")
