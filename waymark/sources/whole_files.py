"""Text files written whole, one for every name, and replaced without a moment in which their content is lost.

Spark writes the new files into a folder of their own first. Only when that folder is
complete, and says so, are the files moved over the old ones. If that stops midway, every
file is either still old or already new, and the rest of the new ones lies ready:
``finish_moves`` moves it.
"""

import hashlib
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# In a folder of new files: the list of the names they get, and the marks that all of them
# are there and that all are moved.
NAMES, READY, DONE = "names", "ready", "done"
# So many files are moved at a time.
MOVERS = 16


def _key(name: str) -> str:
    return hashlib.sha256(name.encode()).hexdigest()


class Storage:
    """The file system that holds a folder, through Spark's own access to it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.path, self.known = spark, spark._jvm.org.apache.hadoop.fs.Path, set()
        self.files = self.path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self.files.exists(self.path(path))

    def holds(self, files: list[str]) -> bool:
        """True if all ``files`` are on this file system."""
        systems = {urlsplit(file)[:2]: file for file in files}
        return all(Storage(self.spark, file).files.getUri() == self.files.getUri() for file in systems.values())

    def create(self, path: str, text: str = "") -> None:
        stream = self.files.create(self.path(path))
        stream.write(bytearray(text.encode()))
        stream.close()

    def move_over(self, new: str, old: str) -> None:
        """Put file ``new`` in the place of ``old``, whether there is one or not."""
        source, target = self.path(new), self.path(old)
        folder = old.rpartition("/")[0]
        if folder not in self.known:
            self.files.mkdirs(target.getParent())
            self.known.add(folder)
        if self.files.rename(source, target):
            return
        # Some file systems replace a file only when told so.
        jvm = self.spark._jvm
        rename = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), self.spark._jsc.hadoopConfiguration())
        context.rename(source, target, options)


def _new_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """The files that still lie in ``folder``, by key."""
    found = map(unquote, spark.read.text(folder).inputFiles())
    return {path.split("/")[-2].removeprefix("key="): path for path in found}


def _move_all(storage: Storage, folder: str, names: list[str]) -> None:
    new = _new_files(storage.spark, f"{folder}/files")
    moves = [(new[_key(name)], name) for name in names if _key(name) in new]
    # Most of the time goes into waiting for the file system.
    with ThreadPoolExecutor(MOVERS) as pool:
        for _ in pool.map(lambda move: storage.move_over(*move), moves):
            pass
    storage.create(f"{folder}/{DONE}")


def finish_moves(spark: SparkSession, work: str) -> int:
    """Finish what an earlier run in folder ``work`` left half done; returns the number of such runs.

    A run that stopped before its new files were complete has changed nothing and is passed over.
    """
    storage = Storage(spark, work)
    if not storage.exists(work):
        return 0
    unfinished = 0
    for status in storage.files.listStatus(storage.path(work)):
        folder = status.getPath().toString()
        if storage.exists(f"{folder}/{READY}") and not storage.exists(f"{folder}/{DONE}"):
            names = spark.read.schema("file string").json(f"{folder}/{NAMES}").collect()
            _move_all(storage, folder, [row.file for row in names])
            unfinished += 1
    return unfinished


def write_whole_files(rows: DataFrame, names: DataFrame, work: str, line_end: str = "\n") -> None:
    """Write the text files called ``names.file``, each whole, and replace those that exist.

    ``rows`` has ``file``, ``line_no`` and ``value``; a file's lines stand in the order of
    ``line_no``, each followed by ``line_end``. Names without rows become empty files, and files that aren't
    named stay as they are. One task writes a file. ``work`` is a folder on the same file
    system for what isn't in place yet; one run at a time may use it. Call ``finish_moves``
    before reading what is to be replaced. The names, but no content, pass through the driver.
    """
    storage, folder = Storage(rows.sparkSession, work), f"{work}/{uuid.uuid4().hex}"
    files = [row.file for row in names.select("file").distinct().collect()]
    if not storage.holds(files):
        raise ValueError(f"{work} has to be on the file system of the files")
    keyed = rows.select(F.sha2("file", 256).alias("key"), "line_no", "value")
    ordered = keyed.repartition("key").sortWithinPartitions("key", "line_no").select("key", "value")
    ordered.write.option("lineSep", line_end).partitionBy("key").text(f"{folder}/files")
    written = _new_files(storage.spark, f"{folder}/files")
    for file in files:
        if _key(file) not in written:
            storage.create(f"{folder}/files/key={_key(file)}/empty")
    storage.create(f"{folder}/{NAMES}", "".join(json.dumps({"file": file}) + "\n" for file in files))
    storage.create(f"{folder}/{READY}")
    _move_all(storage, folder, files)
