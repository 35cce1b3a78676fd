"""Writing tables: replace, never append, and publish a set atomically.

A run writes every table of a set into a fresh run folder.  Only when all
writes succeeded is the set published, by adding one small pointer file
(``_CURRENT`` and a number) next to the run folders.  Readers follow the pointer
with the highest number.  The one before stays, so a stop at any moment leaves
either the previous complete set or the new one on every file system, also on
those that replace a file by deleting it first; a restart simply writes a new
run folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing what was there, and
    return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop file system."""
    fs, target = _fs(spark, path)
    out = fs.create(target, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, target = _fs(spark, path)
    if not fs.exists(target):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(target)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


#: Pointer files that this process wrote and that may still be read, by pointer.
_own_pointers: dict[str, list[str]] = {}


def _numbered(spark: SparkSession, path: str) -> dict[int, str]:
    fs, pattern = _fs(spark, f"{path}.[0-9]*")
    names = [found.getPath().toString() for found in fs.globStatus(pattern) or []]
    return {int(name.rsplit(".", 1)[1]): name for name in names if name.rsplit(".", 1)[1].isdigit()}


def write_pointer(spark: SparkSession, path: str, text: str) -> None:
    """Make ``text`` what ``read_pointer`` finds at ``path``.

    The text is written whole under a name that readers ignore, then renamed to
    a number higher than all before.  If another writer takes the number first,
    an error is raised.  Pointers of this process before its last two are removed.
    """
    fs, _ = _fs(spark, path)
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = f"{path}.{max(_numbered(spark, path), default=0) + 1:012d}"
    unseen = f"{path}.{uuid.uuid4().hex}.tmp"
    write_text(spark, unseen, text)
    if fs.exists(to_path(target)) or not fs.rename(to_path(unseen), to_path(target)):
        raise FileExistsError(f"{target} was written by another job")
    own = _own_pointers.setdefault(path, [])
    own.append(target)
    while len(own) > 2:
        fs.delete(to_path(own.pop(0)), False)


def read_pointer(spark: SparkSession, path: str) -> str | None:
    """The text written last by ``write_pointer``, None before the first."""
    found = _numbered(spark, path)
    return read_text(spark, found[max(found)]) if found else None


def new_run_folder(root: str) -> str:
    return f"{root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, root: str, run_folder: str) -> None:
    """Make ``run_folder`` the current set of tables under ``root``."""
    write_pointer(spark, f"{root.rstrip('/')}/{POINTER}", run_folder)


def current_folder(spark: SparkSession, root: str) -> str | None:
    """The published run folder under ``root`` (None before the first run)."""
    text = read_pointer(spark, f"{root.rstrip('/')}/{POINTER}")
    return text.strip() if text else None


# --- table sets ----------------------------------------------------------------
# A set of named tables (raw tables of a landing root, plus a summary) is
# published as one manifest file mapping each table name to its folder.
# Writing the manifest is the only step that changes what readers see.

MANIFEST = "_TABLES"


def current_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Table name -> folder of the published set under ``root``."""
    text = read_pointer(spark, f"{root.rstrip('/')}/{MANIFEST}")
    if not text:
        return {}
    out = {}
    for line in text.splitlines():
        if line.strip():
            name, folder = line.split("\t", 1)
            out[name] = folder
    return out


def publish_tables(spark: SparkSession, root: str, tables: dict[str, str]) -> None:
    """Publish ``tables`` (name -> folder) as the current set under ``root``."""
    body = "\n".join(f"{name}\t{folder}" for name, folder in sorted(tables.items()))
    write_pointer(spark, f"{root.rstrip('/')}/{MANIFEST}", body + "\n")


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    tables = current_tables(spark, root)
    if table not in tables:
        raise FileNotFoundError(f"table {table} is not published under {root}")
    return spark.read.parquet(tables[table])
