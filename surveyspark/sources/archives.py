"""Scanning many zip, tar or gzipped-tar extracts, and statistical-package data files.

Archives cannot be split, so the unit of parallelism is the file: the listing
is a DataFrame of paths (the ``binaryFile`` source without its content
column, so no bytes are read on the driver), hashed across tasks, and each task
streams its files member by member, yielding Arrow batches of bounded size.
Files are opened through ``pyarrow.fs``, so local, HDFS and object-store paths
work the same way.
"""

from __future__ import annotations

import io
import tarfile
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LINE_SCHEMA = "file string, member string, line_no long, line string"
BATCH_ROWS = 50_000


def _open(path: str):
    from pyarrow import fs
    local = path[len("file:"):] if path.startswith("file:") else path
    while local.startswith("//"):
        local = local[1:]
    if "://" in path and not path.startswith("file:"):
        filesystem, inner = fs.FileSystem.from_uri(path)
        return filesystem.open_input_file(inner)
    return fs.LocalFileSystem().open_input_file(local)


def list_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Paths of files under ``folder`` whose name matches ``glob`` (contents are not read)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(folder).select("path", "length"))


def _members(path: str, data):
    """Yield (member name, binary stream) of an archive; a plain file is its own member.

    Tar archives (plain or compressed) are read in stream mode, member by
    member in file order, so only a read position is needed, never a seek.
    """
    head = data.read(512)
    data.seek(0)
    if head[:4] == b"PK\x03\x04":
        with zipfile.ZipFile(data) as zf:
            for info in zf.infolist():
                if not info.is_dir():
                    with zf.open(info) as member:
                        yield info.filename, member
        return
    compressed = head[:2] == b"\x1f\x8b" or head[:3] == b"BZh" or head[:6] == b"\xfd7zXZ\x00"
    if compressed or head[257:262] == b"ustar":
        with tarfile.open(fileobj=data, mode="r|*") as tf:
            for info in tf:
                if info.isfile():
                    yield info.name, tf.extractfile(info)
        return
    yield path.rsplit("/", 1)[-1], data


def _lines(stream, chunk: int = 1 << 20):
    """Byte lines of a stream, read in fixed-size chunks (any object with ``read`` will do)."""
    rest = b""
    while True:
        block = stream.read(chunk)
        if not block:
            break
        parts = (rest + block).split(b"\n")
        rest = parts.pop()
        yield from parts
    if rest:
        yield rest


def _archive_lines(encoding: str, member_glob: str | None):
    import fnmatch

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                with _open(path) as raw:
                    data = io.BytesIO(raw.read()) if not raw.seekable() else raw
                    for name, member in _members(path, data):
                        if member_glob and not fnmatch.fnmatch(name, member_glob):
                            continue
                        rows, number = [], 0
                        for line in _lines(member):
                            number += 1
                            rows.append((path, name, number, line.rstrip(b"\r\n").decode(encoding)))
                            if len(rows) >= BATCH_ROWS:
                                yield pd.DataFrame(rows, columns=["file", "member", "line_no", "line"])
                                rows = []
                        if rows:
                            yield pd.DataFrame(rows, columns=["file", "member", "line_no", "line"])
    return scan


def read_archives(spark: SparkSession, folder: str, glob: str = "*", member_glob: str | None = None,
                  encoding: str = "utf-8") -> DataFrame:
    """Every text line of every member of the archives under ``folder``: (file, member, line_no, line).

    Bytes that are no text in ``encoding`` stop the read with an error.
    """
    files = list_files(spark, folder, glob).repartition("path")
    return files.select("path").mapInPandas(_archive_lines(encoding, member_glob), LINE_SCHEMA)


_NULLABLE = {"byte": "Int8", "short": "Int16", "int": "Int32", "bigint": "Int64", "float": "Float32",
             "double": "Float64", "boolean": "boolean"}


def _typed(chunk: pd.DataFrame, schema: StructType) -> pd.DataFrame:
    """A chunk in the schema's types: missing numbers become NULL, not NaN.

    Stata has no missing string apart from the empty one, so an empty string
    is read as NULL.
    """
    out = {}
    for f in schema.fields:
        values = chunk[f.name]
        kind = f.dataType.simpleString()
        if kind == "string":
            values = values.astype(object).where(values.notna() & (values.astype(str) != ""), None)
            out[f.name] = values.map(lambda v: v if v is None else str(v))
        elif kind in _NULLABLE:
            out[f.name] = pd.array(values, dtype=_NULLABLE[kind])
        else:
            out[f.name] = values
    return pd.DataFrame(out, index=chunk.index)


def _stata_rows(schema: StructType, chunk_rows: int):
    names = schema.fieldNames()
    data_fields = StructType([f for f in schema.fields if f.name != "file"])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                with _open(path) as raw:
                    data = io.BytesIO(raw.read()) if not raw.seekable() else raw
                    reader = pd.read_stata(data, convert_categoricals=False, convert_dates=False,
                                           convert_missing=False, columns=data_fields.fieldNames(),
                                           chunksize=chunk_rows)
                    with reader:
                        for chunk in reader:
                            out = _typed(chunk, data_fields)
                            if "file" in names:
                                out["file"] = path
                            yield out[names]
    return scan


def read_stata(spark: SparkSession, folder: str, schema: StructType, glob: str = "*.dta",
               chunk_rows: int = BATCH_ROWS) -> DataFrame:
    """Rows of the ``.dta`` files under ``folder``, keeping numeric codes (no value labels).

    Only the columns of ``schema`` are read; a ``file`` field, if present,
    receives the source path.
    """
    files = list_files(spark, folder, glob).repartition("path")
    return files.select("path").mapInPandas(_stata_rows(schema, chunk_rows), schema)
