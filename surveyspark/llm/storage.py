"""Written intermediate tables and task-written files in the shared checkpoint folder."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

import pyarrow.fs
from pyspark.sql import DataFrame

from surveyspark.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows read back from a table written to the shared checkpoint folder.

    Later jobs read the table instead of repeating the work behind it, and the
    rows survive the loss of any executor.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _located(uri: str):
    return pyarrow.fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


@contextmanager
def new_file(folder: str, suffix: str):
    """Address and output stream of a new, uniquely named file of a folder.

    Every task attempt writes under a name of its own. Readers take the names
    from the rows of successful attempts, so what a lost attempt left behind
    is never read.
    """
    files, path = _located(folder)
    files.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with files.open_output_stream(f"{path}/{name}", compression=None) as out:
        yield f"{folder}/{name}", out


def write_file(folder: str, suffix: str, chunks) -> str:
    """Write byte chunks to a new file of a folder, as ``new_file`` makes it; return its address."""
    with new_file(folder, suffix) as (address, out):
        for chunk in chunks:
            out.write(chunk)
    return address


def open_file(uri: str):
    """Open a written file for random reads."""
    files, path = _located(uri)
    return files.open_input_file(path)
