"""Files that tasks write to and read from a folder which the whole cluster shares."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs


def locate(folder: str) -> tuple[fs.FileSystem, str]:
    """The store and the path in it of an absolute path or a URI that pyarrow knows."""
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", folder))


def read_part(folder: str, key: str, value: int, columns: list[str]) -> pa.Table | None:
    """The rows that Spark stored under `folder` for one value of the partition column `key`; None without any."""
    store, path = locate(f"{folder}/{key}={value}")
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return None
    names = sorted(x.path for x in store.get_file_info(fs.FileSelector(path)) if x.path.endswith(".parquet"))
    return pa.concat_tables([pq.read_table(x, columns=columns, filesystem=store, partitioning=None) for x in names])


def write_file(folder: str, name: str, data: bytes) -> None:
    """Write `data` under `name` as one step, so that readers and repeated tasks never see half a file.

    The folder is an absolute path or a URI of a store that pyarrow knows. A repeated task must give
    the same name to the same content; it then replaces its own earlier file.
    """
    store, path = locate(folder)
    store.create_dir(path, recursive=True)
    partial = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(partial) as out:
        out.write(data)
    store.move(partial, f"{path}/{name}")
