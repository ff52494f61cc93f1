"""Idempotent delivery of files to the platform's staging folder.

Each file is checked and, if missing, copied by the executor that holds its
row, through a temporary name and a rename, so a half-copied file is never
seen under its final name. A file already present counts as delivered without
copying; a failed copy is reported as an error instead of failing the job.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from readflow.functions.status import ERROR, UPLOADED
from readflow.sinks.files import open_fs, spread

RESULT_SCHEMA = "file_path string, remote_path string, status int, copied boolean"


def _copy_missing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyarrow import fs as pafs

    for pdf in batches:
        statuses, copied = [], []
        for src, dst in zip(pdf["src"], pdf["dst"]):
            try:
                filesystem, dst_path = open_fs(dst)
                if filesystem.get_file_info(dst_path).type != pafs.FileType.NotFound:
                    statuses.append(UPLOADED)
                    copied.append(False)
                    continue
                src_fs, src_path = open_fs(src)
                parent = dst_path.rsplit("/", 1)[0]
                filesystem.create_dir(parent, recursive=True)
                partial = f"{dst_path}.partial-{uuid.uuid4().hex}"
                with src_fs.open_input_stream(src_path, compression=None) as reader, \
                        filesystem.open_output_stream(partial, compression=None) as writer:
                    while True:
                        block = reader.read(1 << 22)
                        if not block:
                            break
                        writer.write(block)
                filesystem.move(partial, dst_path)
                statuses.append(UPLOADED)
                copied.append(True)
            except OSError:
                statuses.append(ERROR)
                copied.append(False)
        yield pd.DataFrame({"file_path": pdf["file_path"], "remote_path": pdf["remote_path"],
                            "status": pd.Series(statuses, dtype="int32"), "copied": copied})


def publish_files(files: DataFrame) -> DataFrame:
    """Deliver ``files`` (``file_path, remote_path, src, dst``): 2 when present or
    copied, 8 when the copy failed. ``src``/``dst`` are the physical locations."""
    return spread(files.select("file_path", "remote_path", "src", "dst"), "file_path").mapInPandas(_copy_missing, RESULT_SCHEMA)
