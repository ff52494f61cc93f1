"""Plain pandas versions of the chunk-ordering rules, written straight from their
definitions, to check the Spark jobs against."""

from __future__ import annotations

import re

import pandas as pd

from readflow.sources.tables import table_path

CHUNK_NAME = re.compile(r"\.(fastq|fq)(\.gz)?$")


def load(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(folder, name))


def natural(name: str):
    parts = re.split(r"([0-9]+)", name)
    return [int(p) if i % 2 else p for i, p in enumerate(parts)]


def splitext(name: str) -> tuple[str, str]:
    stripped = name.lstrip(".")
    i = stripped.rfind(".")
    if i <= 0:
        return name, ""
    cut = len(name) - len(stripped) + i
    return name[:cut], name[cut:]


def stem(path: str) -> str:
    base = path.rsplit("/", 1)[-1]
    root, ext = splitext(base)
    if ext == ".gz":
        root, _ = splitext(root)
    return root


def number(merged: str):
    tail = stem(merged).rsplit("_", 1)[-1]
    return int(tail) if tail.isdigit() else None


def latest_listing(folder: str) -> pd.DataFrame:
    cf = load(folder, "chunk_files")
    cf = cf.sort_values(["path", "listed_at", "size_bytes"])
    return cf.groupby("path", as_index=False).tail(1)


def per_name(latest: pd.DataFrame) -> pd.DataFrame:
    latest = latest.sort_values(["dir", "file_name", "listed_at", "size_bytes", "path"])
    return latest.groupby(["dir", "file_name"], as_index=False).tail(1)


def chunk_order(folder: str) -> pd.DataFrame:
    """dir, fastq, seq, size_bytes, is_new for every processed and new chunk."""
    latest = per_name(latest_listing(folder))
    pc = load(folder, "processed_chunks")
    rows = []
    for d, g in pc.groupby("dir"):
        keys = {}
        for f, m in zip(g.fastq, g.merged):
            n = number(m)
            keys[f] = n if f not in keys else min(x for x in (keys[f], n) if x is not None)
        done = sorted(keys, key=lambda f: (keys[f] is None, keys[f] if keys[f] is not None else 0, f))
        rows += [(d, f, i, False) for i, f in enumerate(done)]
    done_keys = set(zip(pc.dir, pc.fastq))
    count = pc[["dir", "fastq"]].drop_duplicates().groupby("dir").size().to_dict()
    chunks = latest[latest.file_name.map(lambda n: bool(CHUNK_NAME.search(n))) & (latest.size_bytes > 0)]
    for d, g in chunks.groupby("dir"):
        fresh = [n for n in g.file_name if (d, n) not in done_keys]
        fresh.sort(key=lambda n: (natural(n), n))
        rows += [(d, n, count.get(d, 0) + i, True) for i, n in enumerate(fresh)]
    out = pd.DataFrame(rows, columns=["dir", "fastq", "seq", "is_new"])
    sizes = latest[["dir", "file_name", "size_bytes"]].rename(columns={"file_name": "fastq"})
    return out.merge(sizes, on=["dir", "fastq"], how="left")


def valid_reads(folder: str) -> pd.DataFrame:
    r = load(folder, "fastq_reads")
    ok = r.quality.notna() & (r.quality.str.len() == r.sequence.str.len())
    r = r[ok].copy()
    r["n_bytes"] = r.header.str.len() + r.sequence.str.len() + r.quality.str.len() + 5
    return r
