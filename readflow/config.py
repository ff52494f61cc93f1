"""Settings of one sequencing run, passed to every job.

The defaults describe the run recorded in the tables these jobs read: label
``rt2603``, started 2026-03-02 08:00 UTC, chunks merged below
``/data/seqrun_0302/merged`` and staged on the platform below
``/home/platform/uploads/rt2603``.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class RunConfig:
    tag: str = "rt2603"
    run_start: str = "2026-03-02T08:00:00Z"
    merged_root: str = "/data/seqrun_0302/merged"
    staging_root: str = "/home/platform/uploads/rt2603"
    results_root: str = "/data/seqrun_0302/results"
    # Files made to fit the platform's upload limit, and samples merged from two flow cells.
    upload_root: str = "/data/seqrun_0302/upload"
    topped_up_root: str = "/data/seqrun_0302/merged_cells"
    # Cycle length of the monitoring loop, in seconds.
    cycle_seconds: int = 600
    # Merge size limit in bytes (kilobytes x 1000); 400,000 kB by default.
    max_bytes: int = 400_000_000
    # Byte budget of downsized snapshots.
    downsize_bytes: int = 400_000_000
    seed: int = 0
    # Delivery policy: "last", "all", "none" or "step".
    policy: str = "last"
    step: int = 3
    samples: tuple[str, ...] = field(default_factory=tuple)


DEFAULT_RUN = RunConfig()
