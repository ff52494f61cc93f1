"""Cumulative per-sample snapshots and shrinking them to a byte budget.

Snapshot k of a folder holds every read of the folder's chunks 0..k, so
materializing all snapshots grows quadratically. Reads are therefore stored
once: sizes of every snapshot are running sums over per-chunk totals, and only
a snapshot that is actually written joins its reads, chunk by chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readflow.functions.paths import snapshot_number
from readflow.session import materialize

# Bytes a record takes in a FASTQ file besides header, sequence and quality:
# three line breaks, the '+' line and its line break.
RECORD_OVERHEAD = 5
# Hash buckets used to find where a byte budget ends without sorting a whole folder.
DOWNSIZE_BUCKET_BITS = 12


def record_bytes() -> Column:
    """Size of a record in a FASTQ file: header (with '@') + sequence + quality + 5."""
    return (F.length("header") + F.length("sequence") + F.coalesce(F.length("quality"), F.lit(0))
            + RECORD_OVERHEAD).cast("bigint")


def is_valid_read() -> Column:
    """A complete record: quality present and exactly as long as the sequence."""
    return F.col("quality").isNotNull() & (F.length("quality") == F.length("sequence"))


def invalid_reason() -> Column:
    """Why a record is malformed, NULL for a valid one."""
    return (
        F.when(F.col("quality").isNull(), F.lit("missing quality"))
        .when(F.length("quality") < F.length("sequence"), F.lit("quality shorter than sequence"))
        .when(F.length("quality") > F.length("sequence"), F.lit("quality longer than sequence"))
    )


def chunk_totals(reads: DataFrame, valid_only: bool = True) -> DataFrame:
    """Per chunk (dir, fastq): reads, bases and FASTQ bytes. Map-side combined."""
    src = reads.where(is_valid_read()) if valid_only else reads
    return src.groupBy("dir", "fastq").agg(
        F.count(F.lit(1)).alias("c_reads"),
        F.sum(F.length("sequence")).cast("bigint").alias("c_bases"),
        F.sum(record_bytes()).cast("bigint").alias("c_bytes"),
    )


def cumulative_merge(ordered: DataFrame, reads: DataFrame) -> DataFrame:
    """Size of every cumulative snapshot: chunk k's snapshot holds chunks 0..k of its folder.

    ``ordered`` has ``dir, fastq, seq``. Reads are totalled per chunk first, so
    the per-folder running sum runs over one row per chunk.
    """
    w = Window.partitionBy("dir").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    per_chunk = ordered.select("dir", "fastq", "seq").join(chunk_totals(reads), ["dir", "fastq"], "left")
    return per_chunk.select(
        "dir", "fastq", "seq",
        *[F.sum(F.coalesce(f"c_{m}", F.lit(0))).over(w).cast("bigint").alias(f"n_{m}")
          for m in ("reads", "bases", "bytes")],
    )


def read_hash(seed: int) -> Column:
    """A reproducible per-read priority: depends only on the seed and the read.

    The read's place (chunk file and index) is hashed with its content, so
    reads with equal content, however many, still spread over all hash buckets
    instead of piling into one bucket that a single task would have to order.
    """
    return F.xxhash64(F.lit(seed), "fastq", "read_idx", "header", "sequence", "quality")


def downsize(snapshot_reads: DataFrame, snapshot_cols: list[str], budget: int,
             seed: int = 0) -> DataFrame:
    """Keep a reproducible subset of whole reads of each snapshot within ``budget`` bytes.

    ``snapshot_reads`` needs ``header, sequence, quality`` plus a tie-break
    ``fastq, read_idx`` and the ``snapshot_cols`` identifying the snapshot; the
    rule is that of ``downsize_scored``.
    """
    scored = snapshot_reads.withColumn("_h", read_hash(seed)).withColumn("_w", record_bytes())
    return downsize_scored(scored, snapshot_cols, budget).drop("_h", "_w")


def downsize_scored(scored: DataFrame, snapshot_cols: list[str], budget: int, bucket: Column | None = None) -> DataFrame:
    """Keep, per snapshot, the longest prefix of its reads in hash order that fits ``budget``.

    Reads are ranked by their content hash ``_h`` (ties broken by ``fastq,
    read_idx``), so the choice never depends on partitioning or arrival order.
    To avoid sorting a large snapshot in one task, reads are first totalled per
    hash bucket (the hash's top bits, which preserve its order): buckets
    entirely below the budget are kept, buckets past it dropped, and only the
    one bucket where the budget runs out is sorted read by read.

    ``scored`` has the ``snapshot_cols``, ``fastq, read_idx``, the hash ``_h``
    and the record bytes ``_w`` (see ``score_reads``); kept rows are returned
    with their columns unchanged. If ``_h`` isn't a 64-bit number, ``bucket`` gives its
    hash bucket, in the same order.
    """
    keys = [F.col(c) for c in snapshot_cols]
    cols = scored.columns
    scored = scored.withColumn("_db", F.shiftright("_h", 64 - DOWNSIZE_BUCKET_BITS) if bucket is None else bucket)
    buckets = scored.groupBy(*keys, "_db").agg(F.sum("_w").alias("_b_bytes"))
    wb = Window.partitionBy(*keys).orderBy("_db")
    buckets = buckets.select(
        *keys, "_db",
        (F.sum("_b_bytes").over(wb.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
        F.sum("_b_bytes").over(wb.rowsBetween(Window.unboundedPreceding, 0)).alias("_through"),
    ).withColumn("_before", F.coalesce("_before", F.lit(0)))
    whole = buckets.where(F.col("_through") <= budget).select(*keys, "_db")
    edge = buckets.where((F.col("_before") <= budget) & (F.col("_through") > budget)) \
        .select(*keys, "_db", "_before")
    kept_whole = scored.join(whole, [*snapshot_cols, "_db"], "left_semi")
    # Inside the edge bucket: the prefix in hash order that still fits.
    order = Window.partitionBy(*keys, "_db").orderBy("_h", "fastq", "read_idx") \
        .rowsBetween(Window.unboundedPreceding, 0)
    kept_edge = (
        scored.join(edge, [*snapshot_cols, "_db"], "inner")
        .withColumn("_run", F.col("_before") + F.sum("_w").over(order))
        .where(F.col("_run") <= budget)
    )
    return kept_whole.select(*cols).unionByName(kept_edge.select(*cols))


# Hash buckets of the cumulative downsizing grid (chunks x buckets per folder).
GRID_BUCKET_BITS = 8


def score_reads(reads: DataFrame, seed: int = 0) -> DataFrame:
    """The narrow per-read columns downsizing needs, computed once from the wide reads.

    ``reads`` has ``dir, seq, fastq, read_idx, header, sequence, quality``; the
    result keeps the keys and adds the seeded content hash ``_h``, its grid
    bucket ``_b`` (the hash's top bits, in hash order) and the record's FASTQ
    bytes ``_w``. Everything after this step reads only these columns.
    """
    return reads.select("dir", "seq", "fastq", "read_idx", read_hash(seed).alias("_h"),
                        record_bytes().alias("_w")) \
        .withColumn("_b", F.shiftrightunsigned("_h", 64 - GRID_BUCKET_BITS).cast("int"))


def cumulative_downsize(chunks: DataFrame, scored: DataFrame, budget: int,
                        snapshots: DataFrame | None = None) -> DataFrame:
    """Downsize every cumulative snapshot of every folder without expanding reads per snapshot.

    Snapshot k holds the folder's chunks with ``seq <= k``. Reads fall into
    hash buckets (the top bits of a seeded content hash); a snapshot keeps every
    bucket below the one where its running bytes pass the budget (the edge
    bucket), then fills the edge bucket chunk by chunk in ``seq`` order, and
    inside the one chunk that does not fit, reads in hash order. The kept bytes
    never exceed the budget, equal the snapshot's bytes when it fits, and
    otherwise miss the budget by less than one record: the next read in that
    order did not fit.

    Everything is computed from per-(chunk, bucket) totals - one row per chunk
    and bucket of a folder, however many reads - plus the reads of each
    snapshot's single edge cell (one chunk, one bucket).

    ``chunks`` has ``dir, seq`` (every snapshot position, with or without reads);
    ``scored`` is ``score_reads`` of the folder's valid reads;
    ``snapshots`` optionally restricts the result to some ``dir, seq``.

    Returns per snapshot ``dir, seq, bytes_in, bytes_kept`` and the cut:
    ``edge_bucket`` (NULL when everything fits), ``edge_seq`` and ``edge_bytes``
    (bytes kept inside the edge cell).
    """
    n_buckets = 1 << GRID_BUCKET_BITS
    cells = scored.groupBy("dir", "seq", "_b").agg(F.sum("_w").alias("_cw"))
    # Bytes of each bucket in each snapshot, then of all buckets up to it.
    grid = (chunks.select("dir", "seq").distinct()
            .select("dir", "seq", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))).alias("_b"))
            .join(cells, ["dir", "seq", "_b"], "left")
            .withColumn("_cw", F.coalesce("_cw", F.lit(0))))
    by_bucket = Window.partitionBy("dir", "_b").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    grid = grid.withColumn("_bucket_bytes", F.sum("_cw").over(by_bucket))
    if snapshots is not None:
        grid = grid.join(snapshots.select("dir", "seq"), ["dir", "seq"], "left_semi")
    below = Window.partitionBy("dir", "seq").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    grid = grid.withColumn("_through", F.sum("_bucket_bytes").over(below))
    cuts = grid.groupBy("dir", "seq").agg(
        F.max("_through").alias("bytes_in"),
        F.min(F.when(F.col("_through") > budget, F.col("_b"))).alias("edge_bucket"),
        F.coalesce(F.max(F.when(F.col("_through") <= budget, F.col("_through"))), F.lit(0)).alias("_whole"))
    # The edge cell: in the edge bucket, the last chunk whose bytes before it still fit
    # what is left; found by merging the chunks' starting offsets with the snapshots'
    # room, ordered by position (an as-of lookup, linear in chunks + snapshots).
    series = cells.withColumn("_prev", F.sum("_cw").over(by_bucket) - F.col("_cw"))
    queries = cuts.where(F.col("edge_bucket").isNotNull()).select(
        "dir", F.col("edge_bucket").alias("_b"), (F.lit(budget) - F.col("_whole")).alias("_pos"),
        F.lit(1).alias("_kind"), F.col("seq").alias("_snap"), F.lit(None).cast("bigint").alias("_cell_seq"),
        F.lit(None).cast("bigint").alias("_cell_prev"))
    points = series.select(
        "dir", "_b", F.col("_prev").alias("_pos"), F.lit(0).alias("_kind"),
        F.lit(None).cast("int").alias("_snap"), F.col("seq").cast("bigint").alias("_cell_seq"),
        F.col("_prev").cast("bigint").alias("_cell_prev"))
    asof = Window.partitionBy("dir", "_b").orderBy("_pos", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    found = (points.unionByName(queries)
             .withColumn("_cell_seq", F.last("_cell_seq", ignorenulls=True).over(asof))
             .withColumn("_cell_prev", F.last("_cell_prev", ignorenulls=True).over(asof))
             .where(F.col("_kind") == 1)
             .select("dir", "_b", F.col("_snap").alias("seq"), F.col("_cell_seq").alias("edge_seq"),
                     (F.col("_pos") - F.col("_cell_prev")).alias("_left"), "_cell_prev"))
    # Inside the edge cell, reads in hash order while they fit: the largest running
    # total not above the room left, again as an as-of lookup per cell.
    edge_cells = found.select("dir", F.col("edge_seq").alias("seq"), "_b").distinct()
    in_cell = Window.partitionBy("dir", "seq", "_b").orderBy("_h", "fastq", "read_idx") \
        .rowsBetween(Window.unboundedPreceding, 0)
    runs = scored.join(edge_cells, ["dir", "seq", "_b"], "left_semi") \
        .select("dir", F.col("seq").cast("bigint").alias("edge_seq"), "_b",
                F.sum("_w").over(in_cell).alias("_pos"), F.lit(0).alias("_kind"),
                F.lit(None).cast("int").alias("seq"), F.sum("_w").over(in_cell).alias("_run"),
                F.lit(None).cast("bigint").alias("_cell_prev"))
    asks = found.select("dir", "edge_seq", "_b", F.col("_left").alias("_pos"), F.lit(1).alias("_kind"),
                        "seq", F.lit(None).cast("bigint").alias("_run"), "_cell_prev")
    fill = Window.partitionBy("dir", "edge_seq", "_b").orderBy("_pos", "_kind") \
        .rowsBetween(Window.unboundedPreceding, 0)
    filled = (runs.unionByName(asks)
              .withColumn("_fit", F.last("_run", ignorenulls=True).over(fill))
              .where(F.col("_kind") == 1)
              .select("dir", "seq", "edge_seq", "_cell_prev",
                      F.coalesce("_fit", F.lit(0)).alias("edge_bytes")))
    out = cuts.join(filled, ["dir", "seq"], "left")
    kept = F.when(F.col("edge_bucket").isNull(), F.col("bytes_in")) \
        .otherwise(F.col("_whole") + F.col("_cell_prev") + F.col("edge_bytes"))
    return out.select(
        "dir", "seq", F.col("bytes_in").cast("bigint"), kept.cast("bigint").alias("bytes_kept"),
        "edge_bucket", F.col("edge_seq").cast("int"), F.col("edge_bytes").cast("bigint"))


def later_snapshots(chunks: DataFrame, snapshots: DataFrame, chunk_pos: str, snap_pos: str) -> DataFrame:
    """(chunk, snapshot) pairs of a folder where the snapshot's position is at least the chunk's.

    A folder's snapshots are counted from 1 in order of position, however large the gaps between
    positions. Each chunk is repeated (a map-side ``explode``) for the counts from its first
    snapshot to the last, then matched to snapshots on (dir, count) - an equi-join that spreads a
    hot folder over many tasks instead of comparing all its chunks with all its snapshots in one.
    """
    places = lambda rows, pos, kind: rows.select("dir", F.col(pos).cast("bigint").alias("_pos"), F.lit(kind).alias("_kind")).distinct()
    before = Window.partitionBy("dir").orderBy("_pos", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    counted = places(chunks, chunk_pos, 0).unionByName(places(snapshots, snap_pos, 1)).withColumn(
        "_at", 1 + F.coalesce(F.sum("_kind").over(before), F.lit(0)))
    counted = counted.withColumn("_last", F.max(F.when(F.col("_kind") == 1, F.col("_at"))).over(Window.partitionBy("dir")))
    at = lambda rows, pos, kind: rows.withColumn("_pos", F.col(pos).cast("bigint")).join(
        counted.where(F.col("_kind") == kind).drop("_kind"), ["dir", "_pos"]).drop("_pos")
    held = at(chunks, chunk_pos, 0).where(F.col("_at") <= F.col("_last"))
    held = held.select(*chunks.columns, F.explode(F.sequence("_at", "_last")).alias("_at"))
    return held.join(at(snapshots, snap_pos, 1).drop("_last"), ["dir", "_at"]).drop("_at")


def snapshot_membership(chunks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Which chunks each snapshot holds: (dir, fastq) pairs with snapshot columns.

    ``chunks`` has ``dir, fastq, seq``; ``snapshots`` has ``dir, snap_seq`` and any
    snapshot columns. A snapshot holds the folder's chunks with ``seq <= snap_seq``.
    The pairs are per chunk, not per read; reads join them on (dir, fastq), an
    equi-join that spreads even a hot folder over its chunks.
    """
    return later_snapshots(chunks, snapshots, "seq", "snap_seq")


def recorded_snapshots(processed: DataFrame) -> DataFrame:
    """Recorded snapshots and the chunks each holds, from the processed-chunk record.

    A snapshot's number is the integer ending its stem; snapshot m of a folder
    holds every processed chunk of the folder whose snapshot number is at most m.
    Returns ``dir, fastq, number, merged, snap_number``.
    """
    chunk_numbers = processed.select("dir", "fastq", snapshot_number("merged").alias("number")) \
        .where(F.col("number").isNotNull()).distinct()
    snaps = processed.select("merged", "dir", snapshot_number("merged").alias("snap_number")) \
        .where(F.col("snap_number").isNotNull()).distinct()
    return later_snapshots(chunk_numbers, snaps, "number", "snap_number")


def snapshot_sizes(processed: DataFrame, reads: DataFrame) -> DataFrame:
    """Reads and uncompressed bytes of every recorded snapshot.

    Per-chunk totals are summed with a range frame over chunk numbers, so the
    reads are aggregated once and never repeated per snapshot.
    """
    chunk_numbers = processed.select("dir", "fastq", snapshot_number("merged").alias("number")) \
        .distinct().join(chunk_totals(reads), ["dir", "fastq"], "left")
    per_number = chunk_numbers.groupBy("dir", "number").agg(
        F.sum(F.coalesce("c_reads", F.lit(0))).alias("reads"),
        F.sum(F.coalesce("c_bytes", F.lit(0))).alias("bytes"))
    w = Window.partitionBy("dir").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    running = per_number.select(
        "dir", "number", F.sum("reads").over(w).alias("n_reads"),
        F.sum("bytes").over(w).alias("n_bytes"))
    snaps = processed.select("merged", "dir", snapshot_number("merged").alias("number")).distinct()
    return snaps.join(running, ["dir", "number"], "left").select(
        "merged", "dir",
        F.coalesce("n_reads", F.lit(0)).cast("bigint").alias("n_reads"),
        F.coalesce("n_bytes", F.lit(0)).cast("bigint").alias("n_bytes"))


def build_snapshots(ordered: DataFrame, reads: DataFrame, merge: bool = True,
                    downsize_on: bool = True, max_bytes: int = 400_000_000,
                    seed: int = 0) -> DataFrame:
    """The configured action list over every chunk's snapshot: merge, then downsize.

    ``ordered`` has ``dir, fastq, seq, size_bytes``; ``reads`` are valid reads
    tagged with their chunk's ``seq``. With neither action, merging alone
    applies. Merging alone honours the size limit on whole chunks; with
    downsizing on, merging takes every chunk and downsizing enforces the
    budget; downsizing alone shrinks each chunk by itself.

    Returns one row per chunk: ``dir, fastq, seq, bytes_in, bytes_kept``.
    """
    if not merge and not downsize_on:
        merge = True
    chunks = ordered.select("dir", "fastq", "seq", "size_bytes")
    totals = chunks.join(chunk_totals(reads), ["dir", "fastq"], "left") \
        .withColumn("c_bytes", F.coalesce("c_bytes", F.lit(0)))
    running = Window.partitionBy("dir").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    if merge and not downsize_on:
        cum_size = F.sum(F.coalesce("size_bytes", F.lit(0))).over(running)
        fits = (cum_size <= max_bytes) | (F.col("seq") == 0)
        return totals.select(
            "dir", "fastq", "seq",
            F.sum("c_bytes").over(running).cast("bigint").alias("bytes_in"),
            F.sum(F.when(fits, F.col("c_bytes")).otherwise(0)).over(running)
            .cast("bigint").alias("bytes_kept"))
    if merge:
        # The chunk order is read by the grid, the edge lookups and the result;
        # store it once (one row per chunk) rather than derive it per branch.
        chunks = materialize(chunks.select("dir", "fastq", "seq"))
        grid = cumulative_downsize(chunks.select("dir", "seq"), materialize(score_reads(reads, seed)),
                                   max_bytes)
        return chunks.join(grid, ["dir", "seq"], "left").select(
            "dir", "fastq", "seq",
            F.coalesce("bytes_in", F.lit(0)).cast("bigint").alias("bytes_in"),
            F.coalesce("bytes_kept", F.lit(0)).cast("bigint").alias("bytes_kept"))
    kept = downsize(reads, ["dir", "fastq"], max_bytes, seed) \
        .groupBy("dir", "fastq").agg(F.sum(record_bytes()).alias("bytes_kept"))
    return totals.join(kept, ["dir", "fastq"], "left").select(
        "dir", "fastq", "seq", F.col("c_bytes").cast("bigint").alias("bytes_in"),
        F.coalesce("bytes_kept", F.lit(0)).cast("bigint").alias("bytes_kept"))
