"""Track segments, track lines and the per-ship manifest.

Segments come from one ordered scan per ship (previous row by the bucketed
scan of `sequence`) and a running count of segment starts. Because an
anchored row always starts a segment and so does the row after it, the
underway rows of a segment are consecutive in ship order: the leg distance
of a row is the great-circle distance to its previous row whenever the row
does not start a segment. Track lines are then a plain aggregate per
(ship, segment_id), with no second ordered scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwake.functions.geo import haversine_nm
from shipwake.functions.timeparse import iso_seconds
from shipwake.operators.observations import BUCKET, HOURS_PER_BUCKET
from shipwake.operators.sequence import with_recent_previous, with_running_count

MAX_GAP_H = 6


def positioned(clean: DataFrame) -> DataFrame:
    """Rows that can be placed on a track: lat, lon and datetime present."""
    return clean.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("datetime").isNotNull())


def with_segment_starts(points: DataFrame) -> DataFrame:
    """Add segment_start and leg_nm to positioned rows (one ordered pass).

    A gap of more than MAX_GAP_H hours always starts a segment, so only a
    previous row within that horizon matters and the single-pass look-back
    scan suffices: a row with no previous row in the horizon starts one.
    """
    df = with_recent_previous(
        points, ["ship"], "eh", BUCKET, HOURS_PER_BUCKET, MAX_GAP_H,
        ["eh", "row_seq"], ["eh", "lat", "lon", "at_anchor", "coord_flag"], prefix="p_",
    )
    no_recent = F.col("p_eh").isNull()
    start = (
        no_recent
        | F.col("at_anchor") | F.col("p_at_anchor")
        | F.col("coord_flag") | F.col("p_coord_flag")
        | ((F.abs(F.col("lon") - F.col("p_lon")) > 180) & ~F.isnan(F.col("lon") - F.col("p_lon")))
        | ((F.col("eh") - F.col("p_eh")) > MAX_GAP_H)
        | ((F.col("eh") - F.col("p_eh")) <= 0)
    )
    df = df.withColumn("segment_start", F.coalesce(start, F.lit(True)))
    leg = F.when(~F.col("segment_start"), haversine_nm(F.col("p_lat"), F.col("p_lon"), F.col("lat"), F.col("lon")))
    return df.withColumn("leg_nm", leg)


def with_segment_ids(started: DataFrame) -> DataFrame:
    """Add segment_id: segment starts counted from 1 per ship up to each row.

    The running count reads its input twice (per-day counts, then the rows),
    so pass a stored table rather than a long plan.
    """
    return with_running_count(started, ["ship"], BUCKET, ["eh", "row_seq"], "segment_start", "segment_id")


def with_segments(points: DataFrame) -> DataFrame:
    """Add segment_start, segment_id (from 1 per ship) and leg_nm to positioned rows."""
    return with_segment_ids(with_segment_starts(points))


def track_lines(segmented: DataFrame) -> DataFrame:
    """One line per (ship, segment) with at least two underway points."""
    uw = segmented.where(~F.col("at_anchor"))
    pts = F.array_sort(F.collect_list(F.struct("eh", "lon", "lat")))
    lines = uw.groupBy("ship", "segment_id").agg(
        F.min("datetime").alias("_t0"),
        F.max("datetime").alias("_t1"),
        F.count(F.lit(1)).alias("n_points"),
        F.sum("leg_nm").alias("_d"),
        pts.alias("_pts"),
    )
    return lines.where(F.col("n_points") >= 2).select(
        "ship",
        "segment_id",
        iso_seconds(F.col("_t0")).alias("start_time"),
        iso_seconds(F.col("_t1")).alias("end_time"),
        "n_points",
        F.round(F.coalesce(F.col("_d"), F.lit(0.0)), 2).alias("distance_nm"),
        F.transform("_pts", lambda p: F.array(p["lon"], p["lat"])).alias("coordinates"),
    )


def track_totals(segmented: DataFrame) -> DataFrame:
    """Per ship: number of track lines and their summed (2 dp) distance, without coordinates."""
    uw = segmented.where(~F.col("at_anchor"))
    seg = uw.groupBy("ship", "segment_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("leg_nm").alias("_d")
    ).where(F.col("n") >= 2)
    return seg.groupBy("ship").agg(
        F.count(F.lit(1)).alias("n_track_segments"),
        # 2-dp line lengths summed exactly, so the 1-dp total does not depend on summation order
        F.sum(F.round(F.coalesce(F.col("_d"), F.lit(0.0)), 2).cast("decimal(18,2)")).alias("_nm"),
    )


def ship_manifest(clean: DataFrame, totals: DataFrame) -> DataFrame:
    """Per-ship summary of points, anchoring, dates, years, bounds, tracks and flags."""
    has_pos = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    pos = F.when(has_pos, F.lit(True))
    dt = F.when(has_pos, F.col("datetime"))
    per_ship = clean.groupBy("ship").agg(
        F.count_if(has_pos).alias("n_points"),
        F.count_if(~has_pos).alias("n_dropped_no_coords"),
        F.count_if(has_pos & F.col("at_anchor")).alias("n_anchored"),
        F.count_if(has_pos & ~F.col("at_anchor")).alias("n_underway"),
        F.min(dt).alias("_d0"),
        F.max(dt).alias("_d1"),
        F.array_sort(F.collect_set(F.year(dt))).alias("years"),
        F.min(F.when(pos, F.col("lon"))).alias("_x0"),
        F.min(F.when(pos, F.col("lat"))).alias("_y0"),
        F.max(F.when(pos, F.col("lon"))).alias("_x1"),
        F.max(F.when(pos, F.col("lat"))).alias("_y1"),
        F.count_if(has_pos & F.col("coord_flag")).alias("n_coord_flags"),
    ).where(F.col("n_points") > 0)
    out = per_ship.join(totals, "ship", "left")
    return out.select(
        "ship", "n_points", "n_dropped_no_coords", "n_anchored", "n_underway",
        F.date_format("_d0", "yyyy-MM-dd").alias("start_date"),
        F.date_format("_d1", "yyyy-MM-dd").alias("end_date"),
        "years",
        F.array(*[F.round(F.col(c), 4) for c in ("_x0", "_y0", "_x1", "_y1")]).alias("bounds"),
        F.coalesce("n_track_segments", F.lit(0)).cast("long").alias("n_track_segments"),
        F.round(F.coalesce(F.col("_nm"), F.lit(0).cast("decimal(18,2)")), 1).cast("double").alias("total_track_nm"),
        "n_coord_flags",
    )


def in_track(segmented: DataFrame) -> DataFrame:
    """Mark points that belong to a drawn track line (underway, segment of two or more)."""
    uw = segmented.where(~F.col("at_anchor")).groupBy("ship", "segment_id").agg(F.count(F.lit(1)).alias("_n"))
    seg = uw.where(F.col("_n") >= 2).select("ship", "segment_id", F.lit(True).alias("_long"))
    df = segmented.join(seg, ["ship", "segment_id"], "left")
    return df.withColumn("in_track", ~F.col("at_anchor") & F.coalesce(F.col("_long"), F.lit(False))).drop("_long")
