"""Cleaning of hourly observations: parse, flag, keep one row per ship-hour.

Order of work matters: the coordinate-jump flag is computed over all rows
before deduplication and the kept rows inherit it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwake.functions.geo import planar_jump_nm
from shipwake.functions.numbers import safe_double
from shipwake.functions.timeparse import as_instant, at_log_hour, log_date, log_epoch_hour, log_hour
from shipwake.operators.staging import computed_once
from shipwake.operators.sequence import SLOT, SPREAD, add_slot, with_previous, with_recent_previous
from shipwake.schema import NUMERIC_COLUMNS

BUCKET = "_bucket"
PART = "_part"
ROWS_PER_BLOCK = 1024
HOURS_PER_BUCKET = 24

# Thresholds of the suspect-value flags.
TEMP_DRY_MAX_F = 140.0
TEMP_DRY_MIN_F = -60.0
JUMP_NM = 100.0
JUMP_MAX_GAP_H = 1

# Columns of the cleaned observation table, in output order.
CLEAN_COLUMNS = [
    "row_seq", "ship", "source_file", "datetime", "at_anchor", "speed",
    "lat", "lon", "baro", "temp_dry", "temp_wet", "temp_water", "wind_kts",
    "cloud_amount", "clear_sky", "course", "wind_dir_true", "wind_dir_mag",
    "weather", "clouds", "note", "temp_dry_flag", "coord_flag",
]


def temp_dry_flag(temp_dry) -> F.Column:
    """Dry-bulb temperature outside -60..140 F; false when missing."""
    t = F.col(temp_dry) if isinstance(temp_dry, str) else temp_dry
    return F.coalesce((t > TEMP_DRY_MAX_F) | (t < TEMP_DRY_MIN_F), F.lit(False))


def parse_observations(raw: DataFrame) -> DataFrame:
    """Typed view of raw rows (narrow, no shuffle).

    Adds datetime (naive), eh (epoch hour), at_anchor, speed, the numeric
    columns as DOUBLE in place of their text, temp_dry_flag, and the day
    bucket used by the ordered scans. Other text columns are unchanged.
    """
    stamped = raw.withColumns({"_log_date": log_date(F.col("date")), "_log_hour": log_hour(F.col("hour"))})
    d, h = F.col("_log_date"), F.col("_log_hour")
    stamped = stamped.withColumn("datetime", at_log_hour(d, h))
    # rows are split on eh (with and without time): keep that split from re-parsing date and hour
    stamped = computed_once(stamped, "eh", log_epoch_hour(d, h)).drop("_log_date", "_log_hour")
    typed = stamped.withColumns(
        {
            "at_anchor": F.col("distance").eqNullSafe("a"),
            "speed": safe_double("distance"),
            **{c: safe_double(c) for c in NUMERIC_COLUMNS},
        }
    ).withColumn("temp_dry_flag", temp_dry_flag("temp_dry"))
    return add_slot(typed.withColumn(BUCKET, F.floor(F.col("eh") / HOURS_PER_BUCKET)), BUCKET)


JUMP_ORDER = ["eh", "source_file", "row_seq"]


def _jumps(distance: Column) -> Column:
    """Whether a distance within the hour is a jump; false when unknown."""
    # NaN (from inf - inf) is not a jump: Spark orders NaN above every number
    return F.coalesce((distance > JUMP_NM) & ~F.isnan(distance), F.lit(False))


def with_jump_facts(timed: DataFrame) -> DataFrame:
    """Add previous-row facts and coord_flag per ship in (datetime, source_file, row_seq) order.

    Only rows with a datetime take part: rows without one sort first and
    never flag, and neither does the first timed row, whose previous row (if
    any) has no time. A jump needs the previous row at most an hour back, so
    the single-pass look-back scan suffices; the prev_* facts are null when
    the previous row is further back.
    """
    df = with_recent_previous(
        timed, ["ship"], "eh", BUCKET, HOURS_PER_BUCKET, JUMP_MAX_GAP_H,
        JUMP_ORDER, ["eh", "lat", "lon", "row_seq"], prefix="prev_",
    )
    jump = planar_jump_nm(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    gap = F.col("eh") - F.col("prev_eh")
    flag = _jumps(jump) & (gap <= JUMP_MAX_GAP_H) & (gap >= 0)
    return df.withColumns(
        {"jump_nm": jump, "gap_hours": gap.cast("double"), "coord_flag": F.coalesce(flag, F.lit(False))}
    )


def without_jump_facts(untimed: DataFrame) -> DataFrame:
    """The jump columns for rows without datetime: no previous row, never flagged."""
    return untimed.withColumns(
        {
            "prev_eh": F.lit(None).cast("long"),
            "prev_lat": F.lit(None).cast("double"),
            "prev_lon": F.lit(None).cast("double"),
            "prev_row_seq": F.lit(None).cast(untimed.schema["row_seq"].dataType),
            "jump_nm": F.lit(None).cast("double"),
            "gap_hours": F.lit(None).cast("double"),
            "coord_flag": F.lit(False),
        }
    )


def _timed(df: DataFrame) -> DataFrame:
    return df.where(F.col("eh").isNotNull())


def _untimed(df: DataFrame) -> DataFrame:
    return df.where(F.col("eh").isNull())


def _first_of(df: DataFrame, *keys: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("source_file", "row_seq")
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def keep_first(df: DataFrame) -> DataFrame:
    """One row per (ship, datetime), null datetimes of a ship counting as one group.

    Spark keeps the first row of each group in every map task before the
    shuffle, so a mass of rows for one hour sends few of them on.
    """
    return _first_of(df, "ship", "eh")


def keep_first_dealt(df: DataFrame, tasks: int) -> DataFrame:
    """The rows of `keep_first`, picked by `tasks` tasks that sort a small share of the rows each.

    `keep_first` sorts a whole input split in one task, and well compressed
    logs have millions of rows in a split. Here rows are dealt out before any
    sort. A ship's day goes to up to `SPREAD` tasks first, which pass on one
    row per hour each, so a mass of rows for one hour doesn't meet in one
    task. Neighbouring rows stay together, as they compress well. Rows are
    shuffled twice, so they should be short.
    """
    block = F.floor(F.col("row_seq") / ROWS_PER_BLOCK)
    parts = df.withColumn(PART, F.pmod(F.xxhash64(block), F.lit(SPREAD)))
    firsts = _first_of(parts.repartition(tasks, "ship", BUCKET, PART), "ship", BUCKET, PART, "eh").drop(PART)
    return _first_of(firsts.repartition(tasks, "ship", BUCKET), "ship", BUCKET, "eh")


def flagged_observations(raw: DataFrame) -> DataFrame:
    """All raw rows typed and flagged (before deduplication).

    Rows without datetime take no part in the ordered scan, so they skip it.
    """
    parsed = parse_observations(raw)
    return with_jump_facts(_timed(parsed)).unionByName(without_jump_facts(_untimed(parsed)))


def clean_all(raw: DataFrame) -> DataFrame:
    """Cleaned, deduplicated rows including the kept null-datetime row per ship.

    A kept row is the first of its hour, so the ship's row before it is the
    last of an earlier hour, and only the hour just before can make a jump.
    The last positions of all hours are therefore enough to flag the kept
    rows. Both they and the kept rows are picked in every map task before the
    shuffle: however many rows report one hour, no task receives them all.
    """
    parsed = parse_observations(raw)
    last = _timed(parsed).groupBy("ship", "eh").agg(F.max(F.struct("source_file", "row_seq", "lat", "lon")).alias("_last"))
    before = last.select("ship", (F.col("eh") + 1).alias("eh"), "_last")
    return keep_first(parsed).join(before, ["ship", "eh"], "left").withColumn(
        "coord_flag", _jumps(planar_jump_nm(F.col("_last.lat"), F.col("_last.lon"), F.col("lat"), F.col("lon")))
    ).drop("_last")


def clean_select(df: DataFrame) -> DataFrame:
    return df.select(*CLEAN_COLUMNS)


def dedup_counts(parsed: DataFrame) -> DataFrame:
    """Rows before and after keep-first dedup, per ship that loses rows, plus a total row.

    Rows are counted per ship-hour and the counts per ship, so nothing is
    sorted and copies of one hour are added up before the shuffle. A ship's
    rows without a time count as one hour.
    """
    hours = parsed.groupBy("ship", "eh").agg(F.count(F.lit(1)).alias("n"))
    per_ship = hours.groupBy("ship").agg(F.sum("n").alias("before"), F.count(F.lit(1)).alias("after"))
    total = per_ship.agg(
        F.lit(None).cast("string").alias("ship"),
        F.coalesce(F.sum("before"), F.lit(0)).cast("long").alias("before"),
        F.coalesce(F.sum("after"), F.lit(0)).cast("long").alias("after"),
    )
    rows = per_ship.where(F.col("before") > F.col("after")).unionByName(total)
    return rows.withColumn("dropped", F.col("before") - F.col("after"))


def hour_gaps(kept_timed: DataFrame, min_hours: int = 6) -> DataFrame:
    """Consecutive kept hours of a ship more than `min_hours` apart."""
    df = with_previous(kept_timed, ["ship"], BUCKET, ["eh"], ["eh", "datetime"], prefix="prev_")
    gap = F.col("eh") - F.col("prev_eh")
    return df.where(gap > min_hours).select(
        "ship",
        as_instant(F.col("prev_datetime")).alias("gap_start"),
        as_instant(F.col("datetime")).alias("gap_end"),
        gap.cast("long").alias("gap_hours"),
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows with at least one reason to set them aside, reasons in a fixed order.

    Every text is parsed once into a working column; the reasons are then
    plain comparisons on those columns.
    """
    staged = raw.select(
        "row_seq", "ship", "source_file",
        log_date(F.col("date")).alias("_d"),
        log_hour(F.col("hour")).alias("_h"),
        *[safe_double(c).alias(f"_v_{c}") for c in NUMERIC_COLUMNS],
        *[F.coalesce(F.col(c).rlike(r"(?U)\S"), F.lit(False)).alias(f"_t_{c}") for c in NUMERIC_COLUMNS],
    )
    reasons = [F.when(F.col("_d").isNull() | F.col("_h").isNull(), F.lit("bad_datetime"))]
    for c in NUMERIC_COLUMNS:
        v = F.col(f"_v_{c}")
        unusable = F.col(f"_t_{c}") & (v.isNull() | (F.abs(v) == float("inf")))
        reasons.append(F.when(unusable, F.lit(f"bad_number:{c}")))
    lat, lon = F.col("_v_lat"), F.col("_v_lon")
    reasons += [
        F.when(temp_dry_flag(F.col("_v_temp_dry")), F.lit("temp_flag")),
        F.when((lat < -90) | (lat > 90), F.lit("lat_range")),
        F.when((lon < -180) | (lon > 180), F.lit("lon_range")),
    ]
    out = computed_once(staged, "reasons", F.array_compact(F.array(*reasons)))
    return out.where(F.size("reasons") > 0).select("row_seq", "ship", "source_file", "reasons")


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows per reason (a row counts once for each of its reasons)."""
    return quarantined.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
