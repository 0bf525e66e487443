"""Reports over raw and cleaned observations.

Every report is one aggregation pass: conditional counts inside a single
`agg`, reshaped to long form afterwards with `stack`, instead of one scan
per measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwake.functions.numbers import safe_double
from shipwake.functions.timeparse import as_instant, at_log_hour, log_date, log_hour


def pct(n: Column, total: Column) -> Column:
    """100 * n / total as DOUBLE, null when total is 0."""
    return F.try_divide(n.cast("double") * 100.0, total.cast("double"))


def filled_text(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _stack(pairs: list[tuple[str, list[str]]], out: list[str]) -> Column:
    """SQL stack() over rows of (label, value columns...)."""
    parts = []
    for label, cols in pairs:
        parts.append(f"'{label}'")
        parts.extend(f"`{c}`" for c in cols)
    return F.expr(f"stack({len(pairs)}, {', '.join(parts)}) as ({', '.join(out)})")


def temperature_flag_counts(raw: DataFrame) -> DataFrame:
    """Per ship: rows, flagged dry-bulb temperatures and their extremes."""
    t = safe_double("temp_dry")
    flagged = (t > 140.0) | (t < -60.0)
    return raw.groupBy("ship").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(flagged).alias("n_flagged"),
        F.min(F.when(flagged, t)).alias("min_flagged"),
        F.max(F.when(flagged, t)).alias("max_flagged"),
    )


def time_validity(raw: DataFrame) -> DataFrame:
    """Per ship and in total (ship null): valid timestamps and why the rest fail."""
    parsed = raw.select("ship", log_date(F.col("date")).alias("_d"), log_hour(F.col("hour")).alias("_h"))
    h, d = F.col("_h"), F.col("_d")
    dt = at_log_hour(d, h)
    return parsed.rollup("ship").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(dt.isNotNull()).alias("n_valid"),
        F.count_if(h.isNull()).alias("n_bad_hour"),
        F.count_if(h.isNotNull() & (d.isNull() | dt.isNull())).alias("n_bad_date"),
    )


def value_ranges(raw: DataFrame) -> DataFrame:
    """n, min and max of lat, lon and baro read as numbers (long form)."""
    measures = ["lat", "lon", "baro"]
    aggs = []
    for m in measures:
        v = safe_double(m)
        aggs += [F.count(v).alias(f"{m}_n"), F.min(v).alias(f"{m}_min"), F.max(v).alias(f"{m}_max")]
    wide = raw.agg(*aggs)
    return wide.select(
        _stack([(m, [f"{m}_n", f"{m}_min", f"{m}_max"]) for m in measures], ["measure", "n", "min", "max"])
    )


def dataset_totals(clean: DataFrame) -> DataFrame:
    """Headline totals of the cleaned, deduplicated table (one row).

    Rows are counted per ship and file first, so that the distinct counts
    run over that small table.
    """
    files = clean.groupBy("ship", "source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("datetime").alias("min_datetime"),
        F.max("datetime").alias("max_datetime"),
        F.count_if(F.col("at_anchor")).alias("n_anchored"),
        F.count_if(F.col("coord_flag")).alias("n_coord_flags"),
        F.count_if(F.col("temp_dry_flag")).alias("n_temp_flags"),
    )
    counts = ["n_rows", "n_anchored", "n_coord_flags", "n_temp_flags"]
    row = files.agg(
        F.count_distinct("ship").alias("n_ships"),
        F.count_distinct("source_file").alias("n_files"),
        F.min("min_datetime").alias("min_datetime"),
        F.max("max_datetime").alias("max_datetime"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )
    return row.select(
        "n_rows", "n_ships", "n_files",
        as_instant(F.col("min_datetime")).alias("min_datetime"),
        as_instant(F.col("max_datetime")).alias("max_datetime"),
        "n_anchored",
        pct(F.col("n_anchored"), F.col("n_rows")).alias("pct_anchored"),
        (F.col("n_rows") - F.col("n_anchored")).alias("n_underway"),
        pct(F.col("n_rows") - F.col("n_anchored"), F.col("n_rows")).alias("pct_underway"),
        "n_coord_flags", "n_temp_flags",
    )


COVERAGE_NUMBERS = ["baro", "wind_kts", "temp_dry", "temp_wet", "temp_water"]
COVERAGE_TEXTS = ["weather", "clouds"]


def coverage_report(clean: DataFrame) -> DataFrame:
    """Filled share of each main variable over all rows and underway rows."""
    underway = ~F.col("at_anchor")
    filled = {c: F.col(c).isNotNull() for c in COVERAGE_NUMBERS}
    filled.update({c: filled_text(F.col(c)) for c in COVERAGE_TEXTS})
    aggs = [F.count(F.lit(1)).alias("_all"), F.count_if(underway).alias("_uw")]
    for c, f in filled.items():
        aggs += [F.count_if(f).alias(f"{c}_all"), F.count_if(f & underway).alias(f"{c}_uw")]
    wide = clean.agg(*aggs)
    long = wide.select(
        "_all", "_uw",
        _stack([(c, [f"{c}_all", f"{c}_uw"]) for c in filled], ["variable", "n_all", "n_underway"]),
    )
    return long.select(
        "variable",
        "n_all",
        pct(F.col("n_all"), F.col("_all")).alias("pct_all"),
        "n_underway",
        pct(F.col("n_underway"), F.col("_uw")).alias("pct_underway"),
    )


def top_ships_underway(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k ships with most underway rows and their sea-temperature share."""
    per_ship = (
        clean.where(~F.col("at_anchor"))
        .groupBy("ship")
        .agg(F.count(F.lit(1)).alias("n_underway"), F.count("temp_water").alias("_sea"))
    )
    top = per_ship.orderBy(F.desc("n_underway"), F.asc("ship")).limit(k)
    w = Window.orderBy(F.desc("n_underway"), F.asc("ship"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "ship",
        "n_underway",
        pct(F.col("_sea"), F.col("n_underway")).alias("pct_sea_temp"),
    )


RAW_FILLED = ["baro", "wind_kts", "temp_dry", "temp_wet", "temp_water", "weather", "clouds", "wind_dir_true"]


def raw_text_summary(raw: DataFrame, k: int = 10) -> DataFrame:
    """Text-level summary of raw rows in long form (metric, item, value, text_value).

    Rows are counted per ship and file first, so that the distinct counts
    run over that small table.
    """
    anchored = F.col("distance").eqNullSafe("a")
    underway = ~anchored
    counts = {"rows": F.count(F.lit(1)), "anchored": F.count_if(anchored)}
    for c in RAW_FILLED:
        f = filled_text(F.col(c))
        counts |= {f"f_{c}": F.count_if(f), f"u_{c}": F.count_if(f & underway)}
    files = raw.groupBy("ship", "source_file").agg(
        F.min("date").alias("min_date"), F.max("date").alias("max_date"), *[n.alias(c) for c, n in counts.items()]
    )
    wide = files.agg(
        F.count_distinct("ship").alias("ships"),
        F.count_distinct("source_file").alias("files"),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )
    nul = "cast(null as bigint)"
    nos = "cast(null as string)"
    rows = [
        f"'rows', '', rows, {nos}",
        f"'ships', '', ships, {nos}",
        f"'files', '', files, {nos}",
        f"'min_date', '', {nul}, min_date",
        f"'max_date', '', {nul}, max_date",
        f"'anchored', '', anchored, {nos}",
    ]
    rows += [f"'filled', '{c}', f_{c}, {nos}" for c in RAW_FILLED]
    rows += [f"'filled_underway', '{c}', u_{c}, {nos}" for c in RAW_FILLED]
    single = wide.select(
        F.expr(f"stack({len(rows)}, {', '.join(rows)}) as (metric, item, value, text_value)")
    )
    top = (
        raw.where(underway)
        .groupBy("ship")
        .agg(F.count(F.lit(1)).alias("value"))
        .orderBy(F.desc("value"), F.asc("ship"))
        .limit(k)
        .select(
            F.lit("top_ship").alias("metric"),
            F.col("ship").alias("item"),
            "value",
            F.lit(None).cast("string").alias("text_value"),
        )
    )
    return single.unionByName(top)
