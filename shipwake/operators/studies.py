"""Series and counts that studies of climate, voyages and wildlife take from the observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwake.functions.numbers import safe_double, trim_space
from shipwake.operators.graph import group_names
from shipwake.operators.observations import BUCKET, HOURS_PER_BUCKET, TEMP_DRY_MAX_F, TEMP_DRY_MIN_F
from shipwake.schema import NUMERIC_COLUMNS

# The 32 compass points, clockwise from north.
COMPASS_POINTS = (
    "N NbE NNE NEbN NE NEbE ENE EbN E EbS ESE SEbE SE SEbS SSE SbE "
    "S SbW SSW SWbS SW SWbW WSW WbS W WbN WNW NWbW NW NWbN NNW NbW"
).split()
CALM_OR_VARIABLE = 888

# Plausible values per variable of the climate grid, in the log's units.
GRID_LIMITS = {
    "temp_water": (TEMP_DRY_MIN_F, TEMP_DRY_MAX_F),
    "temp_dry": (TEMP_DRY_MIN_F, TEMP_DRY_MAX_F),
    "baro": (27.0, 32.0),
}
CELL_DEGREES = 5
MAX_FILL_H = 6
TASKS_PER_SPLIT = 16


def decade(year: Column) -> Column:
    return (year - F.pmod(year, F.lit(10))).cast("int")


def on_earth() -> Column:
    """Latitude and longitude are present and within their ranges."""
    return F.coalesce(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180), F.lit(False))


def noon_positions(clean: DataFrame) -> DataFrame:
    """Per ship and day the position nearest to 12:00; of two equally near, the earlier."""
    hour = F.hour("datetime")
    fix = F.struct(
        F.abs(hour - 12).alias("away"), hour.alias("hour"), "row_seq", "datetime", "lat", "lon", "at_anchor", "coord_flag"
    )
    timed = clean.where(F.col("datetime").isNotNull() & on_earth())
    days = timed.groupBy("ship", F.to_date("datetime").alias("date")).agg(F.min(fix).alias("fix"))
    return days.select(
        "ship", "date", "fix.row_seq", "fix.datetime", (F.col("fix.hour") - 12).alias("hours_from_noon"),
        "fix.lat", "fix.lon", "fix.at_anchor", "fix.coord_flag",
    )


def wind_point(direction: Column, knots: Column) -> Column:
    """Compass point of a wind direction given as a point or in degrees.

    'Calm', 'Var' or, where the log's one code for both is used, 'Calm/Var';
    'Other' for text that is none of these; null where no wind is given.
    """
    text = F.lower(F.regexp_replace(F.coalesce(direction, F.lit("")), r"(?U)\s+", ""))
    degrees = safe_double(text)
    points = F.array(*[F.lit(p) for p in COMPASS_POINTS])
    lowered = F.array(*[F.lit(p.lower()) for p in COMPASS_POINTS])
    nearest = F.pmod(F.floor(degrees / (360 / len(COMPASS_POINTS)) + 0.5), F.lit(len(COMPASS_POINTS))).cast("int")
    named = F.get(points, F.array_position(lowered, F.regexp_replace(text, "by|x", "b")).cast("int") - 1)
    return (
        F.when(text == "", F.when(knots == CALM_OR_VARIABLE, F.lit("Calm/Var")))
        .when(text == "calm", F.lit("Calm"))
        .when(text.isin("v", "var", "variable"), F.lit("Var"))
        .when(degrees == CALM_OR_VARIABLE, F.lit("Calm/Var"))
        .when(degrees.between(0, 360), F.get(points, nearest))
        .otherwise(F.coalesce(named, F.lit("Other")))
    )


def wind_direction_counts(clean: DataFrame) -> DataFrame:
    """Observations per ship, decade and compass point of true wind."""
    # directions are few: rows are counted by their text first, and each text is read once
    texts = clean.where(F.col("datetime").isNotNull()).groupBy(
        "ship", decade(F.year("datetime")).alias("decade"), "wind_dir_true",
        F.coalesce(F.col("wind_kts") == CALM_OR_VARIABLE, F.lit(False)).alias("coded"),
    ).agg(F.count(F.lit(1)).alias("n"))
    wind = wind_point(F.col("wind_dir_true"), F.when(F.col("coded"), F.lit(CALM_OR_VARIABLE)))
    counts = texts.groupBy("ship", "decade", wind.alias("wind")).agg(F.sum("n").alias("n_obs"))
    return counts.where(F.col("wind").isNotNull())


def ice_observation_summary(clean: DataFrame) -> DataFrame:
    """Rows and ships with ice observations per year (term null) and per year and ice term."""
    cells = [F.lower(trim_space(F.regexp_replace(c, r"(?U)\s+", " "))) for c in ("ice_1", "ice_2", "ice_terms")]
    terms = F.array_distinct(F.array_compact(F.array(*[F.when(c != "", c) for c in cells])))
    iced = clean.where(F.col("datetime").isNotNull() & F.array_contains(group_names(clean), "ice"))
    rows = iced.select(
        "ship", F.year("datetime").alias("year"),
        F.explode_outer(F.concat(F.array(F.lit(None).cast("string")), terms)).alias("term"),
    )
    per_ship = rows.groupBy("year", "term", "ship").agg(F.count(F.lit(1)).alias("n"))
    return per_ship.groupBy("year", "term").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_ships"))


def track_length_by_decade(lines: DataFrame) -> DataFrame:
    """Track lines, their points and distance per ship and decade of their start."""
    year = F.substring("start_time", 1, 4).cast("int")
    return lines.groupBy("ship", decade(year).alias("decade")).agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.sum("n_points").alias("n_points"),
        # line lengths have two decimals: their exact sum does not depend on the order
        F.sum(F.col("distance_nm").cast("decimal(18,2)")).cast("double").alias("distance_nm"),
    )


def transcription_conflicts(parsed: DataFrame) -> DataFrame:
    """Measures that the rows of one ship-hour give with different values.

    `parsed` holds all rows, before one per ship-hour is kept; `kept_value`
    is the value of the row that will be kept. Only distinct values and file
    names are gathered, so copies of an hour add up before the shuffle.
    """
    value = {c: F.col(c) + F.lit(0.0) for c in NUMERIC_COLUMNS}  # turns -0 into 0
    first = F.min(F.struct("source_file", "row_seq", *[v.alias(c) for c, v in value.items()]))
    hours = parsed.where(F.col("eh").isNotNull()).groupBy("ship", "datetime").agg(
        first.alias("kept"),
        *[F.collect_set(v).alias(f"{c}_values") for c, v in value.items()],
        *[F.count(c).alias(f"{c}_rows") for c in value],
        *[F.collect_set(F.when(F.col(c).isNotNull(), F.col("source_file"))).alias(f"{c}_files") for c in value],
    )
    measures = F.array(
        *[
            F.struct(
                F.lit(c).alias("measure"),
                F.array_sort(f"{c}_values").alias("readings"),
                F.col(f"{c}_rows").alias("n_rows"),
                F.size(f"{c}_files").cast("long").alias("n_files"),
                F.col("kept")[c].alias("kept_value"),
            )
            for c in value
        ]
    )
    return hours.select("ship", "datetime", F.inline(measures)).where(F.size("readings") > 1)


def wildlife_sightings(flagged: DataFrame) -> DataFrame:
    """Each filled wildlife cell once per ship-hour, with place and page image.

    `flagged` holds all rows, before one per ship-hour is kept: a dropped
    copy of an hour may hold the only mention. Sightings without a time are
    all kept.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("source_column"), trim_space(F.col(c)).alias("sighting")) for c in ("flora_fauna", "animals")])
    place = ["lat", "lon", "coord_flag", "url_w"]
    rows = flagged.select("ship", "datetime", "source_file", "row_seq", *place, F.inline(cells)).where(F.col("sighting") != "")
    untimed = F.when(F.col("datetime").isNull(), F.col("row_seq"))
    first = rows.groupBy("ship", "datetime", "source_column", "sighting", untimed.alias("untimed")).agg(
        F.min(F.struct("source_file", "row_seq", *place)).alias("first")
    )
    return first.select("first.row_seq", "source_column", "sighting", "ship", "datetime", *[f"first.{c}" for c in place])


def monthly_climate_grid(clean: DataFrame) -> DataFrame:
    """Mean and range of sea and air temperature and pressure per month and cell of five degrees."""
    under_way = ~F.col("at_anchor") & ~F.col("coord_flag") & F.col("datetime").isNotNull() & on_earth()
    lat_cell = F.least(F.floor(F.col("lat") / CELL_DEGREES) * CELL_DEGREES, F.lit(90 - CELL_DEGREES))
    lon = F.when(F.col("lon") == 180, F.lit(-180.0)).otherwise(F.col("lon"))
    values = F.array(
        *[
            F.struct(F.lit(c).alias("variable"), F.when(F.col(c).between(low, high), F.col(c)).alias("value"))
            for c, (low, high) in GRID_LIMITS.items()
        ]
    )
    rows = clean.where(under_way).select(
        "ship", F.year("datetime").alias("year"), F.month("datetime").alias("month"),
        lat_cell.cast("int").alias("lat_cell"), (F.floor(lon / CELL_DEGREES) * CELL_DEGREES).cast("int").alias("lon_cell"),
        F.inline(values),
    ).where(F.col("value").isNotNull())
    cell = ["variable", "year", "month", "lat_cell", "lon_cell"]
    per_ship = rows.groupBy(*cell, "ship").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    return per_ship.groupBy(*cell).agg(
        F.sum("n").alias("n_obs"),
        F.count(F.lit(1)).alias("n_ships"),
        (F.sum("total") / F.sum("n")).alias("mean_value"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
    )


def fill_positions(kept: DataFrame) -> DataFrame:
    """Every timed row with its measured position, or one between the ship's neighbouring fixes.

    Fixes at most MAX_FILL_H hours apart are joined by a straight line in
    degrees. Such fixes near midnight are also sent to the neighbouring day,
    so a task never holds more than one ship's day and its edges.
    """
    rows = kept.where(F.col("eh").isNotNull()).select(
        "row_seq", "ship", "datetime", "eh", BUCKET, "lat", "lon", (on_earth() & ~F.col("coord_flag")).alias("is_fix")
    )
    hour = F.col("eh") - F.col(BUCKET) * HOURS_PER_BUCKET
    shifts = F.array_compact(
        F.array(
            F.lit(0),
            F.when(F.col("is_fix") & (hour >= HOURS_PER_BUCKET - MAX_FILL_H), F.lit(1)),
            F.when(F.col("is_fix") & (hour < MAX_FILL_H), F.lit(-1)),
        )
    )
    rows = rows.select("*", F.explode_outer(shifts).alias("shift")).withColumn(BUCKET, F.col(BUCKET) + F.col("shift"))
    day = Window.partitionBy("ship", BUCKET).orderBy("eh")
    fix = F.when(F.col("is_fix"), F.struct("eh", "lat", "lon"))
    rows = rows.withColumns(
        {
            "before": F.last(fix, ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, -1)),
            "after": F.first(fix, ignorenulls=True).over(day.rowsBetween(1, Window.unboundedFollowing)),
        }
    ).where(F.col("shift") == 0)
    before, after = F.col("before"), F.col("after")
    gap = after["eh"] - before["eh"]
    part = (F.col("eh") - before["eh"]) / gap
    east = after["lon"] - before["lon"]
    east = F.when(east > 180, east - 360).when(east < -180, east + 360).otherwise(east)
    lon = F.round(before["lon"] + part * east, 4)
    lon = F.when(lon >= 180, lon - 360).when(lon < -180, lon + 360).otherwise(lon)
    position = F.when(F.col("is_fix"), F.lit("fix")).when(gap <= MAX_FILL_H, F.lit("interpolated")).otherwise(F.lit("none"))

    def filled(measured: str, between: Column) -> Column:
        return F.when(position == "fix", F.col(measured)).when(position == "interpolated", between).alias(measured)

    return rows.select(
        "row_seq", "ship", "datetime",
        filled("lat", F.round(before["lat"] + part * (after["lat"] - before["lat"]), 4)),
        filled("lon", F.round(lon, 4)),
        position.alias("position"),
    )


def text_index(pages: DataFrame) -> DataFrame:
    """Every word of the records' extracted text: how often a record has it, and in which objects.

    A word is a run of letters, combining marks and digits in lower case.
    Text is stored well compressed and has many words, so the pages of one
    input split are dealt to several tasks before their words are counted.
    """
    tasks = TASKS_PER_SPLIT * max(1, pages.rdd.getNumPartitions())
    dealt = pages.select("na_id", "objects", F.monotonically_increasing_id().alias("_page")).repartition(tasks, "_page")
    objects = dealt.select("na_id", F.inline("objects"))
    words = objects.select(
        "na_id", "object_id",
        F.explode_outer(F.regexp_extract_all(F.lower("extracted_text"), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))).alias("word"),
    ).where(F.col("word").isNotNull())
    per_object = words.groupBy("word", "na_id", "object_id").agg(F.count(F.lit(1)).alias("n"))
    return per_object.groupBy("word", "na_id").agg(
        F.sum("n").alias("n_occurrences"), F.array_sort(F.collect_list("object_id")).alias("object_ids")
    )
