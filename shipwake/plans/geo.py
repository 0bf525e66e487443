"""Geo layers from cleaned observations: points, track segments, track lines, manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwake.functions.timeparse import as_instant, iso_seconds
from shipwake.operators import tracks
from shipwake.operators.observations import BUCKET
from shipwake.plans.observations import cleaned
from shipwake.sinks.writers import materialized, write_json_lines, write_parquet


TRACK_COLUMNS = ["row_seq", "ship", "datetime", "eh", BUCKET, "lat", "lon", "at_anchor", "coord_flag", "temp_dry_flag"]


def stored_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """What tracks and the manifest need of the cleaned observations, computed once."""
    return materialized(cleaned(spark, data_dir).select(*TRACK_COLUMNS))


def segmented_from(clean: DataFrame) -> DataFrame:
    """Positioned rows with segment facts; the one-pass scan is stored before the running count."""
    started = materialized(tracks.with_segment_starts(tracks.positioned(clean.select(*TRACK_COLUMNS))))
    return tracks.with_segment_ids(started)


def segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmented_from(cleaned(spark, data_dir))


def track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmented(spark, data_dir).select(
        "row_seq", "ship", as_instant(F.col("datetime")).alias("datetime"), "segment_id", "at_anchor"
    )


def track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.track_lines(segmented(spark, data_dir))


def ship_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = stored_clean(spark, data_dir)
    totals = tracks.track_totals(segmented_from(clean))
    return tracks.ship_manifest(clean, totals)


POINT_PROPERTIES = [
    "ship", "date", "hour", "datetime_text", "at_anchor", "speed", "course", "baro",
    "temp_dry", "temp_wet", "temp_water", "wind_kts", "wind_dir_true", "wind_dir_mag",
    "weather", "clouds", "clear_sky", "note", "url_w", "coord_flag", "temp_dry_flag",
]


def point_features(clean: DataFrame) -> DataFrame:
    """Positioned cleaned rows with the point properties flattened to columns."""
    pts = clean.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return pts.withColumn("datetime_text", iso_seconds(F.col("datetime")))


def geojson_points(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = point_features(cleaned(spark, data_dir))
    return pts.select(
        "row_seq", "lon", "lat", "ship", "datetime_text", "at_anchor", "speed",
        "temp_dry", "temp_water", "weather", "coord_flag", "temp_dry_flag",
    )


def geojson_lines(points: DataFrame) -> DataFrame:
    """One GeoJSON Feature text per point (null properties kept as null)."""
    geometry = F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates"))
    props = F.struct(*[F.col(c).alias("datetime" if c == "datetime_text" else c) for c in POINT_PROPERTIES])
    feature = F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"), props.alias("properties"))
    return points.select("ship", F.to_json(feature, {"ignoreNullFields": "false"}).alias("value"))


def build_geo_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positioned, timed points with their segment and whether they lie on a drawn track."""
    seg = tracks.in_track(segmented(spark, data_dir))
    return seg.select(
        "row_seq", "ship", as_instant(F.col("datetime")).alias("datetime"), "lon", "lat",
        "at_anchor", "coord_flag", "temp_dry_flag", "segment_id", "in_track",
    )


def run_build_geo_layers(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write points, tracks and manifest, each per ship (partitioned) and combined.

    Per-ship outputs are one dataset partitioned by ship; reading the dataset
    root gives the combined layer, so nothing is written twice.
    """
    out = out_dir.rstrip("/")
    clean = materialized(cleaned(spark, data_dir))
    features = geojson_lines(point_features(clean))
    # one task per ship and hash part, so that a ship gets a bounded number of files
    features = features.repartition("ship", F.pmod(F.xxhash64("value"), F.lit(8)))
    features.write.mode("overwrite").partitionBy("ship").text(f"{out}/points")
    seg = segmented_from(clean)
    lines = tracks.track_lines(seg).repartition("ship", F.pmod("segment_id", F.lit(8)))
    write_parquet(lines, f"{out}/tracks", partition_by=["ship"])
    lines_back = spark.read.parquet(f"{out}/tracks")
    totals = lines_back.groupBy("ship").agg(
        F.count(F.lit(1)).alias("n_track_segments"), F.sum(F.col("distance_nm").cast("decimal(18,2)")).alias("_nm")
    )
    write_json_lines(tracks.ship_manifest(clean, totals), f"{out}/manifest")
    sizes = spark.read.format("binaryFile").load(f"{out}/*/*").select("path", "length")
    size_by_layer = sizes.groupBy(F.regexp_extract("path", r"/(points|tracks|manifest)/", 1).alias("layer")).agg(
        F.sum("length").alias("bytes")
    )
    return {r["layer"]: r["bytes"] for r in size_by_layer.collect()}
