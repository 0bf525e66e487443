"""Catalog index from the archive's JSON Lines export.

Each line is parsed once with an explicit schema (`from_json`), so unused
JSON is skipped and nothing leaves the JVM. All record facts are
higher-order functions over the record's own arrays: no explode, no
shuffle. The only shuffles are the per-file counters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shipwake.functions import objects, titles
from shipwake.operators.staging import computed_once
from shipwake.schema import CATALOG_LINE, DEFAULT_RECORD_URL_PREFIX, RECORD_GROUP, SHIP_LOG_SERIES


def parse_lines(lines: DataFrame, text: str = "value", schema: StructType = CATALOG_LINE) -> DataFrame:
    """Add `rec` (the record struct, null on any error) to each line, parsing each line once.

    The parser stops at the end of the first value and would accept whatever
    follows it, so a line is read as a list that must hold exactly one object.
    """
    line = F.col(text)
    items = F.from_json(F.concat(F.lit("["), line, F.lit("]")), ArrayType(schema), {"allowSingleQuotes": "false"})
    one = F.filter(F.array(items), lambda x: (F.size(x) == 1) & F.rtrim(line).endswith("}"))
    return computed_once(lines, "rec", F.get(F.get(one, 0), 0)["record"])


def series_naid(rec: Column) -> Column:
    """naId of the first ancestor whose level is exactly 'series'."""
    return F.get(F.filter(rec["ancestors"], lambda a: a["levelOfDescription"] == "series"), 0)["naId"]


def line_status(rec: Column) -> Column:
    kept = series_naid(rec).isin(*SHIP_LOG_SERIES)
    return F.when(rec.isNull(), "error").when(F.coalesce(kept, F.lit(False)), "kept").otherwise("skipped")


def container_id(rec: Column) -> Column:
    """First non-empty containerId over physical then media occurrences."""
    media = F.flatten(
        F.transform(
            F.coalesce(rec["physicalOccurrences"], F.array()),
            lambda p: F.coalesce(p["mediaOccurrences"], F.array()),
        )
    )
    ids = F.filter(F.transform(media, lambda m: m["containerId"]), lambda c: c.isNotNull() & (c != ""))
    return F.get(ids, 0)


def catalog_date(d: Column) -> Column:
    """logicalDate when the key exists; else year-month-day (month, day default 1); else null."""
    y = d["year"].try_cast("long")
    m = F.coalesce(d["month"].try_cast("long"), F.lit(1))
    day = F.coalesce(d["day"].try_cast("long"), F.lit(1))
    built = F.when(y.isNotNull() & (y != 0), F.format_string("%04d-%02d-%02d", y, m, day))
    return F.when(F.map_contains_key(d, "logicalDate"), d["logicalDate"]).otherwise(built)


def catalog_dates(rec: Column) -> tuple[Column, Column]:
    """Record start/end with each missing side filled from the title independently."""
    s = catalog_date(rec["coverageStartDate"])
    e = catalog_date(rec["coverageEndDate"])
    ts, te = titles.title_dates_iso(F.coalesce(rec["title"], F.lit("")))
    missing = s.isNull() | (s == "") | e.isNull() | (e == "")
    start = F.when(missing & (s.isNull() | (s == "")), ts).otherwise(s)
    end = F.when(missing & (e.isNull() | (e == "")), te).otherwise(e)
    return start, end


def api_dates(rec: Column) -> tuple[Column, Column]:
    """logicalDate or '' per side, each '' side filled from the title as written."""
    s = F.coalesce(rec["coverageStartDate"]["logicalDate"], F.lit(""))
    e = F.coalesce(rec["coverageEndDate"]["logicalDate"], F.lit(""))
    ts, te = titles.title_dates_raw(F.coalesce(rec["title"], F.lit("")))
    return F.when(s == "", ts).otherwise(s), F.when(e == "", te).otherwise(e)


def catalog_index(parsed: DataFrame, url_prefix: str = DEFAULT_RECORD_URL_PREFIX) -> DataFrame:
    """Index rows of kept lines (series in the ship-log set)."""
    rec = F.col("rec")
    title = F.coalesce(rec["title"], F.lit(""))
    start, end = catalog_dates(rec)
    kept = parsed.withColumn("_series", series_naid(rec)).where(
        rec.isNotNull() & F.col("_series").isin(*SHIP_LOG_SERIES)
    )
    return kept.select(
        "file_name",
        "line_no",
        titles.ship_name_catalog(title).alias("ship_name"),
        titles.hull_number(title).alias("hull_number"),
        F.lit(RECORD_GROUP).cast("int").alias("record_group"),
        F.col("_series").alias("series_naid"),
        rec["naId"].alias("naid"),
        container_id(rec).alias("container"),
        start.alias("start_date"),
        end.alias("end_date"),
        F.concat(F.lit(url_prefix), rec["naId"].cast("string")).alias("record_url"),
        objects.catalog_image_count(rec["digitalObjects"]).alias("n_images"),
        objects.catalog_pdf_url(rec["digitalObjects"]).alias("pdf_url"),
    )


def catalog_records(parsed: DataFrame) -> DataFrame:
    """Every record of an export, whatever its series, as one typed row (of lines parsed with ids as text).

    Absent lists are empty; other absent members are null.
    """
    rec = F.col("rec")
    start, end = catalog_dates(rec)

    def listed(items: Column, names: dict[str, str]) -> Column:
        kind = f"array<struct<{', '.join(f'{new}: string' for new in names.values())}>>"
        rows = F.transform(items, lambda x: F.struct(*(x[old].alias(new) for old, new in names.items())))
        return F.coalesce(rows, F.array().cast(kind))

    return parsed.where(rec.isNotNull()).select(
        "file_name", "line_no", rec["naId"].alias("na_id"), rec["title"].alias("title"),
        rec["levelOfDescription"].alias("level"), rec["availableOnline"].alias("available_online"),
        start.alias("start_date"), end.alias("end_date"),
        listed(rec["ancestors"], {"levelOfDescription": "level", "naId": "na_id"}).alias("ancestors"),
        listed(rec["digitalObjects"], {"objectUrl": "url", "objectFilename": "filename", "objectType": "type"}).alias("objects"),
    )


def catalog_counters(parsed: DataFrame) -> DataFrame:
    """Lines kept, skipped and in error per file, plus a total row (file_name null)."""
    status = line_status(F.col("rec"))
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(status == "kept").alias("n_kept"),
        F.count_if(status == "skipped").alias("n_skipped"),
        F.count_if(status == "error").alias("n_errors"),
    )
    total = per_file.agg(
        F.lit(None).cast("string").alias("file_name"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n_lines", "n_kept", "n_skipped", "n_errors")],
    )
    return per_file.unionByName(total)


def dedup_index(index: DataFrame) -> DataFrame:
    """One index row per naid: the first by (file_name, line_no), with the copy count."""
    first = F.min(F.struct("file_name", "line_no", "ship_name", "start_date", "end_date", "n_images"))
    agg = index.groupBy("naid").agg(first.alias("f"), F.count(F.lit(1)).alias("n_copies"))
    return agg.select(
        "naid", "f.file_name", "f.line_no", "f.ship_name", "f.start_date", "f.end_date", "f.n_images", "n_copies"
    )


SEARCH_PHRASE = r"(?i)log of u\.?s\.?s"


def search_filter(parsed: DataFrame) -> DataFrame:
    """Records a ship-log search returns: online file units with objects and a log-like title.

    The archive evaluates the search phrase with its own text analysis; this
    is the same predicate as a case-insensitive pattern on the title.
    """
    rec = F.col("rec")
    cond = (
        rec.isNotNull()
        & F.coalesce(rec["title"], F.lit("")).rlike(SEARCH_PHRASE)
        & (rec["levelOfDescription"] == "fileUnit")
        & F.coalesce(rec["availableOnline"], F.lit(False))
        & (objects.object_count(rec["digitalObjects"]) > 0)
    )
    return parsed.where(cond).select(
        "file_name", "line_no", rec["naId"].alias("naid"), rec["title"].alias("title"),
        objects.object_count(rec["digitalObjects"]).alias("n_objects"),
    )
