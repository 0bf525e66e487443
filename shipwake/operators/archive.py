"""Record index from staged search pages, and the per-record asset batch.

Search pages are reduced to one copy per (query, page) with a partial
aggregate, the page order logic runs on a table of page headers only (one
row per page, no hit arrays), and hits are exploded after the join back.
Status, OCR and transcription facts are per-record aggregates joined on the
record id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwake.functions import objects, titles
from shipwake.operators.catalog import api_dates
from shipwake.operators.staging import computed_once
from shipwake.schema import SEARCH_PAGE, SEARCH_PAGE_SIZE

# Final download statuses by precedence, best first; any other text ranks below.
STATUS_PRECEDENCE = ["success", "no_digital_objects", "partial", "failed", "no_record"]


def first_fetch(pages: DataFrame) -> DataFrame:
    """One row per (query_id, page): the copy with the earliest fetched_at, parsed."""
    one = pages.groupBy("query_id", "page").agg(F.min_by("body", "fetched_at").alias("body"))
    hits = F.from_json(F.col("body"), SEARCH_PAGE)["body"]["hits"]
    return one.select("query_id", "page", hits["total"]["value"].alias("total"), hits["hits"].alias("hits"))


def first_fetch_whole(pages: DataFrame) -> DataFrame:
    """As `first_fetch`, with every hit as a VARIANT: all members, whatever their names, with their exact values."""
    one = pages.groupBy("query_id", "page").agg(F.min_by("body", "fetched_at").alias("body"))
    one = computed_once(one, "_page", F.try_parse_json("body"))
    return one.select(
        "query_id", "page",
        F.try_variant_get("_page", "$.body.hits.total.value", "long").alias("total"),
        F.try_variant_get("_page", "$.body.hits.hits", "array<variant>").alias("hits"),
    )


def explode_hits(pages: DataFrame) -> DataFrame:
    """One row per hit (`_p` its 0-based place on the page) in place of the hits array.

    The outer form is used because a plain explode gets an inferred
    non-empty filter that Spark pushes below the JSON parse, which then
    runs twice; the row it gives for a page without hits is dropped here.
    """
    others = [c for c in pages.columns if c != "hits"]
    exploded = pages.select(*others, F.posexplode_outer("hits").alias("_p", "hit"))
    return exploded.where(F.col("_p").isNotNull())


def page_one_totals(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("page") == 1).select("query_id", F.col("total").alias("reported_total"))


def paged_hits(parsed: DataFrame) -> DataFrame:
    """One row per hit of every staged page, with page 1's reported total."""
    # totals meet the pages, of which there are far fewer than hits
    pages = parsed.select("query_id", "page", "hits").join(page_one_totals(parsed), "query_id", "left")
    return explode_hits(pages).select(
        "query_id", "page", (F.col("_p") + 1).cast("int").alias("pos"),
        F.col("hit._id").alias("hit_id"),
        F.col("hit._source.record.title").alias("title"),
        "reported_total", "hit",
    )


def used_pages(parsed: DataFrame) -> DataFrame:
    """Pages 1, 2, ... up to the first missing, empty or past-the-total page, with offsets."""
    heads = parsed.where(F.col("page") >= 1).select(
        "query_id", "page", F.coalesce(F.size("hits"), F.lit(-1)).alias("n_hits")
    ).join(page_one_totals(parsed), "query_id", "left")
    w = Window.partitionBy("query_id").orderBy("page")
    good = (
        (F.col("page") == F.row_number().over(w))
        & (F.col("n_hits") > 0)
        & F.coalesce((F.col("page") - 1) * SEARCH_PAGE_SIZE < F.col("reported_total"), F.lit(False))
    )
    flagged = heads.withColumn("_ok", good.cast("int"))
    run = Window.partitionBy("query_id").orderBy("page").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("query_id").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    used = flagged.withColumn("_all_ok", F.min("_ok").over(run)).withColumn(
        "offset", F.coalesce(F.sum("n_hits").over(before), F.lit(0))
    )
    return used.where(F.col("_all_ok") == 1).select("query_id", "page", "offset", "reported_total")


def api_index(parsed: DataFrame) -> DataFrame:
    """Record index rows: one per hit of the used pages, numbered across pages."""
    pages = used_pages(parsed).join(parsed.select("query_id", "page", "hits"), ["query_id", "page"])
    hits = explode_hits(pages.select("query_id", "page", "offset", "hits"))
    rec = F.col("hit._source.record")
    title = F.coalesce(rec["title"], F.lit(""))
    start, end = api_dates(rec)
    objs = rec["digitalObjects"]
    return hits.select(
        "query_id",
        (F.col("offset") + F.col("_p") + 1).cast("long").alias("index_pos"),
        F.col("hit._id").alias("na_id"),
        titles.ship_name_api(title).alias("ship_name"),
        title.alias("title"),
        start.alias("start_date"),
        end.alias("end_date"),
        objects.api_image_count(objs).alias("num_images"),
        objects.api_has_pdf(objs).alias("has_pdf"),
        objects.object_count(objs).alias("num_total_objects"),
        objects.api_pdf_url(objs).alias("pdf_url"),
        F.coalesce(rec["coverageStartDate"]["logicalDate"], F.lit("")).alias("_logical_start"),
        F.coalesce(rec["coverageEndDate"]["logicalDate"], F.lit("")).alias("_logical_end"),
        objects.master_image_count(objs).alias("_master_images"),
        master_has_pdf(objs).alias("_master_has_pdf"),
    )


def master_has_pdf(objs: Column) -> Column:
    """Any object with non-empty URL and file name whose file name ends in .pdf."""
    return F.coalesce(
        F.exists(
            objs,
            lambda o: (F.coalesce(o["objectUrl"], F.lit("")) != "")
            & (F.coalesce(o["objectFilename"], F.lit("")) != "")
            & objects.api_is_pdf(o),
        ),
        F.lit(False),
    )


def index_columns(index: DataFrame) -> DataFrame:
    return index.select(
        "query_id", "index_pos", "na_id", "ship_name", "title", "start_date", "end_date",
        "num_images", "has_pdf", "num_total_objects", "pdf_url",
    )


def latest_outcome() -> Column:
    """Aggregate: the latest outcome row of a record.

    Latest by finished_at, then larger batch_id, then record_found true
    before false, then more failures, then more objects; exact repeats tie.
    """
    return F.max_by(
        F.struct("batch_id", "finished_at", "record_found", "n_objects", "failures"),
        F.struct(
            "finished_at", "batch_id", "record_found",
            F.coalesce("failures", F.lit(-1)), F.coalesce("n_objects", F.lit(-1)),
        ),
    )


def outcome_status(o: Column) -> Column:
    """no_record, no_digital_objects, success, partial or failed for one outcome."""
    fails = F.coalesce(o["failures"], F.lit(0))
    return (
        F.when(~o["record_found"], "no_record")
        .when(F.coalesce(o["n_objects"], F.lit(0)) == 0, "no_digital_objects")
        .when(fails == 0, "success")
        .when(fails < o["n_objects"], "partial")
        .otherwise("failed")
    )


def record_status(outcomes: DataFrame) -> DataFrame:
    """Latest outcome per record and its status class."""
    per = outcomes.groupBy("na_id").agg(latest_outcome().alias("o"))
    o = F.col("o")
    status = outcome_status(o)
    return per.select(
        "na_id", o["batch_id"].alias("batch_id"), o["finished_at"].alias("finished_at"),
        status.alias("status"), (status != "no_record").alias("done"),
    )


def ocr_assembly(pages: DataFrame) -> DataFrame:
    """Objects of all pages of a record in page then array order, with page 1's total."""
    per = pages.groupBy("na_id").agg(
        F.min_by("total", "page").alias("total"),
        F.count(F.lit(1)).alias("n_pages"),
        F.array_sort(F.collect_list(F.struct("page", "objects"))).alias("_pages"),
    )
    objs = F.flatten(F.transform("_pages", lambda p: p["objects"]))
    return per.select("na_id", "total", "n_pages", F.size(objs).cast("long").alias("n_objects"), objs.alias("objects"))


def ocr_counts(pages: DataFrame) -> DataFrame:
    """Per record: reported total of its lowest page and objects with text (no arrays kept)."""
    with_text = F.size(F.filter("objects", lambda o: o["extracted_text"].isNotNull()))
    return pages.groupBy("na_id").agg(
        F.min_by("total", "page").alias("num_extracted_text_pages"),
        F.sum(with_text).cast("long").alias("num_extracted_text_with_data"),
    )


def ocr_coverage(pages: DataFrame, transcripts: DataFrame) -> DataFrame:
    t = transcripts.select("na_id", F.col("total").alias("num_transcriptions"))
    out = ocr_counts(pages).join(t, "na_id", "full")
    pages_n = F.coalesce("num_extracted_text_pages", F.lit(0)).cast("long")
    trans_n = F.coalesce("num_transcriptions", F.lit(0)).cast("long")
    return out.select(
        "na_id",
        pages_n.alias("num_extracted_text_pages"),
        F.coalesce("num_extracted_text_with_data", F.lit(0)).cast("long").alias("num_extracted_text_with_data"),
        (pages_n > 0).alias("has_extracted_text"),
        trans_n.alias("num_transcriptions"),
        (trans_n > 0).alias("has_transcription"),
    )


DOCUMENT = "na_id string, title string, metadata string, text_total long, text_objects array<struct<object_id: string, extracted_text: string>>, num_transcriptions long"


def record_documents(whole_pages: DataFrame, ocr_pages: DataFrame, transcripts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per record of the search index with all that the archive holds on it.

    `metadata` is the record's JSON text from its first listing, complete
    but for spacing and the order of members. A record without text pages
    has a total of 0 and no objects. Records that the archive turned out not
    to have are left out.
    """
    pages = used_pages(whole_pages).join(whole_pages.select("query_id", "page", "hits"), ["query_id", "page"])
    hits = explode_hits(pages.select("query_id", "page", "offset", "hits"))
    record = F.try_variant_get("hit", "$._source.record", "variant")
    listed = hits.select(
        F.try_variant_get("hit", "$._id", "string").alias("na_id"),
        F.struct((F.col("offset") + F.col("_p")).alias("place"), "query_id").alias("order"),
        F.struct(
            F.coalesce(F.try_variant_get("hit", "$._source.record.title", "string"), F.lit("")).alias("title"),
            F.when(~F.is_variant_null(record), F.to_json(record)).alias("metadata"),
        ).alias("about"),
    )
    records = listed.where(F.col("na_id").isNotNull()).groupBy("na_id").agg(F.min_by("about", "order").alias("about"))
    absent = record_status(outcomes).where(F.col("status") == "no_record").select("na_id")
    texts = ocr_assembly(ocr_pages).select("na_id", "total", "objects")
    counts = transcripts.select("na_id", F.col("total").alias("n"))
    return (
        records.join(absent, "na_id", "left_anti").join(texts, "na_id", "left").join(counts, "na_id", "left")
        .select(
            "na_id", "about.title", "about.metadata", F.coalesce("total", F.lit(0).cast("long")).alias("text_total"),
            F.coalesce("objects", F.array().cast(texts.schema["objects"].dataType)).alias("text_objects"),
            F.coalesce("n", F.lit(0).cast("long")).alias("num_transcriptions"),
        )
    )


def _status_rank(s: Column) -> Column:
    """1 for the best status; texts outside the list rank below all of them."""
    pos = F.array_position(F.array(*[F.lit(x) for x in STATUS_PRECEDENCE]), s)
    n = len(STATUS_PRECEDENCE)
    return F.when(s.isNull(), F.lit(n + 2)).when(pos > 0, pos).otherwise(F.lit(n + 1))


def master_status_history(master: DataFrame) -> DataFrame:
    """Per record of the master index: statuses reached, best status, retries."""
    status = F.nullif(F.trim(F.col("download_status")), F.lit(""))
    df = master.select(F.trim("na_id").alias("na_id"), status.alias("status"))
    best = F.min_by("status", F.struct(_status_rank(F.col("status")), F.col("status")))
    return df.groupBy("na_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
        best.alias("best_status"),
        F.count_if(F.col("status") == "no_record").alias("n_no_record"),
        F.coalesce(F.max(F.col("status") != "no_record"), F.lit(False)).alias("done"),
    )


def done_records(master: DataFrame) -> DataFrame:
    """Record ids with any master row whose status is final (set, and not no_record)."""
    status = F.nullif(F.trim(F.col("download_status")), F.lit(""))
    return master.where(status.isNotNull() & (status != "no_record")).select(F.trim("na_id").alias("na_id")).distinct()
