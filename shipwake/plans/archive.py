"""Record index, asset batches and master index over staged archive data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shipwake.functions import objects, titles
from shipwake.operators import archive
from shipwake.operators.catalog import dedup_index
from shipwake.plans.catalog import build_catalog_index
from shipwake.schema import DEFAULT_RECORD_URL_PREFIX
from shipwake.sinks.batches import BatchTables
from shipwake.sinks.writers import materialized, write_csv
from shipwake.sources.tables import read_table

MASTER_COLUMNS = [
    "na_id", "title", "start_date", "end_date", "record_url", "local_dir", "num_images", "has_pdf", "has_extracted_text",
    "has_transcription", "num_extracted_text_pages", "num_extracted_text_with_data", "num_transcriptions", "download_status",
]


def parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.first_fetch(read_table(spark, data_dir, "search_pages"))


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.paged_hits(parsed_pages(spark, data_dir))


def index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record index with working columns for the batch jobs."""
    return archive.api_index(parsed_pages(spark, data_dir))


def paged_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hits(spark, data_dir).drop("hit")


def build_api_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.index_columns(index_rows(spark, data_dir))


def api_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    objs = F.col("hit._source.record.digitalObjects")
    return _hits(spark, data_dir).select(
        "query_id", "page", "pos",
        objects.api_has_pdf(objs).alias("has_pdf"),
        objects.api_pdf_url(objs).alias("pdf_url"),
        objects.api_image_count(objs).alias("num_images"),
        objects.object_count(objs).alias("num_total_objects"),
        objects.master_image_count(objs).alias("master_images"),
    )


def ship_name_api(spark: SparkSession, data_dir: str) -> DataFrame:
    t = F.coalesce(F.col("title"), F.lit(""))
    return _hits(spark, data_dir).select("query_id", "page", "pos", titles.ship_name_api(t).alias("ship_name"))


def title_dates_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    s, e = titles.title_dates_raw(F.coalesce(F.col("title"), F.lit("")))
    return _hits(spark, data_dir).select("query_id", "page", "pos", s.alias("start_raw"), e.alias("end_raw"))


def folder_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hits(spark, data_dir).select(
        "query_id", "page", "pos", titles.folder_name(F.col("hit_id"), F.col("title")).alias("folder")
    )


def ocr_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.ocr_assembly(read_table(spark, data_dir, "ocr_pages"))


def ocr_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.ocr_coverage(read_table(spark, data_dir, "ocr_pages"), read_table(spark, data_dir, "transcripts"))


def record_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.record_status(read_table(spark, data_dir, "download_outcomes"))


def master_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.master_status_history(read_table(spark, data_dir, "master_index"))


def resume_pending_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index records without a final status in the master index, at their first position."""
    idx = index_rows(spark, data_dir).groupBy("na_id").agg(F.min("index_pos").alias("index_pos"))
    done = archive.done_records(read_table(spark, data_dir, "master_index"))
    return idx.join(done, "na_id", "left_anti")


def batch_slice(spark: SparkSession, data_dir: str, start: int = 100, end: int | None = 350) -> DataFrame:
    """Index rows at 0-based positions [start, end) in index order."""
    idx = build_api_index(spark, data_dir)
    cond = (F.col("index_pos") - 1) >= start
    if end is not None:
        cond = cond & ((F.col("index_pos") - 1) < end)
    return idx.where(cond).select("query_id", "index_pos", "na_id")


def _slice_records(spark: SparkSession, data_dir: str, start: int, end: int | None) -> DataFrame:
    """Distinct records of the slice with their first listing's facts."""
    idx = index_rows(spark, data_dir)
    cond = F.col("index_pos") > start
    if end is not None:
        cond = cond & (F.col("index_pos") <= end)
    first = F.min_by(
        F.struct("title", "_logical_start", "_logical_end", "_master_images", "_master_has_pdf"),
        F.struct("index_pos", "query_id"),
    )
    return idx.where(cond).groupBy("na_id").agg(first.alias("f"))


def _batch_parts(spark: SparkSession, data_dir: str, start: int, end: int | None, appended: DataFrame | None = None):
    """Records of the slice with their latest status; done if the stored master index or rows `appended` since say so."""
    recs = _slice_records(spark, data_dir, start, end)
    master = read_table(spark, data_dir, "master_index")
    master = master if appended is None else master.unionByName(appended)
    done = archive.done_records(master).withColumn("_done", F.lit(True))
    status = archive.record_status(read_table(spark, data_dir, "download_outcomes"))
    marked = recs.join(done, "na_id", "left").join(status.select("na_id", "status"), "na_id", "left")
    return marked


def run_asset_batch_rows(
    spark: SparkSession, data_dir: str, start: int = 0, end: int | None = None, appended: DataFrame | None = None
) -> DataFrame:
    """Master index rows for the records a batch processes."""
    marked = _batch_parts(spark, data_dir, start, end, appended)
    todo = marked.where(F.col("_done").isNull() & F.col("status").isNotNull())
    cov = ocr_coverage(spark, data_dir)
    rows = todo.join(cov, "na_id", "left")
    found = F.col("status") != "no_record"

    def keep(c, zero):
        return F.when(found, F.coalesce(c, zero)).otherwise(zero)

    return rows.select(
        "na_id",
        F.col("f.title").alias("title"),
        keep(F.col("f._logical_start"), F.lit("")).alias("start_date"),
        keep(F.col("f._logical_end"), F.lit("")).alias("end_date"),
        keep(F.col("f._master_images"), F.lit(0)).alias("num_images"),
        keep(F.col("f._master_has_pdf"), F.lit(False)).alias("has_pdf"),
        keep(F.col("has_extracted_text"), F.lit(False)).alias("has_extracted_text"),
        keep(F.col("has_transcription"), F.lit(False)).alias("has_transcription"),
        keep(F.col("num_extracted_text_pages"), F.lit(0).cast("long")).alias("num_extracted_text_pages"),
        keep(F.col("num_extracted_text_with_data"), F.lit(0).cast("long")).alias("num_extracted_text_with_data"),
        keep(F.col("num_transcriptions"), F.lit(0).cast("long")).alias("num_transcriptions"),
        F.col("status").alias("download_status"),
    )


def run_asset_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_asset_batch_rows(spark, data_dir, 0, None)


def batch_counters(
    spark: SparkSession, data_dir: str, start: int = 0, end: int | None = None, appended: DataFrame | None = None
) -> DataFrame:
    marked = _batch_parts(spark, data_dir, start, end, appended)
    skipped = F.col("_done").isNotNull()
    processed = ~skipped & F.col("status").isNotNull()
    ok = F.col("status").isin("success", "no_digital_objects")
    return marked.agg(
        F.count(F.lit(1)).alias("n_slice"),
        F.count_if(skipped).alias("n_skipped"),
        F.count_if(~skipped & F.col("status").isNull()).alias("n_pending"),
        F.count_if(processed & ok).alias("n_success"),
        F.count_if(processed & ~ok).alias("n_failed"),
    )


def _bool_text(c):
    return F.when(c, "True").otherwise("False")


def master_rows(batch: DataFrame, url_prefix: str = DEFAULT_RECORD_URL_PREFIX) -> DataFrame:
    """Batch rows in the 14 text columns of the master index."""
    return batch.select(
        "na_id", "title", "start_date", "end_date",
        F.concat(F.lit(url_prefix), "na_id").alias("record_url"),
        titles.folder_name(F.col("na_id"), F.col("title")).alias("local_dir"),
        F.col("num_images").cast("string").alias("num_images"),
        _bool_text(F.col("has_pdf")).alias("has_pdf"),
        _bool_text(F.col("has_extracted_text")).alias("has_extracted_text"),
        _bool_text(F.col("has_transcription")).alias("has_transcription"),
        F.col("num_extracted_text_pages").cast("string").alias("num_extracted_text_pages"),
        F.col("num_extracted_text_with_data").cast("string").alias("num_extracted_text_with_data"),
        F.col("num_transcriptions").cast("string").alias("num_transcriptions"),
        "download_status",
    )


def append_master_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status per record after appending the batch to the prior master rows."""
    prior = read_table(spark, data_dir, "master_index")
    hist = archive.master_status_history(prior).select(
        "na_id", F.col("best_status").alias("_prior"), F.col("n_rows").alias("n_prior_rows")
    )
    new = run_asset_batch(spark, data_dir).select(F.trim("na_id").alias("na_id"), F.col("download_status").alias("_new"))
    both = hist.join(new, "na_id", "full")
    return both.select(
        "na_id",
        F.coalesce("_new", "_prior").alias("download_status"),
        F.col("_new").isNotNull().alias("from_new_batch"),
        F.coalesce("n_prior_rows", F.lit(0)).cast("long").alias("n_prior_rows"),
    )


def catalog_api_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = dedup_index(build_catalog_index(spark, data_dir)).select(
        "naid", F.col("n_images").alias("c_images"), F.col("start_date").alias("c_start"),
        F.col("ship_name").alias("catalog_ship"), F.lit(True).alias("in_catalog"),
    )
    first = F.min_by(F.struct("num_images", "start_date", "ship_name"), F.struct("index_pos", "query_id"))
    api = (
        build_api_index(spark, data_dir)
        .withColumn("naid", F.col("na_id").try_cast("long"))
        .where(F.col("naid").isNotNull())
        .groupBy("naid")
        .agg(first.alias("s"))
        .select("naid", F.col("s.num_images").alias("s_images"), F.col("s.start_date").alias("s_start"),
                F.col("s.ship_name").alias("search_ship"), F.lit(True).alias("in_search"))
    )
    j = cat.join(api, "naid", "full")
    return j.select(
        "naid",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        F.coalesce("in_search", F.lit(False)).alias("in_search"),
        (F.col("c_images") == F.col("s_images")).alias("same_images"),
        (F.col("c_start") == F.col("s_start")).alias("same_start"),
        "catalog_ship", "search_ship",
    )


def run_build_api_index(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the index CSV; return reported totals against hits found per query."""
    idx = build_api_index(spark, data_dir)
    write_csv(idx, f"{out_dir.rstrip('/')}/index_csv")
    found = idx.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_hits"))
    totals = archive.page_one_totals(parsed_pages(spark, data_dir))
    return totals.join(found, "query_id", "full")


def record_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata, extracted text and number of transcriptions of every archive record."""
    pages = archive.first_fetch_whole(read_table(spark, data_dir, "search_pages"))
    return archive.record_documents(pages, *(read_table(spark, data_dir, x) for x in ("ocr_pages", "transcripts", "download_outcomes")))


def stored_documents(tables: BatchTables) -> DataFrame:
    """The record documents that earlier runs have stored, one row per record."""
    return tables.read("documents", StructType.fromDDL(archive.DOCUMENT))


def stored_master_rows(tables: BatchTables) -> DataFrame:
    """The master index rows that earlier runs have added."""
    return tables.read("master_index", StructType.fromDDL(", ".join(f"{c} string" for c in MASTER_COLUMNS)))


def run_store_record_documents(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Store the documents of all records that no earlier run has stored; returns how many are new."""
    tables = BatchTables(spark, out_dir)
    new = materialized(record_documents(spark, data_dir).join(stored_documents(tables).select("na_id"), "na_id", "left_anti"))
    tables.append({"documents": new})
    return {"n_stored": new.count()}


def run_asset_batch_job(
    spark: SparkSession, data_dir: str, out_dir: str, start: int = 0, end: int | None = None
) -> DataFrame:
    """Add a batch's rows to the master index, with the documents of its records.

    Both tables (`master_index`, `documents`) take up the batch together or
    not at all, so a run after a stop starts where the last finished batch
    ended. Records that earlier runs have dealt with count as done; only
    those that the archive did not have are tried again. Returns the batch
    counters.
    """
    tables = BatchTables(spark, out_dir)
    appended = materialized(stored_master_rows(tables))
    counters = batch_counters(spark, data_dir, start, end, appended).collect()
    batch = materialized(run_asset_batch_rows(spark, data_dir, start, end, appended))
    documents = (
        record_documents(spark, data_dir).join(batch.select("na_id"), "na_id", "left_semi")
        .join(stored_documents(tables).select("na_id"), "na_id", "left_anti")
    )
    tables.append({"documents": documents, "master_index": master_rows(batch)})
    return spark.createDataFrame(counters)
