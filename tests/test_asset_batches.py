"""Asset batches and record documents: whole contents, reruns, and runs that stop half way."""

import json

import pyarrow.parquet as pq
import pytest

from shipwake.plans import archive
from shipwake.sinks import batches


def first_listings(folder):
    """The first listing of every record in the search pages, worked out page by page."""
    pages = {}
    for row in sorted(pq.read_table(f"{folder}/search_pages.parquet").to_pylist(), key=lambda r: r["fetched_at"]):
        pages.setdefault((row["query_id"], row["page"]), json.loads(row["body"])["body"]["hits"])
    found = {}
    for query in {q for q, _ in pages}:
        page, place = 1, 0
        while pages.get((query, page), {}).get("hits") and (page - 1) * 100 < pages[query, 1]["total"]["value"]:
            for hit in pages[query, page]["hits"]:
                place += 1
                if hit.get("_id") is not None:
                    found.setdefault(hit["_id"], []).append((place, query, hit["_source"]["record"]))
            page += 1
    return {k: min(v, key=lambda x: x[:2])[2] for k, v in found.items()}


def test_documents_hold_everything(spark, sf001):
    got = {r.na_id: r for r in archive.record_documents(spark, sf001).collect()}
    listed = first_listings(sf001)
    status = {r.na_id: r.status for r in archive.record_status(spark, sf001).collect()}
    assert set(got) == {k for k in listed if status.get(k) != "no_record"}
    texts = {r.na_id: r for r in archive.ocr_assembly(spark, sf001).collect()}
    counts = {r["na_id"]: r["total"] for r in pq.read_table(f"{sf001}/transcripts.parquet").to_pylist()}
    for key, row in got.items():
        assert json.loads(row.metadata) == listed[key]
        assert row.title == (listed[key].get("title") or "")
        assert (row.text_total, row.text_objects) == ((texts[key].total, texts[key].objects) if key in texts else (0, []))
        assert row.num_transcriptions == counts.get(key, 0)


def pages_table(spark, folder, hits):
    """The four tables of the archive jobs, with made-up records."""
    body = json.dumps({"body": {"hits": {"total": {"value": len(hits)}, "hits": hits}}})
    for name, rows, schema in (
        ("search_pages", [("q", 1, "2020-01-01", body), ("q", 1, "2020-01-02", "{}")], "query_id string, page int, fetched_at string, body string"),
        ("ocr_pages", [("1", 1, 2, [("a", None), ("b", " text ")])], "na_id string, page int, total long, objects array<struct<object_id: string, extracted_text: string>>"),
        ("transcripts", [("1", 3)], "na_id string, total long"),
        ("download_outcomes", [("1", 1, True, 2, 0, "2020-01-01"), ("2", 1, False, None, None, "2020-01-01"), ("3", 1, True, 1, 1, "2020-01-01")], "na_id string, batch_id long, record_found boolean, n_objects int, failures int, finished_at string"),
        ("master_index", [], ", ".join(f"{c} string" for c in archive.MASTER_COLUMNS)),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def hit(key, **record):
    return {"_id": key, "_source": {"record": {"naId": key, **record}}}


def test_unknown_members_and_exact_numbers_survive(spark, tmp_path):
    odd = {"title": "Log ", "né": [1, {"a": None}], "long": 12345678901234567890123, "part": 0.1234567890123456, "empty": {}, "text": "a\n\"b\" é"}
    data = pages_table(spark, tmp_path, [hit("1", **odd), hit("2"), hit("3"), hit("1", title="later"), hit(None), {"_id": "4", "_source": {"record": None}}])
    got = {r.na_id: r for r in archive.record_documents(spark, data).collect()}
    assert set(got) == {"1", "3", "4"}
    assert json.loads(got["1"].metadata) == {"naId": "1", **odd}
    assert (got["1"].title, got["1"].text_total, got["1"].num_transcriptions) == ("Log ", 2, 3)
    assert [tuple(x) for x in got["1"].text_objects] == [("a", None), ("b", " text ")]
    assert (got["4"].title, got["4"].metadata, got["4"].text_total, got["4"].text_objects) == ("", None, 0, [])


def test_rerun_adds_only_retries(spark, sf001, tmp_path):
    tables = batches.BatchTables(spark, str(tmp_path))
    first = archive.run_asset_batch_job(spark, sf001, str(tmp_path)).first()
    rows = archive.stored_master_rows(tables)
    n, retries = rows.count(), rows.where("download_status = 'no_record'").count()
    documents = archive.stored_documents(tables).count()
    assert n == first.n_success + first.n_failed > 0
    assert documents == n - retries
    second = archive.run_asset_batch_job(spark, sf001, str(tmp_path)).first()
    assert second.n_success + second.n_failed == retries
    assert second.n_skipped == first.n_skipped + n - retries
    assert archive.stored_master_rows(tables).count() == n + retries
    assert archive.stored_documents(tables).count() == documents
    new = archive.run_store_record_documents(spark, sf001, str(tmp_path))["n_stored"]
    stored = archive.stored_documents(tables)
    assert new > 0 and stored.count() == stored.select("na_id").distinct().count() == archive.record_documents(spark, sf001).count()
    assert archive.run_store_record_documents(spark, sf001, str(tmp_path)) == {"n_stored": 0}


@pytest.mark.parametrize("stops_at", ["master_index", "commits"])
def test_a_stopped_run_leaves_nothing_that_counts(spark, tmp_path, monkeypatch, stops_at):
    data = pages_table(spark, tmp_path / "in", [hit("1", title="Log\nof two lines"), hit("2"), hit("3")])
    out, write = str(tmp_path / "out"), batches.write_parquet

    def stop(rows, path, **options):
        if stops_at in path:
            raise RuntimeError("stopped")
        write(rows, path, **options)

    monkeypatch.setattr(batches, "write_parquet", stop)
    with pytest.raises(RuntimeError):
        archive.run_asset_batch_job(spark, data, out)
    tables = batches.BatchTables(spark, out)
    assert archive.stored_documents(tables).count() == archive.stored_master_rows(tables).count() == 0
    monkeypatch.setattr(batches, "write_parquet", write)
    archive.run_asset_batch_job(spark, data, out)
    assert {r.na_id for r in archive.stored_documents(tables).collect()} == {"1", "3"}
    rows = archive.stored_master_rows(tables)
    assert sorted((r.na_id, r.download_status) for r in rows.collect()) == [("1", "success"), ("2", "no_record"), ("3", "failed")]
    archive.run_asset_batch_job(spark, data, out)
    assert rows.count() == 3 and archive.stored_master_rows(tables).count() == 4  # the missing record was tried again
