"""Run one of the writing jobs from the command line.

    python -m shipwake.cli JOB DATA_DIR OUT_DIR
    spark-submit --py-files shipwake.zip shipwake/cli.py JOB DATA_DIR OUT_DIR

DATA_DIR holds the input tables as `<name>.parquet` (for `stage-log-files`,
`publish-observations` and `load-catalog`, the files themselves); OUT_DIR receives the job's outputs. The session comes from `SparkSession.builder.getOrCreate()`,
so master, memory and `spark.checkpoint.dir` (a shared folder on a
cluster) are whatever spark-submit or the environment set.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from shipwake.plans import archive, catalog, geo, graph, logfiles, observations, studies

JOBS = {
    "stage-log-files": logfiles.run_stage_log_files,
    "publish-observations": logfiles.run_publish_observations,
    "ingest-log-files": logfiles.run_ingest_log_files,
    "clean-observations": observations.run_clean_observations,
    "quarantine-observations": observations.run_observation_quarantine,
    "geo-layers": geo.run_build_geo_layers,
    "coverage-graph": graph.run_build_coverage_graph,
    "load-catalog": catalog.run_load_catalog_exports,
    "catalog-index": catalog.run_build_catalog_index,
    "api-index": archive.run_build_api_index,
    "asset-batch": archive.run_asset_batch_job,
    "record-documents": archive.run_store_record_documents,
    "text-index": studies.run_log_text_index,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shipwake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"shipwake {args.job}").getOrCreate()
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        # timestamps are naive log times read as UTC; old dates need a zone without local mean time
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    result = JOBS[args.job](spark, args.data_dir, args.out_dir)
    if result is None:
        return
    if isinstance(result, dict):
        print(json.dumps(result, default=str, sort_keys=True))
    else:
        for row in result.toLocalIterator():
            print(json.dumps(row.asDict(), default=str, sort_keys=True))


if __name__ == "__main__":
    main()
