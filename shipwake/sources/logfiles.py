"""Tab-separated ship log files with disagreeing headers, aligned to one schema.

Input is a DataFrame of whole files (path, content), as produced by the
`binaryFile` reader or stored in the `log_files` table. Each file is one
row: it is decoded (invalid UTF-8 replaced), split into lines, and its
header is mapped onto the canonical columns once. Data lines are exploded
afterwards and each canonical column is picked from its cell position with
`get`, which gives null for short rows. Spark's CSV reader is not used: it
applies one header to every file and renames duplicate header names.

Files are small (one ship-year each), so a file per row keeps the header
next to its lines without any join; the superseded-file check runs on
file names only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwake.operators.staging import computed_once
from shipwake.schema import CANONICAL_COLUMNS, SOURCE_COLUMN_MAP

_NAME = r"^(.*)_([0-9]{4})_(.*)\.tsv$"


def read_log_dir(spark: SparkSession, path_glob: str) -> DataFrame:
    """Whole files under a folder tree as (path, modification_time, length, content)."""
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path_glob)
    return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def folder_name(path: Column) -> Column:
    """Text between the last two slashes (the ship folder)."""
    return F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)


def parent_dir(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def file_inventory(files: DataFrame) -> DataFrame:
    """Path, folder, file name, parsed name parts and size of each file."""
    name = file_name(F.col("path"))
    fits = name.rlike(_NAME)
    return files.select(
        "path",
        folder_name(F.col("path")).alias("folder"),
        name.alias("file_name"),
        F.when(fits, F.regexp_extract(name, _NAME, 1)).alias("name_ship"),
        F.when(fits, F.regexp_extract(name, _NAME, 2).cast("int")).alias("name_year"),
        F.when(fits, F.regexp_extract(name, _NAME, 3)).alias("name_type"),
        F.col("length").alias("bytes"),
    )


def superseded_files(files: DataFrame) -> DataFrame:
    """`<stem>_Ice.tsv` files that have a `<stem>_Ice_WX.tsv` partner in the same folder."""
    meta = files.select(
        "path", parent_dir(F.col("path")).alias("dir"), file_name(F.col("path")).alias("name")
    )
    ice = meta.where(F.col("name").endswith("_Ice.tsv")).select(
        "path", "dir", F.regexp_extract("name", r"^(.*)_Ice\.tsv$", 1).alias("stem")
    )
    combined = meta.where(F.col("name").endswith("_Ice_WX.tsv")).select(
        F.col("path").alias("replaced_by"), "dir", F.regexp_extract("name", r"^(.*)_Ice_WX\.tsv$", 1).alias("stem")
    )
    return ice.join(combined, ["dir", "stem"]).select("path", "replaced_by")


def _canonical_map() -> Column:
    pairs = []
    for k, v in SOURCE_COLUMN_MAP.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def split_files(files: DataFrame) -> DataFrame:
    """Per file: header cells, non-blank data lines and the first line with too many cells.

    Lines and header are each computed once per file. Left as plain columns,
    they would be copied into the test of every line, which then splits the
    whole file again.
    """
    text = F.make_valid_utf8(F.col("content").cast("string"))
    text = F.regexp_replace(text, "^\ufeff", "")
    lines = F.transform(F.split(text, "\n", -1), lambda s: F.regexp_replace(s, "\r\\z", ""))
    df = computed_once(files.select("path", "content"), "_lines", F.filter(lines, lambda s: s != ""))
    header = F.split(F.coalesce(F.get(F.col("_lines"), 0), F.lit("")), "\t", -1)
    df = computed_once(df.select("path", "_lines"), "header", header)
    data = F.slice(F.col("_lines"), 2, F.greatest(F.size("_lines") - 1, F.lit(0)))
    df = df.select("path", "header", data.alias("data"))
    too_long = F.transform("data", lambda s: F.size(F.split(s, "\t", -1)) > F.size("header"))
    first_bad = F.array_position(too_long, True).cast("int")
    return computed_once(df, "first_bad_line", F.when(first_bad > 0, first_bad))


def file_rejects(split: DataFrame) -> DataFrame:
    return split.where(F.col("first_bad_line").isNotNull()).select(
        "path", F.lit("too_many_fields").alias("reason"), "first_bad_line"
    )


def accepted_lines(split: DataFrame) -> Column:
    """The data lines of a file that aligns, null for a rejected file.

    Exploding this (rather than filtering rejected files first) keeps the
    file split from being inlined into a pushed-down filter and evaluated
    twice.
    """
    return F.when(F.col("first_bad_line").isNull(), F.col("data"))


def column_places(columns: list[str] = CANONICAL_COLUMNS) -> list[Column]:
    """Place of each canonical column among the cells of `header`, 0 if it is absent."""
    m = _canonical_map()
    canon = F.transform("header", lambda h: F.coalesce(F.try_element_at(m, h), F.lit("")))
    return [F.array_position(canon, c).cast("int").alias(f"_p_{c}") for c in columns]


def aligned_columns(lines: DataFrame, columns: list[str] = CANONICAL_COLUMNS) -> DataFrame:
    """Canonical columns of data lines (path, line_no, line) that carry the places of their file's columns."""
    cells = lines.withColumn("_cells", F.split("line", "\t", -1))

    def pick(c: str) -> Column:
        p = F.col(f"_p_{c}")
        return F.when(p > 0, F.nullif(F.get(F.col("_cells"), p - 1), F.lit(""))).alias(c)

    return cells.select(
        "path", "line_no", folder_name(F.col("path")).alias("ship"), file_name(F.col("path")).alias("source_file"),
        *(pick(c) for c in columns),
    )


def aligned_rows(split: DataFrame, columns: list[str] = CANONICAL_COLUMNS) -> DataFrame:
    """One row per non-blank data line of accepted files, canonical columns as text.

    The cell position of each canonical column is worked out once per file,
    before the lines are exploded.
    """
    per_file = split.select("path", *column_places(columns), accepted_lines(split).alias("_data"))
    positions = [f"_p_{c}" for c in columns]
    # The outer form gets no inferred non-empty filter, which would inline
    # the whole-file split into a pushed-down condition; the empty row it
    # gives for a file without lines is dropped after the explode.
    lines = per_file.select("path", *positions, F.posexplode_outer("_data").alias("_i", "line"))
    lines = lines.where(F.col("line").isNotNull()).withColumn("line_no", (F.col("_i") + 1).cast("int"))
    return aligned_columns(lines, columns)


def loadable(files: DataFrame) -> DataFrame:
    """Files that are not superseded by a combined file."""
    return files.join(superseded_files(files).select("path"), "path", "left_anti")


def header_variants(files: DataFrame) -> DataFrame:
    """Distinct canonical column sets over all file headers."""
    m = _canonical_map()
    text = F.regexp_replace(F.make_valid_utf8(F.col("content").cast("string")), "^\ufeff", "")
    first = F.regexp_replace(F.regexp_extract(text, "^(?:\r?\n)*([^\n]*)", 1), "\r\\z", "")
    names = F.transform(F.split(first, "\t", -1), lambda h: F.coalesce(F.try_element_at(m, h), h))
    sets = files.select("path", F.array_sort(F.array_distinct(names)).alias("column_set"))
    return sets.groupBy("column_set").agg(F.count(F.lit(1)).alias("n_files"), F.min("path").alias("example_path"))


def source_column_usage(split: DataFrame) -> DataFrame:
    """Per header name as written: canonical name, files, their rows and filled cells."""
    cells = F.transform(accepted_lines(split), lambda s: F.split(s, "\t", -1))
    per_file = split.select("header", cells.alias("_cells"))

    def filled(name: Column) -> Column:
        p = F.array_position(F.col("header"), name)
        return F.size(F.filter("_cells", lambda c: F.coalesce(F.get(c, (p - 1).cast("int")), F.lit("")) != ""))

    names = F.transform(F.array_distinct("header"), lambda n: F.struct(n.alias("name"), filled(n).alias("filled")))
    usage = per_file.select(
        F.size("_cells").alias("_rows"),
        # a rejected file has no cells and so adds no names (outer form: see aligned_rows)
        F.explode_outer(F.when(F.col("_cells").isNotNull(), names)).alias("u"),
    ).where(F.col("u").isNotNull())
    m = _canonical_map()
    return usage.groupBy(F.col("u.name").alias("source_name")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("_rows").cast("long").alias("n_rows"),
        F.sum("u.filled").cast("long").alias("n_filled"),
    ).withColumn("canonical", F.try_element_at(m, F.col("source_name"))).select(
        "source_name", "canonical", "n_files", "n_rows", "n_filled"
    )
