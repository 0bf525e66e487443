"""Text files of any size, read line by line from a folder: logs and catalog exports.

Spark cuts large files into ranges of bytes and repairs the lines at their
edges, so one file may be read by many tasks. A line's number and header are
then unknown: both depend on earlier ranges. So every line keeps the range
it came from and its place in the order of reading. A small table of ranges,
with the number of lines in each and the first of them, then gives each
range its file's header and the number of its first line.

Rows, line numbers and rejects of logs equal those of `logfiles`, which takes
whole files as rows of a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipwake.sources import logfiles as lf


def root_of(spark: SparkSession, folder: str) -> str:
    """A folder's full name, as Spark writes it in the paths of its files, with a slash at the end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return store.makeQualified(path).toString().rstrip("/") + "/"


def below(path: Column, root: str) -> Column:
    """The part of a path after the folder `root`. Local files are written with one slash or three."""
    return F.substring(F.regexp_replace(path, "^file:/+", "file:/"), F.lit(len(root) + 1), F.length(path))


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """Path below the folder, size and time of all .tsv files in it; none of them is opened."""
    files = lf.read_log_dir(spark, folder).select("path", "length", "modification_time")
    return files.withColumn("path", below(F.col("path"), root_of(spark, folder))).where(F.col("path").endswith(".tsv"))


def text_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Lines of all files in a folder whose names fit a pattern: path below the folder, start, line.

    `start` is the first byte of the range that a line was read in; ranges
    have up to `spark.sql.files.maxPartitionBytes`.
    """
    read = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).option("lineSep", "\n").text(folder)
    # file names come encoded as in links, where a plus sign stands for itself
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    line = F.regexp_replace(F.make_valid_utf8("value"), "\r\\z", "")
    return read.select(below(path, root_of(spark, folder)).alias("path"), F.col("_metadata.file_block_start").alias("start"), line.alias("line"))


def placed(lines: DataFrame) -> DataFrame:
    """Lines with their `place`, which grows by one from line to line of a range.

    Places depend on how files are dealt to tasks, so store the result
    before using it more than once.
    """
    return lines.withColumn("place", F.monotonically_increasing_id())


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Placed lines with text of all log files (.tsv) in a folder."""
    return placed(text_lines(spark, folder, "*.tsv").where(F.col("line") != ""))


def ranges(lines: DataFrame) -> DataFrame:
    """One row per range of a file: path, start, header (its file's cells), and shift, which turns a place into a line number."""
    own = lines.groupBy("path", "start").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n"), F.min_by("line", "place").alias("line")
    )
    order = Window.partitionBy("path").orderBy("start")
    before = F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return own.select("path", "start", F.split(F.first("line").over(order), "\t", -1).alias("header"), (F.col("first") - before).alias("shift"))


def _numbered(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Data lines with what the table of ranges says of them; the header is line 0 and left out."""
    joined = lines.join(ranges, ["path", "start"]).withColumn("line_no", (F.col("place") - F.col("shift")).cast("int"))
    return joined.where(F.col("line_no") > 0)


def rejects(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Files with a line of more cells than their header has: path, reason, first_bad_line."""
    cells = F.size(F.split("line", "\t", -1))
    bad = _numbered(lines, ranges.select("path", "start", "shift", F.size("header").alias("most"))).where(cells > F.col("most"))
    return bad.groupBy("path").agg(F.lit("too_many_fields").alias("reason"), F.min("line_no").alias("first_bad_line"))


def aligned_rows(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """One row per data line under the canonical columns, as `logfiles.aligned_rows` gives them."""
    placed = ranges.select("path", "start", "shift", *lf.column_places())
    return lf.aligned_columns(_numbered(lines, placed))
