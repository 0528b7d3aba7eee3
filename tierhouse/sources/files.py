"""Raw extract files on storage, read as numbered lines.

`read_extract_files(spark, root)` turns every file below `root` (for example
`root/source_crm/cust_info/extract_000.csv`) into rows (source_file, line_no, line), the shape the
extract parser takes. Files are read with Spark's text reader, so large files split across tasks.
Lines split at '\\n' only: a carriage return stays on its line for the parser to drop.

Line numbers are positions within each file. A text split is read in file order, so a row's position
is its index within its split plus the lines of the earlier splits of the same file. A first pass only
counts the lines of each split; these counts, one row per split, are broadcast to the pass that reads
the lines. Both passes must see the same splits. Should Spark ever cut the files differently, because
executors came or went in between, the load fails instead of numbering lines wrongly; start it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SPLIT = ["_path", "_start", "_length"]


def read_extract_files(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file below `root`: source_file (path relative to root), line_no, line."""
    root = root.rstrip("/")
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("_metadata.file_block_length").alias("_length"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    counted = raw.groupBy(*_SPLIT).agg(F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first")).collect()
    splits = (
        spark.createDataFrame(counted, "_path string, _start long, _length long, _rows long, _first long")
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .withColumn("source_file", F.regexp_replace("_path", r"^.*?/(source_[^/]+/)", "$1"))
    )
    index = F.col("_seq") - F.col("_first")
    same = F.coalesce((index >= 0) & (index < F.col("_rows")), F.lit(False))
    position = F.when(same, F.col("_offset") + index + 1).otherwise(F.raise_error(F.lit("the files were split differently")).cast("long"))
    return raw.join(F.broadcast(splits), _SPLIT, "left").select(
        "source_file",
        position.alias("line_no"),
        "line",
    )
