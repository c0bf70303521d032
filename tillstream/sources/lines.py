"""Read text files with line numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.primitives.keyed import join_lookup
from tillstream.session import materialize_as_table


def read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each ``line`` with its ``source`` file and 1-based ``line_no``.

    Lines are split on line feeds only, and malformed UTF-8 becomes U+FFFD. Large files are read in
    multiple splits. Rows are counted per split, so the per-file window only sums the split sizes.
    """
    lines = materialize_as_table(
        spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("source"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.make_valid_utf8("value").alias("line"),
        )
    )
    cumulative_count = F.sum("size").over(Window.partitionBy("source").orderBy("split"))
    split_offsets = (
        lines.groupBy("source", "split")
        .agg(F.count("*").alias("size"), F.max("place").alias("last_place"))
        .select(
            "source", "split", (cumulative_count - F.col("last_place")).alias("shift")
        )
    )
    line_no = (F.col("place") + F.col("shift")).alias("line_no")
    return join_lookup(lines, split_offsets, ["source", "split"]).select(
        "source", line_no, "line"
    )
