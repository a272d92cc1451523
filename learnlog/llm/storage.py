"""Reading tables and writing intermediate results to the shared work folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog.session import new_work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    What several steps read is computed once, a lost executor loses nothing,
    and later steps read only the columns they need.  Spark knows the size of
    the written table, so it broadcasts it only when it is small.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name; case doesn't count."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def with_row_key(df: DataFrame, name: str = "_row") -> DataFrame:
    """``df`` with the column ``name``, a key that no two rows share and every reading finds again.

    A row is known by its place in its Parquet file.  What is not simply a
    table of such files is written first.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    # Above a join or a sample, rows of a file can come more than once.
    if df._jdf.queryExecution().analyzed().children().isEmpty():
        try:
            return df.withColumn(name, place)
        except AnalysisException:  # Only Parquet files number their rows.
            pass
    return stored(df, "keyed-rows").withColumn(name, place)


def labelled_sample(labels: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows of ``labels`` (with a ``doc_id``), the same ones in every run.

    Rows are taken by a hash of their id, so the sample does not depend on
    how the table is stored.
    """
    order = F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample"))
    return labels.where(F.col("doc_id").isNotNull()).orderBy(order, "doc_id").limit(limit)
