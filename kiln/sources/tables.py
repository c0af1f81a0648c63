"""Reading and writing the Parquet tables the jobs work on.

Tables live as ``<root>/<name>.parquet``. Readers convert NaN to NULL in
floating columns unless asked to keep values as stored, because every
statistic in the library treats NaN as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.columns import month_label


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever store the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every float and double column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str, keep_nan: bool = False) -> DataFrame:
    """Load one table; column pruning and filters reach the Parquet scan."""
    df = spark.read.parquet(table_path(root, name))
    return df if keep_nan else nan_as_null(df)


def read_month(spark: SparkSession, root: str, year: int, month: int,
               name: str = "trips", column: str = "batch_month",
               keep_nan: bool = False) -> DataFrame:
    """Rows of one monthly file, selected by the file's ``YYYY-MM`` label.

    The equality on the label is pushed to the scan; a table partitioned by
    that column is pruned to one folder.
    """
    df = read_table(spark, root, name, keep_nan=keep_nan)
    return df.filter(F.col(column) == F.lit(month_label(year, month)))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Reload a CSV export with a declared schema (no inference pass)."""
    return (spark.read.schema(schema).option("header", True)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(path))


def write_parquet(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> str:
    """Write Parquet; with partition columns only the partitions present are replaced."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """UTF-8 CSV export with a header row and no index column."""
    (df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))
    return path


def read_latest(spark: SparkSession, folder: str, glob: str = "*.parquet") -> DataFrame:
    """Load only the most recently modified file of a folder.

    The listing reads file metadata only (the ``content`` column is never
    selected), and the newest path is chosen by one aggregate.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
               .load(folder).select("path", "modificationTime"))
    newest = listing.agg(F.max_by("path", F.struct("modificationTime", "path")).alias("path")).first()
    if newest is None or newest["path"] is None:
        raise FileNotFoundError(f"no file matching {glob} in {folder}")
    return spark.read.parquet(newest["path"])
