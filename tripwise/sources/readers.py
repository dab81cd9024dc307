"""File readers: CSV, Parquet, by file suffix, and catalog tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

# Whole cells of text files that count as missing; case and spaces matter.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "n/a", "nan", "null",
]


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool = True) -> DataFrame:
    """CSV with a header; types inferred only when no schema is given; spaces kept.

    Cells that hold one of ``NULL_TOKENS`` become null.  Inference sees such a
    cell as text, so give a schema for number columns that may hold them.
    Quoted cells may hold line breaks, so a file can't be split and is read by
    one task; without ``multi_line``, large files are split at line breaks.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    rows = reader.csv(path)

    def known(field: StructField) -> Column:
        cell = F.col("`" + field.name.replace("`", "``") + "`")
        if isinstance(field.dataType, StringType):
            cell = F.when(~cell.isin(NULL_TOKENS), cell)
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            cell = F.when(~F.isnan(cell), cell)
        return cell.alias(field.name)

    return rows.select(*map(known, rows.schema))


def scan_parquet(spark: SparkSession, path: str, cache: bool = False) -> DataFrame:
    df = spark.read.parquet(path)
    return df.persist() if cache else df


def _file_system(spark: SparkSession, path: str):
    """The path as Hadoop sees it and its file system: without a scheme, the cluster's default one."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _file_system(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when the path is a single file rather than a folder."""
    hadoop_path, fs = _file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def file_format(path: str) -> str:
    """'csv' or 'parquet' from the lower-cased suffix; anything else is refused."""
    lowered = path.rstrip("/").lower()
    if lowered.endswith(".csv"):
        return "csv"
    if lowered.endswith(".parquet"):
        return "parquet"
    raise ValueError(f"unsupported file type: {path!r}; use .csv or .parquet")


def scan_by_extension(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a .csv or .parquet file or folder; a missing path raises FileNotFoundError first."""
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    fmt = file_format(path)
    if fmt == "csv":
        return scan_csv(spark, path, schema)
    return scan_parquet(spark, path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)
