"""Matrix queries over a folder of raw tables (``matrix_rows`` as the left matrix A,
``factor_rows`` as the right matrix B, and the shared ``lineitem`` and ``part`` tables).

Each function takes a session and the folder holding the tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import matrix
from linework.operators.eigen import dominant_eigenvector
from linework.operators.format import matrix_lines
from linework.plans import jobs
from linework.session import fresh_path
from linework.sources.lines import read_table
from linework.sources.parse import parse_matrix_rows as _parse
from linework.sources.text_files import write_sorted_lines


def _left(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parse(read_table(spark, tables_dir, "matrix_rows")).valid


def _right(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parse(read_table(spark, tables_dir, "factor_rows")).valid


def _cells(m: DataFrame) -> DataFrame:
    return m.select("i", "j", "v")


def _read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def row_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each row of the left matrix, the ten columns it lacks that go best with its cells."""
    return matrix.row_recommendations(_cells(_left(spark, tables_dir)))


def parse_matrix_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of the left matrix; malformed lines are stored in a quarantine table."""
    parsed = _parse(read_table(spark, tables_dir, "matrix_rows"))
    parsed.write_rejected(fresh_path(spark, "matrix_rows_quarantine"))
    return parsed.valid


def transpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of the left matrix with row and column labels swapped."""
    return matrix.transpose(_left(spark, tables_dir))


def pack_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left matrix cells gathered into one sorted row per row label."""
    return matrix.pack_rows(_cells(_left(spark, tables_dir)))


def matrix_row_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum and cell count of every row of the left matrix."""
    return matrix.row_sums(_left(spark, tables_dir))


def matrix_column_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum and cell count of every column of the left matrix."""
    return matrix.column_sums(_left(spark, tables_dir))


def matrix_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape and content of both input matrices."""
    return (matrix.summary(_left(spark, tables_dir), "left")
            .unionByName(matrix.summary(_right(spark, tables_dir), "right")))


def multiply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense product A x B, zeros included."""
    return matrix.multiply(_cells(_left(spark, tables_dir)), _cells(_right(spark, tables_dir)))


def multiply_sparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse product A x B: only cells with a matching term."""
    return matrix.multiply(_cells(_left(spark, tables_dir)), _cells(_right(spark, tables_dir)),
                           dense=False)


def row_dot_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """B x transpose(B): dot products of every pair of rows of B, zeros included."""
    b = _cells(_right(spark, tables_dir))
    return matrix.row_dot_products(b, b)


def cross_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """transpose(A) x A, sparse: co-occurrence weights of column pairs."""
    return matrix.cross_product(_left(spark, tables_dir))


def power_iteration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant eigenvector and eigenvalue of transpose(A) x A."""
    return dominant_eigenvector(matrix.cross_product(_left(spark, tables_dir)))


def supplier_size_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense product of supplier-by-part quantities (returned items, quantity - 25) and
    part-by-size weights (part key mod 7 - 3), with numeric labels."""
    lineitem = read_table(spark, tables_dir, "lineitem")
    part = read_table(spark, tables_dir, "part")
    a = (lineitem.filter(F.col("l_returnflag") == "R")
         .groupBy(F.col("l_suppkey").alias("i"), F.col("l_partkey").alias("j"))
         .agg(F.sum(F.col("l_quantity").cast("long") - 25).alias("v")))
    b = part.select(F.col("p_partkey").alias("i"), F.col("p_size").cast("long").alias("j"),
                    (F.col("p_partkey") % 7 - 3).cast("long").alias("v"))
    return matrix.multiply(a, b)


def export_matrix_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The left matrix written as sorted ``i<TAB>j_v,...`` files, read back."""
    out = fresh_path(spark, "matrix_rows")
    write_sorted_lines(matrix_lines(matrix.pack_rows(_cells(_left(spark, tables_dir)))), out, "_key")
    return _read_back(spark, out)


def transpose_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transpose job over the right matrix table, output read back."""
    out = fresh_path(spark, "transpose_matrix_job")
    jobs.transpose_matrix_job(spark, f"{tables_dir.rstrip('/')}/factor_rows.parquet", out,
                              input_format="parquet")
    return _read_back(spark, out)


def multiply_transposed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The multiply job: left rows times the transpose written by the transpose job."""
    d = tables_dir.rstrip("/")
    transposed = fresh_path(spark, "transposed_right")
    jobs.transpose_matrix_job(spark, f"{d}/factor_rows.parquet", transposed, input_format="parquet")
    out = fresh_path(spark, "multiply_transposed_job")
    jobs.multiply_transposed_job(spark, f"{d}/matrix_rows.parquet", transposed, out,
                                 left_format="parquet", right_format="text")
    return _read_back(spark, out)


def matrix_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both matrix steps chained over the two matrix tables, output read back."""
    d = tables_dir.rstrip("/")
    out = fresh_path(spark, "matrix_product_job")
    jobs.matrix_product_job(spark, f"{d}/matrix_rows.parquet", f"{d}/factor_rows.parquet", out,
                            out + "_transposed", left_format="parquet", right_format="parquet")
    return _read_back(spark, out)
