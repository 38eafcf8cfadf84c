"""Writers for delimited text, CSV and parquet outputs.

``single_file=True`` gathers the result into one part file with
``repartition(1)`` (a shuffle), never ``coalesce(1)``, so the work before the
write keeps its parallelism and only the final write runs in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plexus.sources.text_formats import CSV_TEXT_OPTIONS


def _one_part(df: DataFrame, order_by: Sequence[str | Column] | None) -> DataFrame:
    df = df.repartition(1)
    return df.sortWithinPartitions(*order_by) if order_by else df


# Characters that would end a field or a line, and how they are written instead; the backslash comes first.
ESCAPES = (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))
MISSING = "\\N"


def _as_text(df: DataFrame, col_name: str, exact: bool) -> Column:
    dtype = df.schema[col_name].dataType
    col = F.col(col_name)
    if exact and isinstance(dtype, T.StringType):
        for plain, written in ESCAPES:
            col = F.replace(col, F.lit(plain), F.lit(written))
        return F.coalesce(col, F.lit(MISSING))
    if isinstance(dtype, T.ArrayType):
        col = F.array_join(col.cast("array<string>"), ",")
    # concat_ws would silently skip a null field and shift the columns.
    return F.coalesce(col.cast("string"), F.lit(""))


def write_text(
    df: DataFrame,
    path: str,
    sep: str = "\t",
    mode: str = "errorifexists",
    single_file: bool = False,
    order_by: Sequence[str | Column] | None = None,
    exact: bool = False,
) -> None:
    """One line per row, fields joined by ``sep``; arrays as comma-joined ids.

    With ``exact``, for tab-separated lines, texts can be read back as they were
    (``read_exact_text``): a backslash stands before ``t``, ``n``, ``r`` and
    itself for a tab, line feed, carriage return and backslash, and ``\\N`` is null.
    """
    line = F.concat_ws(sep, *[_as_text(df, c, exact) for c in df.columns]).alias("value")
    if single_file:
        df = _one_part(df, order_by)
    df.select(line).write.mode(mode).text(path)


def read_exact_text(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Lines that ``write_text`` wrote with ``exact``, as columns of ``schema``."""
    fields, columns = F.split("value", "\t"), []
    for i, field in enumerate(T.StructType.fromDDL(schema)):
        raw = F.get(fields, F.lit(i))

        def plain(part: Column) -> Column:
            for character, written in ESCAPES[1:]:
                part = F.replace(part, F.lit(written), F.lit(character))
            return part

        # Between doubled backslashes every other one begins an escape.
        text = F.array_join(F.transform(F.split(raw, r"\\\\"), plain), "\\")
        value = F.when(raw != MISSING, text) if isinstance(field.dataType, T.StringType) else raw.cast(field.dataType)
        columns.append(value.alias(field.name))
    return spark.read.text(path).select(*columns)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    header: bool = False,
    single_file: bool = False,
    order_by: Sequence[str | Column] | None = None,
) -> None:
    """Headerless CSV by default; white space and quotes are kept as stored."""
    if single_file:
        df = _one_part(df, order_by)
    df.write.mode(mode).options(**CSV_TEXT_OPTIONS).csv(path, header=header)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Parquet table."""
    if single_file:
        df = df.repartition(1)
    df.write.mode(mode).parquet(path)


def preview(df: DataFrame, n: int = 20, schema: bool = True) -> None:
    """Print the schema and the first ``n`` rows to the console."""
    if schema:
        df.printSchema()
    df.show(n, truncate=False)
