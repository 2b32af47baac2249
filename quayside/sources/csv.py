"""CSV exports: the shipping extract as delivered and folders of shop tables.

Spark's CSV reader does not accept the name ``latin1``; ``ISO-8859-1`` is the
same encoding.  It keeps ``NA`` as text, so the tokens that mean "missing" in an
export are given explicitly and turned into nulls after reading.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Tokens that exports use for a missing value.
DEFAULT_NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")


def snake_case(name: str) -> str:
    """Export header to column name: 'Days for shipping (real)' -> 'days_for_shipping_real'."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def read_export_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    encoding: str = "ISO-8859-1",
    null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS,
) -> DataFrame:
    """Read a headed CSV export as text columns named in snake case.

    Values are read as text (the export's own number formats are parsed later by
    the cleaning operators), quoted fields may contain commas, quotes and line
    breaks.  With ``schema``, the header names are checked against it and the
    columns cast to its types with ``try_cast``.
    """
    raw = (
        spark.read.option("header", "true")
        .option("encoding", encoding)
        .option("escape", '"')
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .csv(path)
    )
    renamed = raw.toDF(*[snake_case(c) for c in raw.columns])
    tokens = list(null_tokens)
    cols = [F.when(F.col(c).isin(*tokens), F.lit(None)).otherwise(F.col(c)).alias(c) for c in renamed.columns]
    text = renamed.select(*cols)
    if schema is None:
        return text
    expected = [f.name for f in schema.fields]
    if text.columns != expected:
        missing = sorted(set(expected) - set(text.columns))
        extra = sorted(set(text.columns) - set(expected))
        raise ValueError(f"CSV header does not match the schema: missing {missing}, unexpected {extra}")
    return text.select(
        *[
            (F.col(f.name) if isinstance(f.dataType, StringType) else F.col(f.name).try_cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


#: Stands for a field without text; no export holds this character.
_MISSING = "\x00"


def read_records(spark: SparkSession, path: str | list[str], schema: StructType, encoding: str = "UTF-8", broken: str | None = None) -> DataFrame:
    """Read headed CSV files with the columns of ``schema`` and, for incomplete records, their text.

    A record with too few or too many fields has its whole text in the column ``broken``,
    which is null for all others; without such a column it stops the job.  A value that its column's type cannot hold becomes null and
    spoils nothing else.  Texts come back as written: line breaks, surrounding blanks and
    empty texts are kept, and only a field without anything is null.  A header that
    names other columns raises ``ValueError``.

    Quoted line breaks keep a file from being split, so each file is read by one task.
    """
    options = {"header": "true", "encoding": encoding, "escape": '"', "multiLine": "true", "nullValue": _MISSING}
    header = [snake_case(c) for c in spark.read.options(**options).csv(path).columns]
    if header != schema.fieldNames():
        missing, extra = (sorted(a - b) for a, b in ((set(schema.fieldNames()), set(header)), (set(header), set(schema.fieldNames()))))
        raise ValueError(f"CSV header does not match the schema: missing {missing}, unexpected {extra}")
    aside = [broken] if broken else []
    options |= {"columnNameOfCorruptRecord": broken} if broken else {"mode": "FAILFAST"}
    text = StructType([StructField(c, StringType()) for c in [*schema.fieldNames(), *aside]])
    rows = spark.read.options(**options).schema(text).csv(path)
    return rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema], *aside)


def find_csv_tables(spark: SparkSession, root: str, names: Sequence[str]) -> dict[str, list[str]]:
    """Where below ``root`` each named table lies, however deep: files ``<name>.csv`` and folders of that name.

    Only file names are read.  A table may lie in several places.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(root)
    place = F.regexp_extract("path", rf"^(.*?/({'|'.join(map(re.escape, names))})(\.csv)?)(/.*)?$", 1)
    name = F.regexp_replace(F.substring_index(place, "/", -1), r"\.csv$", "")
    found = files.select(name.alias("name"), place.alias("place")).filter("name != ''").distinct().collect()
    return {n: sorted(r.place for r in found if r.name == n) for n in names}


def read_csv_tables(
    spark: SparkSession, root: str, schemas: dict[str, StructType], encoding: str = "UTF-8"
) -> dict[str, DataFrame]:
    """Every table of ``schemas`` found below ``root`` (see ``find_csv_tables``), typed.

    Raises ``FileNotFoundError`` when a table is missing.  An incomplete record stops the
    job that reads it.
    """
    tables = {}
    for name, places in find_csv_tables(spark, root, list(schemas)).items():
        if not places:
            raise FileNotFoundError(f"no CSV table {name} below {root}")
        tables[name] = read_records(spark, places, schemas[name], encoding)
    return tables
