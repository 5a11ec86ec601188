"""Delivered CSV export files: parsing, validation and CSV sinks.

Export files arrive as text bodies in a table (one row per file) or as files
on disk.  Both are cut into records and fields by ``csv_records``; the
conversion of missing-value tokens and ids follows as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions import null_if_missing_token
from storelens.schema import EXPORT_CSV_COLUMNS, EXPORT_CSV_HEADER, EXPORT_CSV_HEADER_LINE
from storelens.sources.csv_records import read_csv_records, split_fields, split_records, without_byte_order_mark

_EMPTY_MARK = "\u0000"

RECORD_FIELDS = [T.StructField(c, T.StringType()) for c in EXPORT_CSV_COLUMNS]
SCANNED_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("app_id", T.LongType()),
        *RECORD_FIELDS[1:],
    ]
)


def _typed_fields(records: DataFrame, *keys: str | Column) -> DataFrame:
    """The export's columns from ``fields``; missing-value tokens and missing trailing fields become NULL."""
    clean = {c: null_if_missing_token(F.get("fields", F.lit(i))) for i, c in enumerate(EXPORT_CSV_COLUMNS)}
    app = clean["app_id"]
    clean["app_id"] = F.when(app.rlike(r"^-?[0-9]+\z"), app.try_cast("bigint"))
    return records.select(*keys, *[clean[c].alias(c) for c in EXPORT_CSV_COLUMNS])


def csv_export_scan(files: DataFrame) -> DataFrame:
    """Records of the delivered export files (file_id, body) with the export's column schema.

    Values are kept exactly, outer spaces included; empty fields and the
    usual missing-value tokens become NULL; app_id is NULL unless an integer.
    """
    records = F.slice(split_records(F.col("body")), F.lit(2), F.length("body") + 1)
    numbered = files.select("file_id", F.posexplode(records).alias("place", "record"))
    fields = numbered.select("file_id", (F.col("place") + 1).alias("record_no"), split_fields(F.col("record")).alias("fields"))
    return _typed_fields(fields, "file_id", "record_no")


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Records of the export files on disk under ``path``, as in ``csv_export_scan``.

    Each file lies in a folder that names it (``file_id=7/...``).
    """
    records = read_csv_records(spark, path).where("record_no > 0")
    return _typed_fields(records.withColumn("fields", split_fields(F.col("record"))), F.col("file_id").cast("bigint").alias("file_id"), "record_no")


def export_file_validation(files: DataFrame) -> DataFrame:
    """Per file: header check, record count, short records and CRLF line ends.

    A record is short when it has fewer fields than the file's own header.
    """
    first_line = F.substring_index(without_byte_order_mark(F.col("body")), "\n", 1)
    crlf = F.contains("body", F.lit("\n")) & F.endswith(first_line, F.lit("\r"))
    header_ok = F.when(crlf, F.left(first_line, F.length(first_line) - 1)).otherwise(first_line) == EXPORT_CSV_HEADER_LINE
    sizes = F.transform(split_records(F.col("body")), lambda record: F.size(split_fields(record)))
    checked = files.select("file_id", "batch_id", "file_name", header_ok.alias("header_ok"), crlf.alias("crlf"), sizes.alias("sizes"))
    return checked.select(
        "file_id",
        "batch_id",
        "file_name",
        "header_ok",
        F.greatest(F.size("sizes") - 1, F.lit(0)).alias("n_records"),
        F.size(F.filter("sizes", lambda size: size < F.get("sizes", F.lit(0)))).alias("n_short"),
        "crlf",
    )


_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a headed CSV output at ``path``, replacing earlier output.

    Quotes are doubled inside quoted fields and white space is kept, so
    commas, quotes, line ends and outer spaces survive a round trip.  A text
    that begins with a NUL gets a second one, as ``csv_scan`` reads one as its
    mark of an empty text.
    """
    marked = {
        f.name: F.when(F.startswith(f.name, F.lit(_EMPTY_MARK)), F.concat(F.lit(_EMPTY_MARK), f.name)).otherwise(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    df.withColumns(marked).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def null_missing_tokens(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Turn the conventional missing-value tokens of text columns into NULL."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)] if cols is None else cols
    return df.withColumns({c: null_if_missing_token(F.col(c)) for c in cols})


def read_export_csv(spark: SparkSession, path: str, header_map=None) -> DataFrame:
    """Read headed export CSV files with every field as text.

    Header names are mapped to column names (``header_map``, by default the
    export header), unknown headers are kept, and missing-value tokens become
    NULL in every column.
    """
    mapping = dict(EXPORT_CSV_HEADER) if header_map is None else dict(header_map)
    df = csv_scan(spark, path)
    renamed = df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])
    return null_missing_tokens(renamed)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed, quoted CSV output (fields may span lines).

    Without a schema every column is read as text.  An unquoted empty field
    is NULL and a quoted one (``""``) the empty string: Spark reads both as
    NULL by default, so quoted empties are read as a NUL mark; the first NUL
    of a text is then dropped, which also undoes what ``csv_sink`` adds.
    Spark writes such outputs as many files and reads each by one task; for
    large single files see ``csv_records.read_csv_records``.
    """
    reader = spark.read.options(**_CSV_OPTIONS).option("multiLine", "true").option("emptyValue", _EMPTY_MARK)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "false")
    df = reader.csv(path)
    fixed = [
        F.when(F.startswith(f.name, F.lit(_EMPTY_MARK)), F.substr(f.name, F.lit(2))).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*fixed)
