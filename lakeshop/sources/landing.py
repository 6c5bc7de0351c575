"""Landing CSV: every field double-quoted, inner quotes doubled.

Two readers cover the two ways landing data arrives:

* :func:`write_csv` / :func:`read_csv` write and read whole files with
  Spark's CSV source under a declared schema (multi-line records allowed).
* :func:`parse_records` parses CSV records that are already rows of a table
  (file name, record number, record text), with a strict tokenizer written as
  built-in regular expressions: a record parses only if every field is
  quoted and every inner quote doubled, so a bare quote is caught instead of
  silently shifting fields.  Records that do not parse, or have another field
  count than their file's header, are returned separately for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..tables import BOOL, DOUBLE, ID, INT, MONEY, TS, Table

# Our CSV exports write NULL as the conventional database-export marker \N,
# so NULL, the empty string and the text NULL stay three different values.
NULL_MARKER = "\\N"
CSV_OPTIONS = {"header": "true", "quoteAll": "true", "quote": '"', "escape": '"',
               "nullValue": NULL_MARKER, "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "encoding": "UTF-8"}

# Possessive repeats keep no way back, so a field may be as long as it likes.
_FIELD = '"([^"]*+(?:""[^"]*+)*+)"'
_VALID_RECORD = '^"[^"]*+(?:""[^"]*+)*+"(?:,"[^"]*+(?:""[^"]*+)*+")*+$'

# The quoted text that exports of the source database use for a missing value.
SOURCE_NULL = "NULL"


def _rewrite_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Replace a pattern in all text columns, where the text starts with a backslash."""
    return df.select(*[
        F.when(F.col(f.name).startswith("\\"), F.regexp_replace(f.name, pattern, replacement))
        .otherwise(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name)
        for f in df.schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as landing CSV with a header and every field quoted.

    A text that reads like the NULL marker gets one more backslash, which
    :func:`read_csv` takes off again.
    """
    _rewrite_text(df, r"\A(\\+N)\z", r"\\$1").write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, t: Table | None = None) -> DataFrame:
    """Read landing CSV under a table's declared schema (no inference, so
    leading zeros and text that looks like NULL survive).  Without a
    declaration the types are inferred from the data, at the cost of an
    extra pass and the risks above."""
    reader = spark.read.options(**CSV_OPTIONS)
    if t is None:
        df = reader.option("inferSchema", "true").csv(path)
    else:
        df = reader.schema(t.schema()).csv(path)
    return _rewrite_text(df, r"\A\\(\\+N)\z", "$1")


def source_of(file_name: Column) -> Column:
    """The source table a landing file belongs to: its name before the first '_' or '.'."""
    return F.regexp_extract(file_name, r"^([^_.]+)", 1)


def _typed(text: Column, kind: str) -> Column:
    if kind == BOOL:
        return F.when(text == "1", F.lit(True)).when(text == "0", F.lit(False))
    if kind == TS:
        return text.try_cast("timestamp_ntz")
    if kind in (ID, INT, MONEY, DOUBLE):
        return text.try_cast({ID: "bigint", INT: "int", MONEY: "decimal(18,2)", DOUBLE: "double"}[kind])
    return text


def _fields(record: Column) -> Column:
    raw = F.regexp_extract_all(record, F.lit(_FIELD), 1)
    return F.transform(raw, lambda f: F.regexp_replace(f, '""', '"'))


def parse_records(records: DataFrame, t: Table) -> tuple[DataFrame, DataFrame]:
    """Parse one table's CSV records into typed rows and rejects.

    ``records`` has file_name, record_no and record_text; record 0 of each
    file is its header, which maps fields to the declared columns by name.
    The quoted text NULL is a missing value.  Returns (rows, rejects) where
    rejects carry file_name, record_no, record_text and a reason.
    """
    headers = (records.where(F.col("record_no") == 0)
               .select("file_name", _fields(F.col("record_text")).alias("header")))
    body = records.where(F.col("record_no") > 0).join(headers, "file_name", "left")
    fields = _fields(F.col("record_text"))
    parsed = body.select("file_name", "record_no", "record_text", "header",
                         F.col("record_text").rlike(_VALID_RECORD).alias("well_formed"),
                         fields.alias("fields"))
    count_ok = F.size("fields") == F.size("header")
    converted = []
    failed = F.lit(False)
    for c in t.columns:
        pos = F.array_position(F.col("header"), F.lit(c.source)).cast("int")
        text = F.try_element_at(F.col("fields"), pos)
        text = F.when(text != SOURCE_NULL, text)
        value = _typed(text, c.kind)
        failed = failed | (text.isNotNull() & value.isNull())
        converted.append(value.cast(c.rest_type).alias(c.name))
    reason = (F.when(F.col("header").isNull(), "no_header")
              .when(~F.col("well_formed"), "unparseable")
              .when(~count_ok, "field_count")
              .when(failed, "bad_value"))
    checked = parsed.select("*", reason.alias("reason"), F.struct(*converted).alias("row"))
    rows = checked.where(F.col("reason").isNull()).select("row.*")
    rejects = checked.where(F.col("reason").isNotNull()).select(
        "file_name", "record_no", "record_text", "reason")
    return rows, rejects
