"""Daily CSV extract files: parse, check headers, type and write.

An extract file is a headed CSV: fields in double quotes may hold commas and
newlines, and a doubled quote inside them is one quote. Files of one feed may
order their columns differently, add columns or lack one, so records are bound
to columns by header name, never by position.

Files arrive as rows ``(file_name, extract_date, content)``: a landing table of
whole files, or :func:`read_csv_folder` over a folder. Spark spreads the files
over tasks and cuts them into lines; each task parses the lines of its files in
turn with Python's ``csv`` module (the only step Spark's own CSV reader cannot do:
per-file header binding of a file held in a column). Python holds a few thousand
lines at a time, however many or large the files. Everything after parsing is
JVM-side.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import null_if_token

# The parser runs in Python tasks; ship its code with the task so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The 16 columns of a raw extract, in the raw table's order, with their types.
RAW_SCHEMA = (
    ("index", "bigint"),
    ("url", "string"),
    ("title", "string"),
    ("images", "string"),
    ("description", "string"),
    ("product_id", "bigint"),
    ("sku", "double"),
    ("gtin13", "double"),
    ("brand", "string"),
    ("price", "double"),
    ("currency", "string"),
    ("availability", "string"),
    ("uniq_id", "string"),
    ("scraped_at", "timestamp_ntz"),
    ("created_at", "timestamp_ntz"),
    ("updated_at", "timestamp_ntz"),
)
RAW_COLUMNS = tuple(name for name, _ in RAW_SCHEMA)
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

_PARSED_SCHEMA = (
    "file_name string, extract_date date, header array<string>, records array<array<string>>, n_records bigint"
)
PART_SIZE = 1_000_000  # characters of records that leave the parser together


def _unique_header(names: list[str]) -> list[str]:
    """Keep the first of repeated header names; later ones get '.1', '.2'."""
    seen: dict[str, int] = {}
    out = []
    for name in names:
        if name in seen:
            seen[name] += 1
            out.append(f"{name}.{seen[name]}")
        else:
            seen[name] = 0
            out.append(name)
    return out


def _parse_batches(batches: Iterator[pd.DataFrame], keep_records: bool = True) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(sys.maxsize)  # a description may be of any length
    columns = [c.split()[0] for c in _PARSED_SCHEMA.split(", ")]
    rows = (row for pdf in batches for row in zip(pdf["file"], pdf["file_name"], pdf["extract_date"], pdf["line"]))
    parts, size = [], 0
    for _, file in groupby(rows, itemgetter(0)):
        first = next(file)
        header, body, n = None, [], 0
        lines = (line for text in _texts(first, file) for line in io.StringIO(text, newline=""))
        for r in filter(None, csv.reader(lines)):
            if header is None:
                header = _unique_header(r)
                continue
            if len(r) > len(header):
                raise ValueError(f"record with {len(r)} fields under a header of {len(header)}")
            n += 1
            if not keep_records:
                continue
            if size > PART_SIZE:
                parts.append((*first[1:3], header, body, None))
                yield pd.DataFrame(parts, columns=columns)
                parts, body, size = [], [], 0
            size += sum(map(len, r))
            body.append(r + [None] * (len(header) - len(r)))
        parts.append((*first[1:3], header or [], body, n))
        size += 1000
    if parts:
        yield pd.DataFrame(parts, columns=columns)


def _texts(first: tuple, rest: Iterator[tuple]) -> Iterator[str]:
    yield first[3]
    for row in rest:
        yield row[3]


def parse_files(files: DataFrame, keep_records: bool = True) -> DataFrame:
    """One or more rows per file: ``file_name, extract_date, header, records,
    n_records``.

    ``records`` holds field texts in header order. A long file's records come in
    several rows; only its last has ``n_records``, the number in the whole file.
    Without ``keep_records`` they are checked and counted, but left out.
    """
    lines = F.split(F.coalesce("content", F.lit("")), "(?<=\n)", -1)  # each with its line end
    return (files.select(F.monotonically_increasing_id().alias("file"), "file_name", "extract_date", "content")
                 .select("file", "file_name", "extract_date", F.explode(lines).alias("line"))
                 .mapInPandas(partial(_parse_batches, keep_records=keep_records), _PARSED_SCHEMA))


def _raw_names() -> Column:
    return F.array(*[F.lit(c) for c in RAW_COLUMNS])


def describe_headers(parsed: DataFrame) -> DataFrame:
    """Per file: record count, missing, extra and reordered columns, acceptance.

    ``missing_columns`` are raw columns absent from the header, in raw order;
    ``extra_columns`` header names that are not raw columns, in header order;
    ``reordered`` is true when the raw columns present appear in another
    relative order than in the raw table.
    """
    raw = _raw_names()
    header = F.col("header")
    missing = F.filter(raw, lambda c: ~F.array_contains(header, c))
    extra = F.filter(header, lambda h: ~F.array_contains(raw, h))
    present_header_order = F.filter(header, lambda h: F.array_contains(raw, h))
    present_raw_order = F.filter(raw, lambda c: F.array_contains(header, c))
    return parsed.filter(F.col("n_records").isNotNull()).select(
        "file_name",
        "extract_date",
        "n_records",
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        (present_header_order != present_raw_order).alias("reordered"),
        (F.size(missing) == 0).alias("accepted"),
    )


def records(parsed: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per record: ``file_name, extract_date``, the 16 raw columns as
    text bound by header name (NULL when the header lacks the column), then any
    requested ``extra_columns``. Values are the exact field text; the empty field
    and the missing-value tokens read as NULL."""
    exploded = parsed.select(
        "file_name", "extract_date", "header", F.explode("records").alias("fields")
    ).select("file_name", "extract_date", F.map_from_arrays("header", "fields").alias("m"))
    cols = [null_if_token(F.try_element_at("m", F.lit(c))).alias(c) for c in RAW_COLUMNS + tuple(extra_columns)]
    return exploded.select("file_name", "extract_date", *cols)


def read_extract_files(files: DataFrame) -> DataFrame:
    """All records of all files as untyped text bound by header name."""
    return records(parse_files(files))


def coerce_raw_types(text: DataFrame) -> DataFrame:
    """Type text records into the raw schema by column name.

    Ids go through a decimal so '123.0' gives 123 and a fraction truncates
    toward zero. Text that cannot be typed fails the job (an explicit error,
    so it never turns NULL silently, whatever the session's ANSI setting). Columns other than the 16 raw
    ones are carried unchanged after them.
    """
    def checked(name: str, raw: Column, value: Column) -> Column:
        # fail on text that does not type, whatever the session's ANSI setting
        bad = raw.isNotNull() & value.isNull()
        message = F.concat(F.lit(f"cannot type {name}: "), raw)
        return F.when(bad, F.raise_error(message)).otherwise(value).alias(name)

    def typed(name: str, kind: str) -> Column:
        c = F.col(name)
        if kind == "bigint":
            return checked(name, c, c.try_cast("decimal(38,10)").try_cast("bigint"))
        if kind == "double":
            return checked(name, c, c.try_cast("double"))
        if kind == "timestamp_ntz":
            return checked(name, c, F.to_timestamp_ntz(c, F.lit(TIMESTAMP_PATTERN)))
        return c.alias(name)

    others = [c for c in text.columns if c not in RAW_COLUMNS]
    return text.select(*[typed(n, k) for n, k in RAW_SCHEMA], *others)


def write_csv_extract(df: DataFrame, path: str, records_per_file: int = 100_000) -> str:
    """Write the 16 raw columns as headed CSV files under ``path``, each of at
    most ``records_per_file`` records, since a reader takes a file as a whole.

    Quotes are doubled inside quoted fields, leading and trailing white space is
    kept, timestamps carry microseconds and doubles their shortest exact text,
    so :func:`read_csv_folder` reads the rows back unchanged (except that an
    empty string and a NaN read back as NULL, as in any extract).
    """
    (df.select(*RAW_COLUMNS).write.mode("errorifexists")
       .option("header", True)
       .option("maxRecordsPerFile", records_per_file)
       .option("quote", '"')
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
       .option("encoding", "UTF-8")
       .csv(path))
    return path


def read_csv_folder(spark: SparkSession, path: str, extract_date: str | None = None) -> DataFrame:
    """A folder of CSV files as landing rows ``(file_name, extract_date, content)``."""
    files = spark.read.text(path, wholetext=True, pathGlobFilter="*.csv")
    return files.select(
        F.input_file_name().alias("file_name"),
        (F.lit(extract_date).cast("date") if extract_date else F.lit(None).cast("date")).alias("extract_date"),
        F.col("value").alias("content"),
    )


def accepted_files(parsed: DataFrame) -> DataFrame:
    """Parsed files whose header has every raw column."""
    header = F.col("header")
    return parsed.filter(F.forall(_raw_names(), lambda c: F.array_contains(header, c)))
