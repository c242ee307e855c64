"""Catalog jobs: reading incoming CSV extract files into the raw table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.profile import profile
from tidemark.plans.context import Catalog
from tidemark.sources import csv_extract as cx
from tidemark.sources.catalog import RAW_TABLE_COLUMNS
from tidemark.sources.tables import StepLog, new_folder, write_version

LOAD_HOUR = "02:00:00"


class LoadMismatch(RuntimeError):
    """Raised when the rows written differ from the records parsed."""


class MissingExtract(RuntimeError):
    """Raised when a run date has no incoming file."""

    errors = 1


def parsed_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every incoming file as text bound by header name."""
    return cx.read_extract_files(Catalog(spark, folder).extract_files)


def typed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of files with all raw columns, typed into the raw schema."""
    parsed = cx.accepted_files(cx.parse_files(Catalog(spark, folder).extract_files))
    return cx.coerce_raw_types(cx.records(parsed)).select(*cx.RAW_COLUMNS, "extract_date", "file_name")


def header_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per incoming file: records, missing, extra and reordered columns,
    acceptance."""
    return cx.describe_headers(cx.parse_files(Catalog(spark, folder).extract_files, keep_records=False))


def csv_round_trip(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Write the latest date's raw batch as a headed CSV extract and read it
    back by the extract rules."""
    cat = Catalog(spark, folder)
    path = cx.write_csv_extract(cat.latest(cat.last_date), f"{dest or new_folder(spark, 'csv-out')}/extract")
    back = cx.records(cx.parse_files(cx.read_csv_folder(spark, path)))
    return cx.coerce_raw_types(back).select(*cx.RAW_COLUMNS)


def with_new_column(spark: SparkSession, folder: str, column: str = "scrape_source") -> DataFrame:
    """The latest raw batches with the incoming files' records merged in by
    column name, adding ``column`` (NULL where a file lacks it) and dropping
    nothing."""
    cat = Catalog(spark, folder)
    parsed = cx.accepted_files(cx.parse_files(cat.extract_files))
    incoming = cx.coerce_raw_types(cx.records(parsed, extra_columns=(column,)))
    incoming = incoming.select(*cx.RAW_COLUMNS, "extract_date", F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
                               column)
    return cat.latest().unionByName(incoming, allowMissingColumns=True)


def ingest_day(spark: SparkSession, files: DataFrame, run_date, root: str, log: StepLog,
               loaded_at=None) -> dict:
    """Load one date's incoming files into that date's raw table.

    Files lacking a raw column are rejected whole and written to a quarantine
    table with the missing names; the records of the others are typed,
    stamped with ``loaded_at`` (default: the date at 02:00) and written as a new
    table in one job. The rows written are counted while writing and must
    equal the records parsed from the accepted files, or the load fails before
    it is recorded. A profile of the loaded rows is written alongside. A date
    with no file fails. Returns the step record; a date already loaded is not
    loaded again.
    """
    key = str(run_date)
    done = log.get(key, "load")
    if done:
        return done
    day = files.filter(F.col("extract_date") == F.lit(run_date).cast("date"))
    parsed = spark.read.parquet(write_version(cx.parse_files(day), f"{root}/parsed/{key}"))
    heads = cx.describe_headers(parsed)
    summary = heads.agg(F.count(F.lit(1)).alias("files"),
                        F.sum(F.when(F.col("accepted"), F.col("n_records"))).alias("parsed_rows")).first()
    if summary.files == 0:
        raise MissingExtract(f"no extract file for {key}")
    parsed_rows = summary.parsed_rows or 0
    rejected = heads.filter(~F.col("accepted")).select("file_name", "extract_date", "missing_columns")
    rejected_path = write_version(rejected, f"{root}/rejected_files/{key}")
    stamp = loaded_at if loaded_at is not None else f"{run_date} {LOAD_HOUR}"
    rows = (cx.coerce_raw_types(cx.records(cx.accepted_files(parsed)))
              .withColumn("loaded_at", F.lit(stamp).cast("timestamp_ntz"))
              .select(*RAW_TABLE_COLUMNS))
    raw_path = write_version(rows, f"{root}/raw/{key}")
    loaded_rows = spark.read.parquet(raw_path).count()
    if loaded_rows != parsed_rows:
        raise LoadMismatch(f"{key}: parsed {parsed_rows} records, wrote {loaded_rows} rows")
    prof = profile(spark.read.parquet(raw_path), list(cx.RAW_COLUMNS), "product_id")
    profile_path = write_version(prof, f"{root}/profiles/{key}")
    info = {"path": raw_path, "parsed_rows": parsed_rows, "loaded_rows": loaded_rows,
            "rejected_path": rejected_path, "profile_path": profile_path, "loaded_at": str(stamp)}
    log.put(key, "load", info)
    return log.get(key, "load")


def incoming_dates(files: DataFrame) -> list:
    return [r.extract_date for r in files.select("extract_date").distinct().orderBy("extract_date").collect()]


def missing_dates(dates: list) -> list:
    """Days between the first and the last of ``dates`` that are not among them."""
    span = (dates[-1] - dates[0]).days if dates else 0
    return sorted({dates[0] + timedelta(days=i) for i in range(1, span)} - set(dates))


def ingest_all(spark: SparkSession, folder: str, root: str | None = None) -> tuple[str, list[dict]]:
    cat = Catalog(spark, folder)
    root = root or new_folder(spark, "ingest")
    log = StepLog(spark, root)
    files = cat.extract_files
    dates = incoming_dates(files)
    missing = missing_dates(dates)
    if missing:
        raise MissingExtract(f"no extract file for {', '.join(map(str, missing))}")
    return root, [dict(ingest_day(spark, files, d, root, log), extract_date=d) for d in dates]


def daily_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load every incoming date's files into that date's raw table; returns the
    loaded rows of all dates."""
    _, records = ingest_all(spark, folder)
    out = None
    for r in records:
        df = spark.read.parquet(r["path"])
        out = df if out is None else out.unionByName(df)
    return out.select(*RAW_TABLE_COLUMNS)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per incoming date: records parsed from accepted files against rows
    written to the raw table."""
    _, records = ingest_all(spark, folder)
    rows = [(r["extract_date"], int(r["parsed_rows"]), int(r["loaded_rows"])) for r in records]
    df = spark.createDataFrame(rows, "extract_date date, parsed_rows bigint, loaded_rows bigint")
    return df.withColumn("matches", F.col("parsed_rows") == F.col("loaded_rows"))
