"""Jobs over archived workbook files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.plans import ingest
from runway.plans.model import AirlineModel
from runway.plans.refresh import build_gold, publish_clean
from runway.plans.runs import workbook_scorecard
from runway.session import warehouse_dir
from runway.sources.landing import raw_rows, run_id_of
from runway.sources.sheets import ENTITIES, read_table
from runway.sources.store import VersionedStore
from runway.sources.workbooks import read_workbooks, sheet_of


def scan_archive(spark: SparkSession, base: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Read every archived workbook once; returns the sheet rows and the refused
    files with their reasons, both as written under ``root``."""
    store = VersionedStore(spark, f"{root}/scan")
    version = store.publish_tables({"workbooks": read_workbooks(read_table(spark, base, "workbook_archive"))})
    read = store.read("workbooks", version)
    refused = read.filter(F.col("refused").isNotNull()).select("source_file", F.col("refused").alias("reason"))
    store.write({"refused_files": refused}, version)
    return read.filter(F.col("refused").isNull()).drop("refused"), store.read("refused_files", version)


def workbook_scan(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The untouched sheet rows of all archived workbooks that can be read. The
    others are listed with their reasons in the table ``refused_files``."""
    rows, _ = scan_archive(spark, base, root or f"{warehouse_dir(spark)}/archive-{uuid.uuid4().hex}")
    return rows


def archive_refresh(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Land, clean and report the archived workbooks as one run, and follow each
    file from its sheet rows to the revenue of its bookings."""
    target = root or f"{warehouse_dir(spark)}/archive-{uuid.uuid4().hex}"
    rows, refused = scan_archive(spark, base, target)
    archive = read_table(spark, base, "workbook_archive")
    run_id = run_id_of(archive.select("source_file", F.sha2("content", 256).alias("file_hash")))
    model = AirlineModel(spark, base, run_id=run_id, lineage=True, sheets={e: sheet_of(rows, e) for e in ENTITIES})
    now = ingest.utc_now()
    ingest.run_store(spark, target, run_id).publish_tables({f"raw_{e}": raw_rows(e, model.batched[e], run_id, now) for e in ENTITIES})
    publish_clean(model, target)
    build_gold(model, VersionedStore(spark, f"{target}/gold"))

    files = archive.select("source_file")
    origin = model.clean_bookings.select("booking_id", "source_file")
    reported = model.fact_bookings.join(origin, "booking_id").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("reported_bookings"), F.sum("total_payment_amount").alias("revenue"))
    counts = workbook_scorecard(model, files).select("source_file", F.col("raw_rows").alias("landed_rows"), "clean_rows", "quarantined_rows")
    known = files.join(refused, "source_file", "left").join(counts, "source_file", "left").join(reported, "source_file", "left")
    numbers = ["landed_rows", "clean_rows", "quarantined_rows", "reported_bookings"]
    return known.select(
        "source_file", F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("refused")).alias("status"),
        *[F.coalesce(n, F.lit(0)).alias(n) for n in numbers], F.coalesce("revenue", F.lit(0)).cast("decimal(24,2)").alias("revenue"))
