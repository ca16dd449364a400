"""Publishing a run: CLEAN layer, validation gate and the reporting tables.

Every layer is written as a new version of a versioned store and becomes
current only when all of its tables were written (see
``runway.sources.store``). A rerun of a run writes a newer version that
replaces the earlier one; a failed step leaves the previous version current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.plans import gold
from runway.plans.issues import raw_profile_report
from runway.plans import validation as V
from runway.plans.model import AirlineModel
from runway.plans.runs import clean_run_counts
from runway.sources.sheets import ENTITIES
from runway.sources.store import VersionedStore

GOLD_TABLES = ("dim_flights", "dim_passengers", "booking_payment_summary", "fact_bookings")


def clean_store(spark: SparkSession, root: str, run_id: str) -> VersionedStore:
    return VersionedStore(spark, f"{root}/clean/run_id={run_id}")


def publish_clean(model: AirlineModel, root: str) -> DataFrame:
    """Write the run's CLEAN tables, audit log and quarantine as one version
    and publish them together; returns the per-entity counts."""
    tables = {f"clean_{e}": model.clean(e) for e in ENTITIES}
    tables["audit_log"] = model.audit()
    tables["quarantine_records"] = model.quarantine()
    store = clean_store(model.spark, root, model.run_id)
    store.publish_tables(tables)
    return clean_run_counts(model)


def upgrade_flights(store: VersionedStore) -> None:
    """Give a published flight table from before the anomaly columns these columns,
    so that readers find them even if the next version is not published."""
    flights = store.read("dim_flights")
    if flights is not None and (upgraded := gold.with_anomaly_columns(flights)).columns != flights.columns:
        store.publish_tables({name: store.read(name) for name in GOLD_TABLES} | {"dim_flights": upgraded})


def run_verdict(model: AirlineModel) -> str:
    """The validation verdict that gates the reporting tables."""
    return V.validation_verdict(
        V.validate_row_counts(model), V.validate_keys(model), V.validate_flights(model),
        V.quarantine_summary(model.quarantine()),
    ).first()["verdict"]


def build_gold(model: AirlineModel, store: VersionedStore, verdict: str | None = None, version: str | None = None) -> DataFrame:
    """Build the four reporting tables, write them as one version and publish
    it only when the verdict is not FAIL and no integrity check fails.

    The fact is built from the stored dimensions, and the checks read the tables
    as stored, so none of them is computed twice. ``verdict`` is the run's, if
    it is known already, and ``version`` the new version's id, if it is given."""
    upgrade_flights(store)
    verdict = verdict or run_verdict(model)
    model.build()
    version = store.write({
        "dim_flights": model.dim_flights, "dim_passengers": model.dim_passengers,
        "booking_payment_summary": model.booking_payment_summary,
    }, version)
    flights, passengers, summary = (store.read(n, version) for n in GOLD_TABLES[:3])
    store.write({"fact_bookings": gold.fact_bookings(model.clean_bookings, flights, passengers, summary)}, version)
    tables = {name: store.read(name, version) for name in GOLD_TABLES}
    integrity = gold.gold_integrity(model.clean_payments, *tables.values())
    publish = verdict != "FAIL" and integrity.filter(F.col("status") == "FAIL").isEmpty()
    if publish:
        store.publish(version)
    counts = None
    for name, table in tables.items():
        part = table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts.withColumn("published", F.lit(publish))


def refresh_run(model: AirlineModel, root: str) -> DataFrame:
    """Profile, clean, validate and build GOLD for one run; one row per stage.

    Success is recorded by the caller only when every stage passed."""
    spark = model.spark
    stages = []
    profile = raw_profile_report(model.stored, model.src.payment_methods)
    profile.write.mode("overwrite").parquet(f"{root}/profile/run_id={model.run_id}")
    issues = spark.read.parquet(f"{root}/profile/run_id={model.run_id}").count()
    stages.append(("profile", "succeeded", issues))
    counts = publish_clean(model, root)
    clean_rows = counts.agg(F.sum("clean_rows")).first()[0]
    stages.append(("clean", "succeeded", int(clean_rows or 0)))
    verdict = run_verdict(model)
    stages.append(("validate", "succeeded" if verdict != "FAIL" else "failed", {"PASS": 0, "WARNING": 1, "FAIL": 2}[verdict]))
    gold_out = build_gold(model, VersionedStore(spark, f"{root}/gold"), verdict).first()
    published = bool(gold_out["published"]) if gold_out else False
    stages.append(("gold", "succeeded" if published else "blocked", 1 if published else 0))
    return spark.createDataFrame(
        [(model.run_id, s, st, int(v)) for s, st, v in stages],
        "run_id string, stage string, status string, value long",
    )
