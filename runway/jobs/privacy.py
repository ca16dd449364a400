"""Jobs that answer passengers' requests about their data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from runway.plans import erasure
from runway.plans.ingest import utc_now
from runway.plans.model import shared_model
from runway.session import warehouse_dir
from runway.sources.landing import raw_rows
from runway.sources.store import VersionedStore


def personal_tables(spark: SparkSession, base: str) -> dict[str, erasure.PersonalTable]:
    """Every table of all layers and of the second store that holds personal data."""
    model = shared_model(spark, base)
    tables = {}
    for e in erasure.PERSONAL:
        tables[f"raw_{e}"] = erasure.landed_table(e, raw_rows(e, model.batched[e], model.run_id, utc_now()))
        tables[f"clean_{e}"] = erasure.entity_table(e, model.clean(e))
        tables[f"replica_{e}"] = erasure.entity_table(e, model.src.table(f"replica_{e}"))
    tables["quarantine_records"] = erasure.quarantine_table(model.quarantine())
    tables["audit_log"] = erasure.audit_table(model.audit())
    return tables


def passenger_erasure(spark: SparkSession, base: str, requests: DataFrame, root: str | None = None) -> DataFrame:
    """Erase the personal data of the passengers in ``requests`` from every table, and
    show where it was found."""
    landed = {e: shared_model(spark, base).batched[e] for e in erasure.PERSONAL}
    store = VersionedStore(spark, root or f"{warehouse_dir(spark)}/erasure-{uuid.uuid4().hex}")
    return erasure.erase_passengers(spark, personal_tables(spark, base), landed, requests, store)
