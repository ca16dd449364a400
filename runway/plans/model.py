"""Wiring of one run: sources to annotated CLEAN frames to GOLD tables.

``AirlineModel`` builds every layer lazily from the input tables under one
folder. Nothing runs until a result is used; each property is built once per
model, so queries that share a layer share its plan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.operators.routing import PASSED, with_passed_flag
from runway.plans import cleaning, gold, thresholds
from runway.plans.cleaning import CleaningRules
from runway.sources.landing import batched_sheets, run_id_of, with_batch_id
from runway.sources.sheets import ENTITIES, LINEAGE, SHEET_COLUMNS, Sources, distinct_rows
from runway.sources.staging import Staging


class StagedSheets(dict):
    """Distinct sheet rows by entity; a sheet is staged when it is first used."""

    def __init__(self, sheets: dict[str, DataFrame], stage: Staging):
        super().__init__()
        self._sheets, self._stage = sheets, stage

    def __missing__(self, entity: str) -> DataFrame:
        self[entity] = self._stage.put(f"sheet_{entity}", self._sheets[entity])
        return self[entity]


class AirlineModel:
    """All layers of one cleaning run over the tables in ``base``.

    ``rules`` default to the thresholds in force in the input's ``rule_config``.
    ``run_id`` defaults to the id derived from the workbook file hashes.
    ``sheets`` replaces the sheet tables with given frames (lookups still
    come from ``base``); frames with a ``batch_number`` are landed rows: distinct,
    stored and numbered already. ``landed`` holds the row counts recorded when
    they were landed (``entity, expected_rows``).
    ``lineage`` adds run and batch ids to every annotated row (needed when
    the layers are written); payments always carry their batch id because the
    surrogate key includes it.

    With ``staged`` (the default) each annotated frame is written once to a
    private staging folder under the checkpoint location and read back, so
    every later plan starts from files; ``close()`` removes that folder.
    """

    def __init__(self, spark: SparkSession, base: str, rules: CleaningRules | None = None,
                 run_id: str | None = None, lineage: bool = False, staged: bool = True,
                 sheets: dict[str, DataFrame] | None = None, landed: DataFrame | None = None):
        self.spark = spark
        self.src = Sources(spark, base)
        self._given_sheets = sheets
        self.landed = landed
        self._rules = rules
        self._run_id = run_id
        self.lineage = lineage
        self.stage = Staging(spark) if staged else None

    def _keep(self, name: str, df: DataFrame, *inner: str) -> DataFrame:
        """Stage an annotated frame laid out by its pass flag, so CLEAN
        readers skip quarantined rows' files and the other way round. The
        tables ``inner``, staged on the way to it, are deleted then."""
        if self.stage is None:
            return df
        kept = self.stage.put(name, cleaning.stored_form(name, with_passed_flag(df)), partition_by=PASSED)
        self.stage.drop(*inner)
        return cleaning.full_form(name, kept)

    def close(self) -> None:
        if self.stage is not None:
            self.stage.close()

    @cached_property
    def rules(self) -> CleaningRules:
        """The given thresholds, or those in force in the input's configuration."""
        return self._rules or thresholds.rules_of(self.src)

    @cached_property
    def run_id(self) -> str:
        return self._run_id or run_id_of(self.src.workbook_files)

    @cached_property
    def delivered(self) -> dict[str, DataFrame]:
        """Sheet rows per entity as delivered, copies included: the given frames (for
        example RAW rows of one run) or the sheet tables under ``base``."""
        if self._given_sheets is not None:
            return {e: self._given_sheets[e].select(*LINEAGE, *SHEET_COLUMNS[e]) for e in ENTITIES}
        return {e: self.src.table(e).select(*LINEAGE, *SHEET_COLUMNS[e]) for e in ENTITIES}

    @cached_property
    def _landed_sheets(self) -> bool:
        """Whether the given sheets were landed: distinct, stored rows with batch numbers."""
        return self._given_sheets is not None and all("batch_number" in self._given_sheets[e].columns for e in ENTITIES)

    @cached_property
    def sheets(self) -> dict[str, DataFrame]:
        """Distinct sheet rows per entity."""
        if self._landed_sheets:
            return self.delivered
        return {e: distinct_rows(df) for e, df in self.delivered.items()}

    @cached_property
    def stored(self) -> dict[str, DataFrame]:
        """``sheets`` for jobs that read a sheet many times: staged once each."""
        return self.sheets if self.stage is None or self._landed_sheets else StagedSheets(self.sheets, self.stage)

    @cached_property
    def batched(self) -> dict[str, DataFrame]:
        """Distinct sheet rows with run and batch lineage; staged once, since
        every rule of an entity reads them."""
        if self._landed_sheets:
            return {e: with_batch_id(e, self._given_sheets[e].withColumn("run_id", F.lit(self.run_id))) for e in ENTITIES}
        out = batched_sheets(self.delivered, self.run_id, self.rules.batch_size, self.stage)
        out = {e: df.withColumn("run_id", F.lit(self.run_id)) for e, df in out.items()}
        if self.stage is None:
            return out
        with ThreadPoolExecutor(max_workers=4) as pool:
            staged = {e: pool.submit(self.stage.put, f"batched_{e}", df.drop("batch_id")) for e, df in out.items()}
            return {e: with_batch_id(e, f.result()) for e, f in staged.items()}

    def _input(self, entity: str) -> DataFrame:
        """Distinct sheet rows, from the staged ones if there are any."""
        return self.batched[entity] if self.lineage else self.sheets[entity]

    # annotated frames -------------------------------------------------------
    @cached_property
    def flights_annotated(self) -> DataFrame:
        return self._keep("flights", cleaning.annotate_flights(
            self._input("flights"), self.src.airline_prefixes, self.rules, reread=self.stage is not None))

    @cached_property
    def passengers_annotated(self) -> DataFrame:
        return self._keep("passengers", cleaning.annotate_passengers(
            self._input("passengers"), self.rules, reread=self.stage is not None))

    @cached_property
    def bookings_annotated(self) -> DataFrame:
        return self._keep("bookings", cleaning.annotate_bookings(self._input("bookings"), self._input("payments"), stage=self.stage), "bookings_excluded")

    @cached_property
    def payments_annotated(self) -> DataFrame:
        annotated = cleaning.annotate_payments(
            self.batched["payments"], self.clean_bookings, self._input("flights"), stage=self.stage)
        return self._keep("payments", annotated, "payments_levelled")

    def annotated(self, entity: str) -> DataFrame:
        """One annotated frame; only payments need another one, of bookings."""
        return getattr(self, f"{entity}_annotated")

    def build(self) -> None:
        """Stage all four annotated frames: flights, passengers and bookings
        are independent and run as concurrent jobs; payments follows
        bookings, whose CLEAN rows it reads."""
        if self.stage is None or "payments_annotated" in self.__dict__ and {"flights_annotated", "passengers_annotated"} <= set(self.__dict__):
            return
        _ = self.run_id, self.sheets, self.batched
        with ThreadPoolExecutor(max_workers=3) as pool:
            jobs = [pool.submit(self.annotated, e) for e in ("flights", "passengers", "bookings")]
            for job in jobs:
                job.result()
        _ = self.payments_annotated

    def _all_entities(self) -> list[str]:
        self.build()
        return list(ENTITIES)

    # CLEAN ------------------------------------------------------------------
    def clean(self, entity: str) -> DataFrame:
        return cleaning.clean_rows(entity, self.annotated(entity))

    @cached_property
    def clean_flights(self) -> DataFrame:
        return self.clean("flights")

    @cached_property
    def clean_passengers(self) -> DataFrame:
        return self.clean("passengers")

    @cached_property
    def clean_bookings(self) -> DataFrame:
        return self.clean("bookings")

    @cached_property
    def clean_payments(self) -> DataFrame:
        return self.clean("payments")

    def quarantine(self, entity: str | None = None) -> DataFrame:
        entities = [entity] if entity else self._all_entities()
        out = None
        for e in entities:
            q = cleaning.quarantine_rows(e, self.annotated(e))
            out = q if out is None else out.unionByName(q, allowMissingColumns=True)
        return out

    def audit(self, entity: str | None = None) -> DataFrame:
        entities = [entity] if entity else self._all_entities()
        out = None
        for e in entities:
            a = cleaning.audit_rows(e, self.annotated(e))
            out = a if out is None else out.unionByName(a, allowMissingColumns=True)
        return out

    # GOLD -------------------------------------------------------------------
    @cached_property
    def dim_flights(self) -> DataFrame:
        return gold.dim_flights(self.clean_flights, self.rules.duration_sigmas)

    @cached_property
    def dim_passengers(self) -> DataFrame:
        return gold.dim_passengers(self.clean_passengers)

    @cached_property
    def booking_payment_summary(self) -> DataFrame:
        return gold.booking_payment_summary(self.clean_bookings, self.clean_payments)

    @cached_property
    def fact_bookings(self) -> DataFrame:
        self.build()
        return gold.fact_bookings(self.clean_bookings, self.dim_flights, self.dim_passengers, self.booking_payment_summary)

    def gold_tables(self) -> dict[str, DataFrame]:
        return {
            "dim_flights": self.dim_flights,
            "dim_passengers": self.dim_passengers,
            "booking_payment_summary": self.booking_payment_summary,
            "fact_bookings": self.fact_bookings,
        }

    def stored_gold_tables(self) -> dict[str, DataFrame]:
        """``gold_tables`` for jobs that read them several times: staged once each, the
        fact from the stored dimensions."""
        if self.stage is None:
            return self.gold_tables()
        self.build()
        tables = {n: self.stage.put(f"gold_{n}", df) for n, df in self.gold_tables().items() if n != "fact_bookings"}
        fact = gold.fact_bookings(self.clean_bookings, *(tables[n] for n in ("dim_flights", "dim_passengers", "booking_payment_summary")))
        return tables | {"fact_bookings": self.stage.put("gold_fact_bookings", fact)}

    @cached_property
    def gold_integrity(self) -> DataFrame:
        return gold.gold_integrity(self.clean_payments, self.dim_flights, self.dim_passengers,
                                   self.booking_payment_summary, self.fact_bookings)


_SHARED: dict[tuple, AirlineModel] = {}


def input_fingerprint(spark: SparkSession, base: str) -> tuple:
    """Sizes and modification times of the files under ``base``: a changed
    input gives a new fingerprint and so a freshly built model."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(path, True)
    items = []
    while it.hasNext():
        status = it.next()
        items.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(items))


def shared_model(spark: SparkSession, base: str, rules: CleaningRules | None = None) -> AirlineModel:
    """One model per session, input folder and rules, reused by every job.

    The run's layers are staged once and every later query reads them, as
    reports read stored layers; the key includes a fingerprint of the input
    files, so a changed input is cleaned again.
    """
    key = (id(spark), base.rstrip("/"), rules, input_fingerprint(spark, base))
    model = _SHARED.get(key)
    if model is None:
        for old in [k for k in _SHARED if k[:3] == key[:3]]:
            _SHARED.pop(old).close()
        model = AirlineModel(spark, base, rules, lineage=True)
        _SHARED[key] = model
    return model
