"""Landing sheet rows into the RAW layer with run and batch lineage.

A batch load is one run over a set of workbook files. The run id derives from
the set of file content hashes, so loading the same files again yields the
same id and replaces, rather than adds to, that run's rows. Within a file each
sheet is cut into batches of ``batch_size`` rows in row order, numbered from 1
and continuing across the sheets in landing order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runway.functions.hashing import payload_json, record_hash, stable_id
from runway.sources.sheets import ENTITIES, LINEAGE, SHEET_COLUMNS, is_lock_file
from runway.sources.staging import Staging

DEFAULT_BATCH_SIZE = 200
BLOCK_SIZE = 1 << 18


def workbooks(files: DataFrame) -> DataFrame:
    """Workbook files that are not editor lock files."""
    return files.filter(~is_lock_file("source_file"))


def run_id_of(files: DataFrame) -> str:
    """Stable run id for a set of workbook files (lock files ignored).

    The id hashes an order-free fingerprint of the distinct content hashes:
    their number and, per 60-bit slice, their sum and xor. It is computed
    by one partial aggregate, so no task gathers the file list, and equals
    for equal sets of hashes however the files are ordered or split.
    """
    hashes = workbooks(files).select(F.lower(F.col("file_hash")).alias("h")).filter(F.col("h").isNotNull()).distinct()
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(5):
        piece = F.conv(F.substring("h", 1 + 15 * i, 15), 16, 10).cast("decimal(20,0)")
        aggs.append(F.coalesce(F.sum(piece), F.lit(0)).cast("string").alias(f"s{i}"))
        aggs.append(F.coalesce(F.bit_xor(piece.cast("long")), F.lit(0)).cast("string").alias(f"x{i}"))
    row = hashes.agg(*aggs).first()
    fingerprint = "|".join(str(v) for v in row)
    return hashlib.sha256(fingerprint.encode()).hexdigest()[:32]


def _blocks(entity: str, rows: DataFrame, block_size: int) -> DataFrame:
    return (
        rows.select(*LINEAGE).distinct().groupBy("source_file", F.floor(F.col("source_row_num") / F.lit(block_size)).alias("_block"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("entity", F.lit(entity))
        .withColumn("_entity_order", F.lit(ENTITIES.index(entity)))
    )


def batch_offsets(sheets: Mapping[str, DataFrame], batch_size: int, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Per (entity, file, row block): rows before the block in that sheet and
    batches of earlier sheets of the file. One small table for all sheets."""
    blocks = None
    for entity in ENTITIES:
        if entity in sheets:
            part = _blocks(entity, sheets[entity], block_size)
            blocks = part if blocks is None else blocks.unionByName(part)
    before_block = Window.partitionBy("source_file", "entity").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_row_offset", F.coalesce(F.sum("_n").over(before_block), F.lit(0)))
    totals = blocks.groupBy("source_file", "entity", "_entity_order").agg(F.sum("_n").alias("_rows"))
    totals = totals.withColumn("_batches", F.ceil(F.col("_rows") / F.lit(batch_size)))
    before_sheet = Window.partitionBy("source_file").orderBy("_entity_order").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_batch_offset", F.coalesce(F.sum("_batches").over(before_sheet), F.lit(0)))
    return blocks.join(totals.select("source_file", "entity", "_batch_offset"), ["source_file", "entity"]).select(
        "entity", "source_file", "_block", "_row_offset", "_batch_offset"
    )


def with_batch_id(entity: str, rows: DataFrame) -> DataFrame:
    """Add the ``batch_id`` that follows from a row's run, workbook and batch number."""
    return rows.withColumn("batch_id", stable_id(F.col("run_id"), F.col("source_file"), F.lit(entity), F.col("batch_number")))


def with_batches(
    entity: str,
    rows: DataFrame,
    offsets: DataFrame,
    run_id: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``batch_number`` and ``batch_id`` to the distinct rows of one sheet.

    The position of a row in its sheet is its block's offset plus its rank
    inside the block, so the ranking window never spans more than one block.
    Rows are dealt out by block first: one shuffle and one sort of them then
    serve to drop re-delivered copies and to rank the rest.
    """
    mine = offsets.filter(F.col("entity") == F.lit(entity)).drop("entity")
    within = Window.partitionBy("source_file", "_block").orderBy("source_row_num")
    ranked = (
        rows.withColumn("_block", F.floor(F.col("source_row_num") / F.lit(block_size)))
        .repartition("source_file", "_block")
        .dropDuplicates(["source_file", "_block", "source_row_num"])
        .join(mine, ["source_file", "_block"], "inner")
        .withColumn("_position", F.col("_row_offset") + F.row_number().over(within))
    )
    number = (F.col("_batch_offset") + F.floor((F.col("_position") - 1) / F.lit(batch_size)) + 1).cast("int")
    return (
        ranked.withColumn("batch_number", number)
        .withColumn("batch_id", stable_id(F.lit(run_id), F.col("source_file"), F.lit(entity), F.col("batch_number")))
        .drop("_block", "_row_offset", "_batch_offset", "_position")
    )


def batch_places(entity: str, rows: DataFrame, offsets: DataFrame, batch_size: int, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Where the batches of a sheet begin, found from its row numbers alone.

    One row per run of ``batch_size`` row numbers, which two batches share at most:
    the first and last batch number in it, the row at which the last begins, and the
    rows delivered more than once."""
    mine = offsets.filter(F.col("entity") == F.lit(entity)).drop("entity")
    within = Window.partitionBy("source_file", "_block").orderBy("source_row_num")
    position = F.col("_row_offset") + F.row_number().over(within)
    batch = (F.col("_batch_offset") + F.floor((position - 1) / F.lit(batch_size)) + 1).cast("int")
    numbered = (
        _placed(rows.select(*LINEAGE), batch_size, block_size).repartition("source_file", "_block")
        .groupBy("source_file", "_block", "_run", "source_row_num").agg(F.count(F.lit(1)).alias("_n"))
        .join(mine, ["source_file", "_block"]).withColumn("_batch", batch)
    )
    last = F.max(F.struct("_batch", (-F.col("source_row_num")).alias("_before")))
    return numbered.groupBy("source_file", "_block", "_run").agg(
        F.min("_batch").alias("_first"), last["_batch"].alias("_last"), (-last["_before"]).alias("_turn"),
        F.collect_list(F.when(F.col("_n") > 1, F.col("source_row_num"))).alias("_again"))


def _placed(rows: DataFrame, batch_size: int, block_size: int) -> DataFrame:
    number = F.col("source_row_num")
    return rows.withColumns({"_block": F.floor(number / F.lit(block_size)), "_run": F.floor(number / F.lit(batch_size))})


def with_stored_places(entity: str, rows: DataFrame, places: DataFrame, run_id: str, batch_size: int, block_size: int = BLOCK_SIZE) -> DataFrame:
    """What ``with_batches`` gives, from stored ``batch_places``. These are a small
    part of the rows, so that only rows delivered more than once have to move."""
    placed = _placed(rows, batch_size, block_size).join(places, ["source_file", "_block", "_run"])
    number = F.when(F.col("source_row_num") >= F.col("_turn"), F.col("_last")).otherwise(F.col("_first"))
    again = F.array_contains("_again", F.col("source_row_num"))
    numbered = placed.withColumns({"batch_number": number, "_copied": again}).drop("_block", "_run", "_first", "_last", "_turn", "_again")
    copies = numbered.filter("_copied").dropDuplicates(LINEAGE)
    out = numbered.filter("not _copied").unionByName(copies).drop("_copied")
    return out.withColumn("batch_id", stable_id(F.lit(run_id), F.col("source_file"), F.lit(entity), F.col("batch_number")))


def batched_sheets(
    sheets: Mapping[str, DataFrame], run_id: str, batch_size: int = DEFAULT_BATCH_SIZE, stage: Staging | None = None
) -> dict[str, DataFrame]:
    """Every sheet's distinct rows with their batch lineage, numbered consistently
    across sheets. With ``stage``, for sheets that come from files, the places of the
    batches are stored first and rows stay where they are."""
    offsets = batch_offsets(sheets, batch_size)
    if stage is None:
        return {e: with_batches(e, df, offsets, run_id, batch_size) for e, df in sheets.items()}
    offsets = stage.put("batch_offsets", offsets)
    with ThreadPoolExecutor(max_workers=4) as pool:
        places = {e: pool.submit(stage.put, f"batch_places_{e}", batch_places(e, df, offsets, batch_size)) for e, df in sheets.items()}
        return {e: with_stored_places(e, df, places[e].result(), run_id, batch_size) for e, df in sheets.items()}


def sheet_names_ok(files: DataFrame, required=ENTITIES) -> DataFrame:
    """Files with ``loadable``: their sheet names, trimmed and case-blind,
    include every required sheet."""
    names = F.transform(F.coalesce(F.col("sheets"), F.array()), lambda s: F.lower(F.btrim(s)))
    ok = F.lit(True)
    for sheet in required:
        ok = ok & F.array_contains(names, F.lit(sheet))
    return files.withColumn("loadable", ok)


def raw_rows(entity: str, batched: DataFrame, run_id: str, ingested_at) -> DataFrame:
    """RAW rows of one sheet: untouched values plus run, batch, file, row,
    time, a content hash and the row as JSON."""
    columns = SHEET_COLUMNS[entity]
    return batched.select(
        F.lit(run_id).alias("run_id"),
        "batch_id",
        "batch_number",
        *LINEAGE,
        F.lit(ingested_at).cast("timestamp_ntz").alias("ingestion_timestamp"),
        *columns,
        record_hash(columns).alias("record_hash"),
        payload_json(columns).alias("raw_payload"),
    )


def batch_ledger_rows(entity: str, batched: DataFrame) -> DataFrame:
    """One row per batch of one sheet: row range, count and status."""
    return batched.groupBy("source_file", "batch_number", "batch_id").agg(
        F.min("source_row_num").alias("source_row_start"),
        F.max("source_row_num").alias("source_row_end"),
        F.count(F.lit(1)).alias("row_count"),
    ).select(
        "source_file", "batch_number", F.lit(entity).alias("entity"), "source_row_start", "source_row_end",
        "row_count", F.lit("succeeded").alias("status"), "batch_id",
    )
