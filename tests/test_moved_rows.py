"""Cleaning moves and keeps no more than it needs."""

from runway.plans import cleaning
from runway.sources.landing import batched_sheets
from runway.sources.sheets import ENTITIES, LINEAGE, SHEET_COLUMNS, distinct_rows
from runway.sources.staging import Staging


def sheet(spark, entity, numbers):
    names = LINEAGE + SHEET_COLUMNS[entity]
    rows = [("a.xlsx", n, *[f" {c}{n} " for c in SHEET_COLUMNS[entity]]) for n in numbers]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'source_row_num' else 'string'}" for c in names))


def test_rows_are_dealt_out_before_copies_are_looked_for(spark):
    plan = distinct_rows(sheet(spark, "flights", [2, 3, 3]))._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("Aggregate") < plan.index("Exchange") and "Aggregate" not in plan[plan.index("Exchange"):]


def test_batches_count_copies_once(spark):
    sheets = {e: sheet(spark, e, [2, 3, 3, 4, 5]) for e in ENTITIES}
    batched = batched_sheets(sheets, "run", batch_size=2)
    numbers = {e: [(r.source_row_num, r.batch_number) for r in df.orderBy("source_row_num").collect()] for e, df in batched.items()}
    assert numbers == {e: [(2, 2 * i + 1), (3, 2 * i + 1), (4, 2 * i + 2), (5, 2 * i + 2)] for i, e in enumerate(ENTITIES)}


def test_columns_left_out_of_storage_are_derived_again(spark):
    bookings, payments = sheet(spark, "bookings", [2, 3]), sheet(spark, "payments", [2])
    annotated = cleaning.annotate_bookings(bookings, payments)
    stored = cleaning.stored_form("bookings", annotated)
    assert not {"t_booking_id", "c_passport_number"} & set(stored.columns)
    again = cleaning.full_form("bookings", stored).select(annotated.columns)
    assert sorted(map(str, again.collect())) == sorted(map(str, annotated.collect()))


def test_rows_stay_in_place_while_their_batches_are_numbered(spark, scratch):
    # Made-up row numbers with gaps and repeats, some far apart.
    numbers = [n for n in range(2, 60) if n % 7] + [5, 5, 40, 300_000, 300_001, 300_001, 300_009]
    stage = Staging(spark, scratch)
    sheets = {e: stage.put(e, sheet(spark, e, numbers[i:])) for i, e in enumerate(ENTITIES)}
    moved, stored = batched_sheets(sheets, "run", 4), batched_sheets(sheets, "run", 4, stage)
    for e in ENTITIES:
        assert sorted(stored[e].select(moved[e].columns).collect()) == sorted(moved[e].collect())
        first_part = [line for line in stored[e]._jdf.queryExecution().sparkPlan().toString().split("Union")[1].splitlines() if line.startswith(":")]
        assert first_part and not any("Aggregate" in line or "SortMergeJoin" in line for line in first_part)
