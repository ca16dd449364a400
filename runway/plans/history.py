"""The states that a booking went through while workbooks arrived.

Which row stands for a booking depends on the rows and payments known by then. So
a row is first given the stretches of time in which it could: from its arrival until
an equal row arrives that comes first in sheet order, with a priority that may rise
with the first payment. Of stretches that begin and end together only the winner
is kept. What is left of a booking grows with the number of arrivals, not of rows,
and is compared at each point where a stretch begins or ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runway.functions.parse import parse_date
from runway.functions.text import clean_text
from runway.operators.transforms import exceeds_any
from runway.plans import cleaning
from runway.sources.sheets import LINEAGE, SHEET_COLUMNS

STATE = ["status", "booking_date", "passenger_id", "flight_id", "seat_number"]


def _stretches(arrived: DataFrame, payments: DataFrame) -> DataFrame:
    """``id, start, end, state``: when a row could stand for its booking. States
    compare as survivors do: by date, priority and place in the sheets."""
    columns = SHEET_COLUMNS["bookings"]
    # Equal rows that arrive together count as the first of them.
    copies = arrived.groupBy("received_at", *columns).agg(F.min(F.struct(*LINEAGE)).alias("place"))
    before = Window.partitionBy(*columns).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    rows = cleaning.trimmed(copies.withColumn("end", F.min("received_at").over(before)), "bookings")
    rows = cleaning.with_booking_values(rows.withColumn("c_booking_date", parse_date("t_booking_date")))
    rows = rows.filter(F.col("t_booking_id").isNotNull() & F.col("c_booking_date").isNotNull())
    paid = payments.groupBy(clean_text("booking_id").alias("t_booking_id")).agg(F.min("received_at").alias("paid")).filter("t_booking_id is not null")
    rows = rows.join(paid, "t_booking_id", "left")

    def stretch(start, end, priority):
        state = F.struct(
            F.col("c_booking_date").alias("date"), F.lit(priority).alias("priority"), "place",
            F.coalesce(exceeds_any(cleaning.BOOKING_WIDTHS), F.lit(False)).alias("too_wide"), *[F.col(f"c_{c}").alias(c) for c in STATE])
        return F.when(end.isNull() | (start < end), F.struct(start.alias("start"), end.alias("end"), state.alias("state")))

    start, end, paid_at = F.col("received_at"), F.col("end"), F.col("paid")
    status = F.upper("t_status")
    confirmed = (status == "CONFIRMED") & paid_at.isNotNull()
    options = F.when(status == "CANCELLED", F.array(stretch(start, end, 2))).when(
        confirmed, F.array(stretch(start, F.least(end, paid_at), 0), stretch(F.greatest(start, paid_at), end, 1))).otherwise(F.array(stretch(start, end, 0)))
    found = rows.select(F.col("t_booking_id").alias("id"), F.inline(F.array_compact(options)))
    return found.groupBy("id", "start", "end").agg(F.max("state").alias("state"))


def booking_history(files: DataFrame, bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Every state of each booking with the time from which and until which it held.

    A state is the booking's CLEAN row, given only the workbooks received by then.
    ``valid_to`` is NULL for the present one. Rows of workbooks that ``files`` does
    not list are left out; a booking without a CLEAN row has no period meanwhile.
    """
    received = files.select("source_file", "received_at")
    stretches = _stretches(bookings.join(received, "source_file"), payments.join(received, "source_file"))
    known = stretches.groupBy("id").agg(F.collect_list(F.struct("start", "end", "state")).alias("all"))
    points = F.array_compact(F.array_distinct(F.concat(F.transform("all", lambda s: s["start"]), F.transform("all", lambda s: s["end"]))))

    def holding(point):
        current = F.filter("all", lambda s: (s["start"] <= point) & (s["end"].isNull() | (s["end"] > point)))
        return F.struct(point.alias("valid_from"), F.array_max(F.transform(current, lambda s: s["state"])).alias("state"))

    states = known.select("id", F.inline(F.transform(points, holding)))
    in_time = Window.partitionBy("id").orderBy("valid_from")
    changed = states.withColumn("earlier", F.lag("state.place").over(in_time)).filter(~F.col("state.place").eqNullSafe(F.col("earlier")))
    periods = changed.withColumn("valid_to", F.lead("valid_from").over(in_time))
    return periods.filter("state is not null and not state.too_wide").select(
        F.col("id").alias("booking_id"), "valid_from", "valid_to", *[f"state.{c}" for c in STATE], "state.place.source_file", "state.place.source_row_num")
