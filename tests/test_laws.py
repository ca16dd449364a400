"""Laws of the cleaned and reporting layers on the sf0.001 tables."""

from pyspark.sql import functions as F

from runway.jobs import cleaning, quality, reporting
from runway.plans.model import AirlineModel, shared_model


def test_every_row_is_clean_or_quarantined_once(spark, data_dir):
    rec = quality.layer_reconciliation(spark, f"{data_dir}/sf0.001").collect()
    assert len(rec) == 4
    for r in rec:
        assert r["clean_plus_quarantine"] == r["raw_rows"]


def test_clean_keys_unique(spark, data_dir):
    checks = {r["check_name"]: r["value"] for r in quality.validate_keys(spark, f"{data_dir}/sf0.001").collect()}
    assert all(v == 0 for v in checks.values())


def test_audit_summary_sums_to_trail_and_corrections(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    trail = cleaning.audit_trail(spark, base).count()
    summary = quality.audit_summary(spark, base)
    assert summary.agg(F.sum("events")).first()[0] == trail
    selections = summary.filter(F.col("rule_identifier") == "BOOKING_CONFLICT_SELECTION").agg(F.sum("events")).first()[0] or 0
    corrections = cleaning.clean_run(spark, base).agg(F.sum("corrections")).first()[0]
    assert corrections == trail - selections


def test_money_reaches_summary_except_orphans(spark, data_dir):
    m = shared_model(spark, f"{data_dir}/sf0.001")
    linked = m.clean_payments.join(m.clean_bookings.select("booking_id"), "booking_id", "left_semi")
    expected = linked.agg(F.sum("amount")).first()[0]
    actual = m.booking_payment_summary.agg(F.sum("total_payment_amount")).first()[0]
    assert expected == actual


def test_calendar_levels_sum_to_total(spark, data_dir):
    rows = reporting.kpi_calendar_rollup(spark, f"{data_dir}/sf0.001").collect()
    total = [r["bookings"] for r in rows if r["level"] == "total"]
    assert len(total) == 1
    for level in ("year", "quarter", "month", "day"):
        assert sum(r["bookings"] for r in rows if r["level"] == level) == total[0]


def test_sliced_airline_filter_keeps_dimension_totals(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    m = shared_model(spark, base)
    from runway.plans import kpi

    whole = kpi.kpi_sliced(m.fact_bookings, m.dim_passengers, m.dim_flights).first()
    one = kpi.kpi_sliced(m.fact_bookings, m.dim_passengers, m.dim_flights, airlines=["Zephyr Regional"]).first()
    none = kpi.kpi_sliced(m.fact_bookings, m.dim_passengers, m.dim_flights, categories=[]).first()
    assert one["bookings"] < whole["bookings"]
    assert (one["passengers"], one["flights"]) == (whole["passengers"], whole["flights"])
    assert none["bookings"] == 0 and float(none["revenue"]) == 0.0


def test_repartitioned_input_changes_nothing(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    m = shared_model(spark, base)
    sheets = {e: df.repartition(7) for e, df in m.sheets.items()}
    other = AirlineModel(spark, base, lineage=True, sheets=sheets, run_id=m.run_id)
    a = sorted(tuple(r) for r in m.clean_payments.collect())
    b = sorted(tuple(r) for r in other.clean_payments.collect())
    other.close()
    assert a == b


def test_approximate_distinct_within_five_percent_and_exact_when_small(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    exact = {(r["table_name"], r["column_name"]): r for r in quality.profile_columns(spark, base).collect()}
    approx = quality.profile_columns_approx(spark, base).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["table_name"], r["column_name"])]
        assert r["row_count"] == e["row_count"] and r["blank_count"] == e["blank_count"]
        if e["distinct_values"] <= 100:
            assert r["approx_distinct"] == e["distinct_values"]
        else:
            assert abs(r["approx_distinct"] - e["distinct_values"]) <= 0.05 * e["distinct_values"]


def test_calendar_covers_whole_years_without_gaps(spark, data_dir):
    import datetime

    days = [r["calendar_date"] for r in reporting.date_dimension(spark, f"{data_dir}/sf0.001").orderBy("calendar_date").collect()]
    assert days[0].month == 1 and days[0].day == 1
    assert days[-1].month == 12 and days[-1].day == 31
    assert all(b - a == datetime.timedelta(days=1) for a, b in zip(days, days[1:]))


def test_top_routes_agree_with_route_counts(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    counts = sorted(((-r["bookings"], r["route"]) for r in reporting.kpi_bookings_by_route(spark, base).collect()
                     if r["route"] is not None))
    top = reporting.kpi_top_routes(spark, base).orderBy("position").collect()
    assert [(r["position"], r["route"], r["bookings"]) for r in top] == [
        (i + 1, route, -neg) for i, (neg, route) in enumerate(counts[:10])]
