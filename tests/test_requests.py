"""Request normalisation, validation, keys and outcomes for both profiles."""

import struct

from tremorcast.operators import cells as C
from tremorcast.operators import lookup as L
from tremorcast.operators import requests as R

REQ = "request_id bigint, state string, year string, month string, requested_at timestamp_ntz, received_at timestamp_ntz"
CODES = [("CA", "state", True), ("WY", "state", True), ("AK", "state", False), ("DC", "district", False)]


def classify_rows(spark, reqs, keys=("CA#2015#03", "CA#2015#07", "CA#2015#10")):
    requests = spark.createDataFrame([(i, s, y, m, None, None) for i, (s, y, m) in enumerate(reqs)], REQ)
    codes = spark.createDataFrame(CODES, "code string, kind string, lower48 boolean")
    cells = spark.createDataFrame(
        [(k, "s:quake_count", struct.pack(">q", 5), 1) for k in keys] + [(k, "s:max_mag", b"4.5", 1) for k in keys],
        "rowkey string, column string, value binary, seq bigint",
    )
    pivoted = C.pivot_cells(cells)
    fields = R.with_request_fields(requests, codes)
    return R.classify(fields, pivoted.select("rowkey")), pivoted, fields


def test_outcomes_for_both_profiles(spark):
    cases = [
        (("ca", "2015", "3"), "ok", "ok"),
        ((" ca ", "2015", "3"), "ok", "not_found"),
        (("", "2015", "3"), "incomplete", "not_found"),
        (("CA", None, "3"), "incomplete", "incomplete"),
        (("CA", "abc", "3"), "not_found", "incomplete"),
        (("AK", "2015", "3"), "invalid_state", "not_found"),
        (("WY", "2015", "3"), "not_found", "not_found"),
        (("CA", "2015", "007"), "not_found", "ok"),
        (("CA", "2015", "100"), "not_found", "not_found"),
    ]
    classified, _, _ = classify_rows(spark, [c[0] for c in cases])
    got = {r.request_id: (r.status_text, r.status_typed) for r in classified.collect()}
    for i, (_, text, typed) in enumerate(cases):
        assert got[i] == (text, typed), cases[i]


def test_repeated_requests_are_kept_and_counted(spark):
    classified, _, _ = classify_rows(spark, [("CA", "2015", "3")] * 3 + [("CA", "2015", "4")])
    assert classified.count() == 4
    counts = {(r.profile, r.status): r.requests for r in R.outcome_counts(classified).collect()}
    assert counts == {("text", "ok"): 3, ("text", "not_found"): 1, ("typed", "ok"): 3, ("typed", "not_found"): 1}
    top = R.top_requested_keys(classified, 20).collect()
    assert [(r.rank, r.rowkey, r.requests, r.hit) for r in top] == [(1, "CA#2015#03", 3, True), (2, "CA#2015#04", 1, False)]


def test_typed_binding(spark):
    # Padded, signed, leading-zero, decimal and overflowing year text.
    reqs = [("ca", " 2015 ", "0 3"), ("CA", "-2015", "+7"), ("CA", "02015", "3"), ("CA", "2015.0", "3"),
            ("CA", "99999999999", "3"), (None, "2015", "3")]
    requests = spark.createDataFrame([(i, s, y, m, None, None) for i, (s, y, m) in enumerate(reqs)], REQ)
    got = [(r.state, r.year, r.month) for r in R.normalize_typed(requests).orderBy("request_id").collect()]
    assert got == [("CA", 2015, 3), ("CA", -2015, 7), ("CA", 2015, 3), ("CA", None, 3), ("CA", None, 3), (None, 2015, 3)]


def test_bounds(spark):
    reqs = [("CA", "2015", "3"), ("CAL", "2015", "3"), ("CA", "2015.0", "12"), ("CA", "2041", "1"),
            ("CA", "2100", "1"), ("CA", "abc", "1"), ("CA", "2015", "13"), ("", "2015", "1")]
    requests = spark.createDataFrame([(i, s, y, m, None, None) for i, (s, y, m) in enumerate(reqs)], REQ)
    got = [(r.out_of_range_text, r.out_of_range_typed)
           for r in R.check_bounds(R.normalize_text(requests)).orderBy("request_id").collect()]
    assert got == [(False, False), (True, True), (False, False), (True, False), (True, False),
                   (True, True), (True, True), (None, None)]


def test_reports_echo_request_fields(spark):
    classified, pivoted, _ = classify_rows(spark, [("ca", "2015", "3"), ("CA", "2015", "007"), ("XX", "1", "1")])
    text = {r.request_id: r for r in L.report_text(classified, C.decode_fixed(pivoted)).collect()}
    assert (text[0].status, text[0].rowkey, text[0].quake_count, text[0].max_mag, text[0].pred_prob_percent) == (
        "ok", "CA#2015#03", 5, "4.50", "0.00 %")
    assert text[2].status == "invalid_state" and text[2].rowkey is None and text[2].quake_count is None
    typed = {r.request_id: r for r in L.report_typed(classified, C.decode_sniffed(pivoted)).collect()}
    assert (typed[1].status, typed[1].month, typed[1].rowkey, typed[1].max_mag) == ("ok", 7, "CA#2015#07", "4.5")
    records = {r.request_id: r for r in L.typed_records(classified, C.decode_sniffed(pivoted)).collect()}
    assert records[0].state == "CA" and records[0].quake_count == 5
    assert records[2].status == "not_found" and records[2].state is None


def test_profile_dispatch_and_serving_table_as_store(spark):
    import pytest

    classified, pivoted, _ = classify_rows(spark, [("ca", "2015", "3")])
    serving = C.decode_fixed(pivoted).drop("decode_error")
    text = L.lookup_report(classified, serving, "text").first()
    assert (text.status, text.quake_count, text.max_mag) == ("ok", 5, "4.50")
    with pytest.raises(ValueError):
        R.normalize_requests(classified, "other")
    typed = R.normalize_requests(classified.select("request_id", "state", "year", "month"), "typed").first()
    assert typed.state == "CA" and typed.year == 2015


def test_scan_and_write_by_name_or_path(spark, scratch_dir):
    from tremorcast.operators.scored import write_scored
    from tremorcast.sources.tables import scan_panel

    rows = spark.createDataFrame(
        [("CA", 2020, 1, 2, "4.5", 1)],
        "state string, year int, month int, quake_count bigint, max_mag string, label_quake_ge_4 int",
    )
    rows.write.mode("overwrite").parquet(f"{scratch_dir}/h")
    assert scan_panel(spark, f"{scratch_dir}/h").first().max_mag == "4.5"
    scored = rows.selectExpr("state", "year", "month", "quake_count", "4.5d AS max_mag", "label_quake_ge_4",
                             "0.25d AS pred_prob_ge_4")
    back = write_scored(scored, f"{scratch_dir}/scored")
    assert back.first().pred_prob_ge_4 == 0.25


def test_lookup_join_keeps_every_row_and_spreads_those_without_a_key(spark):
    from pyspark.sql import functions as F

    from tremorcast.operators.joins import lookup_join

    left = spark.createDataFrame(
        [(i, "HOT") for i in range(300)] + [(1000 + i, f"K{i % 7}") for i in range(40)] + [(2000 + i, None) for i in range(50)],
        "id bigint, k string",
    )
    right = spark.createDataFrame([("HOT", 1), ("K0", 2), ("K3", 3), ("no key 2001", 4)], "rk string, v int")
    got = lookup_join(left, right, "k", "rk", "id").select("id", "v")
    plain = left.join(right, left.k == right.rk, "left").select("id", "v")
    assert sorted(got.collect(), key=str) == sorted(plain.collect(), key=str)
    assert got.where(F.col("v") == 1).count() == 300


def test_odd_bytes_after_a_number_are_not_a_number(spark):
    from tremorcast.functions.numbers import parse_decimal, parse_decimal_or_special, parse_int_text
    from tremorcast.operators.cells import malformed_keys

    texts = ["4.5", "4.5\u0085", "4.5\n", "-nan", "nan", "7", "7\u0085", "7\n", "inf"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            got = frame.select(parse_decimal(frame.t), parse_decimal_or_special(frame.t), parse_int_text(frame.t)).collect()
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
        assert [r[0] for r in got] == [4.5, None, 4.5, None, None, 7.0, None, 7.0, None]
        assert [str(r[1]) for r in got] == ["4.5", "None", "4.5", "None", "nan", "7.0", "None", "7.0", "inf"]
        assert [r[2] for r in got] == [None] * 5 + [7, None, None, None]
    keys = spark.createDataFrame([("CA#2015#03",), ("CA#2015#03\n",)], "rowkey string")
    assert [r.rowkey for r in malformed_keys(keys).collect()] == ["CA#2015#03\n"]


def test_bounds_as_an_outcome(spark):
    reqs = [("ca", "2015", "3"), ("CA", "2041", "3"), ("CA", "2015", "13"), ("AK", "2999", "3"), ("", "1", "1")]
    requests = spark.createDataFrame([(i, s, y, m, None, None) for i, (s, y, m) in enumerate(reqs)], REQ)
    codes = spark.createDataFrame(CODES, "code string, kind string, lower48 boolean")
    cells = spark.createDataFrame([("CA#2015#03", "s:max_mag", b"1", 1)], "rowkey string, column string, value binary, seq bigint")
    fields = R.with_request_fields(requests, codes)
    plain = {r.request_id: (r.status_text, r.status_typed) for r in R.classify(fields, cells).collect()}
    bounded = {r.request_id: (r.status_text, r.status_typed) for r in R.classify(fields, cells, bounds=True).collect()}
    assert plain[1] == ("not_found", "not_found") and plain[2] == ("not_found", "not_found")
    assert bounded == {0: ("ok", "ok"), 1: ("out_of_range", "not_found"), 2: ("out_of_range", "out_of_range"),
                       3: ("invalid_state", "out_of_range"), 4: ("incomplete", "not_found")}


def test_publish_serving_modes(spark, scratch_dir):
    import pytest

    from tremorcast.operators.serving import publish_serving

    rows = spark.createDataFrame([("A", 1, 1.0, 0, 0.1)],
                                 "rowkey string, quake_count bigint, max_mag double, label_quake_ge_4 int, pred_prob_ge_4 double")
    assert publish_serving(rows, f"{scratch_dir}/r").count() == 1
    assert publish_serving(rows, f"{scratch_dir}/u", "upsert").first().from_new is True
    with pytest.raises(ValueError):
        publish_serving(rows, f"{scratch_dir}/x", "append")
