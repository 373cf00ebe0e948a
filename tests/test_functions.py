"""Column helpers: dates, lengths, Base64, accents, JSON objects."""

import datetime as dt

from pressroom.functions import columns as C


def _one(spark, expr, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_strict_date_accepts_short_fields_and_rejects_others(spark):
    rows = [("2008-5-8", dt.date(2008, 5, 8)), ("2020-01-01", dt.date(2020, 1, 1)),
            ("2008-02-30", None), ("31/12/2019", None), ("1999-13-01", None), ("2008", None),
            ("02008-1-1", None), (" 2008-1-1", None), ("2008-1-1\n", None), ("", None)]
    df = spark.createDataFrame(rows, "s string, want date")
    got = df.select("want", C.strict_date("s").alias("got")).collect()
    assert all(r["want"] == r["got"] for r in got)


def test_utf16_length_counts_surrogate_pairs_twice(spark):
    assert _one(spark, C.utf16_length("s"), "abcde") == 5
    assert _one(spark, C.utf16_length("s"), "\U0001F600\U0001F600\U0001F600") == 6
    assert _one(spark, C.utf16_length("s"), "     ") == 5


def test_base64_text_has_no_line_breaks_and_round_trips(spark):
    png = bytes.fromhex("89504E470D0A1A0A00")
    assert _one(spark, C.base64_text("b"), png, "b binary") == "iVBORw0KGgoA"
    long = bytes(range(58))
    text = _one(spark, C.base64_text("b"), long, "b binary")
    assert "\n" not in text and "\r" not in text
    assert bytes(_one(spark, C.strict_base64_decode("s"), text)) == long


def test_strict_base64_rules(spark):
    assert bytes(_one(spark, C.strict_base64_decode("s"), "YQ")) == b"a"
    assert bytes(_one(spark, C.strict_base64_decode("s"), "YQ==")) == b"a"
    assert bytes(_one(spark, C.strict_base64_decode("s"), "")) == b""
    for bad in ["YQ=", "iV!BO", "iVBO Rw0K", "Y", "YQ\n", "YWJj===="]:
        assert _one(spark, C.strict_base64_decode("s"), bad) is None, bad


def test_accent_folding_only_touches_five_lower_case_letters(spark):
    assert _one(spark, C.fold_accents("s"), "ça a été où, très à côté, Été") == "ca a ete ou, tres a côte, Éte"


def test_dates_in_english_and_french(spark):
    d = dt.date(2008, 5, 8)
    assert _one(spark, C.english_date("d"), d, "d date") == "May 8, 2008"
    assert _one(spark, C.english_date("d", long=True), dt.date(2008, 9, 18), "d date") == "September 18, 2008"
    assert _one(spark, C.french_date("d"), d, "d date") == "8 mai 2008"
    assert _one(spark, C.french_date("d"), dt.date(2020, 2, 1), "d date") == "1 févr. 2020"
    assert _one(spark, C.french_date("d", long=True), dt.date(1999, 12, 31), "d date") == "31 décembre 1999"
    assert _one(spark, C.english_date("d"), None, "d date") is None


def test_json_object_accepts_only_one_complete_object(spark):
    # Made-up texts for the test, several of them broken on purpose.
    ok = ['{"id": 1}', ' {"a": [1, 2]} ', '{}', '{"end": 1}', '{"endend": "end"}']
    bad = ['[1, 2]', '"text"', '12', '{"id": 5', '', '{"id":1} x', 'null',
           '{"id":1}{"id":2}', '{"id":1} junk }', '{"id":1}}', '{"id":1},"x":{"a":2}', '{"a":1},"v":{"a":2}',
           '{"id":1},"end":0} junk', '{"id":1},"endend":0} junk', '{"id":1},"end of text":0} junk']
    for text in ok:
        assert _one(spark, C.json_object("s").isNotNull(), text), text
    for text in bad:
        assert not _one(spark, C.json_object("s").isNotNull(), text), text


def test_utc_day_ignores_the_session_zone(spark):
    ts = dt.datetime(2026, 1, 5, 23, 30, tzinfo=dt.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = spark.createDataFrame([(ts,)], "t timestamp").select(C.utc_day("t").alias("d"),
                                                                   C.utc_hour("t").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got["d"] == dt.date(2026, 1, 5)
