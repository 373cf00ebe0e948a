"""Catalog seed loading, JSON entries, validation and edit merging."""

import datetime as dt

from pyspark.sql import functions as F

from pressroom.operators import catalog as cat

LINES = "line_id bigint, file_name string, line_no bigint, line string"
PNG = bytes.fromhex("89504E470D0A1A0A00")


def test_seed_lines(spark):
    lines = [(0, "f", 1, "id~name~publisher~date~description~photo"),
             (1, "f", 2, "1~n~p~2020-01-01~~x"), (2, "f", 3, '2~"n"~p~2008-5-8~d~x~extra'),
             (3, "f", 4, "3~n~p~2020-01-01~d~"), (4, "f", 5, "4~n~p~2020-01-01~d~~z"),
             (5, "f", 6, "5~n~p~2008-02-30~d~x"), (6, "f", 7, "6~old~p~2020-01-01~d~x"),
             (7, "f", 8, "6~new~p~2020-01-01~d~x"), (8, "f", 9, ""), (9, "g", 1, "1~header~p~2020-01-01~d~x")]
    catalog, rejects = cat.load_seed(spark.createDataFrame(lines, LINES))
    books = {r["id"]: r for r in catalog.collect()}
    assert books["1"]["description"] == "" and books["1"]["name"] == "n"
    assert books["2"]["name"] == '"n"' and books["2"]["date_of_publication"] == dt.date(2008, 5, 8)
    assert books["4"]["photo"] == ""
    assert books["6"]["name"] == "new" and books["6"]["line_id"] == 7
    assert set(books) == {"1", "2", "4", "6"}
    assert {(r["line_id"], r["reason"]) for r in rejects.collect()} == {
        (3, "too_few_fields"), (5, "bad_date"), (8, "too_few_fields")}


def test_json_round_trip_keeps_nulls_and_text(spark):
    rows = [("41", "Tides of the northern harbours", "Lantern & Quay", None, "Tables for one year", "R0lGODlhAQAB"),
            ("x", "Été \"quoted\" \\ / ✨", None, dt.date(999, 1, 2), "", None)]
    catalog = spark.createDataFrame(rows, "id string, name string, publisher string, date_of_publication date, "
                                          "description string, photo string")
    kv = cat.catalog_to_kv(catalog)
    back = cat.kv_to_catalog(kv)
    assert back.filter(~F.col("ok")).count() == 0
    assert sorted(tuple(r)[2:] for r in back.collect()) == sorted(rows)
    assert '"publisher":null' in kv.filter("key = 'book-x'").first()["value"]


def test_unreadable_entries_are_flagged(spark):
    # Made-up store entries for the test; the first is cut off on purpose.
    kv = spark.createDataFrame([("book-1", '{"id": "1", "name": "n"'), ("book-2", '{"id": "2", "dateOfPublication": "2008-5-8"}'),
                                ("book-3", '{"id": "3", "dateOfPublication": null, "extra": 1}'), ("user-1", "{}")],
                               "key string, value string")
    got = {r["key"]: (r["ok"], r["id"]) for r in cat.kv_to_catalog(kv).collect()}
    assert got == {"book-1": (False, None), "book-2": (False, None), "book-3": (True, "3")}


def test_validation_rules(spark):
    saves = [(1, "abcde"), (2, "a" * 100), (3, "     "), (4, "\U0001F600" * 3), (5, "abcd"), (6, "a" * 101),
             (7, None), (8, "")]
    df = spark.createDataFrame([(s, "b", "save", n, "p" if s != 8 else "", None) for s, n in saves],
                               "seq bigint, book_id string, action string, name string, publisher string, "
                               "date_of_publication string")
    got = {r["seq"]: r["errors"] for r in cat.validate_saves(df).collect()}
    assert got == {1: [], 2: [], 3: [], 4: [], 5: ["name.size"], 6: ["name.size"], 7: ["name.not_empty"],
                   8: ["name.not_empty", "name.size", "publisher.not_empty"]}


EDITS = ("seq bigint, book_id string, action string, name string, publisher string, date_of_publication string, "
         "description string, content_type string, content binary, read_error boolean")


def _save(seq, book, content_type=None, content=None, read_error=False, name="Valid name"):
    return (seq, book, "save", name, "p", "2020-1-2", "d", content_type, content, read_error)


def test_photo_rules_of_the_edit_merge(spark):
    catalog = spark.createDataFrame(
        [(b, "n", "p", None, "d", p) for b, p in [("png", "OLD"), ("empty", "OLD"), ("text", "OLD"),
                                                  ("caps", "OLD"), ("readerr", "OLD"), ("badname", "OLD"),
                                                  ("big", "OLD"), ("nullphoto", None), ("deleted", "OLD")]],
        "id string, name string, publisher string, date_of_publication date, description string, photo string")
    edits = spark.createDataFrame([
        _save(1, "png", "image/png", PNG), _save(2, "empty", "application/octet-stream", b""),
        _save(3, "text", "text/plain", PNG), _save(4, "caps", "IMAGE/PNG", PNG),
        _save(5, "readerr", "image/png", PNG, True), _save(6, "badname", "image/png", PNG, name="abc"),
        _save(7, "big", "image/png", b"x" * (5_242_880 + 1)), _save(8, "nullphoto"), _save(9, "newbook"),
        _save(10, "newup", "image/gif", PNG), _save(11, "newup"),
        (12, "deleted", "delete", None, None, None, None, None, None, None), _save(13, "deleted"),
        (14, "gone", "delete", None, None, None, None, None, None, None)], EDITS)
    merged, rejects = cat.merge_edits(catalog, edits, "NO_IMAGE")
    got = {r["id"]: (r["photo"], r["last_seq"]) for r in merged.collect()}
    assert got == {"png": ("iVBORw0KGgoA", 1), "empty": ("OLD", 2), "text": ("OLD", 3), "caps": ("OLD", 4),
                   "readerr": ("NO_IMAGE", 5), "badname": ("OLD", None), "big": ("OLD", None),
                   "nullphoto": (None, 8), "newbook": ("NO_IMAGE", 9), "newup": ("iVBORw0KGgoA", 11),
                   "deleted": ("NO_IMAGE", 13)}
    assert {r["seq"]: r["errors"] for r in rejects.collect()} == {6: ["name.size"], 7: ["content.too_large"]}


def test_new_books_take_the_next_ids(spark):
    forms = spark.createDataFrame([(30, "Third title", "p", None, None), (10, "First title", "p", "2020-1-2", "d"), (20, "bad", "", None, None)],
                                  "seq long, name string, publisher string, date_of_publication string, description string")
    stored = spark.createDataFrame([("102", None), ("7", "x")], "id string, photo string")
    none = spark.createDataFrame([], "ns string, start_val long")
    for counters, first in ((none, 100), (spark.createDataFrame([("book", 5)], none.schema), 5)):
        created, rejects, advanced = cat.create_books(forms, stored, counters, "NO_IMAGE")
        assert {(r["id"], r["name"], r["photo"], r["replaced"]) for r in created.collect()} == {
            (str(first), "First title", "NO_IMAGE", False), (str(first + 2), "Third title", None if first == 100 else "x", True)}
        assert [(r["id"], r["errors"]) for r in rejects.collect()] == [(str(first + 1), ["name.size", "publisher.not_empty"])]
        assert [(r["ns"], r["next_val"]) for r in advanced.collect()] == [("book", first + 3)]
