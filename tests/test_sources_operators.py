"""Raw file sources and the generic operators behind the catalog jobs."""

import os


from pressroom.operators import catalog as cat
from pressroom.operators import entities, keyed
from pressroom.sources.files import read_lines


def test_read_lines_numbers_lines_across_splits(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "seed")
    os.makedirs(folder)
    files = {"books-a.txt": ["id~name~publisher~date~description~photo"] + [f"{i}~Name {i}~p~2020-1-{i % 28 + 1}~d~x"
                                                                            for i in range(40)],
             "books-b.txt": ["header", "7~Later name~p~2021-02-03~d~y", ""]}
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128")
    try:
        rows = read_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {(r["file_name"], r["line_no"]): r["line"] for r in rows}
    want = {(name, i + 1): line for name, lines in files.items() for i, line in enumerate(lines)}
    assert got == want
    assert len({r["line_id"] for r in rows}) == len(rows)
    catalog, rejects = cat.load_seed(read_lines(spark, folder))
    books = {r["id"]: r["name"] for r in catalog.collect()}
    assert books["7"] == "Later name" and len(books) == 40
    assert [r["reason"] for r in rejects.collect()] == ["too_few_fields"]


def test_generic_entities_round_trip_other_shapes(spark):
    df = spark.createDataFrame([("u1", "Ann", 3), ("u2", None, None)], "uid string, login string, age int")
    kv = entities.export_entities(df, "member-", "uid", {"uid": "id", "login": "login", "age": "age"})
    back = entities.import_entities(kv, "member-", {"uid": "id", "login": "login", "age": "age"}, {"age": "int"})
    assert sorted(tuple(r)[2:] for r in back.collect()) == [("u1", "Ann", 3), ("u2", None, None)]


def test_catalog_report_views(spark):
    import datetime as dt
    books = spark.createDataFrame([("1", "Effective Java", "Addison-Wesley", dt.date(2008, 5, 8), "d", None)],
                                  "id string, name string, publisher string, date_of_publication date, "
                                  "description string, photo string")
    assert cat.catalog_report(books).first()["published"] == "May 8, 2008"
    assert cat.catalog_report(books, "list", "fr").first()["published"] == "8 mai 2008"
    detail = cat.catalog_report(books, "detail", "fr").first()
    assert detail["published"] == "8 mai 2008" and detail["photo_url"] == "/book/photo/1"


def test_delete_keys_splits_survivors_and_removed(spark):
    table = spark.createDataFrame([("a", "1"), ("b", "2")], "key string, value string")
    keys = spark.createDataFrame([("b",), ("zz",), (None,)], "key string")
    kept, removed = keyed.delete_keys(table, keys)
    assert [r["key"] for r in kept.collect()] == ["a"] and [r["key"] for r in removed.collect()] == ["b"]
