"""The book catalog: seed files, JSON entries, form validation and edits.

A catalog row is ``id, name, publisher, date_of_publication DATE,
description, photo`` where ``photo`` is Base64 text.  In the key/value
store a book lives under ``book-<id>`` as a JSON object with the fields
``id, name, publisher, dateOfPublication, description, photo``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.functions.columns import base64_text, english_date, french_date, strict_base64_decode, strict_date
from pressroom.operators import entities, keyed, quality

BOOK_FIELDS = ["id", "name", "publisher", "date_of_publication", "description", "photo"]
# Largest accepted upload: 5 MB.
MAX_UPLOAD_BYTES = 5_242_880
# Declared content types accepted as images (exact, case-sensitive).
IMAGE_TYPES = ["image/jpeg", "image/png", "image/gif"]
_LONG_MIN = -(1 << 63)


def load_seed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Seed lines (``line_id, file_name, line_no, line``) -> ``(catalog, rejects)``.

    Line 1 of each file is a header.  A line is split on '~' once trailing
    empty fields are dropped; fewer than six fields is ``too_few_fields``,
    a date that is not a real ``yyyy-M-d`` date is ``bad_date``.  Among
    accepted lines with one id the greatest ``(file_name, line_no)`` wins.
    """
    body = lines.filter(F.col("line_no") != 1)
    fields = F.split(F.regexp_replace("line", r"~+\z", ""), "~", -1)
    parsed = body.withColumn("_f", fields).withColumn("_d", strict_date(F.get("_f", 3)))
    reason = (F.when(F.size("_f") < 6, F.lit("too_few_fields"))
              .when(F.col("_d").isNull(), F.lit("bad_date")))
    parsed = parsed.withColumn("reason", reason)
    rejects = (parsed.filter(F.col("reason").isNotNull())
               .select("line_id", "file_name", "line_no", "line", "reason"))
    good = parsed.filter(F.col("reason").isNull()).select(
        F.get("_f", 0).alias("id"), F.get("_f", 1).alias("name"), F.get("_f", 2).alias("publisher"),
        F.col("_d").alias("date_of_publication"), F.get("_f", 4).alias("description"),
        F.get("_f", 5).alias("photo"), "line_id", "file_name", "line_no")
    winner = F.max_by(F.struct(*BOOK_FIELDS[1:], "line_id"), F.struct("file_name", "line_no"))
    catalog = (good.groupBy("id").agg(winner.alias("_w"))
               .select("id", *[F.col(f"_w.{c}").alias(c) for c in BOOK_FIELDS[1:]], "_w.line_id"))
    return catalog, rejects


# JSON field names of a stored book, by catalog column.
BOOK_JSON_FIELDS = {"id": "id", "name": "name", "publisher": "publisher",
                    "date_of_publication": "dateOfPublication", "description": "description", "photo": "photo"}
BOOK_TYPES = {"date_of_publication": "date"}


def catalog_to_kv(catalog: DataFrame) -> DataFrame:
    """Catalog rows -> ``key, value`` pairs ``book-<id>`` / JSON."""
    return entities.export_entities(catalog, "book-", "id", BOOK_JSON_FIELDS)


def kv_to_catalog(kv: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``book-`` entries of a store -> ``key, ok`` and the typed fields.

    ``ok`` is false when the value is not one complete JSON object or its
    ``dateOfPublication`` is present, not null and not a ``yyyy-MM-dd``
    date; then every typed column is null.  Columns to ``keep`` follow the key.
    """
    return entities.import_entities(kv, "book-", BOOK_JSON_FIELDS, BOOK_TYPES, keep)


def entry_faults(kv: DataFrame) -> DataFrame:
    """``key, fault, seq`` for each form rule that a stored book or record breaks; ``kv`` has ``key, value, seq``.

    The forms check what they save, but keys can be written directly too.  A
    book that cannot be read has no other fault; users, counters and other keys have no rules.
    """
    records = quality.check(keyed.scan_namespace(kv, "record"), quality.record_rules("value"))
    books, readable = kv_to_catalog(kv, keep=("seq",)), F.col("ok")
    rules = [("id.mismatch", ~F.col("id").eqNullSafe(F.expr("substring(key, 6)"))), *quality.title_rules(),
             ("photo.unreadable", F.col("photo").isNotNull() & strict_base64_decode("photo").isNull())]
    books = quality.check(books, [("json.unreadable", ~readable), *[(name, readable & broken) for name, broken in rules]])
    faults = [rows.select("key", F.explode("errors").alias("fault"), "seq") for rows in (records, books)]
    return faults[0].unionByName(faults[1])


def catalog_report(books: DataFrame, view: str = "list", locale: str = "en") -> DataFrame:
    """The list view (medium date) or the detail view (long date, description,
    photo link) of catalog rows, in English or French."""
    fmt = english_date if locale == "en" else french_date
    if view == "list":
        return books.select("id", "name", "publisher", fmt("date_of_publication").alias("published"))
    return books.select("id", "name", "publisher", fmt("date_of_publication", long=True).alias("published"),
                        "description", F.concat(F.lit("/book/photo/"), F.col("id")).alias("photo_url"))


def validate_saves(edits: DataFrame) -> DataFrame:
    """Saves of the form posts with ``errors`` and ``valid`` under the book rules."""
    return quality.check(edits.filter(F.col("action") == "save"), quality.book_rules())


def edit_errors(edits: DataFrame) -> DataFrame:
    """Saves with the merge's errors: form errors, then ``content.too_large``."""
    checked = validate_saves(edits)
    big = F.when(F.octet_length("content") > MAX_UPLOAD_BYTES, F.array(F.lit("content.too_large")))
    return checked.withColumn("errors", F.concat("errors", F.coalesce(big, F.array().cast("array<string>"))))


def usable_upload() -> Column:
    return (F.col("content").isNotNull() & (F.octet_length("content") > 0)
            & F.col("content_type").isin(*IMAGE_TYPES))


EDIT_FIELDS = ["name", "publisher", "date_of_publication", "description"]


def edit_events(catalog: DataFrame, edits: DataFrame, placeholder: str | Column,
                upload: Column | None = None, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Catalog rows and form posts as events ``id, kind, _ord, seq, fields, _decided``.

    Returns ``(events, rejects)``; rejected saves are not events.  Catalog
    rows come before every post; ``_decided`` is the photo an event settles
    (the stored photo for a catalog row, the upload or the placeholder for a
    save with a usable upload) and null when the event keeps the photo.
    ``upload`` is what to keep of an uploaded photo, its Base64 text by default.
    Columns of the posts to ``keep`` are null in catalog rows.
    """
    checked = edit_errors(edits)
    rejects = checked.filter(F.size("errors") > 0).select("seq", "book_id", "errors")
    accepted = checked.filter(F.size("errors") == 0)
    decided = F.when(usable_upload(), F.when(F.coalesce("read_error", F.lit(False)), F.lit(placeholder))
                     .otherwise(base64_text("content") if upload is None else upload))
    saves = accepted.select(
        F.col("book_id").alias("id"), F.lit("save").alias("kind"), F.col("seq").alias("_ord"), "seq",
        "name", "publisher", strict_date("date_of_publication").alias("date_of_publication"),
        "description", F.when(usable_upload(), F.struct(decided.alias("photo"))).alias("_decided"), *keep)
    deletes = edits.filter(F.col("action") == "delete").select(
        F.col("book_id").alias("id"), F.lit("delete").alias("kind"), F.col("seq").alias("_ord"), "seq", *keep)
    base_seq = F.col("last_seq") if "last_seq" in catalog.columns else F.lit(None).cast("long")
    base = catalog.select("id", F.lit("base").alias("kind"), F.lit(_LONG_MIN).alias("_ord"),
                          base_seq.alias("seq"), *EDIT_FIELDS, F.struct(F.col("photo")).alias("_decided"))
    return base.unionByName(saves, allowMissingColumns=True).unionByName(deletes, allowMissingColumns=True), rejects


def aggregate_events(events: DataFrame) -> DataFrame:
    """Per id: the last event, the last delete and the latest decided photo.

    All three are maxima over the event order, so aggregates of separate
    sets of events combine with ``combine_aggregates`` in any order.
    """
    return events.groupBy("id").agg(
        F.max(F.struct(F.col("_ord"), "kind", "seq", *EDIT_FIELDS)).alias("_last"),
        F.max(F.when(F.col("kind") == "delete", F.col("_ord"))).alias("_last_delete"),
        F.max(F.when(F.col("_decided").isNotNull(),
                     F.struct(F.col("_ord"), F.col("_decided.photo").alias("photo")))).alias("_photo"))


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    union = aggregates[0]
    for a in aggregates[1:]:
        union = union.unionByName(a)
    return union.groupBy("id").agg(F.max("_last").alias("_last"), F.max("_last_delete").alias("_last_delete"),
                                   F.max("_photo").alias("_photo"))


def resolve(aggregates: DataFrame, placeholder: str) -> DataFrame:
    """Catalog rows from per-id aggregates; ids whose last event is a delete are gone.

    The latest decided photo counts only when it comes after the id's last
    delete; otherwise the row was re-created without an upload and gets the
    placeholder.
    """
    live = aggregates.filter(F.col("_last.kind") != "delete")
    counts = F.col("_last_delete").isNull() | (F.col("_photo._ord") > F.col("_last_delete"))
    photo = F.when(F.col("_photo").isNotNull() & counts, F.col("_photo.photo")).otherwise(F.lit(placeholder))
    return live.select("id", *[F.col(f"_last.{c}").alias(c) for c in EDIT_FIELDS], photo.alias("photo"),
                       F.col("_last.seq").alias("last_seq"))


def merge_edits(catalog: DataFrame, edits: DataFrame, placeholder: str,
                upload: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply form posts to a catalog keyed by ``id``; rows that share a ``seq`` are copies.

    The catalog may carry ``last_seq`` from an earlier merge; it is kept for
    rows no post touches.  Returns ``(catalog, rejects)``.  Rejected saves
    change nothing.  An accepted save replaces every field; its photo is the
    upload when usable (the placeholder on a read error), else the photo
    present at that moment (even null), else the placeholder.  A delete ends
    the id's life, so a re-created id never inherits an older photo.  All of
    it is one aggregation per id (see ``aggregate_events``), which copies do not
    change, so posts and their uploads are never shuffled to remove them.
    """
    events, rejects = edit_events(catalog, edits, placeholder, upload)
    return resolve(aggregate_events(events), placeholder), rejects.dropDuplicates(["seq"])


# The first id given where the store has no counter of books yet.
FIRST_BOOK_ID = 100


def create_books(forms: DataFrame, catalog: DataFrame, counters: DataFrame, placeholder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New books from create forms, each with the next book id: ``(created, rejects, counters)``.

    ``forms``: a unique ``seq`` in which the forms are opened, ``name, publisher,
    date_of_publication`` as typed and ``description``.  Opening a form uses
    up an id, so a rejected one leaves a gap.  A book that already has the id is ``replaced`` but
    leaves its photo, even a null one; others get the placeholder.
    """
    numbered, advanced = keyed.assign_keys_and_counters(
        forms.withColumns({"ns": F.lit("book"), "value": F.lit(None).cast("string")}), counters, start=FIRST_BOOK_ID)
    numbered = numbered.withColumn("id", F.col("number").cast("string"))
    accepted, rejects = quality.validate_rows(numbered, quality.book_rules())
    known = catalog.select(F.col("id").alias("_id"), F.col("photo").alias("_photo"))
    created = accepted.join(known, F.col("id") == F.col("_id"), "left").select(
        "id", "name", "publisher", strict_date("date_of_publication").alias("date_of_publication"), "description",
        F.when(F.col("_id").isNull(), F.lit(placeholder)).otherwise(F.col("_photo")).alias("photo"), F.col("_id").isNotNull().alias("replaced"))
    return created, rejects.select("id", *EDIT_FIELDS, "errors"), advanced
