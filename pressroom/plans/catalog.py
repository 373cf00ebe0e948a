"""Jobs over the book catalog: seed files, store entries, form posts, images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.functions.columns import base64_text, english_date, french_date, utc_day
from pressroom.operators import catalog as cat
from pressroom.operators import keyed, media, rollforward, search, snapshots
from pressroom.plans.common import remove_run, write_run
from pressroom.session import new_run_dir
from pressroom.sources import read_table

PLACEHOLDER = "NO_IMAGE"


def seed_catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return cat.load_seed(read_table(spark, data_dir, "catalog_lines"))


def stored_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable ``book-`` entries of the store, typed."""
    return cat.kv_to_catalog(read_table(spark, data_dir, "kv_store")).filter("ok")


def stored_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable stored books keyed by the key after ``book-``."""
    books = stored_books(spark, data_dir)
    return books.select(F.expr("substring(key, 6)").alias("id"), *cat.BOOK_FIELDS[1:])


def merged_catalog(spark: SparkSession, data_dir: str, placeholder: str = PLACEHOLDER):
    """The catalog after all form posts and the rejected posts.

    The merge itself moves only a mark for each photo: where it is stored, or
    the ``seq`` of its upload.  Photos are read again for the marks that are left, so no photo
    that loses is encoded, sorted or shuffled.
    """
    stored, edits = stored_catalog(spark, data_dir), read_table(spark, data_dir, "book_edits")
    books, rejects = cat.merge_edits(_marked(stored), edits, "placeholder", F.col("seq").cast("string"))
    books = write_run(spark, books, "catalog_edit_merge", "marked")
    return _with_photos(books, stored, edits, placeholder, "id"), rejects


def _marked(stored: DataFrame) -> DataFrame:
    return stored.withColumn("photo", F.when(F.col("photo").isNotNull(), "stored"))


def _with_photos(rows: DataFrame, stored: DataFrame, edits: DataFrame, placeholder: str, key: str) -> DataFrame:
    """``rows`` with the photos that their marks stand for; ``key`` tells rows with an uploaded photo apart."""
    mark = F.col("photo")
    plain = rows.filter(mark.isNull() | (mark == "placeholder")).withColumn("photo", F.when(mark.isNotNull(), placeholder))
    kept = rows.filter(mark == "stored").drop("photo").join(stored.select("id", "photo"), "id")
    posts = edits.filter(cat.usable_upload()).select(F.col("seq").cast("string").alias("photo"), "content")
    # Only uploads that made it into the catalog are left when copies are removed.
    sent = keyed.dedupe(rows.filter(~mark.isin("stored", "placeholder")).join(posts, "photo"), key)
    sent = sent.withColumn("photo", base64_text("content"))
    parts = [part.select(*rows.columns) for part in (plain, kept, sent)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def catalog_without_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog after all form posts, with ``image`` in place of each image, so that none is moved."""
    image = F.lit("image")
    has_image = F.col("photo").isNotNull() & (F.col("photo") != PLACEHOLDER)
    stored = stored_catalog(spark, data_dir).withColumn("photo", F.when(has_image, image).otherwise(F.col("photo")))
    return cat.merge_edits(stored, read_table(spark, data_dir, "book_edits"), PLACEHOLDER, image)[0]


def catalog_seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seed files into a typed catalog; write catalog and rejects."""
    catalog, rejects = seed_catalog(spark, data_dir)
    write_run(spark, rejects, "catalog_seed_load", "rejects")
    return write_run(spark, catalog, "catalog_seed_load", "catalog")


def catalog_seed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed lines the load cannot accept, with the reason."""
    return seed_catalog(spark, data_dir)[1]


def catalog_export_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seed catalog as ``book-<id>`` / JSON pairs, written for the store."""
    return write_run(spark, cat.catalog_to_kv(seed_catalog(spark, data_dir)[0]),
                     "catalog_export_kv", "pairs")


def catalog_import_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed view of the store's book entries; unreadable ones flagged, not dropped."""
    return write_run(spark, cat.kv_to_catalog(read_table(spark, data_dir, "kv_store")),
                     "catalog_import_kv", "books", ["ok"])


def catalog_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the store's books to the seed catalog; other keys stay as they are."""
    seed = cat.catalog_to_kv(seed_catalog(spark, data_dir)[0])
    store = read_table(spark, data_dir, "kv_store")
    return write_run(spark, keyed.reset_namespace(store, "book", seed), "catalog_restore", "store")


def catalog_seed_vs_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books added, removed or changed between the seed and the store."""
    fields = cat.BOOK_FIELDS[1:]
    seed = seed_catalog(spark, data_dir)[0].select("id", F.struct(*fields).alias("s"))
    store = stored_catalog(spark, data_dir).select("id", F.struct(*fields).alias("t"))
    both = seed.join(store, "id", "full_outer")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")), F.lit(c)) for c in fields]))
    change = (F.when(F.col("t").isNull(), F.lit("added"))
              .when(F.col("s").isNull(), F.lit("removed")).otherwise(F.lit("changed")))
    out = both.select("id", change.alias("change"),
                      F.when(F.col("s").isNotNull() & F.col("t").isNotNull(), changed)
                      .otherwise(F.array().cast("array<string>")).alias("changed_fields"))
    return out.filter((F.col("change") != "changed") | (F.size("changed_fields") > 0))


def catalog_list_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """English list view of the stored books, medium dates."""
    b = stored_books(spark, data_dir)
    return b.select("key", "id", "name", "publisher", english_date("date_of_publication").alias("published"))


def catalog_list_report_fr(spark: SparkSession, data_dir: str) -> DataFrame:
    """French list view of the stored books, abbreviated month names."""
    b = stored_books(spark, data_dir)
    return b.select("key", "id", "name", "publisher", french_date("date_of_publication").alias("published"))


def catalog_detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail view: long English and French dates, description and photo link."""
    b = stored_books(spark, data_dir)
    return b.select("key", "id", "name", "publisher",
                    english_date("date_of_publication", long=True).alias("published_en"),
                    french_date("date_of_publication", long=True).alias("published_fr"),
                    "description",
                    F.concat(F.lit("/book/photo/"), F.col("id")).alias("photo_url"))


def book_form_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every form save with all of its rule errors."""
    checked = cat.validate_saves(read_table(spark, data_dir, "book_edits"))
    return keyed.dedupe(checked.select("seq", "book_id", "valid", "errors"))


def catalog_edit_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the form posts to the stored catalog; write catalog and quarantine."""
    catalog, rejects = merged_catalog(spark, data_dir)
    write_run(spark, rejects, "catalog_edit_merge", "rejects")
    return write_run(spark, catalog, "catalog_edit_merge", "catalog")


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version each book went through, with the span of posts in which it held (written).

    Rows with null ``to_seq`` are the current catalog.  Photos are marks until the spans are known, as in the merge.
    """
    stored, edits = stored_catalog(spark, data_dir), read_table(spark, data_dir, "book_edits")
    events = cat.edit_events(_marked(stored), edits, "placeholder", F.col("seq").cast("string"), ("submitted_at",))[0]
    versions = rollforward.event_versions(events.dropDuplicates(["id", "_ord"]), "placeholder", "submitted_at")
    spans = versions.select("id", F.col("last_seq").alias("from_seq"), F.col("end_seq").alias("to_seq"), F.col("start_submitted_at").alias("from_at"),
                            F.col("end_submitted_at").alias("to_at"), *cat.BOOK_FIELDS[1:])
    spans = write_run(spark, spans, "catalog_history", "marked")
    return write_run(spark, _with_photos(spans, stored, edits, PLACEHOLDER, "from_seq"), "catalog_history", "versions")


def catalog_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word index over names and descriptions of the current catalog (written)."""
    index = search.word_index(catalog_without_images(spark, data_dir), "id", ["name", "description"])
    return write_run(spark, index, "catalog_search_index", "index")


def register_books(spark: SparkSession, data_dir: str, forms: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Register new titles (see ``create_books``) in the stored catalog; returns the created books.

    Writes the catalog with them, the advanced counter and the rejected forms.
    """
    stored = stored_catalog(spark, data_dir)
    counters = keyed.store_counters(read_table(spark, data_dir, "kv_store"))
    created, rejects, advanced = cat.create_books(forms, stored, counters, placeholder)
    created = write_run(spark, created, "register_books", "created")
    write_run(spark, rejects, "register_books", "rejects")
    write_run(spark, advanced.select("ns", "next_val"), "register_books", "counters")
    whole = stored.join(created.select("id"), "id", "left_anti").unionByName(created.drop("replaced"))
    write_run(spark, whole, "register_books", "catalog")
    return created


def catalog_edit_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the merge rejects, with every reason."""
    checked = cat.edit_errors(read_table(spark, data_dir, "book_edits"))
    return keyed.dedupe(checked.filter(F.size("errors") > 0).select("seq", "book_id", "errors"))


def catalog_after_edits_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """English list view of the catalog after all form posts."""
    c = catalog_without_images(spark, data_dir)
    has_image = F.col("photo").isNotNull() & (F.col("photo") != PLACEHOLDER)
    return c.select("id", "name", "publisher", english_date("date_of_publication").alias("published"),
                    has_image.alias("has_image"))


def catalog_publisher_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books per publisher of the current catalog, with their date range."""
    c = catalog_without_images(spark, data_dir)
    return c.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("books"), F.count("date_of_publication").alias("dated"),
        F.min("date_of_publication").alias("first_date"), F.max("date_of_publication").alias("last_date"))


def catalog_photo_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books of the current catalog by kind of photo: none, placeholder, image."""
    c = catalog_without_images(spark, data_dir)
    kind = (F.when(F.col("photo").isNull(), F.lit("none"))
            .when(F.col("photo") == PLACEHOLDER, F.lit("placeholder")).otherwise(F.lit("image")))
    return c.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("books"))


def _ingested(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """These columns of every upload's intake; copies are removed last, when only they are left."""
    uploads = read_table(spark, data_dir, "book_edits").filter(F.col("content").isNotNull())
    return keyed.dedupe(media.ingest(uploads).select("seq", *columns))


def media_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every upload and the Base64 text of accepted ones, written with a folder per status."""
    uploads = read_table(spark, data_dir, "book_edits").filter(F.col("content").isNotNull())
    # Copies go first: encoded, the uploads to shuffle would be a third larger.
    once = keyed.dedupe(uploads.select("seq", "book_id", "content_type", "read_error", "content"))
    out = media.ingest(once).select("seq", "book_id", "content_type", "bytes", "status", "photo")
    return write_run(spark, out, "media_ingest", "uploads", ["status"])


def media_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored photo decoded to bytes; missing or bad Base64 flagged."""
    out = media.extract(stored_books(spark, data_dir)).select("key", "id", "status", "content")
    return write_run(spark, out, "media_export", "images", ["status"])


def media_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads and bytes per UTC day, declared type and intake status."""
    rows = _ingested(spark, data_dir, "submitted_at", "content_type", "status", "bytes").withColumn("day", utc_day("submitted_at"))
    return rows.groupBy("day", "content_type", "status").agg(
        F.count(F.lit(1)).alias("uploads"), F.sum("bytes").cast("long").alias("bytes"))


QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def upload_size_quantiles_approx(spark: SparkSession, data_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles, 90th and 99th percentile of accepted upload sizes."""
    acc = _ingested(spark, data_dir, "content_type", "status", "bytes").filter(F.col("status") == "accepted")
    q = F.percentile_approx("bytes", QUANTILES, accuracy)
    per = acc.groupBy("content_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = ["p25", "p50", "p75", "p90", "p99"]
    return per.select("content_type", "n",
                      *[F.get("_q", i).cast("long").alias(n) for i, n in enumerate(names)])


def photo_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photo bytes for every book id named in the form posts."""
    ids = read_table(spark, data_dir, "book_edits").select("book_id").distinct()
    books = media.extract(stored_catalog(spark, data_dir)).select(
        F.col("id").alias("book_id"), F.col("status").alias("_s"), "content")
    j = ids.join(books, "book_id", "left")
    return j.select("book_id", F.coalesce("_s", F.lit("unknown_id")).alias("status"), "content")


def rollforward_catalog(spark: SparkSession, catalog: DataFrame, posts: DataFrame, root: str,
                        placeholder: str = PLACEHOLDER) -> DataFrame:
    """Write one catalog snapshot per day of posts under ``root``; returns dated posts.

    When ``root`` already holds snapshots, the run goes on after the last post
    applied.  Further posts of the last written day complete its snapshot.
    Each photo is written once, beside the snapshots that show it.
    """
    dated = rollforward.arrival_days(keyed.dedupe(posts, "seq"), "submitted_at").cache()
    last = snapshots.last_applied(spark, root, "id", "last_seq")
    if last is None:
        todo = dated
        snapshots.keep_apart(rollforward.decided_photos(catalog, todo, placeholder), root, None)
        catalog = rollforward.name_photos(catalog)
    else:
        todo = dated.filter(F.col("seq") > F.lit(last[1]))
        snapshots.keep_apart(rollforward.decided_photos(catalog.limit(0), todo, placeholder), root, last[1])
        # Written again, so that the snapshot can be replaced while it is read.
        catalog = write_run(spark, snapshots.stored_rows(spark, root, "id").filter(F.col("day") == F.lit(last[0])).drop("day"),
                            "catalog_daily_rollforward", "base")
    versions = write_run(spark, rollforward.catalog_versions(catalog, todo, placeholder), "catalog_daily_rollforward", "versions")
    snapshots.write_snapshots(versions, todo, root, "id", "last_seq")
    remove_run(versions)
    return dated


def catalog_daily_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply form posts a day at a time; catalog size and post outcomes per day."""
    root = f"{new_run_dir(spark, 'catalog_daily_rollforward')}/snapshots"
    dated = rollforward_catalog(spark, stored_catalog(spark, data_dir), read_table(spark, data_dir, "book_edits"),
                                root)
    books = snapshots.stored_rows(spark, root, "id").groupBy("day").agg(F.count(F.lit(1)).alias("books"))
    checked = cat.edit_errors(dated)
    outcomes = checked.groupBy("day").agg(
        F.count(F.when(F.size("errors") == 0, 1)).alias("accepted"),
        F.count(F.when(F.size("errors") > 0, 1)).alias("rejected"))
    deletes = dated.filter(F.col("action") == "delete").groupBy("day").agg(F.count(F.lit(1)).alias("deletes"))
    days = dated.select("day").distinct()
    out = days.join(books, "day", "left").join(outcomes, "day", "left").join(deletes, "day", "left")
    return out.select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                               for c in ["books", "accepted", "rejected", "deletes"]])


def media_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads whose declared type differs from the type their bytes indicate.

    Intake trusts the declared type; this audit reads the first bytes of each
    non-empty upload (PNG, JPEG and GIF signatures) and lists every upload
    where the two disagree, including files no signature matches.
    """
    uploads = read_table(spark, data_dir, "book_edits").filter(F.octet_length("content") > 0)
    rows = uploads.select("seq", "book_id", F.col("content_type").alias("declared_type"),
                          media.sniffed_type("content").alias("sniffed_type"))
    return keyed.dedupe(rows.filter(~F.col("declared_type").eqNullSafe(F.col("sniffed_type"))))
