"""Jobs over the comment threads (topic log) and the broadcast socket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.functions.columns import utc_day
from pressroom.operators import delivery, keyed
from pressroom.operators.ordered import running_sum
from pressroom.plans.common import write_run
from pressroom.sources import read_table

BY = ["topic", "subscriber_id"]
SESSION = ["session_id"]


def topic_log(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """The topic log's rows of these kinds (all by default) with redelivered copies removed."""
    log = read_table(spark, data_dir, "topic_log")
    return keyed.dedupe(log.filter(F.col("kind").isin(*kinds)) if kinds else log, "seq")


def annotated_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "topic_log").filter(F.col("kind").isin("subscribe", "leave"))
    controls = keyed.dedupe(log.select(*BY, "seq", "kind"), "seq")
    return delivery.annotate_controls(controls, BY, ["subscribe"], ["leave"])


def topic_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.spans(annotated_controls(spark, data_dir), BY)


def publishes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The published comments, each once, with these columns (all by default)."""
    if not columns:
        return topic_log(spark, data_dir, "publish")
    return keyed.dedupe(read_table(spark, data_dir, "topic_log").filter(F.col("kind") == "publish").select(*columns), "seq")


def subscription_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans during which each connection was live on a topic."""
    return topic_spans(spark, data_dir).select("topic", "subscriber_id", "start_seq", "end_seq")


def fan_out_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = publishes(spark, data_dir).select("seq", "topic", "payload")
    spans = write_run(spark, topic_spans(spark, data_dir), "comment_fan_out", "spans")  # read twice
    d = delivery.fan_out(msgs, spans, ["topic"])
    return d.select("seq", "topic", "subscriber_id", F.col("payload.message").alias("message"),
                    F.col("payload.date").alias("date"), F.col("payload.name").alias("name"))


def comment_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published comment delivered to each connection live on its topic (written)."""
    return write_run(spark, fan_out_rows(spark, data_dir), "comment_fan_out", "deliveries")


def comment_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment deliveries that were due against the sends logged: delivered, failed, missed or stray.

    The topic of a stray send is looked up by its comment, null if there is none.
    """
    messages = publishes(spark, data_dir, "seq", "topic")
    spans = write_run(spark, topic_spans(spark, data_dir), "comment_delivery_audit", "spans")  # read twice
    due = delivery.fan_out(messages, spans, ["topic"]).select("seq", "subscriber_id", "topic")
    sends = read_table(spark, data_dir, "comment_sends").withColumnRenamed("comment_seq", "seq")
    found = write_run(spark, delivery.audit(due, sends, ["seq", "subscriber_id"]), "comment_delivery_audit", "audit")
    stray = F.col("outcome") == "stray"
    named = found.filter(stray).drop("topic").join(messages, "seq", "left")
    return found.filter(~stray).unionByName(named).select("seq", "subscriber_id", "topic", "attempts", "outcome")


def comment_delivery_latency(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per topic the seconds from a comment to each attempt to send it: approximate quantiles and the exact greatest."""
    sends = keyed.dedupe(read_table(spark, data_dir, "comment_sends").select("send_id", "comment_seq", "sent_at"), "send_id")
    comments = publishes(spark, data_dir, "seq", "topic", "ts")
    delay = (F.unix_micros("sent_at") - F.unix_micros("ts")) / 1_000_000
    delays = sends.join(comments, F.col("comment_seq") == F.col("seq")).select("topic", delay.alias("delay"))
    found = delays.groupBy("topic").agg(F.count("*").alias("attempts"), F.max("delay").alias("max_delay"),
                                        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return found.select("topic", "attempts", *[F.get("_q", i).alias(p) for i, p in enumerate(["p50", "p90", "p99"])], "max_delay")


def _live_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic-log row with ``live``, the connections live on its topic after it.

    Control rows carry ``opens_span``/``closes_span``; publishes carry
    ``_pub`` and their message.
    """
    ann = annotated_controls(spark, data_dir).select("topic", "seq", "opens_span", "closes_span")
    pubs = publishes(spark, data_dir).select(
        "topic", "seq", F.lit(False).alias("opens_span"), F.lit(False).alias("closes_span"),
        F.lit(True).alias("_pub"), F.col("payload.message").alias("message"))
    events = ann.withColumn("_pub", F.lit(False)).withColumn("message", F.lit(None).cast("string"))
    return delivery.live_counts(events.unionByName(pubs), ["topic"])


def _live_at_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes with ``live``: connections live on the topic at that moment."""
    return _live_counted(spark, data_dir).filter("_pub").select("topic", "seq", "message", "live")


def comment_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: comments, deliveries, comments that reached nobody, spans.

    One pass: the live count at each publish is its number of deliveries,
    and every span starts at exactly one opening event.
    """
    counted = _live_counted(spark, data_dir)
    pub = F.col("_pub")
    return counted.groupBy("topic").agg(
        F.count(F.when(pub, 1)).alias("publishes"),
        F.coalesce(F.sum(F.when(pub, F.col("live"))), F.lit(0)).cast("long").alias("deliveries"),
        F.count(F.when(pub & (F.col("live") == 0), 1)).alias("undelivered"),
        F.count(F.when(F.col("opens_span"), 1)).alias("subscriptions"))


def undelivered_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments published while nobody listened on their topic."""
    return _live_at_publish(spark, data_dir).filter(F.col("live") == 0).select("seq", "topic", "message")


def subscriber_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection and topic: spans, comments sent, still live at the end.

    A span receives the publishes of its topic between its two ends, so with
    a running count of publishes read at every open and close, the
    connection's deliveries are the counts at its closes minus those at its
    opens, plus the topic's total for a span still open.  Opens and closes
    alternate, so no pairing of the two is needed.
    """
    edges = annotated_controls(spark, data_dir).filter(F.col("opens_span") | F.col("closes_span"))
    pubs = publishes(spark, data_dir).select("topic", "seq")
    events = (edges.select("topic", "subscriber_id", "seq", "opens_span", "closes_span", F.lit(0).alias("_p"))
              .unionByName(pubs.select("topic", F.lit(None).cast("string").alias("subscriber_id"), "seq",
                                       F.lit(False).alias("opens_span"), F.lit(False).alias("closes_span"),
                                       F.lit(1).alias("_p"))))
    counted = running_sum(events, ["topic"], "seq", "_p", "pubs_before", inclusive=False)
    per_conn = counted.filter(F.col("_p") == 0).groupBy(*BY).agg(
        F.count(F.when(F.col("opens_span"), 1)).alias("spans"),
        F.count(F.when(F.col("closes_span"), 1)).alias("_closes"),
        F.sum(F.when(F.col("opens_span"), F.col("pubs_before"))).alias("_at_opens"),
        F.coalesce(F.sum(F.when(F.col("closes_span"), F.col("pubs_before"))), F.lit(0)).alias("_at_closes"))
    totals = pubs.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    live = F.col("spans") > F.col("_closes")
    sent = F.col("_at_closes") - F.col("_at_opens") + F.when(live, F.coalesce(F.col("_total"), F.lit(0))).otherwise(0)
    return (per_conn.join(totals, "topic", "left")
            .select(*BY, "spans", sent.cast("long").alias("deliveries"), live.alias("live_at_end")))


def live_subscribers_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections still subscribed after the whole log."""
    return (topic_spans(spark, data_dir).filter(F.col("end_seq").isNull())
            .select("topic", "subscriber_id", F.col("start_seq").alias("since_seq")))


def repeat_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribes from connections already live on the topic."""
    ann = delivery.live_since(annotated_controls(spark, data_dir), BY)
    return (ann.filter((F.col("kind") == "subscribe") & F.col("was_live"))
            .select("seq", "topic", "subscriber_id", F.col("live_since").alias("live_since_seq")))


def orphan_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaves of connections not live on the topic at that moment."""
    ann = annotated_controls(spark, data_dir)
    return (ann.filter((F.col("kind") == "leave") & ~F.col("was_live"))
            .select("seq", "topic", "subscriber_id", F.col("ever_opened").alias("ever_subscribed")))


def comment_topic_top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` topics with most published comments."""
    counts = publishes(spark, data_dir).groupBy("topic").agg(F.count(F.lit(1)).alias("publishes"))
    top = counts.orderBy(F.col("publishes").desc(), F.col("topic").asc()).limit(k)
    w = Window.orderBy(F.col("publishes").desc(), F.col("topic").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "topic", "publishes")


def comment_length_quantiles_approx(spark: SparkSession, data_dir: str,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of comment length per topic."""
    rows = (publishes(spark, data_dir).filter(F.col("payload.message").isNotNull())
            .select("topic", F.char_length("payload.message").alias("len")))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    per = rows.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select("topic", "n", *[F.get("_q", i).cast("int").alias(n)
                                      for i, n in enumerate(["p50", "p90", "p99"])])


def topic_distinct_subscribers_approx(spark: SparkSession, data_dir: str,
                                      rsd: float = 0.01) -> DataFrame:
    """Estimated distinct connections subscribing per topic and UTC day."""
    subs = read_table(spark, data_dir, "topic_log").filter(F.col("kind") == "subscribe")
    return (subs.groupBy("topic", utc_day("ts").alias("day"))
            .agg(F.approx_count_distinct("subscriber_id", rsd).cast("long").alias("subscribers_est")))


def _socket(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "socket_log")


def socket_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    # Only these kinds change a session; anything else is ignored.
    controls = (_socket(spark, data_dir).filter(F.col("kind").isin("open", "close", "error"))
                .select("session_id", "seq", "kind"))
    ann = delivery.annotate_controls(controls, SESSION, ["open"], ["close", "error"])
    return delivery.spans(ann, SESSION, end_kind=True)


def socket_session_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session spans of the broadcast socket with the messages each received.

    Messages per span come from a running count of messages read at the
    span's ends; the spans (one row per session life, few next to the
    messages) are cached since they are read three times.
    """
    spans = socket_spans(spark, data_dir).cache()
    log = _socket(spark, data_dir)
    msgs = log.filter(F.col("kind") == "message").select("seq", F.lit(1).alias("_m"))
    marks = (spans.select(F.col("start_seq").alias("seq"), F.lit(0).alias("_m"))
             .unionByName(spans.filter(F.col("end_seq").isNotNull())
                          .select(F.col("end_seq").alias("seq"), F.lit(0).alias("_m"))))
    everything = msgs.unionByName(marks).withColumn("_all", F.lit(0))
    counted = (running_sum(everything, ["_all"], "seq", "_m", "_before", inclusive=False)
               .filter(F.col("_m") == 0).select("seq", "_before").distinct())
    total = msgs.count()
    at = counted.withColumnRenamed("seq", "_s")
    out = (spans.join(at.withColumnRenamed("_before", "_at_open"), F.col("_s") == F.col("start_seq"))
           .drop("_s")
           .join(at.withColumnRenamed("_before", "_at_end"), F.col("_s") == F.col("end_seq"), "left")
           .drop("_s"))
    messages = F.coalesce(F.col("_at_end"), F.lit(total)) - F.col("_at_open")
    return out.select("session_id", F.col("start_seq").alias("open_seq"), "end_seq", "end_kind",
                      messages.cast("long").alias("messages"))


def socket_broadcast_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each peer message delivered to every session open at that moment (written)."""
    msgs = _socket(spark, data_dir).filter(F.col("kind") == "message").select("seq", "text")
    spans = socket_spans(spark, data_dir).select("session_id", "start_seq", "end_seq")
    spans = write_run(spark, spans, "socket_broadcast_fan_out", "spans")  # read twice
    d = delivery.fan_out(msgs, spans, [])
    return write_run(spark, d.select("seq", "session_id", "text"), "socket_broadcast_fan_out", "deliveries")


def topic_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most connections live at once on each topic, and when the peak was first reached.

    The live count after each subscribe or leave is a running sum of +1 at
    span opens and -1 at closes; the peak is its maximum, which sizes the
    largest fan-out a single comment of the topic can cause.
    """
    edges = (annotated_controls(spark, data_dir).filter(F.col("opens_span") | F.col("closes_span"))
             .select("topic", "seq", "opens_span", "closes_span"))
    live = delivery.live_counts(edges, ["topic"])
    best = F.min(F.struct((-F.col("live")).alias("neg"), F.col("seq").alias("seq")))
    return (live.groupBy("topic").agg(best.alias("_b"), F.count(F.when(F.col("opens_span"), 1)).alias("spans"))
            .select("topic", (-F.col("_b.neg")).cast("long").alias("peak_live"),
                    F.col("_b.seq").alias("first_peak_seq"), "spans"))
