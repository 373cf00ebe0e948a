"""Subscriptions and message delivery over ordered logs.

A connection is live on a topic between an opening event (a subscribe
while not live) and a closing event (a leave while live); repeated
subscribes and leaves of a connection that is not live change nothing.
Whether a connection is live before an event depends only on the kind of
its previous event, so spans come from one bucketed "previous row" scan
per (topic, connection) instead of a sequential state machine.

Delivery is an interval join: a message with order ``seq`` reaches every
span with ``start_seq < seq`` and ``seq < end_seq`` (or no end).  Counting
deliveries never needs the join: the number of live connections at a
message is a running sum of +1 at opens and -1 at closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.operators.joins import join_on
from pressroom.operators.ordered import DEFAULT_WIDTH, bucket_scan, previous_in_group, running_sum

# Deliveries expected of one bucket of the interval join.  Spans are copied
# once per bucket they overlap, so larger buckets mean fewer copies but
# larger tasks.
DELIVERIES_PER_BUCKET = 5_000_000


def annotate_controls(controls: DataFrame, by: list[str], opens: list[str],
                      closes: list[str], width: int = DEFAULT_WIDTH) -> DataFrame:
    """Mark each control event (one row per seq) with the state it found.

    Adds ``was_live`` (the connection was live just before), ``opens_span``,
    ``closes_span`` and ``ever_opened`` (an opening kind came before), all
    from one bucketed scan per connection.
    """
    ev = (controls.withColumn("_is_open", F.col("kind").isin(*opens))
          .withColumn("_is_close", F.col("kind").isin(*closes))
          .withColumn("_open_kind_seq", F.when(F.col("_is_open"), F.col("seq"))))
    ev = bucket_scan(ev, by, "seq", prev={"_p_open": "_is_open"},
                     max_before={"_prior_open": "_open_kind_seq"}, width=width)
    return (ev.withColumn("was_live", F.coalesce(F.col("_p_open"), F.lit(False)))
            .withColumn("opens_span", F.col("_is_open") & ~F.col("was_live"))
            .withColumn("closes_span", F.col("_is_close") & F.col("was_live"))
            .withColumn("ever_opened", F.col("_prior_open").isNotNull())
            .drop("_is_open", "_is_close", "_p_open", "_open_kind_seq", "_prior_open"))


def live_since(annotated: DataFrame, by: list[str], width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``live_since``: start of the span an event falls in, null when not live."""
    ev = annotated.withColumn("_open_seq", F.when(F.col("opens_span"), F.col("seq")))
    ev = bucket_scan(ev, by, "seq", max_before={"live_since": "_open_seq"}, width=width)
    return ev.withColumn("live_since", F.when(F.col("was_live"), F.col("live_since"))).drop("_open_seq")


def spans(annotated: DataFrame, by: list[str], end_kind: bool = False,
          width: int = DEFAULT_WIDTH) -> DataFrame:
    """Spans ``by..., start_seq, end_seq`` (and ``end_kind``) from annotated controls."""
    edges = annotated.filter(F.col("opens_span") | F.col("closes_span"))
    # Opens and closes alternate within a group, so the close of a span is
    # the edge right after its open: the previous edge in reversed order.
    edges = edges.withColumn("_rev", -F.col("seq"))
    nxt = previous_in_group(edges, by, "_rev", ["seq", "kind"], prefix="n_", width=width)
    out = nxt.filter("opens_span").select(*by, F.col("seq").alias("start_seq"),
                                          F.col("n_seq").alias("end_seq"), F.col("n_kind").alias("end_kind"))
    return out if end_kind else out.drop("end_kind")


def live_counts(events: DataFrame, by: list[str], width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``live``: connections live at each row, from ``opens_span``/``closes_span``."""
    delta = (F.when(F.col("opens_span"), 1).when(F.col("closes_span"), -1).otherwise(0))
    return running_sum(events.withColumn("_delta", delta), by, "seq", "_delta", "live",
                       width=width).drop("_delta")


def fan_out(messages: DataFrame, span_rows: DataFrame, by: list[str],
            deliveries_per_bucket: int = DELIVERIES_PER_BUCKET) -> DataFrame:
    """One row per (message, span) with ``start_seq < seq < end_seq``.

    ``messages`` carry ``seq`` and the ``by`` columns; ``span_rows`` carry
    ``by``, ``start_seq``, ``end_seq``.  Each group (topic) is cut into
    buckets of consecutive ``seq``; a span is copied to every bucket of its
    group it overlaps (open spans up to the group's last message) and the
    join is on the group plus the bucket.  The number of buckets follows from
    the deliveries to expect: messages times the spans live on average.  Where
    more spans than ``deliveries_per_bucket`` are live at once, they are dealt
    over several parts and each message goes to all of them.
    """
    keys = by or ["_all"]
    m = messages if by else messages.withColumn("_all", F.lit(0))
    s = span_rows if by else span_rows.withColumn("_all", F.lit(0))
    per_group = m.groupBy(*keys).agg(F.min("seq").alias("_lo"), F.max("seq").alias("_hi"),
                                     F.count(F.lit(1)).alias("_n"))
    room = F.col("end_seq").isNull() | (F.col("end_seq") - F.col("start_seq") > 1)
    reached = (join_on(s.filter(room), per_group, keys)
               .withColumn("_from", F.greatest(F.col("start_seq") + 1, "_lo"))
               .withColumn("_to", F.least(F.coalesce(F.col("end_seq") - 1, "_hi"), "_hi")).filter("_from <= _to"))
    length = F.col("_hi") - F.col("_lo") + 1
    live = F.sum(F.col("_to") - F.col("_from") + 1) / F.first(length)
    stats = reached.groupBy(*keys, "_lo", "_hi", "_n").agg(live.alias("_live"))
    stats = stats.withColumn("_parts", F.ceil(F.col("_live") / deliveries_per_bucket))
    buckets = F.ceil(F.col("_n") * F.col("_live") / F.col("_parts") / deliveries_per_bucket)
    stats = stats.select(*keys, "_lo", "_hi", "_parts", F.ceil(length / buckets).alias("_w"))

    def bucket(c):
        return F.floor((c - F.col("_lo")) / F.col("_w"))

    m = join_on(m, stats, keys).withColumn("_b", bucket(F.col("seq")))
    m = m.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).drop("_lo", "_hi", "_w", "_parts")
    s = (join_on(s.filter(room), stats, keys)
         .filter(F.col("end_seq").isNull() | (F.col("end_seq") - 1 >= F.col("_lo")))
         .filter(F.col("start_seq") + 1 <= F.col("_hi")))
    first = F.greatest(bucket(F.col("start_seq") + 1), F.lit(0))
    last = F.least(bucket(F.coalesce(F.col("end_seq") - 1, F.col("_hi"))), bucket(F.col("_hi")))
    s = s.withColumn("_part", F.pmod(F.xxhash64("start_seq"), "_parts"))
    s = s.withColumn("_b", F.explode(F.sequence(first, last))).drop("_lo", "_hi", "_w", "_parts")
    m, s = m.alias("_m"), s.alias("_s")

    def mc(c):
        return F.col(f"_m.`{c}`")

    def sc(c):
        return F.col(f"_s.`{c}`")

    cond = [mc(c).eqNullSafe(sc(c)) for c in keys] + [mc("_b") == sc("_b"), mc("_part") == sc("_part"), sc("start_seq") < mc("seq"),
                                                      sc("end_seq").isNull() | (mc("seq") < sc("end_seq"))]
    joined = m.join(s, cond)
    span_cols = [c for c in span_rows.columns if c not in by]
    return joined.select(*[mc(c) for c in messages.columns], *[sc(c) for c in span_cols])


def audit(due: DataFrame, attempts: DataFrame, by: list[str]) -> DataFrame:
    """Deliveries that were due against the attempts logged, one row for each ``by`` found in either.

    ``due`` has distinct ``by``; ``attempts`` has ``by``, ``send_id`` and
    ``failed``, and copies of a ``send_id`` count once.  Adds ``attempts``
    and ``outcome``: ``stray`` (not due), ``missed`` (no attempt),
    ``delivered`` (one got through) or ``failed``.  Columns of ``due`` are null for strays.
    """
    made = attempts.groupBy(*by).agg(F.count_distinct("send_id").alias("attempts"), F.bool_or(~F.col("failed")).alias("_through"))
    both = join_on(due.withColumn("_due", F.lit(True)), made, by, "full_outer")
    outcome = (F.when(F.col("_due").isNull(), "stray").when(F.col("attempts").isNull(), "missed")
               .when(F.col("_through"), "delivered").otherwise("failed"))
    return both.select(*due.columns, F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), outcome.alias("outcome"))
