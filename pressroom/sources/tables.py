"""Explicit schemas of the raw tables and a reader for a folder of them.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading with a fixed schema keeps jobs independent of inference and lets
the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _TS, _B, _BIN = (T.StringType(), T.LongType(), T.TimestampType(),
                          T.BooleanType(), T.BinaryType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COMMENT = _schema(("message", _S), ("date", _S), ("name", _S))

SCHEMAS: dict[str, T.StructType] = {
    # image of the key/value store: users, records, books and counters
    "kv_store": _schema(("key", _S), ("value", _S)),
    # change log of the store in arrival order ``seq``
    "kv_changes": _schema(("seq", _L), ("ns", _S), ("key", _S), ("op", _S),
                          ("value", _S), ("ts", _TS)),
    # catalog seed files, one row per text line
    "catalog_lines": _schema(("line_id", _L), ("file_name", _S), ("line_no", _L),
                             ("line", _S)),
    # catalog form posts in arrival order ``seq``
    "book_edits": _schema(("seq", _L), ("book_id", _S), ("action", _S), ("name", _S),
                          ("publisher", _S), ("date_of_publication", _S),
                          ("description", _S), ("file_name", _S), ("content_type", _S),
                          ("content", _BIN), ("read_error", _B), ("submitted_at", _TS)),
    # comment threads: subscriptions and posts in arrival order ``seq``
    "topic_log": _schema(("seq", _L), ("topic", _S), ("kind", _S), ("subscriber_id", _S),
                         ("payload", COMMENT), ("ts", _TS)),
    # attempts to send a comment (its ``seq`` in the topic log) to a connection
    "comment_sends": _schema(("send_id", _L), ("comment_seq", _L), ("subscriber_id", _S),
                             ("failed", _B), ("sent_at", _TS)),
    # the broadcast socket: sessions and peer messages in order ``seq``
    "socket_log": _schema(("seq", _L), ("session_id", _S), ("kind", _S), ("text", _S),
                          ("ts", _TS)),
    # raw chat frames in arrival order ``msg_seq``
    "chat_inbox": _schema(("msg_seq", _L), ("received_at", _TS), ("body", _S)),
    # SMS messages to send
    "sms_requests": _schema(("transaction_id", _L), ("message", _S), ("sender", _S),
                            ("target", _S), ("requested_at", _TS)),
    # the SMS provider's answers, at most one per transaction
    "sms_answers": _schema(("transaction_id", _L), ("batch_id", _S),
                           ("message_ids", T.ArrayType(_S)), ("error_kind", _S),
                           ("answered_at", _TS)),
    # how each request is to be sent, known beforehand
    "sms_routes": _schema(("transaction_id", _L), ("country", _S), ("carrier", _S),
                          ("earlier_tries", _L)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet.

    Any other failure is raised: taking an unreadable history for an empty
    one would start a job over and lose what it had done.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
