"""Property test: replay equals the sequential model on generated logs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pressroom.operators import keyed
from tests import models

NS = ["user", "record", "book"]
KEYS = ["user-1", "user-01", "user-2", "record-0", "record-1", "book-7", "user-7"]

row = st.tuples(
    st.sampled_from(["put", "put", "delete", "append", "append", "truncate"]),
    st.sampled_from(KEYS),
    st.sampled_from(NS),
    st.text(alphabet="ab ", max_size=3),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ops=st.lists(row, min_size=1, max_size=25),
       counter=st.sampled_from([None, "0", "3", "x", "1000000000"]),
       width=st.sampled_from([1, 3, 1 << 20]),
       repeats=st.lists(st.integers(min_value=0, max_value=24), max_size=4))
def test_replay_equals_model(spark, ops, counter, width, repeats):
    log = []
    for i, (op, key, ns, value) in enumerate(ops):
        seq = i * 10 + 5
        if op in ("put", "delete"):
            log.append((seq, key.split("-")[0], key, op, value if op == "put" else None))
        else:
            log.append((seq, ns, None, op, value if op == "append" else None))
    log += [log[i] for i in repeats if i < len(log)]
    store = {"user-1": "s", "book-7": "b", "other": "o"}
    if counter is not None:
        store["user_nextval"] = counter
    want = models.replay(store, log)
    got = keyed.replay_changes(spark.createDataFrame(list(store.items()), "key string, value string"),
                               spark.createDataFrame(log, "seq bigint, ns string, key string, op string, value string"),
                               width=width).collect()
    assert {r["key"]: (r["value"], r["seq"]) for r in got} == want
