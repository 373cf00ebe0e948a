"""Property test: the edit merge equals a sequential model of the photo rules."""

import base64

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pressroom.operators import catalog as cat
from tests import models

EDITS = ("seq bigint, book_id string, action string, name string, publisher string, date_of_publication string, "
         "description string, content_type string, content binary, read_error boolean")
CATALOG = ("id string, name string, publisher string, date_of_publication date, description string, "
           "photo string")

post = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.sampled_from(["save", "save", "save", "delete"]),
    st.booleans(),                                                  # valid name
    st.sampled_from([None, "image/png", "image/gif", "text/plain", "IMAGE/PNG"]),
    st.sampled_from([None, b"", b"\x89PNG", b"GIF8"]),
    st.booleans(),                                                  # read error
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(posts=st.lists(post, min_size=1, max_size=14),
       stored=st.dictionaries(st.sampled_from(["a", "b"]), st.sampled_from([None, "OLD"]), max_size=2))
def test_merge_equals_model(spark, posts, stored):
    rows, model_posts = [], []
    for i, (book, action, valid, ctype, content, err) in enumerate(posts):
        seq = 10 * i + 1
        if action == "delete":
            rows.append((seq, book, "delete", None, None, None, None, None, None, None))
            model_posts.append((seq, book, "delete", True, False, False, None))
            continue
        rows.append((seq, book, "save", "Valid name" if valid else "no", "p", "", "d", ctype, content, err))
        usable = content is not None and len(content) > 0 and ctype in ("image/png", "image/gif")
        data = base64.b64encode(content).decode() if usable else None
        model_posts.append((seq, book, "save", valid, usable, err, data))
    catalog = spark.createDataFrame([(i, "n", "p", None, "d", p) for i, p in stored.items()], CATALOG)
    merged, _ = cat.merge_edits(catalog, spark.createDataFrame(rows, EDITS), "NO_IMAGE")
    got = {r["id"]: (r["photo"], r["last_seq"]) for r in merged.collect()}
    assert got == models.merge_catalog(stored, model_posts, "NO_IMAGE")
