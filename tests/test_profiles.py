"""The field profile of JSON bodies."""

import os

from pressroom.operators.profiles import body_fields, field_profile
from pressroom.plans import kv


def test_types_repeats_and_what_is_no_body(spark):
    bodies = ['{"a": 1, "a": "four", "b": {"c": 1, "c": 2}}', '{"a":"\\u00e9\\ud83d\\ude00", "A": 1.0, "n": 1e2}', "{}", '{"a": null, "b": [1], "t": true}',
              '{"n": ' + "9" * 5000 + "}", '{"a": 1} junk', "[1]", '"text"', "", None, '{"a": NaN}', '{"\\u0061": "x", "s": "\\ud800"}']
    rows = spark.createDataFrame([(b,) for b in bodies], "value string").select(body_fields("value").alias("fields"))
    found = {(r.field, r.type): (r.users, round(r.share * 6, 9), r.max_length) for r in field_profile(rows).collect()}
    assert found == {("a", "string"): (3, 3, 4), ("a", "null"): (1, 1, None), ("b", "object"): (1, 1, None), ("b", "array"): (1, 1, None),
                     ("A", "number"): (1, 1, None), ("n", "number"): (1, 1, None), ("n", "integer"): (1, 1, None),
                     ("t", "boolean"): (1, 1, None), ("s", "string"): (1, 1, 1)}
    assert field_profile(rows.filter("fields IS NULL")).count() == 0


def test_profile_of_the_current_users(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    rows = kv.user_field_profile(spark, data).collect()
    assert rows and all(0 < r.share <= 1 and (r.max_length is not None) == (r.type == "string") for r in rows)
