"""Key patches, anti-joins and lookups on small rows built here."""

from hypothesis import given, settings
from hypothesis import strategies as st

from martline.operators.relational import (
    distinct_rows,
    fill_by_key,
    lookup_join,
    new_rows,
    update_by_key,
    upsert_by_key,
)

BASE = [(1, "a"), (2, "b"), (3, "c"), (4, None)]
DELTA = [(2, "B"), (3, None), (4, "D"), (5, "E")]


def frame(spark, rows):
    return spark.createDataFrame(rows, "id long, label string")


def as_dict(df):
    return {r["id"]: r["label"] for r in df.collect()}


def test_upsert_daily_wins_and_nothing_is_deleted(spark):
    out = upsert_by_key(frame(spark, BASE), frame(spark, DELTA), ["id"])
    assert as_dict(out) == {1: "a", 2: "B", 3: "c", 4: "D", 5: "E"}


def test_update_adds_no_rows(spark):
    out = update_by_key(frame(spark, BASE), frame(spark, DELTA), ["id"])
    assert as_dict(out) == {1: "a", 2: "B", 3: "c", 4: "D"}


def test_fill_keeps_base_values(spark):
    out = fill_by_key(frame(spark, BASE), frame(spark, DELTA), ["id"])
    assert as_dict(out) == {1: "a", 2: "b", 3: "c", 4: "D", 5: "E"}


def test_empty_delta_leaves_base(spark):
    out = upsert_by_key(frame(spark, BASE), frame(spark, []), ["id"])
    assert as_dict(out) == dict(BASE)


def test_new_rows_keeps_null_keys_and_all_rows_of_a_new_key(spark):
    batch = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z"), (2, "w")], "k long, v string")
    target = spark.createDataFrame([(2,), (None,)], "k long")
    out = sorted(str((r["k"], r["v"])) for r in new_rows(batch, target, ["k"]).collect())
    assert out == sorted(str(t) for t in [(1, "x"), (1, "y"), (None, "z")])


def test_lookup_join_null_keys(spark):
    fact = spark.createDataFrame([(None, 1), (7, 2)], "k long, n long")
    dim = spark.createDataFrame([(None, "null-label"), (7, "seven"), (7, "again")], "id long, label string")
    plain = sorted(((r["n"], r["label"]) for r in lookup_join(fact, dim, "k", "id", ["label"]).collect()), key=str)
    assert plain == sorted([(1, None), (2, "seven"), (2, "again")], key=str)
    safe = lookup_join(fact, dim, "k", "id", ["label"], null_safe=True)
    assert {r["label"] for r in safe.where("n = 1").collect()} == {"null-label"}


def test_distinct_rows_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(None, "a"), (None, "a"), (1, "10"), (1, "10.0")], "k long, p string")
    assert distinct_rows(df).count() == 3


keys = st.integers(min_value=0, max_value=6)
labels = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))


@settings(max_examples=15, deadline=None)
@given(
    base=st.dictionaries(keys, labels, max_size=6),
    delta=st.dictionaries(keys, labels, max_size=6),
)
def test_upsert_equals_update_then_fill(spark, base, delta):
    b, d = frame(spark, list(base.items())), frame(spark, list(delta.items()))
    one_pass = as_dict(upsert_by_key(b, d, ["id"]))
    two_steps = as_dict(fill_by_key(update_by_key(b, d, ["id"]), d, ["id"]))
    expected = dict(base)
    for k, v in delta.items():
        if v is not None or k not in expected:
            expected[k] = v if v is not None else expected.get(k)
    assert one_pass == two_steps == expected


def test_bounded_broadcast_marks_only_small_tables(spark):
    from martline.operators.relational import bounded_broadcast

    fact = spark.range(0, 100).withColumnRenamed("id", "k")
    dim = spark.range(0, 50).withColumnRenamed("id", "k")

    def plan(d):
        return fact.join(d, "k")._jdf.queryExecution().optimizedPlan().toString()

    assert "broadcast" in plan(bounded_broadcast(dim, 50)).lower()
    assert "broadcast" not in plan(bounded_broadcast(dim, 49)).lower()
