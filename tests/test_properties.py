"""Properties checked against brute-force Python versions on generated lines."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martline.functions import ascii_upper, select_fields
from martline.operators.positional import zip_by_position
from martline.operators.relational import upsert_by_key

# Generated lines mix separators, blanks, CR and non-ASCII letters.
line_text = st.text(alphabet=list("ab,\t \rü1"), max_size=24)


def cut(line: str, sep: str, first: int, last: int) -> str:
    """What the ``cut`` tool prints for one line."""
    if sep not in line:
        return line
    return sep.join(line.split(sep)[first - 1 : last])


@settings(max_examples=25, deadline=None)
@given(
    lines=st.lists(line_text, min_size=1, max_size=12),
    sep=st.sampled_from([",", "\t", " "]),
    first=st.integers(min_value=1, max_value=6),
    width=st.integers(min_value=0, max_value=4),
)
def test_select_fields_matches_cut(spark, lines, sep, first, width):
    last = first + width
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(select_fields(F.col("v"), sep, first, last)).collect()]
    assert got == [cut(v, sep, first, last) for v in lines]


@settings(max_examples=15, deadline=None)
@given(parts=st.lists(st.lists(line_text.filter(lambda s: "\n" not in s), max_size=6), min_size=1, max_size=3))
def test_zip_by_position_matches_paste(spark, parts):
    frames = [
        spark.createDataFrame([("k", n + 1, v) for n, v in enumerate(p)], "key string, line_no long, text string")
        for p in parts
    ]
    got = {r["line_no"]: r["line"] for r in zip_by_position(frames, keys=["key"]).collect()}
    longest = max(len(p) for p in parts)
    want = {n + 1: ",".join(p[n] if n < len(p) else "" for p in parts) for n in range(longest)}
    assert got == want


@settings(max_examples=15, deadline=None)
@given(text=st.text(max_size=20))
def test_ascii_upper_changes_only_ascii_letters(spark, text):
    got = spark.createDataFrame([(text,)], "v string").select(ascii_upper("v")).first()[0]
    assert got == "".join(c.upper() if "a" <= c <= "z" else c for c in text)


@settings(max_examples=10, deadline=None)
@given(
    base=st.dictionaries(st.integers(0, 5), st.one_of(st.none(), st.sampled_from("xyz")), max_size=5),
    delta=st.dictionaries(st.integers(0, 5), st.one_of(st.none(), st.sampled_from("XYZ")), max_size=5),
)
def test_upsert_is_idempotent(spark, base, delta):
    schema = "id long, label string"
    b, d = spark.createDataFrame(list(base.items()), schema), spark.createDataFrame(list(delta.items()), schema)
    once = upsert_by_key(b, d, ["id"])
    twice = upsert_by_key(once, d, ["id"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
