"""Property tests: the column parsers agree with plain-Python readings of the same text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paddock.functions.parsing import is_strict_int32, lap_time_ms, strict_date

LAP = re.compile(r"([0-9]+):([0-5][0-9])\.([0-9]{3})")


def py_lap_ms(text):
    if text is None:
        return None
    m = LAP.fullmatch(text)
    if not m:
        return None
    return int(m.group(1)) * 60000 + int(m.group(2)) * 1000 + int(m.group(3))


def py_int32(text):
    return (text is not None and re.fullmatch(r"-?[0-9]+", text) is not None
            and -(2 ** 31) <= int(text) <= 2 ** 31 - 1)


def py_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


lap_texts = st.one_of(
    st.builds(lambda m, s, f: f"{m}:{s:02d}.{f:03d}", st.integers(0, 30), st.integers(0, 99), st.integers(0, 999)),
    st.text(alphabet="0123456789:.-\\N ", max_size=10), st.none())
int_texts = st.one_of(st.integers(-2 ** 33, 2 ** 33).map(str), st.text(alphabet="0123456789-+. ", max_size=12), st.none())
date_texts = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32)),
    st.text(alphabet="0123456789-", max_size=11), st.none())


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(lap_texts, int_texts, date_texts), min_size=1, max_size=60))
def test_parsers_agree_with_python(spark, rows):
    df = spark.createDataFrame(rows, "lap string, n string, d string")
    got = df.select(lap_time_ms("lap"), is_strict_int32("n"), strict_date("d")).collect()
    for (lap, n, d), r in zip(rows, got):
        assert r[0] == py_lap_ms(lap)
        assert bool(r[1]) == py_int32(n)
        assert r[2] == py_date(d)
