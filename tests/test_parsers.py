"""The tolerant parsers against plain-Python reference parsers on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.functions.parsing import parse_iso_local_timestamp, parse_month_day_year, parse_trip_time

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


def one_or_two(lo, hi):
    return st.tuples(st.integers(lo, hi), st.booleans()).map(lambda t: f"{t[0]:02d}" if t[1] else str(t[0]))


iso_text = st.one_of(
    st.builds(lambda y, mo, d, sep, h, mi, s, frac, z: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{z}",
              st.integers(1900, 2100).map(str), two(0, 13), two(0, 32), st.sampled_from(["T", " ", "  ", "t"]),
              two(0, 25), two(0, 61), two(0, 61),
              st.sampled_from(["", ".1", ".123456", ".1234567", ".", ".12a"]), st.sampled_from(["", "Z", "ZZ", "+01:00"])),
    st.text(max_size=12))

trip_text = st.one_of(
    st.builds(lambda m, d, y, h, mi: f"{m}/{d}/{y} {h}:{mi}", one_or_two(0, 13), one_or_two(0, 32), two(0, 99),
              one_or_two(0, 25), two(0, 61)),
    st.builds(lambda m, d, y, h, mi, s, ap: f"{m}/{d}/{y} {h}:{mi}:{s} {ap}", two(0, 13), two(0, 32),
              st.integers(1990, 2100).map(str), two(0, 13), two(0, 61), two(0, 61), st.sampled_from(["AM", "PM", "am"])),
    st.text(max_size=12))

mdy_text = st.one_of(
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", one_or_two(0, 13), one_or_two(0, 32),
              st.sampled_from(["2024", "1999", "24", "02024"])),
    st.text(max_size=10))


def ref_iso(s):
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?Z?", s, re.ASCII)
    if not m:
        return None
    y, mo, d, h, mi, se, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def ref_trip(s):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})", s, re.ASCII)
    try:
        if m:
            mo, d, y, h, mi = map(int, m.groups())
            return dt.datetime(2000 + y, mo, d, h, mi)
        m = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) (AM|PM)", s, re.ASCII)
        if m:
            mo, d, y, h, mi, se = map(int, m.groups()[:6])
            if not 1 <= h <= 12:
                return None
            h = h % 12 + (12 if m.group(7) == "PM" else 0)
            return dt.datetime(y, mo, d, h, mi, se)
    except ValueError:
        return None
    return None


def ref_mdy(s):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", s, re.ASCII)
    if not m:
        return None
    try:
        mo, d, y = map(int, m.groups())
        return dt.date(y, mo, d)
    except ValueError:
        return None


def _check(spark, texts, parser, reference):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.v for r in df.select(parser("s").alias("v")).collect()]
    assert got == [reference(t) for t in texts], [(t, g, reference(t)) for t, g in zip(texts, got)
                                                  if g != reference(t)][:5]


@SETTINGS
@given(st.lists(iso_text, min_size=50, max_size=80))
def test_iso_parser(spark, texts):
    _check(spark, texts, parse_iso_local_timestamp, ref_iso)


@SETTINGS
@given(st.lists(trip_text, min_size=50, max_size=80))
def test_trip_parser(spark, texts):
    _check(spark, texts, parse_trip_time, ref_trip)


@SETTINGS
@given(st.lists(mdy_text, min_size=50, max_size=80))
def test_month_day_year_parser(spark, texts):
    _check(spark, texts, parse_month_day_year, ref_mdy)
