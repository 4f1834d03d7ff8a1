"""Exact expected values for inputs that are easy to get wrong. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions.numeric import exact_sum
from strata.functions.parsing import parse_iso_local_timestamp
from strata.plans import energy, trips
from strata.sources.csv_directory import normalise_header
from strata.sources.envelope import malformed_bodies, parse_event_envelope
from strata.streaming import energy as energy_stream


def test_time_text_with_a_trailing_line_break_is_not_a_time(spark):
    rows = spark.createDataFrame([("2024-01-02T03:04:05\n",), ("2024-01-02T03:04:05",)], "t string")
    assert [r[0] for r in rows.select(parse_iso_local_timestamp("t")).collect()] == [None, dt.datetime(2024, 1, 2, 3, 4, 5)]


def test_only_one_whole_json_object_is_decoded(spark):
    bodies = ['{"order_id":"A"}{"order_id":"B"}', '{"order_id":"A"} junk}', '{"order_id":"A"},{"order_id":"B"}', "", '{"quantity":1}',
              ' {"order_id":"C"} ', '{"order_id":"A"}]', '{"order_id":"A"}] junk', '{"order_id":"A"},{"__end":"1"}]', '{"order_id":"D","__end":"1"}']
    messages = spark.createDataFrame([(bytearray(b.encode()), dt.datetime(2024, 1, 1), "0", i, "0") for i, b in enumerate(bodies)],
                                     "body binary, enqueuedTime timestamp, offset string, sequenceNumber bigint, partition string")
    got = {r.sequence_number: r.order_id for r in parse_event_envelope(messages).collect()}
    assert got == {0: None, 1: None, 2: None, 3: None, 4: None, 5: "C", 6: None, 7: None, 8: None, 9: "D"}
    assert malformed_bodies(messages).first()[0] == 7


def test_cost_is_rounded_once_and_huge_readings_do_not_stop_the_job(spark):
    day = dt.datetime(2024, 1, 1)
    enriched = spark.createDataFrame([("c", 1.0, 0.12499999, day)], "customer_id string, kwh_reading double, rate_per_kwh double, reading_timestamp timestamp")
    for name in energy.DAILY_KEYS:
        if name not in (*enriched.columns, "reading_date"):
            enriched = enriched.withColumn(name, F.lit("x"))
    assert energy.daily_customer_usage(enriched).first().calculated_cost_daily == 0.12
    assert spark.createDataFrame([(1e15,), (1.5,), (1e30,)], "v double").select(exact_sum("v").cast("double")).first()[0] == 1e15 + 1.5


def test_header_names_stay_unique_and_keep_letters():
    assert normalise_header(["a", "a", "a_1", "Größe", "ID", "id"]) == ["a", "a_1", "a_1_1", "Größe", "ID", "id_1"]


def test_trips_of_any_year_reach_the_daily_summary(spark):
    fact = spark.createDataFrame(
        [(1, dt.date(y, 7, 1), 5.0, 1.0, 3.0, 0.5) for y in (2022, 2027)],
        "vendor_id int, pickup_date date, total_amount double, trip_distance double, trip_duration_minutes double, tip_amount double")
    got = trips.trip_daily_summary(trips.Star(fact)).collect()
    assert sorted((r.year, r.day_name, r.is_weekend) for r in got) == [(2022, "Friday", 0), (2027, "Thursday", 0)]


def test_readings_find_customers_and_plans_that_land_later(spark, scratch):
    def land(kind, name, text):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{scratch}/{name}-staged")
        jvm = spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(f"{scratch}/landing/{kind}")
        files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files.mkdirs(target)
        part = next(s.getPath() for s in files.listStatus(jvm.org.apache.hadoop.fs.Path(f"{scratch}/{name}-staged")) if s.getPath().getName().startswith("part-"))
        files.rename(part, jvm.org.apache.hadoop.fs.Path(f"{scratch}/landing/{kind}/{name}"))

    customers = ",".join(energy.CUSTOMER_SCHEMA.fieldNames())
    plans = ",".join(energy.PLAN_SCHEMA.fieldNames())
    land("readings", "r1.json", "\n".join('{"customer_id":"%s","kwh_reading":2.0,"timestamp":"2024-01-02T03:04:05"}' % c for c in ("A", "B")))
    land("customers", "c1.csv", f"{customers}\nA,Ann,Lee,a@x.org,1 Road,Town,TX,1,P")
    land("plans", "p1.csv", f"{plans}\nQ,Other,0.5,1/1/2024,12/31/2024")
    energy_stream.run_energy(spark, f"{scratch}/landing", f"{scratch}/lake")
    land("customers", "c2.csv", f"{customers}\nB,Bob,Ray,b@x.org,2 Road,Town,TX,1,P")
    land("plans", "p2.csv", f"{plans}\nP,Plain,0.25,1/1/2024,12/31/2024")
    energy_stream.run_energy(spark, f"{scratch}/landing", f"{scratch}/lake")
    got = energy_stream.gold_daily(spark, f"{scratch}/lake").collect()
    assert sorted((r.customer_id, r.plan_id, r.calculated_cost_daily) for r in got) == [("A", "P", 0.5), ("B", "P", 0.5)]
