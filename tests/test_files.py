"""CSV readers and time parsing, on small made-up files written to fresh folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sensorlake.functions.time import check_bounds, parse_timestamp, report_bound
from sensorlake.sources.files import (load_coefficients, load_factory_constants, read_airbox_csv,
                                      read_calibrated_csv, read_measures_csv)


def _file(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="files-")
    path = os.path.join(folder, "data.csv")
    with open(path, "w") as f:
        f.write(text)
    return path


def test_measures_dump(spark):
    # made-up dump lines: one reading, one startup message, one empty message
    path = _file(
        "id,srv_ts,topic,rssi,temp,pm10,pm25,no2a,no2b,humidity,message\n"
        "101,2016-06-02 10:00:01+02,sensor/101/data,-70,21.5,3,4,1200,1100,55,\n"
        "101,2016-06-02 10:01:02.5+02,sensor/101/data,,,,,,,,Sensor startup\n"
        "102,2016-06-02T08:02:00Z,sensor/102/data,-60,20,,,,,,\n")
    rows = {r.srv_ts: r for r in read_measures_csv(spark, path).collect()}
    r = rows[dt.datetime(2016, 6, 2, 8, 0, 1)]
    assert (r.id, r.rssi, r.temp, r.no2b, r.message) == (101, -70, 21.5, 1100.0, None)
    assert rows[dt.datetime(2016, 6, 2, 8, 1, 2, 500000)].message == "Sensor startup"
    assert rows[dt.datetime(2016, 6, 2, 8, 2)].id == 102


def test_measures_dump_rejects_a_bad_time(spark):
    path = _file("id,srv_ts,topic,rssi,temp,pm10,pm25,no2a,no2b,humidity,message\n"
                 "101,yesterday,sensor/101/data,-70,21.5,3,4,1200,1100,55,\n")
    with pytest.raises(Exception):
        read_measures_csv(spark, path).collect()


def test_coefficients_and_factory_constants(spark):
    coeffs = "id,sensorname," + ",".join(f"c{i}" for i in range(15)) + "\n"
    coeffs += "101, Kit 101 ,1.5," + ",".join([""] * 14) + "\n"
    got = load_coefficients(spark, _file(coeffs)).first()
    assert got.no2_offset == 1.5 and got.pm25_rh_coeff == 0.0 and got.sensorname == " Kit 101 "
    factory = ("Kit,id,ISB_serial_num,WE_zero_Electro,WE_zero_total,Aux_zero_Electro,Aux_zero_total,"
               "WE_sens_Electro,WE_sens_total\n7,101,900000001,210.5,211,198,201.25,-300,-250\n")
    f = load_factory_constants(spark, _file(factory)).first()
    assert (f.id, f.we_zero_total, f.aux_zero_total, f.we_sens_total) == (101, 211.0, 201.25, -250.0)


def test_airbox_file_with_repeated_names(spark):
    path = _file("Time,NO2,PM1,PM2.5,PM10,NO2,PM1,PM2.5,PM10\n"
                 "2016-06-02 10:00:00,20,1,2,3,30,4,5,\n")
    got = {(r.series, r.pollutant): r.value for r in read_airbox_csv(spark, path, ("north", "south")).collect()}
    assert got[("north", "no2")] == 20.0 and got[("south", "no2")] == 30.0
    assert got[("south", "pm10")] is None and len(got) == 8


def test_calibrated_file_names_provider_and_device(spark):
    path = _file("tm,north,north_kerb,south_b7,west_5001\n2016-06-02 10:00:00,20,21,,19.5\n")
    got = {r.series: (r.provider, r.device, r.value) for r in read_calibrated_csv(spark, path).collect()}
    assert got == {"north": ("north", None, 20.0), "north_kerb": ("north", "kerb", 21.0),
                   "south_b7": ("south", "b7", None), "west_5001": ("west", "5001", 19.5)}


@pytest.mark.parametrize("text, whole, expected", [
    ("2016-06-02 10:00:00+02", False, dt.datetime(2016, 6, 2, 8)),
    ("2016-06-02 10:00:00.75+0200", True, dt.datetime(2016, 6, 2, 8)),
    ("2016-06-02T08:00:00Z", False, dt.datetime(2016, 6, 2, 8)),
    ("not a time", False, None),
])
def test_parse_timestamp(spark, text, whole, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_timestamp(F.col("t"), whole).alias("v")).first().v == expected


def test_report_bounds_in_local_time(spark):
    df = spark.createDataFrame([("02-06-2016", "10-06-2016"), ("27-03-2016", "27-03-2016"),
                                ("02-06-2016 06:30", "02-06-2016 08:00")], "s string, e string")
    got = [(r.s, r.e) for r in df.select(report_bound(F.col("s"), False).alias("s"),
                                         report_bound(F.col("e"), True).alias("e")).collect()]
    # summer time (UTC+2); the 27 March 2016 change makes that day 23 hours long
    assert got[0] == (dt.datetime(2016, 6, 1, 22), dt.datetime(2016, 6, 10, 21, 59, 59))
    assert got[1] == (dt.datetime(2016, 3, 26, 23), dt.datetime(2016, 3, 27, 21, 59, 59))
    assert got[2] == (dt.datetime(2016, 6, 2, 4, 30), dt.datetime(2016, 6, 2, 6))
    bad = spark.createDataFrame([(dt.datetime(2016, 6, 2), dt.datetime(2016, 6, 1))], "s timestamp, e timestamp")
    with pytest.raises(Exception):
        bad.select(check_bounds(F.col("s"), F.col("e"))).collect()
