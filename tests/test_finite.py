"""Infinite readings and malformed numbers."""

from motionlab.functions.logs import parse_float


def test_suffixes_and_hexadecimal_numbers_are_malformed(spark):
    texts = ["1.5f", "2d", "0x1p3", "1.5", " 2 ", "-3e2", "inf", "Infinity", "abc", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.v for r in rows.select("t", parse_float(rows.t).alias("v")).collect()}
    assert got == {"1.5f": None, "2d": None, "0x1p3": None, "1.5": 1.5, " 2 ": 2.0, "-3e2": -300.0,
                   "inf": float("inf"), "Infinity": float("inf"), "abc": None, "": None}
