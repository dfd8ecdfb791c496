"""The command-line entry point runs a job end to end on files it is given."""

from __future__ import annotations

from motionlab import cli
from motionlab.operators.profile import profile_readings
from motionlab.session import read_table


def test_profile_command_writes_the_profile(spark, tables, scratch):
    out = f"{scratch}/profile"
    cli.main(["profile", "--readings", f"{tables}/sensor_readings.parquet",
              "--activities", f"{tables}/activity_codes.parquet", "--out", out])
    written = spark.read.parquet(out)
    expected = profile_readings(read_table(spark, tables, "sensor_readings"), read_table(spark, tables, "activity_codes"))
    assert written.count() == expected.count() and written.columns == expected.columns
