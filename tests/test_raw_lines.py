"""Hand-made lines whose results hang on carriage returns and time zones."""

from pyspark.sql import functions as F
from culprit.operators import profile
from culprit.operators.failure import FaultTokenTest


def lines(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "row_id long, line string")


def test_a_line_of_one_carriage_return_holds_an_empty_token(spark):
    found = profile.token_shape_violations(lines(spark, "\r", "", None, "entryNum1,\r", "entryNum1\r"))
    assert sorted(map(tuple, found.collect())) == [(0, 0, ""), (3, 1, "")]


def test_file_dates_are_utc_in_any_session(spark):
    path = spark.createDataFrame([("landing/itemsets/dt=2026-10-02/a.txt",)], "f string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert path.select(F.unix_seconds(profile.file_date(F.col("f")))).first()[0] == 1790899200
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
