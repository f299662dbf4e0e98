"""Price periods.  All records are made up for the test."""

from pyspark.sql import functions as F

from prodflow.operators.history import price_history


def test_periods_span_days_and_return(spark):
    times = [("2024-02-01 10:00", 5.0), ("2024-02-01 23:59", 5.0), ("2024-02-03 01:00", 5.0), ("2024-02-03 02:00", 7.0), ("2024-02-03 03:00", 5.0),
             ("2024-02-03 03:00", 4.0), ("2024-02-01 10:00", 5.0), ("2024-02-04 00:00", None), (None, 9.0)]
    rows = [(1, t, p) for t, p in times] + [(None, "2024-02-01 10:00", 1.0), (2, "2024-02-01 10:00", 1.0)]
    records = spark.createDataFrame(rows, "laptop_ID long, at string, Price_euros double").repartition(3)
    found = price_history(records, F.col("at").cast("timestamp")).selectExpr(
        "laptop_ID", "date_format(valid_from, 'd HH:mm')", "date_format(valid_to, 'd HH:mm')", "Price_euros", "sightings").collect()
    assert sorted(map(tuple, found), key=str) == [
        (1, "1 10:00", "3 02:00", 5.0, 3), (1, "3 02:00", "3 03:00", 7.0, 1), (1, "3 03:00", None, 5.0, 1), (2, "1 10:00", None, 1.0, 1)]
