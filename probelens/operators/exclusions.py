"""Senders that look like equipment rather than visitors' devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelens.functions import bucket_start
from probelens.operators.buckets import DEFAULT_INTERVAL
from probelens.session import checkpoint_root, maybe_broadcast

MIN_HEARD_EMPTY = 10


def suggest_exclusions(
    clean: DataFrame, files: DataFrame, interval: str = DEFAULT_INTERVAL, min_heard_empty: int = MIN_HEARD_EMPTY
) -> DataFrame:
    """Per sender: in how many periods it was heard while the room was empty, and while it was not.

    A period is one sensor's ``interval``: empty if its mean head count is 0, occupied if that is a finite
    number above 0, else left aside. ``n_empty`` and ``n_occupied`` count the periods of all sensors that
    ever heard the sender, ``heard_empty`` and ``heard_occupied`` those in which they did. A sender is
    ``suggested`` if it was heard in at least ``min_heard_empty`` empty periods and in a share of them at
    least half as large as its share of occupied ones. Rows of files that ``files`` lacks are left out;
    repeated rows count once; rows without a sender only tell whether a room was empty.

    Rows are first summed up by sensor, period and sender. That absorbs a sender that never stops, and
    everything after it works on the stored sums.
    """
    checkpoint_root(clean.sparkSession)
    sensors = files.select("capture_file", "sensor")
    heard = clean.join(maybe_broadcast(sensors), "capture_file").groupBy(
        "sensor", bucket_start("datetime", interval).alias("period"), "src"
    ).agg(F.sum("occupancy").alias("people")).checkpoint()

    people = F.sum("people")
    periods = heard.groupBy("sensor", "period").agg(
        F.when(people == 0, "empty").when((people > 0) & (people < float("inf")), "occupied").alias("state")
    ).where("state IS NOT NULL").checkpoint()
    empty, occupied = F.count_if(F.col("state") == "empty"), F.count_if(F.col("state") == "occupied")
    totals = periods.groupBy("sensor").agg(empty.alias("n_empty"), occupied.alias("n_occupied")).checkpoint()

    by_sensor = heard.where("src IS NOT NULL").join(periods, ["sensor", "period"], "left").groupBy("src", "sensor").agg(
        empty.alias("heard_empty"), occupied.alias("heard_occupied")
    )
    counts = ["n_empty", "n_occupied", "heard_empty", "heard_occupied"]
    table = by_sensor.join(maybe_broadcast(totals), "sensor", "left").groupBy("src").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]
    )
    # heard_empty / n_empty >= heard_occupied / n_occupied / 2, without dividing.
    as_often = 2 * F.col("heard_empty") * F.col("n_occupied") >= F.col("heard_occupied") * F.col("n_empty")
    return table.withColumn("suggested", (F.col("heard_empty") >= min_heard_empty) & as_often)
