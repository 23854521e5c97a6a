"""Histories: from repeated deliveries of a value to the periods in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_history(deliveries: DataFrame, key: str = "name", value: str = "age", *, tasks: int | None = None) -> DataFrame:
    """The periods in which each key kept its value.

    ``deliveries`` has ``<key>, <value>, modified_at, file_id``, at most one row per
    key and file.  In the order of ``modified_at``, then ``file_id``, a key's
    deliveries with equal values form runs.  Returns ``<key>, version, <value>,
    valid_from, valid_to, files``, a row per run: its number from 1, the time of its
    first delivery, that of the next run's (NULL for the last run), and its deliveries.
    NULL is a key, and a value, like any other.

    A key may be in every file, so runs are found within a key's deliveries of one day.
    Only a summary of each day passes through the window over a key's whole
    history, and it tells every day how many runs and deliveries came before, and
    where the next run begins.

    ``tasks`` says in how many tasks to do this; by default, as many as the session
    has shuffle partitions, each of which grows with the deliveries.
    """
    tasks = tasks or int(deliveries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    daily = Window.partitionBy("_key", "_day").orderBy("modified_at", "file_id")
    placed = deliveries.select(
        F.struct(key).alias("_key"), F.struct(value).alias("_value"), F.to_date("modified_at").alias("_day"), "modified_at", "file_id"
    ).repartition(tasks, "_key", "_day").select("*", F.row_number().over(daily).cast("long").alias("_place"), F.lag("_value").over(daily).alias("_before"))
    turns = (F.col("_place") > 1) & (F.col("_value") != F.col("_before"))
    # Structs compare with = even where the value in them is NULL.
    start = F.struct(F.col("_place").alias("place"), F.col("modified_at").alias("at"))

    days = placed.groupBy("_key", "_day").agg(
        F.count("*").alias("_files"),
        F.count_if(turns).alias("_turns"),
        F.min(start).alias("_first"),
        F.min(F.when(turns, start)).alias("_first_turn"),
        F.min_by("_value", "_place").alias("_opening"),
        F.max_by("_value", "_place").alias("_closing"),
    ).repartition(tasks, "_key")
    along = Window.partitionBy("_key").orderBy("_day")
    earlier = along.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("_key").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    known = F.lag("_closing").over(along)
    days = days.withColumn("_opens", known.isNull() | (known != F.col("_opening")))
    days = days.withColumn("_files_before", F.coalesce(F.sum("_files").over(earlier), F.lit(0)))
    days = days.withColumn("_runs_before", F.coalesce(F.sum(F.col("_turns") + F.col("_opens").cast("long")).over(earlier), F.lit(0)))
    begins = F.when(F.col("_opens"), F.col("_first")).otherwise(F.col("_first_turn"))
    moved = F.when(begins.isNotNull(), F.struct((begins["place"] + F.col("_files_before")).alias("place"), begins["at"].alias("at")))
    days = days.withColumn("_begins", moved).withColumn("_next_day", F.last("_begins", ignorenulls=True).over(later))
    days = days.withColumn("_all", F.sum("_files").over(Window.partitionBy("_key")))
    days = days.select("_key", "_day", "_opens", "_files_before", "_runs_before", "_next_day", "_all")

    starts = placed.where((F.col("_place") == 1) | turns).join(days, ["_key", "_day"]).where("_place > 1 OR _opens")
    starts = starts.withColumn("_start", F.struct((F.col("_place") + F.col("_files_before")).alias("place"), F.col("modified_at").alias("at")))
    following = F.coalesce(F.lead("_start").over(daily), F.col("_next_day"))
    return starts.select(
        F.col("_key")[key].alias(key),
        (F.col("_runs_before") + F.row_number().over(daily)).alias("version"),
        F.col("_value")[value].alias(value),
        F.col("modified_at").alias("valid_from"),
        following["at"].alias("valid_to"),
        (F.coalesce(following["place"], F.col("_all") + 1) - F.col("_start")["place"]).alias("files"),
    )
