"""Following a campaign's answers while they come in.

``collect_answers`` streams incoming responses into a ledger, a Parquet folder
that holds every answer once.  The stream's checkpoint and the ledger's own log
of finished files make a restart neither lose nor repeat answers.
``answers_by_week`` reads the ledger at any time; answers whose product key is
unknown stay in it, and count as soon as the lookup has their key.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreloom.operators.execution import bounded_broadcast, shared_folder
from scoreloom.sources.tables import load_table, stream_table


def collect_answers(responses: DataFrame, ledger: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start adding the streamed ``responses`` to ``ledger``, each ``response_id`` once, however far apart copies arrive.

    The ids seen so far are kept in the stream's state.  ``every`` is the time between
    updates, such as ``"10 minutes"``; without it the stream takes all there is and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = responses.dropDuplicates(["response_id"]).writeStream.format("parquet").outputMode("append")
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start(ledger)


def offers(products: DataFrame) -> DataFrame:
    """Campaign and product code of every product key; repeated lookup rows count once."""
    return products.select("ac_product_skey", F.col("campaign_group").cast("int").alias("campaign_group"), "product_code").dropDuplicates(["ac_product_skey"])


def unknown_answers(answers: DataFrame, products: DataFrame) -> DataFrame:
    """The answers whose product key the lookup lacks."""
    return answers.join(bounded_broadcast(offers(products)), "ac_product_skey", "left_anti").select(answers.columns)


def answers_by_week(answers: DataFrame, products: DataFrame, extract: DataFrame) -> DataFrame:
    """Answers and premium per offer and week since its campaign began, with running sums and the share of its contacts.

    Week 1 is the first seven days of the campaign's month; earlier answers have week 0 or less.
    """
    known = bounded_broadcast(offers(products))
    begin = F.make_date(F.expr("campaign_group div 100"), F.col("campaign_group") % 100, F.lit(1))
    week = (F.floor(F.date_diff(F.to_date("responded_at"), begin) / 7) + 1).cast("int")
    weeks = answers.join(known, "ac_product_skey").groupBy("campaign_group", "product_code", week.alias("week")).agg(
        F.count(F.lit(1)).alias("answers"), F.sum(F.coalesce("annual_premium", F.lit(0.0))).alias("premium"))
    # a contact has one product key, so contacts of different keys never coincide
    people = extract.select("individual_original_skey", "organization_skey", "ac_product_skey").distinct().groupBy("ac_product_skey").agg(F.count(F.lit(1)).alias("contacts"))
    people = people.join(known, "ac_product_skey").groupBy("campaign_group", "product_code").agg(F.sum("contacts").alias("contacts"))
    upto = Window.partitionBy("campaign_group", "product_code").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = weeks.withColumns({"cum_answers": F.sum("answers").over(upto), "cum_premium": F.sum("premium").over(upto)})
    return sums.join(people, ["campaign_group", "product_code"], "left").select(
        *sums.columns, F.coalesce("contacts", F.lit(0)).alias("contacts"), F.try_divide("cum_answers", "contacts").alias("cum_share"))


def answer_tracker_job(spark: SparkSession, source: str) -> DataFrame:
    """Stream all stored responses into a new ledger in the shared folder, and report on it."""
    folder = os.path.join(shared_folder(spark), f"answers-{uuid.uuid4().hex}")
    ledger = os.path.join(folder, "ledger")
    collect_answers(stream_table(spark, source, "campaign_responses"), ledger, os.path.join(folder, "progress")).awaitTermination()
    return answers_by_week(spark.read.parquet(ledger), load_table(spark, source, "product_keys"), load_table(spark, source, "scoring_extract"))
