"""What was known of each person before a campaign, and whether they then answered: training data for response models.

An offer or answer becomes known to every campaign whose month begins after it.  So events are
first added up per person and month, and a running sum over a person's months gives the history
of all their campaigns at once: no contact is ever paired with its person's earlier ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreloom.plans.loads import CONTACT
from scoreloom.plans.response import ANSWER_DAYS, CONTACT_KEY
from scoreloom.sources.tables import load_table

PERSON = "individual_original_skey"


def _month(time: Column | str) -> Column:
    """Months since year 0."""
    return F.year(time) * 12 + F.month(time) - 1


def response_history(extract: DataFrame, responses: DataFrame, known_until: dt.date) -> DataFrame:
    """One row per contact with its person's earlier offers and answers, and ``answered`` (0 or 1).

    ``answered`` looks at the 150 days from the start of the campaign's month; it is NULL if
    these end after ``known_until``.  Repeated extract rows and answers count once.
    """
    start = F.make_date(F.expr("campaign_group div 100"), F.col("campaign_group") % 100, F.lit(1)).cast("timestamp_ntz")
    contacts = extract.groupBy(*CONTACT).agg(F.min("loaded_at").alias("_loaded")).withColumn("_start", start).withColumn("_month", _month("_start"))
    answers = responses.dropDuplicates(["response_id"]).select(*CONTACT_KEY, "responded_at", F.coalesce("annual_premium", F.lit(0.0)).alias("premium"))

    # events count from the month after them; a contact also marks its campaign's own month
    event = lambda month, offers=0, answers=0, premium=F.lit(0.0), latest=F.lit(None).cast("timestamp_ntz"): F.struct(
        month.alias("_month"), F.lit(offers).alias("offers"), F.lit(answers).alias("answers"), premium.alias("premium"), latest.alias("latest"))
    offered = F.array(event(F.col("_month")), event(F.greatest("_month", _month("_loaded")) + 1, offers=1))
    answered = F.array(event(_month("responded_at") + 1, answers=1, premium=F.col("premium"), latest=F.col("responded_at")))
    events = contacts.select(PERSON, F.inline(offered)).unionByName(answers.select(PERSON, F.inline(answered)))
    months = events.groupBy(PERSON, "_month").agg(*[F.sum(n).alias(n) for n in ("offers", "answers", "premium")], F.max("latest").alias("latest"))
    upto = Window.partitionBy(PERSON).orderBy("_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    history = months.select(
        PERSON, "_month", F.sum("offers").over(upto).alias("prior_offers"), F.sum("answers").over(upto).alias("prior_answers"),
        F.sum("premium").over(upto).alias("prior_premium"), F.max("latest").over(upto).alias("_latest"))

    # the first answer of each month is enough to tell whether one came in time
    firsts = answers.groupBy(*CONTACT_KEY, _month("responded_at")).agg(F.min("responded_at").alias("_first")).groupBy(*CONTACT_KEY).agg(F.collect_list("_first").alias("_firsts"))
    end = F.col("_start") + F.expr(f"INTERVAL '{ANSWER_DAYS}' DAY")
    came = F.coalesce(F.exists("_firsts", lambda t: (t >= F.col("_start")) & (t <= end)), F.lit(False)).cast("int")
    days = F.expr("extract(DAY FROM _start - _latest)").cast("int")
    return contacts.join(history, [PERSON, "_month"]).join(firsts, CONTACT_KEY, "left").select(
        *CONTACT, "prior_offers", "prior_answers", "prior_premium", days.alias("days_since_answer"),
        F.when(end <= F.lit(known_until).cast("timestamp_ntz"), came).alias("answered"))


def response_history_job(spark: SparkSession, source: str, known_until: dt.date = dt.date(2018, 1, 1)) -> DataFrame:
    """History and outcome of every contact in the extract."""
    return response_history(load_table(spark, source, "scoring_extract"), load_table(spark, source, "campaign_responses"), known_until)
