"""The answer stream: restarts, copies that arrive late, and unknown products.  All rows are made up for the tests."""

import datetime as dt

from scoreloom.streaming import answers

SCHEMA = "response_id long, individual_original_skey long, organization_skey long, ac_product_skey long, responded_at timestamp_ntz, annual_premium double"


def test_restarts_neither_lose_nor_repeat_answers(spark, tmp_path):
    inbox, ledger, progress = (str(tmp_path / n) for n in ("inbox", "ledger", "progress"))
    first, late, odd = (1, 1, 1, 7, dt.datetime(2017, 1, 7, 23), 10.0), (2, 2, 1, 7, dt.datetime(2017, 1, 8), None), (3, 2, 1, 99, dt.datetime(2017, 1, 9), 5.0)
    early = (4, 3, 1, 7, dt.datetime(2016, 12, 31, 23), 1.0)
    products = spark.createDataFrame([(7, 201701, "PRS2"), (7, 201701, "PRS2")], "ac_product_skey long, campaign_group int, product_code string")
    extract = spark.createDataFrame([(k, 1, 7) for k in (1, 2, 3, 4, 4)], "individual_original_skey long, organization_skey long, ac_product_skey long")

    def arrive(*rows):
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(inbox)
        answers.collect_answers(spark.readStream.schema(SCHEMA).parquet(inbox), ledger, progress).awaitTermination()
        return spark.read.parquet(ledger)

    report = lambda held: sorted(map(tuple, answers.answers_by_week(held, products, extract).collect()))
    assert report(arrive(first, first, odd)) == [(201701, "PRS2", 1, 1, 10.0, 1, 10.0, 4, 0.25)]
    held = arrive(late, first, early)
    assert report(held) == [
        (201701, "PRS2", 0, 1, 1.0, 1, 1.0, 4, 0.25), (201701, "PRS2", 1, 1, 10.0, 2, 11.0, 4, 0.5), (201701, "PRS2", 2, 1, 0.0, 3, 11.0, 4, 0.75)]
    assert [tuple(r) for r in answers.unknown_answers(held, products).collect()] == [odd]
