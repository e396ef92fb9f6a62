"""Command-line entry points for the production jobs.

    python -m scoreloom score-noncontributory SOURCE_DB TARGET_DB CAMPAIGN
    python -m scoreloom score-prospective     SOURCE_DB TARGET_DB CAMPAIGN
    python -m scoreloom train-noncontributory SOURCE_DB CAMPAIGN
    python -m scoreloom train-prospective     SOURCE_DB CAMPAIGN
    python -m scoreloom summary               SOURCE_DB TARGET_DB CAMPAIGN
    python -m scoreloom compare               TARGET_DB NEW_TABLE OLD_TABLE CAMPAIGN
    python -m scoreloom cycle                 SOURCE_DB TARGET_DB NEW_CAMPAIGN OLD_CAMPAIGN

Each uses the session that spark-submit provides (or a default one).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from scoreloom.plans import cycle, response, scoring, validation


def add_models(parser: argparse.ArgumentParser, job: str = "") -> None:
    """Facts are never written without models, so their folders are required."""
    for kind in ("response", "premium"):
        parser.add_argument(f"--{job}{kind}-model", required=True, help=f"folder of the saved pipeline that predicts the {kind}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scoreloom")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("score-noncontributory", "score-prospective", "train-noncontributory", "train-prospective", "summary"):
        p = sub.add_parser(name)
        p.add_argument("source_db")
        if not name.startswith("train"):
            p.add_argument("target_db")
        p.add_argument("campaign", type=int)
        if name != "summary":
            add_models(p)
        if name.startswith("score"):
            p.add_argument("--partitions", type=int, help="tasks to spread the contacts over before scoring")
    p = sub.add_parser("compare")
    p.add_argument("target_db")
    p.add_argument("new_table")
    p.add_argument("old_table")
    p.add_argument("campaign", type=int)
    p = sub.add_parser("cycle")
    p.add_argument("source_db")
    p.add_argument("target_db")
    p.add_argument("new_campaign", type=int)
    p.add_argument("old_campaign", type=int)
    p.add_argument("--partitions", type=int)
    add_models(p, "noncontributory-")
    add_models(p, "prospective-")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    config = scoring.NONCONTRIBUTORY if args.job.endswith("noncontributory") else scoring.PROSPECTIVE
    if args.job.startswith("score-"):
        models = (args.response_model, args.premium_model)
        scoring.run_scoring_job(spark, args.source_db, args.target_db, args.campaign, config, models, args.partitions)
    elif args.job.startswith("train-"):
        response.train_and_save(spark, args.source_db, args.campaign, config, args.response_model, args.premium_model)
    elif args.job == "summary":
        validation.run_summary_job(spark, args.source_db, args.target_db, args.campaign)
    elif args.job == "compare":
        validation.run_compare_job(spark, args.target_db, args.new_table, args.old_table, args.campaign)
    else:
        cycle.run_validation_cycle(
            spark, args.source_db, args.target_db, args.new_campaign, args.old_campaign,
            (args.noncontributory_response_model, args.noncontributory_premium_model),
            (args.prospective_response_model, args.prospective_premium_model), args.partitions)


if __name__ == "__main__":
    main()
