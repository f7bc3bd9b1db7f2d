"""Command-line entry points.

    python -m ledgerlens.plans.cli reports --mode compliance --table db.transactions --output /out
    python -m ledgerlens.plans.cli risk --history /landed --output /out
    python -m ledgerlens.plans.cli clv --history /landed --output /out --table db.customer_clv
    python -m ledgerlens.plans.cli warehouse --ledger /landed --output /warehouse
    python -m ledgerlens.plans.cli load-csv --csv /exports --log /out/loads --checkpoint /ck/loads --bootstrap host:9092
    python -m ledgerlens.plans.cli publish --csv /exports --rejects /out/rejects --bootstrap host:9092
    python -m ledgerlens.plans.cli land --bootstrap host:9092 --output /landed --checkpoint /ck
    python -m ledgerlens.plans.cli fraud-stream --bootstrap host:9092 --metrics /out/m --checkpoint /ck
    python -m ledgerlens.plans.cli dormancy-stream --bootstrap host:9092 --output /out/dormant --checkpoint /ck
    python -m ledgerlens.plans.cli alert-board --bootstrap host:9092 --profiles /profiles --output /out/board --checkpoint /ck
    python -m ledgerlens.plans.cli churn-stream --bootstrap host:9092 --alerts /out/a --checkpoint /ck

Batch jobs run once and stop; streams run until stopped and resume from
their checkpoint.
"""

from __future__ import annotations

import argparse

from ledgerlens.plans.reports import REPORT_MODES, run_reports
from ledgerlens.sources.tables import read_history
from ledgerlens.sources.topics import CHURN_TOPIC, FLAGGED_TOPIC, RAW_TOPIC
from ledgerlens.streaming.churn import CHURN_MAX_OFFSETS_PER_TRIGGER, CHURN_STARTING_OFFSETS


def main(argv: list[str] | None = None) -> None:
    from ledgerlens.session import build_session

    parser = argparse.ArgumentParser(prog="ledgerlens")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("reports")
    p.add_argument("--mode", choices=REPORT_MODES, required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--output", required=True)
    for name in ("risk", "clv"):
        p = sub.add_parser(name)
        p.add_argument("--history", required=True)
        p.add_argument("--output", required=True)
        if name == "clv":
            p.add_argument("--table", required=True)
    p = sub.add_parser("warehouse")
    p.add_argument("--ledger", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("load-csv")
    for option in ("--csv", "--log", "--checkpoint", "--bootstrap"):
        p.add_argument(option, required=True)
    p.add_argument("--topic", default=RAW_TOPIC)
    p = sub.add_parser("publish")
    p.add_argument("--csv", required=True)
    p.add_argument("--rejects", required=True)
    p.add_argument("--bootstrap", required=True)
    p.add_argument("--topic", default=RAW_TOPIC)
    for name in ("land", "fraud-stream", "dormancy-stream", "alert-board", "churn-stream"):
        p = sub.add_parser(name)
        p.add_argument("--bootstrap", required=True)
        p.add_argument("--topic", default=RAW_TOPIC)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--output")
        p.add_argument("--metrics")
        p.add_argument("--alerts")
        if name == "alert-board":
            p.add_argument("--profiles", required=True)
        if name == "churn-stream":
            p.add_argument("--starting-offsets", default=CHURN_STARTING_OFFSETS)
            p.add_argument("--max-offsets", type=int, default=CHURN_MAX_OFFSETS_PER_TRIGGER)
    args = parser.parse_args(argv)
    spark = build_session(f"ledgerlens-{args.job}")

    if args.job == "reports":
        run_reports(spark, args.mode, args.table, args.output).show(20, truncate=False)
    elif args.job == "risk":
        from ledgerlens.plans.scoring import run_risk_job

        run_risk_job(spark, read_history(spark, args.history), args.output).show(10)
    elif args.job == "clv":
        from ledgerlens.plans.scoring import run_clv_job

        run_clv_job(spark, read_history(spark, args.history), args.output, args.table).show(10)
    elif args.job == "warehouse":
        from ledgerlens.plans.warehouse import run_warehouse_job

        run_warehouse_job(spark, args.ledger, args.output)
    elif args.job == "load-csv":
        from ledgerlens.sources.topics import Topic
        from ledgerlens.streaming.csv_load import load_csv_folder

        topic = Topic(args.topic, bootstrap_servers=args.bootstrap)
        load_csv_folder(spark, args.csv, topic, args.log, args.checkpoint).show(50, truncate=False)
    elif args.job == "publish":
        from ledgerlens.plans.io import run_publish_job
        from ledgerlens.sources.topics import Topic

        run_publish_job(spark, args.csv, Topic(args.topic, bootstrap_servers=args.bootstrap), args.rejects)
    else:
        from ledgerlens.sources.topics import Topic, read_topic_stream

        raw = Topic(args.topic, bootstrap_servers=args.bootstrap)
        if args.job == "land":
            from ledgerlens.streaming.landing import start_raw_landing

            query = start_raw_landing(read_topic_stream(spark, raw), args.output, args.checkpoint)
        elif args.job == "fraud-stream":
            from ledgerlens.streaming.fraud import start_fraud_stream

            alerts = Topic(FLAGGED_TOPIC, bootstrap_servers=args.bootstrap)
            query = start_fraud_stream(read_topic_stream(spark, raw), alerts, args.metrics, args.checkpoint)
        elif args.job == "dormancy-stream":
            from ledgerlens.streaming.dormancy import start_dormancy_stream

            query = start_dormancy_stream(read_topic_stream(spark, raw), args.output, args.checkpoint)
        elif args.job == "alert-board":
            from ledgerlens.streaming.alert_board import start_alert_board

            profiles = lambda: spark.read.parquet(args.profiles)
            query = start_alert_board(read_topic_stream(spark, raw), profiles, args.output, args.checkpoint)
        else:
            from ledgerlens.streaming.churn import start_churn_stream

            stream = read_topic_stream(spark, raw, args.starting_offsets, max_offsets_per_trigger=args.max_offsets)
            alerts = Topic(CHURN_TOPIC, bootstrap_servers=args.bootstrap)
            query = start_churn_stream(stream, alerts, args.alerts, args.checkpoint)
        query.awaitTermination()


if __name__ == "__main__":
    main()
