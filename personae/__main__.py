"""Command line for the profile jobs, for ``spark-submit`` or ``python -m personae``.

    python -m personae tag-weighting --tables DIR --out DIR --as-of 2017-07-20
    python -m personae export --tables DIR --out DIR --day 2019-01-20
    python -m personae first-visit --log PATH --out DIR
    python -m personae backfill --tables DIR --out DIR
    python -m personae stream --merchants DIR --out DIR --kafka-servers HOSTS
                              --topic NAME --topic-partitions 8 [--order-state DIR]

Input folders hold one ``<table>.parquet`` per table; outputs are replaced on rerun.
"""

from __future__ import annotations

import argparse

from personae.plans import first_visit, identity_labels, profile_export, tag_weighting
from personae.session import build_session
from personae.sources.tables import read_table
from personae.streaming.labels import run_label_stream
from personae.streaming.source import read_message_stream


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="personae")
    jobs = parser.add_subparsers(dest="job", required=True)

    weighting = jobs.add_parser("tag-weighting", help="ranked TF-IDF tag weights per user")
    weighting.add_argument("--tables", required=True)
    weighting.add_argument("--out", required=True)
    weighting.add_argument("--as-of", required=True)
    weighting.add_argument("--plan", type=int, default=tag_weighting.DEFAULT_PLAN)

    export = jobs.add_parser("export", help="one day's profiles as sorted cells")
    export.add_argument("--tables", required=True)
    export.add_argument("--out", required=True)
    export.add_argument("--day", required=True)

    visits = jobs.add_parser("first-visit", help="visit summary of a click log in text files")
    visits.add_argument("--log", required=True)
    visits.add_argument("--out", required=True)

    backfill = jobs.add_parser("backfill", help="label cells from the whole message archive")
    backfill.add_argument("--tables", required=True)
    backfill.add_argument("--out", required=True)

    stream = jobs.add_parser("stream", help="real-time label job on a Kafka topic")
    stream.add_argument("--merchants", required=True, help="merchant cell table folder")
    stream.add_argument("--out", required=True)
    stream.add_argument("--kafka-servers", required=True)
    stream.add_argument("--topic", required=True)
    stream.add_argument("--topic-partitions", type=int, required=True)
    stream.add_argument("--order-state", help="parquet folder of the starting order table")

    args = parser.parse_args(argv)
    spark = build_session(f"personae-{args.job}")
    if args.job == "tag-weighting":
        tag_weighting.run_tag_weighting(
            read_table(spark, args.tables, "tag_behavior"),
            read_table(spark, args.tables, "act_weights"), args.as_of, args.out, args.plan)
    elif args.job == "export":
        profile_export.export_profiles(read_table(spark, args.tables, "profile_tags"),
                                       args.day, args.out)
    elif args.job == "first-visit":
        first_visit.summarise_click_log(spark, args.log, args.out)
    elif args.job == "backfill":
        identity_labels.backfill_labels(read_table(spark, args.tables, "auth_messages"),
                                        read_table(spark, args.tables, "merchant_cells"),
                                        read_table(spark, args.tables, "order_snapshot"),
                                        args.out)
    else:
        messages = read_message_stream(
            spark, "kafka", options={"kafka.bootstrap.servers": args.kafka_servers,
                                     "subscribe": args.topic},
            topic_partitions=args.topic_partitions)
        state = spark.read.parquet(args.order_state) if args.order_state else None
        run_label_stream(messages, args.merchants, state, args.out)


if __name__ == "__main__":
    main()
