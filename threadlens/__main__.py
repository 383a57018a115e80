"""Command-line entry for schedulers.

    python -m threadlens batch     --inputs DIR --output DIR [--exports csv [--multiline]]
    python -m threadlens refresh   --inputs DIR --output DIR [--exports csv [--multiline]]
    python -m threadlens days      --inputs DIR --output DIR [--first DATE] [--last DATE]
    python -m threadlens speed     --inputs DIR --output DIR [--once] [--per-batch N] [--kafka SERVERS]
    python -m threadlens collector --inputs DIR --output DIR [--once]

``batch`` runs the batch layer, ``refresh`` the periodic serving refresh; both are
one-shot jobs. ``days`` refreshes the tables of a batch run for the given days of the topics
(by default all) and logs what each day changed. ``speed`` folds the question and answer topics (landed message files
under ``--inputs``, or with ``--kafka`` the broker's topics) into the latest tables, and ``collector`` turns landed polls into
change messages. These two keep running with a 300-second micro-batch, unless
``--once`` is given: then they process what is there and stop. ``--per-batch`` bounds a
micro-batch, so a long backlog is worked off in steps. Run them under
spark-submit so the cluster's settings, including ``spark.checkpoint.dir``, apply.
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="threadlens")
    parser.add_argument("job", choices=["batch", "refresh", "days", "speed", "collector"])
    parser.add_argument("--inputs", required=True, help="folder holding the input tables")
    parser.add_argument("--output", required=True, help="folder for the written tables and state")
    parser.add_argument("--first", type=date.fromisoformat, help="first UTC day to refresh for")
    parser.add_argument("--last", type=date.fromisoformat, help="last UTC day to refresh for")
    parser.add_argument("--once", action="store_true", help="process available input and stop")
    parser.add_argument("--exports", choices=["parquet", "csv"], default="parquet",
                        help="format of the two batch exports (csv: ';'-separated with a header)")
    parser.add_argument("--multiline", action="store_true", help="csv exports whose quoted fields hold line breaks")
    parser.add_argument("--per-batch", type=int, help="most files, or messages of a broker, in a micro-batch")
    parser.add_argument("--kafka", help="broker addresses (host:port,...) to read the topics from")
    parser.add_argument("--question-topic", default="questions", help="the broker's topic of question records")
    parser.add_argument("--answer-topic", default="answers", help="the broker's topic of answer records")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"threadlens-{args.job}").getOrCreate()
    trigger = {"availableNow": True} if args.once else {"processingTime": "300 seconds"}
    if args.job == "batch":
        from threadlens.plans.batch import run_batch_layer

        run_batch_layer(spark, args.inputs, args.output, args.exports, {"multi_line": args.multiline})
    elif args.job == "refresh":
        from threadlens import tables
        from threadlens.plans.refresh import refresh

        speed = f"{args.output}/speed"
        refresh(
            spark, args.inputs, args.output, args.exports, {"multi_line": args.multiline},
            speed_output=speed if tables.exists(spark, f"{speed}/latest_questions") else None,
        )
    elif args.job == "days":
        from threadlens.plans.daily import refresh_days

        refresh_days(spark, args.inputs, args.output, args.first, args.last)
    elif args.job == "speed":
        from threadlens.plans.job import Job
        from threadlens.plans.speed import run_speed_layer, topics_of

        job = Job(spark, args.inputs, args.output)
        queries = run_speed_layer(
            spark,
            *(
                topics_of(args.question_topic, args.answer_topic, args.kafka, args.per_batch)
                if args.kafka
                else topics_of(job.input_path("question_events"), job.input_path("answer_events"), None, args.per_batch)
            ),
            job.lexicon_table(),
            f"{args.output}/speed",
            trigger,
        )
        for q in queries:
            q.awaitTermination()
    else:
        from threadlens.plans.feeds import stream_changes
        from threadlens.plans.job import Job

        job = Job(spark, args.inputs, args.output)
        queries = stream_changes(
            spark, job.input_path("post_polls"), job.input_path("comment_polls"), f"{args.output}/collector", trigger
        )
        for q in queries:
            q.awaitTermination()


if __name__ == "__main__":
    main()
