"""Run one stage as a continuous job, until it is stopped.

    python -m moodline.streaming extractor --input /landing/feed --output /logs/raw --checkpoint /state/extractor
    python -m moodline.streaming processor --input /logs/raw --output /logs/scored --checkpoint /state/processor \\
        --lexicon /data/tables/sentiment_lexicon.parquet
    python -m moodline.streaming loader --input /logs/scored --output /store --checkpoint /state/loader

With ``--kafka SERVERS`` the two message logs are topics of that broker
instead of folders. ``--console`` prints scored posts instead of publishing
them. ``--drain`` handles what has landed and then stops.

On its first start, the processor begins with new messages and leaves the
backlog of the raw log alone; the loader begins with the earliest message and
takes at most 100 per micro-batch from a broker. ``--starting-offsets`` and
``--max-messages`` change this. Later starts go on where the job stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodline import config
from moodline.functions.scoring import Lexicon
from moodline.operators import extractor
from moodline.streaming import jobs, sources
from moodline.streaming.sinks import to_kafka


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="moodline.streaming", description="Run one stage continuously.")
    parser.add_argument("stage", choices=["extractor", "processor", "loader"])
    parser.add_argument("--input", required=True, help="folder of feed lines or of messages, or a topic")
    parser.add_argument("--output", help="folder to write to, or a topic")
    parser.add_argument("--checkpoint", required=True, help="folder for the job's progress, one per job")
    parser.add_argument("--lexicon", help="Parquet table of scoring words (processor)")
    parser.add_argument("--kafka", metavar="SERVERS", help="broker that holds the message logs")
    parser.add_argument("--console", action="store_true", help="print scored posts (processor)")
    parser.add_argument("--every", default="10 seconds", help="time between micro-batches")
    parser.add_argument("--drain", action="store_true", help="stop once everything that has landed is done")
    parser.add_argument("--files-per-batch", type=int, help="most files read per micro-batch")
    parser.add_argument(
        "--starting-offsets",
        choices=["earliest", "latest"],
        help="where the first start begins in the log (processor: latest, loader: earliest)",
    )
    parser.add_argument(
        "--max-messages", type=int, help="most messages per micro-batch from a broker (loader: 100, processor: no limit)"
    )
    parser.add_argument("--clock", help="fixed ISO-8601 time for posts without one, for replays")
    return parser


def start(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    trigger = {"availableNow": True} if args.drain else {"processingTime": args.every}

    first = args.starting_offsets or ("latest" if args.stage == "processor" else "earliest")

    def messages() -> DataFrame:
        if args.kafka:
            most = args.max_messages or (config.MAX_MESSAGES_PER_BATCH if args.stage == "loader" else None)
            return sources.kafka_log_stream(spark, args.kafka, args.input, first, most)
        log = sources.published_stream(spark, args.input, args.files_per_batch)
        return sources.since_first_start(log, args.checkpoint) if first == "latest" else log

    if args.stage == "loader":
        return jobs.start_loader(messages(), args.output, args.checkpoint, trigger, load_time=args.clock)
    if args.stage == "extractor":
        lines = sources.feed_stream(spark, args.input, args.files_per_batch)
        if args.kafka:
            posts = extractor.encode_raw_post(extractor.extract_posts(lines))
            return to_kafka(posts, args.kafka, args.output, args.checkpoint, trigger)
        return jobs.start_extractor(lines, args.output, args.checkpoint, trigger)
    lexicon = Lexicon.load(spark.read.parquet(args.lexicon))
    output = "console" if args.console else "kafka" if args.kafka else "files"
    return jobs.run_pipeline(
        messages(), lexicon, args.checkpoint, output, args.output, args.kafka, args.output, trigger, args.clock
    )


def main(argv: list[str] | None = None) -> None:
    parser = arguments()
    args = parser.parse_args(argv)
    if not args.output and not args.console:
        parser.error("--output is needed")
    if args.stage == "processor" and not args.lexicon:
        parser.error("the processor needs --lexicon")
    spark = SparkSession.builder.appName(f"moodline-{args.stage}").getOrCreate()
    start(spark, args).awaitTermination()


if __name__ == "__main__":
    main()
