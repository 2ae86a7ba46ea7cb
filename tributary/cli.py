"""Command-line entry: start one job and wait for it.

    spark-submit tributary/cli.py club-window-counts host:9999 /out/clubs /chk/clubs
    python -m tributary digit-suffix-tokens /landing/lines /out/digits /chk/digits --trigger available-now

Each subcommand takes the job's locations as positional arguments; ``--trigger``
(``available-now``, ``once`` or an interval such as ``"5 seconds"``), ``--format``
(input file format) and ``--glob`` (input file-name filter) are optional and
default to the job's own settings. The session comes from ``getOrCreate``, so
cluster settings (including ``spark.checkpoint.dir``) come from spark-submit.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from inspect import signature

from pyspark.sql import SparkSession

from tributary.plans import activity, broker, investments, lines, watch
from tributary.streaming import sinks

OUTPUT = ("source", "output", "checkpoint")
TABLE = ("source", "table", "table_path", "checkpoint")

# subcommand: (job function, positional arguments, accepts --format)
JOBS: dict[str, tuple[Callable, tuple[str, ...], bool]] = {
    "digit-suffix-tokens": (lines.digit_suffix_tokens_job, OUTPUT, True),
    "preview-digit-tokens": (lines.batch_preview_job, OUTPUT, True),
    "print-digit-tokens": (lines.print_digit_suffix_tokens_job, ("source", "checkpoint"), True),
    "watch-words": (watch.watched_word_counts_job, ("source", "watch_list", "output", "checkpoint"), True),
    "nonspace-line-length": (lines.nonspace_line_length_job, OUTPUT, True),
    "vowel-histogram": (lines.vowel_histogram_job, OUTPUT, True),
    "running-word-counts": (lines.running_word_counts_job, OUTPUT, True),
    "ingest-text-lines": (lines.ingest_text_lines_job, ("source", "table_path", "checkpoint"), True),
    "club-window-counts": (lines.club_window_counts_job, OUTPUT, True),
    "info-window-counts": (lines.info_window_counts_job, OUTPUT, True),
    "number-window-mean": (lines.number_window_mean_job, OUTPUT, True),
    "watermarked-window-counts": (lines.watermarked_window_counts_job, OUTPUT, True),
    "service-error-rates": (lines.service_error_rates_job, OUTPUT, True),
    "filter-activity": (activity.filter_activity_job, TABLE, True),
    "dedup-readings": (activity.dedup_readings_job, OUTPUT, True),
    "latest-activity": (activity.latest_activity_job, OUTPUT, True),
    "live-activity-counts": (activity.live_activity_counts_job, OUTPUT, True),
    "recording-sessions": (activity.recording_sessions_job, OUTPUT, True),
    "decode-measures": (broker.decode_measure_messages_job, OUTPUT, False),
    "validate-measures": (broker.validate_measures_job, OUTPUT, False),
    "comma-token-counts": (broker.comma_token_counts_job, OUTPUT, False),
    "publish-measures": (broker.publish_measure_messages_job, ("source", "bootstrap_servers", "checkpoint"), False),
    "network-posts-table": (broker.network_posts_table_job, TABLE, False),
    "tag-network-posts": (broker.tag_network_posts_job, TABLE, False),
    "dedup-records": (broker.dedup_records_job, OUTPUT, False),
    "topic-running-counts": (broker.topic_running_counts_job, OUTPUT, False),
    "trending-hashtags": (broker.trending_hashtags_job, OUTPUT, False),
    "mention-responses": (broker.mention_responses_job, OUTPUT, False),
    "replay-posts": (broker.replay_posts_job, OUTPUT, False),
}

# Options of the jobs that have a parameter of that name.
OPTIONS = {
    "lateness": {"help": "how late a row may be and still count, such as '3 hours'"},
    "rows": {"type": int, "help": "rows to show of each micro-batch"},
    "archive": {"help": "folder to which files move that are done"},
    "files_per_batch": {"type": int, "help": "new files per micro-batch"},
    "topics": {"type": lambda names: names.split(","), "help": "topics to read, separated by commas"},
}


def _own_options(job: Callable) -> list[str]:
    return [name for name in OPTIONS if name in signature(job).parameters]


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="tributary", description="Start one report or stream job.")
    commands = top.add_subparsers(dest="job", required=True)
    report = commands.add_parser("investment-report", help="one-row investment report from the records")
    report.add_argument("input")
    report.add_argument("output")
    report.add_argument("--format", default="json", choices=["json", "json-lines", "parquet"], help="json: one document per file; json-lines: one record per line")
    for name, (fn, positionals, takes_format) in JOBS.items():
        sub = commands.add_parser(name, help=(fn.__doc__ or "").strip().splitlines()[0])
        for arg in positionals:
            sub.add_argument(arg)
        sub.add_argument("--trigger", help="available-now, once, or an interval such as '5 seconds'")
        sub.add_argument("--glob", help="keep only input files whose name matches")
        if not takes_format:
            sub.add_argument("--starting-offsets", help="where a new subscription begins: earliest, latest, an ISO time, or offsets as JSON")
            sub.add_argument("--max-per-batch", type=int, help="offsets or files per micro-batch")
        if takes_format:
            sub.add_argument("--format", help="input file format: text, json or parquet")
        for option in _own_options(fn):
            sub.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    return top


def start(spark: SparkSession, args: argparse.Namespace) -> list:
    """Start the chosen job; returns its streaming queries (none for the report)."""
    if args.job == "investment-report":
        input_format = args.format.removesuffix("-lines")
        investments.run_investment_report(spark, args.input, args.output, input_format, multi_line=args.format == "json")
        return []
    fn, positionals, takes_format = JOBS[args.job]
    options = {name: value for name in _own_options(fn) if (value := getattr(args, name)) is not None}
    if args.trigger:
        options["trigger"] = args.trigger
    if args.glob:
        options["file_glob"] = args.glob
    if takes_format and args.format:
        options["file_format"] = args.format
    if not takes_format and args.starting_offsets:
        options["starting_offsets"] = args.starting_offsets
    if not takes_format and args.max_per_batch:
        options["max_per_trigger"] = args.max_per_batch
    started = fn(spark, *[getattr(args, a) for a in positionals], **options)
    return started if isinstance(started, list) else [started]


def main(argv: Sequence[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tributary {args.job}").getOrCreate()
    for query in start(spark, args):
        sinks.run_to_end(query)


if __name__ == "__main__":
    main()
