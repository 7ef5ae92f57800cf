"""Command line: run one job over a folder of tables.

    python -m skylane JOB TABLES [--out FOLDER] [--show N]
    python -m skylane key_files EXPORTS --out FOLDER
    python -m skylane train_files FLIGHTS --out MODEL
    python -m skylane evaluate_files FLIGHTS --model MODEL [--out FOLDER]
    python -m skylane publish_lines FILE --out TOPIC [--kafka SERVERS]
    python -m skylane read_messages TOPIC [--out FOLDER] [--kafka SERVERS]
    python -m skylane STREAM TOPIC --out FOLDER --checkpoint FOLDER [--model MODEL] [--kafka SERVERS] [--once]

JOB is a job name such as ``key_flights`` or ``evaluate_delay_model`` (``list``
prints them all). The result is written as Parquet to ``--out`` (a new
folder), or its first rows are printed. ``key_files`` starts from CSV exports,
``train_files`` and ``evaluate_files`` from JSON-lines flights. ``publish_lines``
sends every line of a file to a topic, and ``read_messages`` reads a topic from its
first message to its present end. A STREAM job (``stream_enrich``,
``stream_prediction_reports``, ``stream_flight_store``, ``stream_departure_board``) runs until it is
stopped, or with ``--once`` until all that is there now is processed; TOPIC is a
topic folder, or with ``--kafka`` the names of topics.
"""

from __future__ import annotations

import argparse
import sys

from skylane.plans import alerts, cleaning, delays, evaluation, files, history, history_model, messages, model, reports
from skylane.session import build_session
from skylane.sources.topics import stream_kafka
from skylane.streaming import board, jobs, store

JOBS = {
    "csv_scan": cleaning.csv_scan,
    "csv_line_validation": cleaning.csv_line_validation,
    "clean_flights": cleaning.clean_flights,
    "key_flights": cleaning.key_flights,
    "csv_to_keyed_flights": cleaning.csv_to_keyed_flights,
    "stage_counts": cleaning.stage_counts,
    "decode_json": messages.decode_json,
    "drain_topic": messages.drain_topic,
    "avg_delay_by_dow": reports.avg_delay_by_dow,
    "long_delays_by_origin": reports.long_delays_by_origin,
    "top_long_delay_origins": reports.top_long_delay_origins,
    "class_balance": reports.class_balance,
    "delay_status_by_origin": reports.delay_status_by_origin,
    "delayed_by_dest": reports.delayed_by_dest,
    "delayed_by_route": reports.delayed_by_route,
    "delayed_by_dow": reports.delayed_by_dow,
    "delayed_by_hour": reports.delayed_by_hour,
    "delayed_by_carrier": reports.delayed_by_carrier,
    "delay_rate_by_origin_hour": reports.delay_rate_by_origin_hour,
    "predicted_by_hour": evaluation.predicted_by_hour,
    "predicted_by_origin": evaluation.predicted_by_origin,
    "predicted_by_dest": evaluation.predicted_by_dest,
    "predicted_by_route": evaluation.predicted_by_route,
    "predicted_by_dow": evaluation.predicted_by_dow,
    "predicted_by_carrier": evaluation.predicted_by_carrier,
    "accuracy": evaluation.accuracy,
    "class_totals": evaluation.class_totals,
    "error_ratios": evaluation.error_ratios,
    "confusion_rates": evaluation.confusion_rates,
    "index_categories": model.index_categories,
    "cross_validate": model.cross_validate,
    "train_delay_model": model.train_delay_model,
    "evaluate_delay_model": model.evaluate_delay_model,
    "score_batch": model.score_batch,
    "feature_importances": model.feature_importances,
    "chronic_late_services": history.chronic_late_services,
    "match_predictions_to_outcomes": history.match_predictions_to_outcomes,
    "model_drift_by_week": history.model_drift_by_week,
    "missed_connections_by_hub": history.missed_connections_by_hub,
    "delay_episodes": delays.delay_episodes,
    "rebook_cancelled_flights": delays.rebook_cancelled_flights,
    "route_delay_percentiles": delays.route_delay_percentiles,
    "carrier_delay_vs_expected": delays.carrier_delay_vs_expected,
    "flight_history_features": delays.flight_history_features,
    "train_history_model": history_model.train_history_model,
}
# Jobs that write what they make to --out, and those whose result is a report.
FILE_JOBS = {"key_files": files.key_files, "archive_files": files.archive_files, "train_files": files.train_files, "publish_lines": files.publish_lines}
MODEL_REPORTS = {"evaluate_files": files.evaluate_files, "choose_alert_threshold": alerts.choose_alert_threshold}
REPORTS_ON_FILES = {**MODEL_REPORTS, "read_messages": files.read_messages}
STREAM_JOBS = {
    "stream_enrich": jobs.stream_enrich,
    "stream_prediction_reports": jobs.stream_prediction_reports,
    "stream_flight_store": store.stream_flight_store,
    "stream_departure_board": board.stream_departure_board,
}


def run_stream(spark, args) -> None:
    """Starts a streaming job and waits for its end."""
    topic = stream_kafka(spark, args.kafka, args.tables) if args.kafka else args.tables
    more = {}
    places = [args.out, args.checkpoint]
    if args.job == "stream_enrich":
        places.insert(0, args.model)
        more["kafka_servers"] = args.kafka
    STREAM_JOBS[args.job](spark, topic, *places, available_now=args.once, **more).awaitTermination()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m skylane", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--model", help="folder of the saved model that the job uses")
    parser.add_argument("--checkpoint", help="checkpoint folder of a stream")
    parser.add_argument("--kafka", help="Kafka servers to read from and to publish to")
    parser.add_argument("--once", action="store_true", help="end a stream when all input is processed")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted([*JOBS, *FILE_JOBS, *REPORTS_ON_FILES, *STREAM_JOBS])))
        return 0
    if args.job not in {*JOBS, *FILE_JOBS, *REPORTS_ON_FILES, *STREAM_JOBS} or not args.tables:
        parser.error(f"unknown job or no input: {args.job}")
    if args.job in {*FILE_JOBS, *STREAM_JOBS} and not args.out:
        parser.error(f"{args.job} needs --out")
    if args.job in STREAM_JOBS and not args.checkpoint or args.job in ("stream_enrich", *MODEL_REPORTS) and not args.model:
        parser.error(f"{args.job}: streams need --checkpoint, and jobs that use a saved model --model")
    spark = build_session(f"skylane-{args.job}")
    if args.job in STREAM_JOBS:
        run_stream(spark, args)
        return 0
    if args.job in FILE_JOBS:
        more = [args.kafka] if args.job == "publish_lines" else []
        FILE_JOBS[args.job](spark, args.tables, args.out, *more).show(args.show, truncate=False)
        return 0
    if args.job in REPORTS_ON_FILES:
        result = REPORTS_ON_FILES[args.job](spark, args.tables, args.model if args.job in MODEL_REPORTS else args.kafka)
    else:
        result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
