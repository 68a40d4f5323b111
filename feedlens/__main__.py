"""Command line: run a report, or start the streaming jobs.

    python -m feedlens list
    python -m feedlens report NAME --base DIR [--out PATH] [--format parquet|csv|json]
        [--param keyword=AI] [--param k=20]
    python -m feedlens stream live --kafka HOST:PORT --topic T --sink-root DIR \\
        --checkpoint-root DIR [--trigger "10 seconds"] [--history]
    python -m feedlens stream archive|closed|quarantine ... (same options)
    python -m feedlens stream scoring --model DIR ... (same options)
    python -m feedlens load-corpus CSV --out DIR


With ``spark-submit`` the session comes from the submit options; run locally
it uses ``--master`` (default ``local[*]``). Without ``--out`` a report is
shown instead of written.
"""

from __future__ import annotations

import argparse
import json
import sys
from pathlib import Path

from feedlens.config import build_session
from feedlens.plans.catalog import reports


def _report(args) -> None:
    spark = build_session(f"feedlens-{args.name}", args.master)
    params = {}
    for item in args.param or []:
        key, _, value = item.partition("=")
        params[key] = int(value) if value.lstrip("-").isdigit() else value
    df = reports()[args.name](spark, args.base, **params)
    if args.out:
        df.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        df.show(args.rows, truncate=False)


def _stream(args) -> None:
    from feedlens.sources.feed import file_records, kafka_records
    from feedlens.streaming import jobs
    from feedlens.streaming.runner import await_queries

    spark = build_session(f"feedlens-{args.job}", args.master)
    if args.kafka:
        records = kafka_records(spark, args.kafka, args.topic,
                                max_offsets_per_trigger=args.max_offsets)
    else:
        records = file_records(spark, args.folder, max_files_per_trigger=args.max_files)
    common = dict(available_now=args.available_now, processing_time=args.trigger)
    root, cp = args.sink_root.rstrip("/"), args.checkpoint_root
    writers = jobs.NO_WRITERS
    if args.jdbc:
        properties = json.loads(Path(args.jdbc_properties).read_text()) if args.jdbc_properties else {}
        writers = jobs.jdbc_writers(args.jdbc, properties)
    if args.job == "live":
        started = jobs.start_live_aggregates(records, root, cp, history=args.history,
                                             writers=writers, console=args.console, **common)
    elif args.job == "archive":
        started = [jobs.start_keyword_archive(records, f"{root}/archive", cp, writers=writers,
                                              **common)]
    elif args.job == "closed":
        started = [jobs.start_closed_counts(records, f"{root}/closed_counts", cp, **common)]
    elif args.job == "scoring":
        from feedlens.operators.sentiment import load_model
        if not args.model:
            raise SystemExit("stream scoring needs --model (a saved sentiment model)")
        started = [jobs.start_live_scoring(records, load_model(args.model),
                                           f"{root}/scores", cp, writers=writers, **common)]
    else:
        started = [jobs.start_validation_router(records, f"{root}/quarantine",
                                                f"{root}/posts", cp, **common)]
    await_queries(spark, started)


def _load_corpus(args) -> None:
    from feedlens.sources.corpus_csv import read_corpus_csv

    spark = build_session("feedlens-load-corpus", args.master)
    load = read_corpus_csv(spark, args.csv)
    out = args.out.rstrip("/")
    load.rows.write.mode("errorifexists").parquet(f"{out}/rows")
    load.malformed.write.mode("errorifexists").parquet(f"{out}/malformed")
    print(f"malformed lines set aside: {spark.read.parquet(f'{out}/malformed').count()}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedlens")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    rep = sub.add_parser("report")
    rep.add_argument("name", choices=sorted(reports()))
    rep.add_argument("--base", required=True)
    rep.add_argument("--out")
    rep.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    rep.add_argument("--rows", type=int, default=20)
    rep.add_argument("--param", action="append",
                     help="report parameter as key=value, e.g. keyword=AI, k=20")
    st = sub.add_parser("stream")
    st.add_argument("job", choices=["live", "archive", "closed", "quarantine", "scoring"])
    st.add_argument("--model")
    st.add_argument("--kafka")
    st.add_argument("--topic")
    st.add_argument("--folder")
    st.add_argument("--sink-root", required=True)
    st.add_argument("--checkpoint-root", required=True)
    st.add_argument("--trigger", default=None)
    st.add_argument("--available-now", action="store_true")
    st.add_argument("--history", action="store_true")
    st.add_argument("--console", action="store_true", help="also print each result (live)")
    st.add_argument("--jdbc", help="database URL; tables there replace the folder tables"
                                   " (live, archive, scoring)")
    st.add_argument("--jdbc-properties", help="JSON file with the connection's user, driver, ...")
    st.add_argument("--max-offsets", type=int)
    st.add_argument("--max-files", type=int)
    lc = sub.add_parser("load-corpus")
    lc.add_argument("csv")
    lc.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(reports())))
    elif args.command == "report":
        _report(args)
    elif args.command == "load-corpus":
        _load_corpus(args)
    else:
        if not args.kafka and not args.folder:
            parser.error("stream needs --kafka (with --topic) or --folder")
        _stream(args)


if __name__ == "__main__":
    main(sys.argv[1:])
