"""Command-line entry point for scheduled runs.

    spark-submit --master yarn spendlab/__main__.py refresh --data /warehouse/marketing
    python -m spendlab score --data /warehouse/marketing --output /warehouse/scores

``refresh`` rebuilds the monthly tables, retrains and gates the model, and
prints the training report as JSON; any error ends the run with a non-zero
exit status. With ``--changed-only`` it rebuilds only months whose source rows
changed since the last such run, and retrains only if that changed the training
rows. ``score`` writes every scenario's prediction as Parquet.
"""

from __future__ import annotations

import argparse
import json
import sys

from spendlab.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spendlab")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild the monthly tables, then retrain and gate the model")
    refresh.add_argument("--data", required=True, help="folder holding the source tables")
    refresh.add_argument("--root", help="output folder (default: under spark.checkpoint.dir)")
    refresh.add_argument("--changed-only", action="store_true", help="rebuild only what changed since the last such run")
    score = sub.add_parser("score", help="score every what-if budget with the registered model")
    score.add_argument("--data", required=True, help="folder holding the source tables")
    score.add_argument("--output", required=True, help="new folder for the scored scenarios")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh" and args.changed_only:
        from spendlab.plans.refresh import current_report, refresh_changed
        from spendlab.session import workspace
        from spendlab.sources.tables import SourceTables

        root, tables = args.root or workspace(spark), SourceTables(spark, args.data)
        refresh_changed(spark, tables.campaign_spend, tables.monthly_revenue, root)
        print(json.dumps(current_report(spark, root)))
    elif args.command == "refresh":
        from spendlab.plans.training import refresh_and_retrain

        report = refresh_and_retrain(spark, args.data, root=args.root).first().asDict()
        print(json.dumps(report))
    else:
        from spendlab.plans.scenarios import score_scenarios

        score_scenarios(spark, args.data).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
