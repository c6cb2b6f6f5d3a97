"""Command-line interface: ``panelrisk <job> --data-dir <folder> [--out-dir <folder>]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from panelrisk import session
from panelrisk.plans import (
    deliveries,
    end_to_end,
    explanations,
    features,
    handover,
    panel,
    policy,
    profiles,
    saved_models,
    scorecards,
    splits,
    training,
    trials,
)
from panelrisk.sources.artifacts import materialize_table
from panelrisk.sources.workspace import resolve_output_dir
from panelrisk.streaming import scores, statements

DATA_DIR_VARIABLE = "PANELRISK_DATA_DIR"

# CLI options that are passed to jobs through the Spark session config.
SESSION_OPTIONS = {
    "as_of": session.AS_OF_SETTING,
    "cutoff": session.CUTOFF_SETTING,
    "columns": session.COLUMNS_SETTING,
    "categoricals": session.CATEGORICALS_SETTING,
    "balance": session.BALANCE_SETTING,
    "spend": session.SPEND_SETTING,
    "model_dir": session.MODEL_DIR_SETTING,
}

JOB_MODULES = (
    end_to_end,
    deliveries,
    panel,
    features,
    splits,
    profiles,
    training,
    handover,
    trials,
    saved_models,
    explanations,
    scorecards,
    policy,
    statements,
    scores,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``JOB_MODULES`` that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs().items()
    )
    parser = argparse.ArgumentParser(
        prog="panelrisk",
        description="Run a credit-risk job on Spark and write its result to <out-dir>/results/<job>.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs(), metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--data-dir",
        default=os.environ.get(DATA_DIR_VARIABLE),
        required=not os.environ.get(DATA_DIR_VARIABLE),
        help=f"the input folder (default: ${DATA_DIR_VARIABLE})",
    )
    parser.add_argument(
        "--out-dir",
        help="the output folder; give the same one again to resume (default: a new one)",
    )
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day on which the trailing windows end",
    )
    parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="the day of the last statements to use",
    )
    parser.add_argument(
        "--columns",
        help="the columns of delivered statements, in order and separated by commas",
    )
    parser.add_argument(
        "--categoricals", help="the columns that hold categories, separated by commas"
    )
    parser.add_argument(
        "--balance", help="the column of the balance that revenue is based on"
    )
    parser.add_argument(
        "--spend", help="the column of the spend that revenue is based on"
    )
    parser.add_argument(
        "--model-dir", help="the folder of the model to use, or to save for a handover"
    )
    parser.add_argument("--customer", help="the customer whose waterfall is wanted")
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: 20)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("panelrisk").setLevel(logging.INFO)

    spark, job, options = session.build_session(), jobs()[args.job], vars(args)
    for option, config_key in SESSION_OPTIONS.items():
        if options[option] is not None:
            spark.conf.set(config_key, str(options[option]))
    out_dir = options["out_dir"] = resolve_output_dir(spark, args.job, args.out_dir)
    accepted_params = inspect.signature(job).parameters.keys() & {
        "out_dir",
        "model_dir",
        "customer",
    }
    result_df = job(
        spark, args.data_dir, **{name: options[name] for name in accepted_params}
    )
    materialize_table(result_df, f"{out_dir}/results/{args.job}").show(args.show)
