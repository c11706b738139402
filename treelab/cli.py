"""Run any built-in job from the command line.

Job parameters are exposed as options. Pass strings as is and all other values as JSON:

    treelab census_income_tree --data-dir data --out-dir out --settings '{"max_depth": 7}'
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from types import ModuleType

from pyspark.sql import DataFrame

from treelab.plans.evaluation import score_log
from treelab.plans.explanation import diagnostics, effects, exports
from treelab.plans.preparation import encodings, ingest, profiles, splits
from treelab.plans.scoring import monitoring, saved_models
from treelab.plans.training import (
    census,
    credit,
    furniture,
    promotion,
    surrogates,
    tuning,
)
from treelab.session import start_session
from treelab.spec import TreeSettings
from treelab.streaming import jobs as streams

Job = Callable[..., DataFrame]

# Every public function defined in these modules is registered as a job.
JOB_MODULES = (
    *(ingest, profiles, splits, encodings),
    *(census, credit, furniture, promotion, surrogates, tuning),
    *(saved_models, monitoring, score_log),
    *(exports, effects, diagnostics),
    streams,
)


def all_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the jobs defined in `modules`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job and either print the result's schema and first rows or write it to Parquet."""
    jobs = jobs or all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name, master, n_rows, output_path = map(
        options.pop, ("job", "master", "show", "save_to")
    )
    result_df = jobs[job_name](start_session(master), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.printSchema()
        result_df.show(n_rows, truncate=80)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    kwargs = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser("treelab", description=__doc__, **kwargs)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.split("\n")[0], description=doc, **kwargs
        )
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to show"
        )
        subparser.add_argument(
            "--save-to", metavar="PATH", help="new folder for the whole result"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    def settings(text: str) -> TreeSettings:
        return replace(parameter.default, **json.loads(text))

    converters = {str: str, str | None: str, TreeSettings: settings}
    # Require out_dir so that a job's output tables aren't written to the scratch directory.
    is_required = parameter.default is parameter.empty or parameter.name == "out_dir"
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=converters.get(parameter.annotation, json.loads),
        required=is_required,
        default=argparse.SUPPRESS,
        help=(
            None
            if is_required or parameter.default is None
            else f"default: {parameter.default}"
        ),
    )
