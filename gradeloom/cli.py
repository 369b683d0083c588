"""Command-line interface for listing jobs, running a job and running SQL queries."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json

from gradeloom.operators.sql import NamedQuery, run_named_queries, register_exam_tables
from gradeloom.plans import all_jobs
from gradeloom.plans.questions import sql_ad_hoc
from gradeloom.session import build_session
from gradeloom.sources.files import FORMATS, write_report


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gradeloom").setLevel(logging.INFO)
    try:
        options.command(options)
    except (
        argparse.ArgumentTypeError,
        FileExistsError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder that holds the exam tables"
    )
    common_parser.add_argument(
        "--param",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="JSON or text; repeatable",
    )
    common_parser.add_argument(
        "--overwrite", action="store_true", help="replace output that already exists"
    )
    common_parser.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="save the whole result instead of printing its first rows",
    )
    output_parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="format for --save"
    )
    output_parser.add_argument(
        "--rows", type=int, default=40, help="number of rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="gradeloom", description="Exam-result analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser(
        "list", help="list the jobs and their parameters"
    ).set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser, output_parser], help="run a job"
    )
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--output", metavar="FOLDER", help="where a job that writes tables keeps them"
    )
    run_parser.set_defaults(command=_run_job)

    sql_parser = subparsers.add_parser(
        "sql", parents=[common_parser, output_parser], help="run one SQL query"
    )
    sql_parser.add_argument("query")
    sql_parser.set_defaults(command=_run_sql)

    questions_parser = subparsers.add_parser(
        "questions",
        parents=[common_parser],
        help="save the answer to each of some SQL files",
    )
    questions_parser.add_argument("files", nargs="+", type=Path)
    questions_parser.add_argument(
        "--output", metavar="FOLDER", required=True, help="gets one subfolder per file"
    )
    questions_parser.set_defaults(command=_run_questions)
    return parser


def _parse_parameter(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(all_jobs().items()):
        parameters = ", ".join(list(inspect.signature(job).parameters)[2:])
        print(f"{name}({parameters})\n    {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = all_jobs().get(options.job)
    if job is None:
        raise argparse.ArgumentTypeError(
            f"there is no job {options.job!r}; see 'gradeloom list'"
        )
    accepted_params = list(inspect.signature(job).parameters)[2:]
    job_kwargs = dict(options.param)
    if options.output:
        job_kwargs["output"] = options.output
    if options.overwrite and "overwrite" in accepted_params:
        job_kwargs["overwrite"] = True
    if unknown_params := sorted(set(job_kwargs) - set(accepted_params)):
        raise argparse.ArgumentTypeError(
            f"{options.job} takes no {', '.join(unknown_params)}; it takes {accepted_params}"
        )
    _output_result(
        job(build_session(options.master), options.data, **job_kwargs), options
    )


def _run_sql(options: argparse.Namespace) -> None:
    _output_result(
        sql_ad_hoc(
            build_session(options.master),
            options.data,
            options.query,
            dict(options.param),
        ),
        options,
    )


def _run_questions(options: argparse.Namespace) -> None:
    queries = [
        NamedQuery(file.stem, file.read_text(encoding="utf-8"), dict(options.param))
        for file in options.files
    ]
    spark = build_session(options.master)
    register_exam_tables(spark, options.data)
    for name, result in run_named_queries(
        spark, queries, options.output, options.overwrite
    ).items():
        print(f"{name}: {result.count()} rows")


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if not options.save:
        result.show(options.rows, truncate=100)
        return
    if options.format == "csv":
        nested_columns = [
            name
            for name, dtype in result.dtypes
            if dtype.startswith(("array", "map", "struct"))
        ]
        result = result.withColumns({name: to_json(name) for name in nested_columns})
    write_report(result, options.save, options.format, overwrite=options.overwrite)
