"""Command-line interface for running built-in queries, analyses, ad hoc SQL, scrapes and loads, and publishing models."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from touchline.analyses.dashboard import ALL_TEAMS, Dashboard
from touchline.catalog import AREAS, get_all_queries, get_area_queries
from touchline.extraction.rules import DEFAULT_RULES, SiteRules
from touchline.functions.dates import COMMON_LAYOUTS
from touchline.loading.date_layouts import ANY_LAYOUT
from touchline.plans.file_load import load_csv_folder
from touchline.plans.load import OnFault, count_rows_by_season
from touchline.plans.scrape import scrape_to_staging
from touchline.quality.profiles import profile_published_columns
from touchline.runtime import build_session
from touchline.sources.csv_output import write_csv
from touchline.sources.model import open_model, run_sql
from touchline.sources.named_tables import publish_model
from touchline.sources.schemas import HEADERS_BY_KIND
from touchline.sources.tables import read_pages
from touchline.sources.view_script import DIALECTS, build_view_statements


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        _print_queries()
        return
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    try:
        result = options.action(build_session(), options)
    except ValueError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if isinstance(result, str):
        print(result)
    elif options.csv:
        write_csv(result, options.csv)
    elif options.parquet:
        result.write.parquet(options.parquet)
    else:
        result.show(options.rows, truncate=False)


def _print_queries() -> None:
    for area in AREAS:
        print(f"{area}:")
        for name, query in get_area_queries(area).items():
            print(f"  {name:28} {inspect.getdoc(query)}")


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = get_all_queries()[options.name]
    parameters = list(inspect.signature(query).parameters.values())[2:]
    return query(
        spark,
        options.data,
        **{
            parameter.name: getattr(options, parameter.name) for parameter in parameters
        },
    )


def _run_analysis(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    model = open_model(spark, options.model, options.competition, options.season)
    return Dashboard(model, options.team).run(options.name)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    model = open_model(spark, options.model, options.competition, options.season)
    return run_sql(model, options.statement, dict(options.bind))


def _scrape(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    rule_kwargs = {name: getattr(options, name) for name in vars(DEFAULT_RULES)}
    rules = SiteRules(
        **rule_kwargs | {"player_keywords": tuple(options.player_keywords)}
    )
    return scrape_to_staging(
        read_pages(spark, options.data), options.staging, rules
    ).read("extraction_totals")


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    header_overrides = dict(options.header)
    headers = {
        kind: {
            name: header_overrides.get(label, label)
            for name, label in default_headers.items()
        }
        for kind, default_headers in HEADERS_BY_KIND.items()
    }
    load_kwargs = {
        name: getattr(options, name)
        for name in ("on_fault", "league", "season", "as_scraped", "date_layouts")
    }
    return count_rows_by_season(
        load_csv_folder(
            spark, options.folder, options.model, headers=headers, **load_kwargs
        )
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    publish_model(spark, options.model, options.namespace)
    return profile_published_columns(spark, options.namespace)


def _generate_view_ddl(spark: SparkSession, options: argparse.Namespace) -> str:
    return "\n".join(
        f"{statement};"
        for statement in build_view_statements(spark, options.model, options.dialect)
    )


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_group = output_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    output_group.add_argument(
        "--csv", metavar="FOLDER", help="write the whole result to a new CSV folder"
    )
    output_group.add_argument(
        "--parquet",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )

    model_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    model_parser.add_argument(
        "model", help="a loaded model, or a data folder with the seven tables"
    )
    model_parser.add_argument("--competition")
    model_parser.add_argument("--season")

    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the ready-made queries")

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made query on a data folder"
    )
    run_parser.set_defaults(action=_run_query)
    query_subparsers = run_parser.add_subparsers(
        dest="name", required=True, metavar="QUERY"
    )
    for name, query in get_all_queries().items():
        query_parser = query_subparsers.add_parser(
            name, description=inspect.getdoc(query), parents=[output_parser]
        )
        query_parser.add_argument("data", help="the data folder")
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            kwargs = {bool: {"action": "store_true"}, int: {"type": int}}.get(
                type(parameter.default), {}
            )
            query_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                **kwargs,
            )

    analysis_parser = subparsers.add_parser(
        "analysis", help="run one of the ten dashboard analyses", parents=[model_parser]
    )
    analysis_parser.add_argument("name", help="its name or its French title")
    analysis_parser.add_argument("--team", default=ALL_TEAMS)
    analysis_parser.set_defaults(action=_run_analysis)

    sql_parser = subparsers.add_parser(
        "sql", help="run an SQL query on a model", parents=[model_parser]
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--bind",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "TEXT"),
        help="the value of :NAME",
    )
    sql_parser.set_defaults(action=_run_sql)

    scrape_parser = subparsers.add_parser(
        "scrape",
        help="stage a data folder's fetched pages as CSV files",
        parents=[output_parser],
    )
    scrape_parser.add_argument("data", help="the data folder")
    scrape_parser.add_argument("staging", help="where to write, for a later load-csv")
    for name, default in vars(DEFAULT_RULES).items():
        kwargs = {tuple: {"nargs": "+"}, str: {}}.get(type(default), {"type": int})
        scrape_parser.add_argument(
            f"--{name.replace('_', '-')}", default=default, **kwargs
        )
    scrape_parser.set_defaults(action=_scrape)

    load_parser = subparsers.add_parser(
        "load-csv",
        help="load a scrape or a folder of CSV files into a model",
        parents=[output_parser],
    )
    load_parser.add_argument(
        "folder",
        help="the output of a scrape, or a folder with <league>/<season>/*.csv",
    )
    load_parser.add_argument("model")
    load_parser.add_argument(
        "--league", help="the league of all files, in place of that level of subfolders"
    )
    load_parser.add_argument(
        "--season", help="the season of all files, in place of that level of subfolders"
    )
    load_parser.add_argument(
        "--header",
        nargs=2,
        action="append",
        default=[],
        metavar=("USUAL", "ACTUAL"),
        help="a column's other name",
    )
    load_parser.add_argument(
        "--as-scraped",
        action="store_true",
        help="in a scrape, keep NA as text and read Age_Age as Age",
    )
    load_parser.add_argument(
        "--on-fault", choices=get_args(OnFault), default="quarantine"
    )
    date_group = load_parser.add_mutually_exclusive_group()
    date_group.add_argument(
        "--date-layouts",
        nargs="+",
        metavar="LAYOUT",
        help="such as dd/MM/yyyy; each file gets its best fit",
    )
    date_group.add_argument(
        "--infer-dates",
        dest="date_layouts",
        action="store_const",
        const=COMMON_LAYOUTS,
        help="try the common layouts",
    )
    date_group.add_argument(
        "--discover-dates",
        dest="date_layouts",
        action="store_const",
        const=ANY_LAYOUT,
        help="find unlisted ones too",
    )
    load_parser.set_defaults(action=_load_csv)

    publish_parser = subparsers.add_parser(
        "publish",
        help="name a model's tables in the session's catalog",
        parents=[output_parser],
    )
    publish_parser.add_argument("model", help="a loaded model")
    publish_parser.add_argument("namespace")
    publish_parser.set_defaults(action=_publish)

    views_parser = subparsers.add_parser(
        "views",
        help="print SQL that names a model's tables in a tool with no shared catalog",
    )
    views_parser.add_argument("model", help="a loaded model")
    views_parser.add_argument("--dialect", choices=DIALECTS, default="spark")
    views_parser.set_defaults(action=_generate_view_ddl)
    return parser
