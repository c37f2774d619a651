"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

import argparse
import dataclasses
import inspect
import json
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from corater.functions.measures import MEASURES
from corater.jobs import factors, ingest, neighbours, predict, refresh, similar_items
from corater.jobs.base import Outcome
from corater.operators.neighbourhood import COMBINERS
from corater.operators.ratings import SIDES
from corater.operators.search import METHODS
from corater.queries.catalog import build_catalog
from corater.session import build_session
from corater.sources.lines import HEADER_RULES
from corater.sources.sinks import write_table
from corater.streaming import models, ratings


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> Outcome:
    """Run a catalog query on a directory of tables, and write the result or show its first rows."""
    result_df = build_catalog()[name](spark, data_dir)
    if output:
        result_df = write_table(result_df, output)
        return Outcome(result_df, {"rows": result_df.count()})
    result_df.show()
    return Outcome(result_df)


COMMANDS: dict[str, Callable[..., Outcome]] = {
    command.__name__.replace("_", "-"): command
    for command in (
        ingest.validate_files,
        ingest.load_ratings,
        ingest.load_pairs,
        ingest.split_training,
        ingest.renumber_ids,
        similar_items.jaccard_join,
        similar_items.cosine_join,
        similar_items.tune_search,
        similar_items.ground_truth,
        similar_items.export_overlaps,
        similar_items.build_bucket_index,
        predict.predict_user_based,
        predict.predict_item_based,
        predict.tune_item_overlap,
        predict.predict_user_imputed,
        predict.predict_model_based,
        predict.predict_blended,
        predict.predict_baseline,
        neighbours.augment_training,
        neighbours.recommend_by_neighbours,
        neighbours.recommend_for_all,
        factors.fit_model,
        factors.train_resumably,
        factors.score_with_model,
        factors.recommend_by_model,
        factors.fold_in_users,
        refresh.merge_feed,
        refresh.refresh_similar_items,
        refresh.refresh_user_graph,
        refresh.refresh_recommendations,
        ratings.stream_ingest,
        ratings.stream_latest,
        ratings.stream_means,
        ratings.stream_similar_items,
        models.stream_predictions,
        models.stream_daily_error,
        models.stream_factors,
        query,
    )
}

CHOICES = {
    "combine": COMBINERS,
    "header": HEADER_RULES,
    "item_pairs": (*METHODS, "all"),
    "measure": tuple(MEASURES),
    "method": METHODS,
    "name": tuple(build_catalog()),
    "side": SIDES,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each command."""
    parser = argparse.ArgumentParser(
        prog="corater",
        description="Similarity search and collaborative filtering on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in _get_cli_parameters(command):
            is_dataclass = dataclasses.is_dataclass(parameter.annotation)
            for argument in (
                _get_cli_parameters(parameter.annotation)
                if is_dataclass
                else [parameter]
            ):
                _add_argument(subparser, argument)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report as JSON."""
    args = vars(build_parser().parse_args(argv))
    command = COMMANDS[args["command"]]
    result = command(
        build_session(f"corater {args['command']}"), **_bind_arguments(command, args)
    )
    print(json.dumps(result.report, indent=2))


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [parameter for parameter in parameters if parameter.name != "spark"]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    flag = f"--{parameter.name.replace('_', '-')}"
    choices = CHOICES.get(parameter.name)
    if parameter.default is inspect.Parameter.empty:
        arg_help = ", ".join(choices) if choices else "a path"
        parser.add_argument(
            parameter.name, choices=choices, metavar=parameter.name, help=arg_help
        )
    elif arg_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        flag_help = "optional" if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            flag,
            type=arg_type,
            default=parameter.default,
            choices=choices,
            help=flag_help,
        )


def _bind_arguments(function: Callable, args: dict[str, object]) -> dict[str, object]:
    """Map parsed CLI arguments to keyword arguments, building each dataclass from its fields."""
    return {
        parameter.name: (
            parameter.annotation(**_bind_arguments(parameter.annotation, args))
            if dataclasses.is_dataclass(parameter.annotation)
            else args[parameter.name]
        )
        for parameter in _get_cli_parameters(function)
    }
