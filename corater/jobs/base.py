"""What all batch jobs share: a scratch scope, a result, and the side outputs of a run."""

import functools
import inspect
import json
import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import permutations
from typing import Any, Concatenate, ParamSpec

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from corater.operators.ratings import exclude_holdout, filter_valid_ratings
from corater.plans.scratch import scratch_scope
from corater.sources import files
from corater.sources.inputs import Inputs

log = logging.getLogger("corater")

Arguments = ParamSpec("Arguments")
Report = dict[str, Any]

# The parameters that name a folder which a job replaces, and those that name what it reads.
OUTPUT_PATH_PARAMS = ("output", "details", "scores", "mapping")
INPUT_PATH_PARAMS = ("ratings", "holdout", "listed", "pairs", "model")


@dataclass(frozen=True)
class Outcome:
    """What a job stored, read back as a ``table``, and the figures that it has to ``report``."""

    table: DataFrame
    report: Report = field(default_factory=dict)


def job(
    run: Callable[Concatenate[SparkSession, Arguments], Outcome],
) -> Callable[Concatenate[SparkSession, Arguments], Outcome]:
    """Run a job in a scratch scope of its own and log its report."""

    @functools.wraps(run)
    def scoped(
        spark: SparkSession, *args: Arguments.args, **kwargs: Arguments.kwargs
    ) -> Outcome:
        _validate_output_paths(
            spark, inspect.signature(run).bind(spark, *args, **kwargs).arguments
        )
        with scratch_scope(spark):
            outcome = run(spark, *args, **kwargs)
        log.info("%s finished: %s", run.__name__, json.dumps(outcome.report))
        return outcome

    return scoped


def load_training(inputs: Inputs, ratings: str, holdout: str | None) -> DataFrame:
    """The usable ratings at one path, less those held out at the other if it is given."""
    rows = inputs.ratings(ratings)
    return (
        exclude_holdout(rows, inputs.ratings(holdout, "holdout"))
        if holdout
        else filter_valid_ratings(rows)
    )


def finalize_output(
    table: DataFrame, output: str, inputs: Inputs, report: Report | None = None
) -> Outcome:
    """Add the lines set aside and the report to a freshly written ``output`` folder.

    They are named ``_rejected`` and ``_report.json``, which Spark skips when it reads the folder.
    The report comes last, so its presence means that the run is complete.
    """
    spark = table.sparkSession
    report = (report or {}) | inputs.report()
    if inputs.rejected is not None:
        inputs.rejected.write.parquet(f"{output}/_rejected")
    files.write_text(
        spark, f"{output}/_report.json", json.dumps(report, indent=2) + "\n"
    )
    return Outcome(table, report)


def checksum(rows: DataFrame) -> str:
    """A name for the contents of a table, whatever the order of its rows."""
    total = rows.agg(F.sum(xxhash64(*rows.columns).cast("decimal(38, 0)"))).first()[0]
    return f"{int(total or 0) % 2**64:016x}"


def _validate_output_paths(spark: SparkSession, arguments: dict[str, Any]) -> None:
    """Refuse an output folder that is, holds or lies in another of the job's paths or patterns."""
    paths = {
        name: files.canonicalize_path(spark, arguments[name]).split("/")
        for name in OUTPUT_PATH_PARAMS + INPUT_PATH_PARAMS
        if arguments.get(name)
    }
    for output, other in permutations(paths, 2):
        steps = zip(paths[output], paths[other])
        if output in OUTPUT_PATH_PARAMS and all(
            files.name_matches(spark, *step) for step in steps
        ):
            raise ValueError(
                f"writing {output} to {arguments[output]} would replace {other}"
            )
