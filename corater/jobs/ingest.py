"""Jobs that validate, load, split and reindex ratings."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count, count_if

from corater.jobs.base import Outcome, finalize_output, job, load_training
from corater.operators import matrix
from corater.operators.pairs import canonicalize_pairs
from corater.operators.ratings import RATING_COLUMNS
from corater.plans.branches import union_with_label
from corater.sources.inputs import Inputs
from corater.sources.lines import parse_lines
from corater.sources.sinks import write_table


@job
def load_ratings(
    spark: SparkSession,
    ratings: str,
    output: str,
    header: str = "token",
    strict: bool = False,
) -> Outcome:
    """Load rating text files into a typed table, dropping headers and quarantining invalid lines.

    With ``strict``, an invalid line fails the job before anything is written.
    """
    loader = Inputs(spark)
    ratings_df = loader.ratings(ratings, header=header)
    if strict and loader.report().get("lines_set_aside"):
        bad_row = loader.rejected.orderBy("line_id").first()
        raise ValueError(
            f"line {bad_row.line_id} of the input, in {bad_row.file_name}: {bad_row.status}"
        )
    output_df = write_table(ratings_df, output)
    return finalize_output(output_df, output, loader, {"ratings": output_df.count()})


@job
def load_pairs(spark: SparkSession, pairs: str, output: str) -> Outcome:
    """Load headerless item pair files into a table of distinct unordered pairs."""
    loader = Inputs(spark)
    return finalize_output(
        write_table(canonicalize_pairs(loader.pairs(pairs)), output), output, loader
    )


@job
def validate_files(
    spark: SparkSession, ratings: str, holdout: str, output: str
) -> Outcome:
    """Report whether each ratings and holdout file passes strict validation, and any errors."""
    sources = {"ratings": ratings, "holdout": holdout}
    checks = {
        name: parse_lines(spark, path, RATING_COLUMNS).by_file()
        for name, path in sources.items()
    }
    output_df = write_table(union_with_label("source", checks), output)
    n_files, n_failing = output_df.agg(count("*"), count_if(~col("passes"))).first()
    return finalize_output(
        output_df, output, Inputs(spark), {"files": n_files, "failing_files": n_failing}
    )


@job
def split_training(
    spark: SparkSession, ratings: str, holdout: str, output: str
) -> Outcome:
    """Write the training table by excluding the holdout set from the ratings."""
    loader = Inputs(spark)
    return finalize_output(
        write_table(load_training(loader, ratings, holdout), output), output, loader
    )


@job
def renumber_ids(
    spark: SparkSession, ratings: str, mapping: str, output: str
) -> Outcome:
    """Assign contiguous zero-based user and item IDs; write the mapping and remapped ratings."""
    loader = Inputs(spark)
    ratings_df = loader.ratings(ratings)
    mapping_df = write_table(matrix.dense_ids(ratings_df), mapping)
    write_table(
        matrix.remap_ids(ratings_df.select(*RATING_COLUMNS), mapping_df), output
    )
    return finalize_output(mapping_df, output, loader)
