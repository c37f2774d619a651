"""Licence notice detection in Spark SQL, using a positional inverted index of rare words.

Licence words are weighted by their inverse document frequency in the corpus. Each template's
highest-weighted words are indexed with their positions, with enough postings that any match
reaching ``min_score`` must hit at least two. Document words are joined to these postings, and hits
are grouped by the template start position they imply. Only these candidate passages are scored
and checked for the template's mandatory key phrases. The index scales with the templates and is
broadcast; the only text shuffled is the passages around rare words.

Words are runs of ASCII letters, digits and characters from other scripts, with A-Z lowercased.
"""

import json
import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    array_remove,
    asc_nulls_first,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    forall,
    format_string,
    from_json,
    greatest,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    split,
    translate,
    when,
)

from corater.llm.documents import row_key, text_or_empty
from corater.llm.license_templates import (
    SEPARATOR_PATTERN,
    TEMPLATES,
    LicenseTemplate,
    split_words,
)
from corater.plans.scratch import materialize

MIN_SCORE = 0.8
# Maximum number of positions that insertions and deletions may shift a word in a notice.
ALIGNMENT_TOLERANCE = 3
MIN_POSTING_HITS = 2

TEMPLATE_LIBRARY_SCHEMA = """array<struct<
    template: int, label: string, exact: boolean, slack: int, n_postings: int,
    wording: array<string>, key_phrases: array<string>
>>"""


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``(doc_id, label, exact, start, score)`` for each template match.

    ``start`` is a zero-based word offset. ``score`` is the fraction of template words found within
    ``ALIGNMENT_TOLERANCE`` of their expected position, and ``exact`` flags phrase templates, which
    must match word for word. Overlapping matches are all returned, and a notice with inserted words
    can match at adjacent offsets. Rows with the same id and text are deduplicated; other edge cases
    are handled as in ``build_license_report``.
    """
    return _match_templates(
        docs, _build_word_profiles(docs, templates), templates, min_score
    ).drop("key")


def build_license_report(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Summarize the ``find_license_matches`` results over the full text of each row of ``docs``.

    In addition to ``doc_id`` and ``n_words``, the *base* columns describe exact phrase matches:
    their count ``n_base``, their first and last start offsets ``first_word`` and ``last_word``
    (null if there are none), and ``base_labels``. ``labels`` also includes notice matches; both
    label lists are distinct, sorted and comma-separated. ``score`` is the best match score, or 0.

    Null or empty text has no words. Null and duplicate ids are preserved, and each row reports the
    matches in its own text. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    profiles = _build_word_profiles(docs, templates)
    exact_match_start = when(col("exact"), col("start"))
    match_summary = (
        _match_templates(docs, profiles, templates, min_score)
        .groupBy("key")
        .agg(
            count(exact_match_start).alias("n_base"),
            F.min(exact_match_start).alias("first_word"),
            F.max(exact_match_start).alias("last_word"),
            _concat_distinct_labels(when(col("exact"), col("label"))).alias(
                "base_labels"
            ),
            _concat_distinct_labels(col("label")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    report = (
        profiles.select("key", "doc_id", "n_words")
        .join(match_summary, "key", "left")
        .drop("key")
    )
    return report.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    lowercase_text = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = array_remove(split(lowercase_text, SEPARATOR_PATTERN), "")
    return docs.select(row_key().alias("key"), "doc_id", words.alias("words"))


def _build_word_profiles(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Materialize each row's word count and the distinct licence words it contains."""
    vocabulary = sorted({word for template in templates for word in template.words})
    return materialize(
        _tokenize_documents(docs).select(
            "key",
            "doc_id",
            size("words").cast("long").alias("n_words"),
            array_intersect("words", split(lit(" ".join(vocabulary)), " ")).alias(
                "known"
            ),
        )
    )


def _match_templates(
    docs: DataFrame,
    profiles: DataFrame,
    templates: Sequence[LicenseTemplate],
    min_score: float,
) -> DataFrame:
    library = _build_template_library(docs.sparkSession, templates, min_score)
    start = col("start")
    tolerance = col("slack")
    passage = col("passage")
    passage_start = greatest(start - tolerance, lit(0))
    passage_end = start + col("n_template_words") + tolerance
    candidates = (
        _tokenize_documents(docs)
        .select("*", posexplode_outer("words").alias("position", "word"))
        .join(broadcast(_select_rarest_postings(library, profiles)), "word")
        .withColumn("start", col("position") - col("offset"))
        .withColumn(
            "passage", F.slice("words", passage_start + 1, passage_end - passage_start)
        )
        .groupBy(
            "key",
            "doc_id",
            "template",
            "start",
            array_join(passage, " ").alias("passage"),
        )
        .agg(F.min("offset").alias("first_vote"), F.max("offset").alias("last_vote"))
        .join(broadcast(library), "template")
        .filter("first_vote < last_vote OR size(wording) = 1")
        .withColumn("passage_words", split(passage, " "))
    )

    def is_word_aligned(word: Column, offset: Column) -> Column:
        expected_position = start + offset - passage_start
        window_start = greatest(expected_position - tolerance, lit(0))
        window_size = greatest(expected_position + tolerance + 1 - window_start, lit(0))
        window_words = F.slice("passage_words", window_start + 1, window_size)
        return array_contains(window_words, word)

    def contains_phrase(phrase: Column) -> Column:
        return format_string(" %s ", passage).contains(phrase)

    return (
        candidates.filter(forall("key_phrases", contains_phrase))
        .withColumn(
            "score", size(F.filter("wording", is_word_aligned)) / size("wording")
        )
        .filter(col("score") >= min_score)
        .withColumn("start", greatest(start, lit(0)).cast("long"))
        .select("key", "doc_id", "label", "exact", "start", "score")
    )


def _select_rarest_postings(library: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the ``word`` and ``offset`` of each template's rarest words by document frequency."""
    doc_frequencies = (
        profiles.select(explode("known").alias("word")).groupBy("word").count()
    )
    rarity_window = Window.partitionBy("template").orderBy(
        asc_nulls_first("count"), "offset"
    )
    return (
        library.select("*", posexplode("wording").alias("offset", "word"))
        .join(broadcast(doc_frequencies), "word", "left")
        .withColumn("rarity", row_number().over(rarity_window))
        .filter("rarity <= n_postings")
        .select(
            "word",
            "template",
            "offset",
            "slack",
            size("wording").alias("n_template_words"),
        )
    )


def _build_template_library(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_score: float
) -> DataFrame:
    rows = []
    for template_id, template in enumerate(templates):
        is_exact, phrases = not template.key_phrases, template.key_phrases or [
            template.text
        ]
        max_missing_words = (
            0 if is_exact else math.ceil((1 - min_score) * len(template.words))
        )
        rows.append(
            {
                "template": template_id,
                "label": template.label,
                "exact": is_exact,
                "slack": 0 if is_exact else ALIGNMENT_TOLERANCE,
                "n_postings": max_missing_words + MIN_POSTING_HITS,
                "wording": template.words,
                "key_phrases": [
                    f" {' '.join(split_words(phrase))} " for phrase in phrases
                ],
            }
        )
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        inline(from_json(lit(json.dumps(rows)), TEMPLATE_LIBRARY_SCHEMA))
    )


def _concat_distinct_labels(label: Column) -> Column:
    return array_join(sort_array(collect_set(label)), ",")
