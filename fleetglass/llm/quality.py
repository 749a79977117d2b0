"""Text quality classification with a sparse rule ensemble over document-level features.

The features and the fitted rules are both Spark expressions, so scoring is a single scan that stays
in the JVM and needs no shuffle. Training collects only the features of a bounded sample.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    col,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from fleetglass.llm.documents import unique_column_name, text_or_empty, with_column_once
from fleetglass.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from fleetglass.llm.training import labelled_sample

_DIVERSITY_WINDOW_WORDS = 100


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / greatest(denominator, lit(1))


def _lexical_diversity(words: Column) -> Column:
    """Compute the type-token ratio over fixed windows, so it does not decrease with text length."""

    def add_distinct_count(acc: Column, start: Column) -> Column:
        return acc + size(
            array_distinct(F.slice(words, start + 1, _DIVERSITY_WINDOW_WORDS))
        )

    window_starts = sequence(lit(0), size(words), lit(_DIVERSITY_WINDOW_WORDS))
    return _safe_ratio(
        aggregate(window_starts, lit(0), add_distinct_count), size(words)
    )


def text_statistics(text: Column) -> Column:
    """Return language-agnostic text features as a struct of doubles. All are 0 for empty text."""
    normalized = text
    for whitespace in "\t\n\v\f\r":
        normalized = replace(normalized, lit(whitespace), lit(" "))
    words = array_remove(split(normalized, " "), "")
    lines = array_remove(split(text, "\n"), "")
    n_chars = length(text)
    n_words = size(words)
    n_lines = size(lines)
    # Strip the most common characters so that counting the rarer classes scans a shorter string.
    rare_chars = regexp_replace(text, f"[{string.ascii_lowercase} ]+", "")

    def count_matches(pattern: str) -> Column:
        return regexp_count(normalized, lit(pattern))

    def char_ratio(pattern: str) -> Column:
        return _safe_ratio(
            length(rare_chars) - length(regexp_replace(rare_chars, pattern, "")),
            n_chars,
        )

    features = {
        "words": n_words.cast("double"),
        "chars_per_word": _safe_ratio(n_chars, n_words),
        "words_per_line": _safe_ratio(n_words, n_lines),
        "capital_share": char_ratio(r"\p{Lu}"),
        "digit_share": char_ratio("[0-9]"),
        "symbol_share": char_ratio(r"""[^\p{L}\s.,\p{N}\p{M}'"-]"""),
        "stops_per_word": _safe_ratio(count_matches(r"[.?!](?!\S)"), n_words),
        "short_word_share": _safe_ratio(count_matches(r" \p{L}{1,3}+(?!\S)"), n_words),
        "stutter_share": _safe_ratio(count_matches(r" ([^ ]++)(?= \1(?!\S))"), n_words),
        # Bind the words to a lambda argument so the text is split once, not once per window.
        "word_variety": transform(array(words), _lexical_diversity)[0],
        "distinct_line_share": _safe_ratio(size(array_distinct(lines)), n_lines),
    }
    return struct(*(value.alias(name) for name, value in features.items()))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``max_examples`` documents; ``label`` 1 means high quality.

    See :func:`labelled_sample` for label edge cases and :func:`fit_rule_ensemble` for the behaviour
    with too few examples.
    """
    sample = labelled_sample(docs, labels, max_examples)
    with_features = sample.select(
        "doc_id", "label", text_statistics(col("text")).alias("statistics")
    )
    examples = (
        with_features.select("doc_id", "label", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = {name: examples[name].to_numpy() for name in examples.column_names[2:]}
    return fit_rule_ensemble(features, examples["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: RuleEnsemble, output_col: str = "score"
) -> DataFrame:
    """Add the probability that each document is high quality, based only on its text.

    Null, empty and whitespace-only texts score 0. Duplicate rows get the same score, and empty input
    returns no rows. Other columns pass through, but an existing ``output_col`` is overwritten.
    """
    features_col = unique_column_name(docs, "_statistics")
    with_features = with_column_once(
        docs, features_col, text_statistics(text_or_empty())
    )
    features = col(features_col)
    score = when(features["words"] > 0, model.score(features)).otherwise(0.0)
    return with_features.withColumn(output_col, score).drop(features_col)


def filter_high_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float
) -> DataFrame:
    """Keep the documents that score at least ``min_score``, preserving the input columns.

    A model with no rules has no basis for rejecting a text, so it keeps every document with words.
    """
    score_col = unique_column_name(docs, "_score")
    is_high_quality = col(score_col) >= min_score if model.rules else col(score_col) > 0
    return score_quality(docs, model, score_col).filter(is_high_quality).drop(score_col)
