"""Score documents for toxicity based on the terms they contain and the context of each match.

The lexicon combines a seed list with abusive words learned from labelled examples. A logistic
regression converts a text's matches into a probability. It is fitted on out-of-fold features: each
example is matched against a lexicon built without it, so spurious terms do not inflate the weights.
Scoring is a single scan with no shuffle.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrow_udf,
    avg,
    col,
    count_if,
    explode,
    greatest,
    length,
    lit,
    log,
    log1p,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from fleetglass.llm.abusive_terms import Lexicon, Term, distinct_words, find_terms
from fleetglass.llm.batches import cache_per_worker, use_small_batches
from fleetglass.llm.documents import unique_column_name, text_or_empty, with_column_once
from fleetglass.llm.fuzzy_terms import MAX_TERM_LENGTH, TermTrie
from fleetglass.llm.shingles import shingle_sets
from fleetglass.llm.training import fit_lasso_logistic, labelled_sample, probability
from fleetglass.sources.scratch import materialize

# Common English insults, included even when there are too few labels to learn them.
SEED_TERMS = (
    "asshole bastard bitch cretin dimwit dumbass idiot imbecile jackass loser moron scumbag stupid"
).split()

_FOLDS = 4
_SEED_EXAMPLES = 3
_UNTRAINED_WEIGHT = 4.0
_MIN_EXAMPLES = 3
_MIN_RATE_RATIO = 5
# Significance threshold for a learned term: the log odds against its counts arising by chance.
_MIN_LOG_LIKELIHOOD_RATIO = 7.0


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a logistic regression over features of its matches.

    The weights apply to ``log1p(match_score)``, ``sqrt(match_score / n_words)`` and
    ``log(n_words)``, where ``match_score`` is the sum of context-adjusted match weights. The
    defaults flag a single plain use of a seed term.
    """

    lexicon: Lexicon
    intercept: float = -3.0
    weights: tuple[float, ...] = (3.0, 0.0, 0.0)


def _features(match_result: Column) -> list[Column]:
    match_score = aggregate(
        match_result["matches"],
        lit(0.0),
        lambda acc, match: acc + match["weight"] * match["context"],
    )
    n_words = greatest(match_result["n_words"], lit(1))
    return [log1p(match_score), sqrt(match_score / n_words), log(n_words)]


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash value, which near-duplicates usually share.

    Otherwise every word of a heavily duplicated toxic text would be learned as a term.
    """
    use_small_batches(sample.sparkSession)

    @arrow_udf("long")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingles[:1].sum() for shingles in shingle_sets(texts, width=5)]
        )

    grouped = sample.withColumn("family", compute_minhash("text")).groupBy(
        "family", "label"
    )
    deduplicated = grouped.agg(F.min(struct("doc_id", "text")).alias("first"))
    return deduplicated.select(
        "first.*", "label", (col("family") % _FOLDS).alias("fold")
    )


def _max_edit_distance(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


def _log_likelihood_ratio(
    n_toxic: Column, n_clean: Column, toxic_rate: float
) -> Column:
    """Return a word's binomial log-likelihood ratio for toxicity, or null if it fails a threshold."""
    n_total = n_toxic + n_clean
    llr = n_toxic * log(try_divide(n_toxic, n_total) / toxic_rate) + n_clean * log(
        try_divide(greatest(n_clean, lit(1)), n_total) / (1 - toxic_rate)
    )
    meets_rate_ratio = (
        n_toxic * (1 - toxic_rate) >= _MIN_RATE_RATIO * n_clean * toxic_rate
    )
    return when(
        (n_toxic >= _MIN_EXAMPLES)
        & meets_rate_ratio
        & (llr >= _MIN_LOG_LIKELIHOOD_RATIO),
        llr,
    )


def _count_outside_fold(fold: int, label: int) -> Column:
    return count_if((col("fold") != fold) & (col("label") == label))


def _word_counts(examples: DataFrame, toxic_rate: float) -> DataFrame:
    """Compute each word's ``toxic`` and ``clean`` counts and log-likelihood ratio (``surprise``).

    Each is an array with one element per held-out fold, followed by one for all examples.
    """
    word = explode(distinct_words(examples.sparkSession, col("text")))
    words = examples.select("fold", "label", word.alias("word"))
    counts = (
        words.filter(length("word") <= MAX_TERM_LENGTH)
        .groupBy("word")
        .agg(
            array(*(_count_outside_fold(fold, 1) for fold in range(_FOLDS + 1))).alias(
                "toxic"
            ),
            array(*(_count_outside_fold(fold, 0) for fold in range(_FOLDS + 1))).alias(
                "clean"
            ),
        )
    )
    llrs = zip_with(
        "toxic", "clean", lambda a, b: _log_likelihood_ratio(a, b, toxic_rate)
    )
    return materialize(counts.withColumn("surprise", llrs), "word-counts")


def _collect_candidate_words(
    counts: DataFrame, seeds: Sequence[str], max_terms: int
) -> list[Mapping]:
    """Collect counts for candidate terms and the most frequent clean words that fuzzy-match them."""
    is_seed = col("word").isin(list(seeds))
    max_llr = array_max("surprise")
    candidates = counts.filter(is_seed | max_llr.isNotNull())
    top_candidates = (
        candidates.orderBy(is_seed.desc(), max_llr.desc(), "word")
        .limit(max_terms)
        .toArrow()
    )
    terms = [*seeds, *top_candidates["word"].to_pylist()]
    get_trie = cache_per_worker(
        counts.sparkSession,
        TermTrie,
        {term: _max_edit_distance(term) for term in terms},
    )

    @arrow_udf("boolean")
    def is_fuzzy_match(words: pa.Array) -> pa.Array:
        term_indices, distances = get_trie().nearest(words)
        return pa.array((term_indices >= 0) & (distances > 0))

    n_clean = array_max("clean")
    neighbors = counts.filter(n_clean > 0).filter(is_fuzzy_match("word"))
    top_neighbors = neighbors.orderBy(n_clean.desc(), "word").limit(20 * max_terms)
    return top_candidates.to_pylist() + top_neighbors.toArrow().to_pylist()


def _build_lexicon(
    word_stats: Sequence[Mapping], seeds: Sequence[str], toxic_rate: float, fold: int
) -> Lexicon:
    """Build a lexicon from the examples outside ``fold``.

    A term's weight is the log ratio of its rates in toxic and clean examples. The more benign words
    there are within its edit distance, the less reliable a fuzzy match is, so its misspellings are
    down-weighted. The benign words themselves never match.
    """
    counts = {
        row["word"]: (row["toxic"][fold], row["clean"][fold]) for row in word_stats
    }
    terms = [
        *seeds,
        *(row["word"] for row in word_stats if row["surprise"][fold] is not None),
    ]
    edit_limits = {term: _max_edit_distance(term) for term in terms}
    benign_words = [
        word
        for word, (_, n_clean) in counts.items()
        if n_clean and word not in edit_limits
    ]
    neighbor_counts = Counter(
        TermTrie(edit_limits).nearest(pa.array(benign_words, pa.string()))[0].tolist()
    )
    entries = {}
    for term_idx, (term, max_edits) in enumerate(edit_limits.items()):
        n_toxic, n_clean = counts.get(term, (0, 0))
        n_toxic += _SEED_EXAMPLES * (term in seeds)
        weight = max(
            0.0, math.log((n_toxic / toxic_rate + 1) / (n_clean / (1 - toxic_rate) + 1))
        )
        entries[term] = Term(
            weight, max_edits, weight / (1 + neighbor_counts[term_idx])
        )
    return Lexicon(entries, frozenset(benign_words))


def untrained_model(seeds: Sequence[str] = SEED_TERMS) -> ToxicityModel:
    """Return a default model whose lexicon contains only the given lowercase seed terms."""
    weight = _UNTRAINED_WEIGHT
    return ToxicityModel(
        Lexicon({s: Term(weight, _max_edit_distance(s), weight) for s in seeds})
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seeds: Sequence[str] = SEED_TERMS,
    max_examples: int = 30_000,
    max_terms: int = 3_000,
) -> ToxicityModel:
    """Learn up to ``max_terms`` terms from up to ``max_examples`` documents; ``label`` 1 is toxic.

    See :func:`labelled_sample` for how invalid or conflicting labels are handled. Falls back to the
    untrained model unless there are clean examples and at least a few toxic ones with term matches.
    """
    spark = docs.sparkSession
    examples = materialize(
        _deduplicate_examples(labelled_sample(docs, labels, max_examples)), "examples"
    )
    toxic_rate = examples.agg(avg("label")).first()[0]
    if toxic_rate in (None, 0, 1):
        return untrained_model(seeds)
    word_stats = _collect_candidate_words(
        _word_counts(examples, toxic_rate), seeds, max_terms
    )
    *fold_lexicons, full_lexicon = (
        _build_lexicon(word_stats, seeds, toxic_rate, fold)
        for fold in range(_FOLDS + 1)
    )

    def match_held_out_fold(fold: int) -> DataFrame:
        match_result = find_terms(spark, col("text"), fold_lexicons[fold])
        return with_column_once(
            examples.filter(col("fold") == fold), "found", match_result
        )

    features = (value.alias(f"x{k}") for k, value in enumerate(_features(col("found"))))
    out_of_fold = reduce(DataFrame.union, map(match_held_out_fold, range(_FOLDS)))
    _, label_col, *feature_cols = (
        out_of_fold.select("doc_id", "label", *features).toArrow().sort_by("doc_id")
    )
    design_matrix = np.column_stack(feature_cols)
    targets = label_col.to_numpy()
    if np.count_nonzero(design_matrix[:, 0] * targets) < _MIN_EXAMPLES:
        return untrained_model(seeds)
    intercept, weights = fit_lasso_logistic(design_matrix, targets, 1e-4)
    return ToxicityModel(full_lexicon, intercept, tuple(weights.tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each document's toxicity probability (``score``) and contributing term ``matches``.

    Both depend only on the document's full text; see :func:`find_terms` for the match format. Texts
    with no matches, including null or empty ones, score 0. Duplicate rows get the same score, and
    empty input gives empty output. Other columns are preserved unless an output overwrites them.
    """
    temp_col = unique_column_name(docs, "_found")
    with_matches = with_column_once(
        docs, temp_col, find_terms(docs.sparkSession, text_or_empty(), model.lexicon)
    )
    weighted_features = (
        weight * value for weight, value in zip(model.weights, _features(col(temp_col)))
    )
    matches = col(temp_col)["matches"]
    score = when(
        size(matches) > 0, probability(sum(weighted_features, lit(model.intercept)))
    )
    return with_matches.withColumns(
        {"score": score.otherwise(0.0), "matches": matches}
    ).drop(temp_col)
