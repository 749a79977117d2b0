"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each benchmark passage is a set of word shingles, sorted by ascending corpus frequency. A document
window containing a fraction t of its m shingles must contain one of the first m - ceil(t * m) + 1,
so only those are joined (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins
in data cleaning", 2006). Candidates are pruned by length and position, then verified against the
actual words. Phrases common to all documents are therefore counted but trigger no comparisons.

Only DataFrame operations are used, and only documents with a candidate are tokenized twice.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from fleetglass.llm.documents import (
    ascii_lower,
    join_results,
    broadcast_if_small,
    document_key,
    fits_broadcast,
    text_or_empty,
    exclude_by_key,
)
from fleetglass.operators.skew import lookup_join, many_to_many_join
from fleetglass.sources.scratch import materialize, materialize_and_count

# All non-alphanumeric ASCII characters. They are listed individually because Java's regex engine
# then uses a lookup table, which is much faster than its range checks.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria that define a benchmark leak.

    An item's passages are all its n-grams of ``passage_words`` words. If the item is shorter, or
    ``passage_words`` is None, the whole item is one passage; an item with no words has none. With
    ``containment`` equal to 1, a passage must occur verbatim. Below 1, a window of the same length
    need only contain that fraction of the passage's distinct shingles of ``shingle_words`` words.
    """

    passage_words: int | None = 10
    containment: float = 1.0
    shingle_words: int = 4

    def __post_init__(self):
        if self.shingle_words < 1 or (
            self.passage_words is not None and self.passage_words < 1
        ):
            raise ValueError("passages and shingles need at least one word")
        if not 0 < self.containment <= 1:
            raise ValueError(
                f"containment must be above 0 and at most 1, got {self.containment}"
            )

    @property
    def is_verbatim(self) -> bool:
        """Whether only exact matches count."""
        return self.containment == 1

    def needed(self, n_shingles: Column) -> Column:
        """Return the minimum number of a passage's shingles that a window must contain."""
        return ceil(n_shingles * self.containment - 1e-9)


def _split(text: Column) -> Column:
    return array_remove(split(text, f"[{_SEPARATORS}]+"), "")


def _tokenize(text: Column) -> Column:
    return _split(ascii_lower(text))


def _ngrams(words: Column, length: int | Column) -> Column:
    """Return all n-grams of ``length`` words, or one n-gram of all the words if there are fewer."""
    starts = sequence(lit(1), greatest(size(words) - length + 1, lit(1)))
    return transform(starts, lambda start: F.slice(words, start, length))


def _explode_shingles(df: DataFrame, width: Column, max_width: int) -> DataFrame:
    """Explode ``words`` into shingles of ``width`` words, each with its position ``at`` and hash."""
    pos, words = col("at"), col("words")
    exploded = df.select("*", posexplode(words).alias("at", "word"))
    parts = (when(width > k, get(words, pos + k)) for k in range(max_width))
    return exploded.filter(pos + width <= size(words)).withColumn(
        "shingle", xxhash64(*parts)
    )


def _item_passages(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each item's distinct passages as ``item_id``, ``words`` and a ``passage`` digest."""
    words = col("words")
    items = benchmark.select("item_id", _tokenize(text_or_empty()).alias("words"))
    length = config.passage_words or size(words)
    ngrams = items.filter(size(words) > 0).withColumn(
        "words", explode(_ngrams(words, length))
    )
    return ngrams.distinct().withColumn(
        "passage", unhex(sha2(array_join(words, " "), 256))
    )


def _join_benchmark(
    corpus: DataFrame, benchmark: DataFrame, n_rows: int, key: str
) -> DataFrame:
    """Join corpus rows to a benchmark-derived DataFrame of at most ``n_rows`` rows."""
    if fits_broadcast(benchmark, n_rows):
        return corpus.join(broadcast(benchmark), key)
    return many_to_many_join(corpus, benchmark, [key])


def _find_shingle_matches(
    docs: DataFrame, tokens: DataFrame, n_tokens: int
) -> DataFrame:
    """Return every position (``at``) where a document contains a ``shingle`` of any passage."""
    widths = sorted(
        row["width"] for row in tokens.select("width").distinct().collect()
    ) or [1]
    keyed = docs.select(
        document_key().alias("key"), "text", explode(lit(widths)).alias("width")
    )
    # Emit the words through a generator so that downstream filters do not recompute them.
    tokenized = keyed.select(
        "key", "width", explode(array(_tokenize(text_or_empty()))).alias("words")
    )
    shingles = _explode_shingles(tokenized, col("width"), widths[-1])
    shingles = shingles.select("key", size("words").alias("n_words"), "at", "shingle")
    benchmark_shingles = tokens.select("shingle").distinct()
    if fits_broadcast(benchmark_shingles, n_tokens):
        return shingles.join(broadcast(benchmark_shingles), "shingle", "left_semi")
    return lookup_join(shingles, benchmark_shingles, ["shingle"], "left_semi")


def _prefixes(
    tokens: DataFrame, shingle_matches: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return each passage's prefix: enough of its rarest shingles that any match must contain one.

    Shingles that never occur in the corpus are omitted from the result.
    """
    counts = shingle_matches.groupBy("shingle").count()
    by_passage = Window.partitionBy("passage")
    n_shingles = count("*").over(by_passage)
    rank = row_number().over(by_passage.orderBy(asc_nulls_first("count"), "shingle"))
    ranked = tokens.join(counts, "shingle", "left")
    ranked = ranked.withColumn(
        "in_prefix", rank <= n_shingles - config.needed(n_shingles) + 1
    )
    return ranked.filter("in_prefix AND count > 0").select(
        "shingle", "passage", "length", "offset"
    )


def _generate_candidates(pairs: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each ``start`` where a passage would cover the matched shingle and fit the document."""
    pos, length = col("at"), col("length")
    if config.is_verbatim:
        min_start = max_start = pos - col("offset")
    else:
        min_start = pos - greatest(length - config.shingle_words, lit(0))
        max_start = pos
    min_start = greatest(min_start, lit(0))
    max_start = least(max_start, col("n_words") - length)
    starts = explode(sequence(min_start, max_start)).alias("start")
    return (
        pairs.filter(min_start <= max_start)
        .select("key", "passage", "length", starts)
        .distinct()
    )


def _stretches(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``stretch`` to each candidate: the window of document words to compare to its passage."""
    candidate_list = collect_list(struct("passage", "length", "start")).alias(
        "candidates"
    )
    per_doc = candidates.groupBy("key").agg(candidate_list)
    per_doc = broadcast_if_small(
        *materialize_and_count(per_doc, "candidates", size("candidates"))
    )
    texts = docs.select(document_key().alias("key"), "text").join(per_doc, "key")
    tokenized = texts.select(
        "key", "candidates", _tokenize(text_or_empty()).alias("words")
    )
    window_words = F.slice("words", col("start") + 1, col("length"))
    return tokenized.select("key", "words", inline("candidates")).select(
        "key", "passage", "start", "length", window_words.alias("stretch")
    )


def _is_match(window_words: Column, passage: Column, config: OverlapConfig) -> Column:
    if config.is_verbatim:
        return window_words == passage
    window_shingles, passage_shingles = (
        transform(
            _ngrams(words, config.shingle_words), lambda ngram: array_join(ngram, " ")
        )
        for words in (window_words, passage)
    )
    min_overlap = config.needed(size(array_distinct(passage_shingles)))
    return size(array_intersect(passage_shingles, window_shingles)) >= min_overlap


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return every passage match as the document's ``key``, ``item_id``, ``start`` and ``length``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Positions are zero-based word offsets.
    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased; a null
    text has no words. ``key`` is a :func:`document_key`, so duplicate rows are reported once.
    """
    items, n_words = materialize_and_count(
        _item_passages(benchmark, config), "items", size("words")
    )
    passages = items.select("passage", "words").distinct()
    length = size("words")
    with_width = passages.withColumn("width", least(length, lit(config.shingle_words)))
    tokens = _explode_shingles(with_width, col("width"), config.shingle_words)
    tokens = tokens.groupBy("passage", length.alias("length"), "width", "shingle")
    tokens, n_tokens = materialize_and_count(
        tokens.agg(F.min("at").alias("offset")), "passages"
    )

    shingle_matches = materialize(
        _find_shingle_matches(docs, tokens, n_tokens), "sightings"
    )
    prefixes = materialize_and_count(
        _prefixes(tokens, shingle_matches, config), "prefixes"
    )
    windows = _stretches(
        docs,
        _generate_candidates(
            _join_benchmark(shingle_matches, *prefixes, "shingle"), config
        ),
    )
    pairs = _join_benchmark(windows, passages, n_words, "passage")
    matches = pairs.filter(_is_match(col("stretch"), col("words"), config))
    matches = materialize(
        matches.select("key", "passage", "start", "length").distinct(), "leaks"
    )
    return _join_benchmark(matches, items.drop("words"), n_words, "passage").select(
        "key", "item_id", "start", "length"
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words covered by any leak) and the sorted leaked ``item_ids``.

    All rows are returned, including duplicates. A document with no words, or an empty benchmark,
    gives no hits and no items. Items with a null id count toward ``n_hit`` but are not listed.
    """
    leaks = find_leaks(docs, benchmark, config)
    start = col("start")
    spans = leaks.select("key", "start", "length").distinct()
    covered = spans.select("key", explode(sequence(start, start + col("length") - 1)))
    hits = covered.distinct().groupBy("key").agg(count("*").alias("n_hit"))
    items = leaks.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    stats = materialize_and_count(
        hits.join(items, "key"), "contamination", size("item_ids") + 1
    )
    return join_results(docs, *stats).withColumns(
        {
            "n_words": size(_split(text_or_empty())).cast("long"),
            "n_hit": coalesce("n_hit", lit(0)),
            "item_ids": coalesce("item_ids", array()),
        }
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving the input columns."""
    contaminated_keys = find_leaks(docs, benchmark, config).select("key").distinct()
    return exclude_by_key(docs, *materialize_and_count(contaminated_keys, "leaking"))
