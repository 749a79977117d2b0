"""Apply URL blocklists and allowlists to web captures as of their fetch time.

Timestamped list entries are converted to validity intervals and matched to captures with an as-of
join. This runs as an equi-join: each URL is expanded to the patterns that could match it, and time
is bucketed. Each capture is therefore compared with only a few intervals, however long its host's
history is. Only DataFrame operations are used, and the join shuffles only URLs and timestamps.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_remove,
    call_function,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log2,
    lower,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    struct,
    trim,
    try_url_decode,
    unix_micros,
    when,
)

from fleetglass.functions.dates import microseconds
from fleetglass.llm.documents import unique_column_name
from fleetglass.operators.skew import lookup_join
from fleetglass.sources.scratch import materialize

# In increasing precedence, to break ties between entries with the same list, pattern and time.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:/+|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^?#]*)"
_OPEN_END_MICROS = 2**62
_MICROS_PER_DAY = 86_400 * 10**6
# Time buckets are 2 ** scale microseconds wide, where scale is a multiple of this step.
_SCALE_STEP = 4


def _host_labels(url: Column) -> Column:
    """Split a URL's host into lowercase labels, dropping user info, port and empty labels."""
    return array_remove(
        split(lower(regexp_extract(trim(url), _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url: Column) -> Column:
    """Split a URL's percent-decoded path into segments, resolving ``.`` and ``..``."""
    path = regexp_extract(trim(url), _URL_PATTERN, 2)
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        child = array_append(acc, segment)
        return (
            when(segment == "..", parent)
            .when(segment.isin("", "."), acc)
            .otherwise(child)
        )

    return aggregate(
        split(decoded, "/"), array().cast("array<string>"), resolve_segment
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _to_epoch_micros(df: DataFrame, col_name: str) -> Column:
    """Convert a column to epoch microseconds, treating dates and timezone-naive times as UTC."""
    if df.schema[col_name].dataType.typeName() == "timestamp":
        return unix_micros(col_name)
    return microseconds(col(col_name).cast("timestamp_ntz"))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the block and allow intervals for each list and pattern, in epoch microseconds.

    ``entries`` has ``list_name``, ``pattern``, ``action``, ``effective_at`` and ``expires_at``. A
    pattern is a host with an optional path, and also matches subdomains and subpaths. An entry is
    valid from ``effective_at`` until it expires or is superseded by the next entry for the same
    list and pattern. Entries without a host, an effective time or one of the ``ACTIONS`` are
    ignored, and duplicates count once. Ties on effective time go to the strictest action, then to
    the latest expiry.
    """
    labels = _host_labels(col("pattern"))
    segments = _path_segments(col("pattern"))
    events = entries.select(
        coalesce("list_name", lit("")).alias("list_name"),
        _build_pattern(labels, segments).alias("pattern"),
        struct(size(labels).alias("labels"), size(segments).alias("segments")).alias(
            "depth"
        ),
        _to_epoch_micros(entries, "effective_at").alias("valid_from"),
        array_position(lit(list(ACTIONS)), lower("action")).alias("strictness"),
        coalesce(_to_epoch_micros(entries, "expires_at"), lit(_OPEN_END_MICROS)).alias(
            "expiry"
        ),
    ).filter("depth.labels > 0 AND strictness > 0 AND valid_from IS NOT NULL")
    key_cols = ["list_name", "pattern"]
    day = floor(col("valid_from") / _MICROS_PER_DAY).alias("day")
    events = events.groupBy(*key_cols, "depth", "valid_from", day)
    events = events.agg(F.max(struct("strictness", "expiry")).alias("entry"))

    # Find the next entry within the day, then across days, to avoid sorting a key's full history.
    daily_starts = events.groupBy(*key_cols, "day").agg(
        F.min("valid_from").alias("earliest")
    )
    next_day_start = lead("earliest").over(Window.partitionBy(*key_cols).orderBy("day"))
    next_intraday_start = lead("valid_from").over(
        Window.partitionBy(*key_cols, "day").orderBy("valid_from")
    )
    joined = events.join(
        daily_starts.select(*key_cols, "day", next_day_start.alias("next_day")),
        [*key_cols, "day"],
    )
    return joined.select(
        *key_cols,
        "depth",
        element_at(lit(list(ACTIONS)), col("entry.strictness").cast("int")).alias(
            "action"
        ),
        "valid_from",
        least(next_intraday_start, "next_day", "entry.expiry").alias("valid_to"),
    ).filter("action != 'remove' AND valid_from < valid_to")


def _time_bucket(time: Column) -> Column:
    return call_function("shiftright", time, col("scale"))


def _bucket_intervals(intervals: DataFrame) -> DataFrame:
    """Explode each interval into time buckets (``cell``), at a ``scale`` that gives at most 17."""
    duration = col("valid_to") - col("valid_from")
    scale = (floor(log2(duration) / _SCALE_STEP) * _SCALE_STEP).cast("int")
    buckets = sequence(
        _time_bucket(col("valid_from")), _time_bucket(col("valid_to") - 1)
    )
    return intervals.withColumn("scale", scale).withColumn("cell", explode(buckets))


def _covering_patterns(
    fetches: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each ``fetch`` into every matching ``pattern``, up to the lists' maximum depth."""
    url = col("fetch.url")
    labels = col("labels")
    segments = col("segments")
    parsed = fetches.select(
        "fetch",
        _host_labels(url).alias("labels"),
        _path_segments(url).alias("segments"),
    )
    for col_name, parts, max_parts in (
        ("kept", labels, max_labels),
        ("depth", segments, max_segments),
    ):
        counts = sequence(lit(0), least(size(parts), lit(max_parts)))
        parsed = parsed.withColumn(col_name, explode(counts))
    host_suffix = F.slice(labels, -col("kept"), col("kept"))
    path_prefix = F.slice(segments, 1, col("depth"))
    return parsed.filter("kept > 0").select(
        "fetch", _build_pattern(host_suffix, path_prefix).alias("pattern")
    )


def apply_url_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and the best matching entry's ``list_name``, ``pattern`` and ``action``.

    ``captures`` has ``url`` and ``fetched_at``; for ``entries`` see :func:`validity_intervals`.
    Entries active at fetch time are ranked by longest host, then longest path, then block over
    allow, then list name. Scheme, user info, port, query and fragment are ignored. Captures with no
    matching entry, no host or no fetch time are not blocked. All rows are returned, and duplicates
    get the same result. Other columns are preserved unless an output overwrites them.
    """
    bucketed_intervals = materialize(
        _bucket_intervals(validity_intervals(entries)), "list-intervals"
    )
    max_depths = bucketed_intervals.agg(
        F.max("depth.labels"), F.max("depth.segments")
    ).first()
    fetch = struct(col("url"), _to_epoch_micros(captures, "fetched_at").alias("time"))
    fetches = (
        captures.dropna(subset=["url", "fetched_at"])
        .select(fetch.alias("fetch"))
        .distinct()
    )
    candidates = _covering_patterns(fetches, *(n or 0 for n in max_depths))

    time = col("fetch.time")
    pattern_matches = lookup_join(
        candidates,
        bucketed_intervals.select("pattern", "scale").distinct(),
        ["pattern"],
    )
    bucket_matches = lookup_join(
        pattern_matches.withColumn("cell", _time_bucket(time)),
        bucketed_intervals,
        ["pattern", "scale", "cell"],
    )
    active_matches = bucket_matches.filter(
        (col("valid_from") <= time) & (time < col("valid_to"))
    )
    specificity_order = -col("depth.labels"), -col("depth.segments")
    output_cols = ["list_name", "pattern", "action"]
    best_match = F.min(
        struct(*specificity_order, col("action") != "block", *output_cols)
    ).alias("first")

    join_key = unique_column_name(captures, "_fetch")
    decisions = active_matches.groupBy(col("fetch").alias(join_key)).agg(best_match)
    decisions = materialize(
        decisions.select(join_key, *(f"first.{name}" for name in output_cols)),
        "verdicts",
    )
    joined = (
        captures.drop(*output_cols)
        .withColumn(join_key, fetch)
        .join(decisions, join_key, "left")
        .drop(join_key)
    )
    return joined.withColumn("blocked", col("action").eqNullSafe("block"))
