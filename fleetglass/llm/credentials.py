"""Secret detection, including values that are only identifiable from related credential parts.

A credential has up to three parts: an identifier, a secret and an endpoint. High-confidence parts
are always reported. Low-confidence parts, such as a user name, a URL or forty random characters,
are usually harmless and are reported only when a complementary part occurs in the same scope.
Each text is scanned once; only the detected parts are shuffled, to be joined by scope.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from fleetglass.llm.batches import use_small_batches
from fleetglass.llm.documents import join_results, document_key, text_or_empty
from fleetglass.sources.scratch import materialize, materialize_and_count

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Detector(NamedTuple):
    """A regex rule that detects one kind of credential part.

    The span is the pattern's last capture group, or the whole match if it has no groups. Patterns
    behave the same in Python and RE2; character classes and case folding are ASCII-only.
    """

    kind: str
    role: str
    is_certain: bool
    min_length: int
    pattern: str


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?"
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        True,
        6,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
    ),
    Detector("access", IDENTIFIER, True, 20, r"AKIA[A-Z0-9]+"),
    Detector("hex", SECRET, True, 24, r"[0-9a-f]{24,}"),
    Detector(
        "account",
        IDENTIFIER,
        False,
        2,
        rf"(?i)(?:user_?name|user|login|uid|client_?id|key_?id){_ASSIGNMENT_PATTERN}([A-Za-z0-9_.@+-]+)",
    ),
    Detector("account", IDENTIFIER, False, 1, r"://([^\s:/@]+):[^\s/@]+@"),
    Detector(
        "passphrase",
        SECRET,
        False,
        3,
        rf"""(?i)(?:\b|_)(?:pass(?:word|wd|phrase)?|pwd|pin|secret|key){_ASSIGNMENT_PATTERN}([^\s"',;]+)""",
    ),
    Detector("passphrase", SECRET, False, 1, r"://[^\s:/@]+:([^\s/@]+)@"),
    Detector(
        "opaque", SECRET, False, 32, r"""(?:^|[\s"'=:,])([A-Za-z0-9+/_-]{32,}={0,2})"""
    ),
    Detector(
        "endpoint", ENDPOINT, False, 2, rf"[a-z0-9]://(?:[^\s/@]+@)?({_HOST_PATTERN})"
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        False,
        2,
        rf"(?i)(?:host_?name|host|server){_ASSIGNMENT_PATTERN}({_HOST_PATTERN})",
    ),
)

# A scope ends at a blank line or before a section header such as ``[staging]``.
_SCOPE_BREAK_PATTERN = r"\n[ \t\r]*(?:\n|\[[^\]\n]{1,80}\])"
_PARTS_SCHEMA = (
    "array<struct<match_start: int, start: int, end: int, detector: int, scope: int>>"
)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, linked: boolean>>"


def _looks_random(value: str) -> bool:
    is_mixed = all(
        re.search(char_class, value) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return is_mixed and len(set(value)) > 16


def _find_spans(text: str, detector: Detector) -> Iterator[tuple[int, int, int]]:
    pattern = re.compile(detector.pattern, re.ASCII)
    for match in pattern.finditer(text):
        value = match[pattern.groups]
        is_plausible = detector.kind != "opaque" or _looks_random(value)
        if is_plausible and len(value) >= detector.min_length:
            yield match.start(), *match.span(pattern.groups)


def _find_credential_parts(texts: pa.Array) -> pa.Array:
    """Return each text's credential parts, prefiltering the batch with RE2 to skip non-matches."""
    parts_by_row = [[] for _ in range(len(texts))]
    for detector_idx, detector in enumerate(DETECTORS):
        has_match = pc.match_substring_regex(texts, detector.pattern)
        for row in pc.indices_nonzero(has_match).to_pylist():
            text = texts[row].as_py()
            breaks = [
                match.start() for match in re.finditer(_SCOPE_BREAK_PATTERN, text)
            ]
            for match_start, start, end in _find_spans(text, detector):
                parts_by_row[row].append(
                    (match_start, start, end, detector_idx, bisect_right(breaks, start))
                )
    fields = [
        (name, pa.int32())
        for name in ("match_start", "start", "end", "detector", "scope")
    ]
    return pa.array(parts_by_row, pa.list_(pa.struct(fields)))


def _detector_field(field: str) -> Column:
    return lit([getattr(detector, field) for detector in DETECTORS])[col("detector")]


def _find_linked_parts(parts: DataFrame, max_gap: int | None) -> DataFrame:
    """Return low-confidence parts with a complementary part in scope, within ``max_gap`` if set.

    Secrets complement identifiers and endpoints, and vice versa. The parts on each side of that
    pairing are first aggregated to one row per scope. With ``max_gap``, they are aggregated to one
    bounding interval per bucket of ``max_gap`` characters. This adds no false links, because gaps
    inside an interval are narrower than a part's search range. Each part therefore joins to only a
    few rows, regardless of how many parts its document has.
    """
    is_secret = _detector_field("role") == SECRET
    candidates = parts.filter(~_detector_field("is_certain")).withColumn(
        "side", ~is_secret
    )
    if max_gap is None:
        sides = parts.select("key", "scope", is_secret.alias("side")).distinct()
        return candidates.join(sides, sides.columns, "left_semi").select(*parts.columns)

    def explode_buckets(lower: Column, upper: Column) -> Column:
        return explode(sequence(floor(lower / max_gap), floor(upper / max_gap)))

    start, end = col("start"), col("end")
    join_keys = ["key", "scope", "stretch", "side"]
    bucketed = parts.withColumn("stretch", explode_buckets(start, end)).withColumn(
        "side", is_secret
    )
    bounds = bucketed.groupBy(*join_keys).agg(
        F.min(start).alias("first"), F.max(end).alias("last")
    )
    probes = candidates.withColumn(
        "stretch", explode_buckets(start - max_gap, end + max_gap)
    )
    overlaps = (col("first") <= end + max_gap) & (col("last") >= start - max_gap)
    return probes.join(bounds, join_keys).filter(overlaps).select(*parts.columns)


def scan_secrets(
    docs: DataFrame, max_gap: int | None = None, whole_matches: bool = False
) -> DataFrame:
    """Add ``secrets``: the spans found in each full text, sorted by start, then DETECTORS order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``linked``
    flag that is true if it is reported only because of another part. A detector's matches are
    leftmost and non-overlapping. Matches of different detectors may overlap, but a linked span that
    duplicates an earlier detector's is dropped. Null and empty texts have no spans. Duplicate rows
    each get their spans, and parts are never linked across rows. Empty input gives empty output.
    Other columns are preserved, except that an existing ``secrets`` column is replaced.

    By default, parts are linked anywhere within a scope, which ends at a blank line or a
    ``[section]`` header. Set ``max_gap`` to link only parts at most that many characters apart.

    For an assignment such as ``token = value``, the span covers the value, which is what must be
    redacted. With ``whole_matches``, high-confidence parts are reported and sorted from the start
    of the match, so an assignment includes its keyword. Linked spans are unaffected.
    """
    if max_gap is not None and max_gap < 1:
        raise ValueError(f"max_gap must be at least 1, got {max_gap}")
    use_small_batches(docs.sparkSession)
    detected = arrow_udf(_find_credential_parts, _PARTS_SCHEMA)(text_or_empty())
    keyed = docs.select(document_key().alias("key"), "text")
    parts = materialize(keyed.select("key", inline(detected)).distinct(), "parts")

    is_certain = _detector_field("is_certain")
    reported = parts.filter(is_certain).union(_find_linked_parts(parts, max_gap))
    unique_spans = reported.groupBy("key", "start", "end").agg(
        F.min("detector").alias("detector")
    )
    start = col("match_start" if whole_matches else "start").alias("start")
    certain_spans = parts.filter(is_certain).select("key", start, "end", "detector")
    spans = certain_spans.union(unique_spans.filter(~is_certain))
    span = struct(
        _detector_field("kind").alias("kind"),
        "start",
        "end",
        (~is_certain).alias("linked"),
    )
    sorted_spans = sort_array(
        collect_list(struct("start", "detector", span.alias("span")))
    )
    per_doc = spans.groupBy("key").agg(sorted_spans["span"].alias("secrets"))
    scanned = join_results(
        docs, *materialize_and_count(per_doc, "secrets", size("secrets"))
    )
    return scanned.withColumn(
        "secrets", coalesce("secrets", array().cast(_SPANS_SCHEMA))
    )


def redact_secrets(text: Column, secrets: Column, mask: str = "<secret>") -> Column:
    """Replace each span in ``text`` with ``mask``, merging overlapping or adjacent spans."""

    def mask_span(acc: Column, span: Column) -> Column:
        offset = greatest(acc["end"], lit(0))
        gap_text = substr(text, offset + 1, span["start"] - offset)
        appended = when(
            span["start"] > acc["end"], concat(acc["text"], gap_text, lit(mask))
        )
        end = greatest(acc["end"], span["end"])
        return struct(appended.otherwise(acc["text"]).alias("text"), end.alias("end"))

    def append_remainder(acc: Column) -> Column:
        return concat(acc["text"], substr(text, acc["end"] + 1))

    initial = struct(lit("").alias("text"), lit(-1).alias("end"))
    return aggregate(secrets, initial, mask_span, append_remainder)
