"""Test the point-in-time URL list join against a per-capture replay. All URLs are synthetic."""

import random
from datetime import datetime, timedelta

import pytest

from fleetglass.llm import url_lists
from fleetglass.schemas import STRING, UTC_TIME, columns
from fleetglass.session import create_small_dataframe
from tests.llm.support import assert_columns_preserved, with_clashing_columns
from tests.support import assert_same_rows, rows_of

CAPTURES_SCHEMA = columns(url=STRING, fetched_at=UTC_TIME)
ENTRIES_SCHEMA = columns(
    list_name=STRING,
    pattern=STRING,
    action=STRING,
    effective_at=UTC_TIME,
    expires_at=UTC_TIME,
)
START = datetime(2020, 3, 1)


def judged(spark, captures, entries):
    return url_lists.apply_url_lists(
        create_small_dataframe(spark, captures, CAPTURES_SCHEMA),
        create_small_dataframe(spark, entries, ENTRIES_SCHEMA),
    )


def reference_url_decision(url, time, entries):
    host, *path = url.removeprefix("https://").split("/")
    latest = {}
    for name, pattern, action, start, end in entries:
        if start <= time:
            entry = start, url_lists.ACTIONS.index(action), end or datetime.max, action
            latest[name, pattern] = max(entry, latest.get((name, pattern), entry))
    candidates = []
    for (name, pattern), (_, _, end, action) in latest.items():
        domain, *segments = pattern.split("/")
        is_match = (
            f".{host}".endswith(f".{domain}") and path[: len(segments)] == segments
        )
        if is_match and time < end and action != "remove":
            candidates.append(
                (
                    -domain.count("."),
                    -len(segments),
                    action != "block",
                    name,
                    pattern,
                    action,
                )
            )
    name, pattern, action = min(candidates, default=[None] * 3)[-3:]
    return url, time, name, pattern, action, action == "block"


@pytest.mark.usefixtures("at_each_scale")
def test_decisions_match_reference_implementation(spark):
    rng = random.Random(4)
    hosts = [
        "a.example",
        "a.example",
        "www.a.example",
        "aa.example",
        "b.example",
        "x.y.b.example",
    ]
    patterns = [host + path for host in hosts for path in ("", "/p", "/p/q", "/pq")]
    time_steps = [
        timedelta(microseconds=1),
        timedelta(hours=7),
        timedelta(days=40),
        timedelta(days=9000),
    ]

    def random_time():
        return START + rng.choice(time_steps) * rng.randint(-4, 30)

    entries = [
        (
            rng.choice("kl"),
            rng.choice(patterns),
            rng.choice(url_lists.ACTIONS),
            random_time(),
            end,
        )
        for end in (
            rng.choice([None, None, random_time(), datetime(9999, 12, 31)])
            for _ in range(400)
        )
    ]
    captures = [(f"https://{rng.choice(patterns)}", random_time()) for _ in range(600)]
    entries, captures = entries + entries[:9], captures + captures[:9]
    assert_same_rows(
        judged(spark, captures, entries),
        [reference_url_decision(*c, entries) for c in captures],
    )


def test_url_normalization_prevents_blocklist_bypass(spark):
    expected_blocked = {
        "HTTP://kim:pw@WWW.Bad.Example.:8080/ads/1?x=/y#z": True,
        " bad.example/%61ds ": True,
        "//bad.example/ok/..//./ads/%zz": True,
        "https://bad.example/ads/" + "deep/" * 5000: True,
        "https://" + "sub." * 5000 + "bad.example/ads": True,
        "http://[2001:db8::1]:80/": True,
        "https://bad.example/ads/../ok": False,
        "https://bad.example/adsense": False,
        "https://notbad.example/ads": False,
        "https://bad.example@good.example/ads": False,
        "https://good.example/?next=https://bad.example/ads": False,
        "not a url": False,
        "": False,
        None: False,
    }
    entries = [(None, "https://Bad.example/ads/", "BLOCK", START, None)]
    entries += [("l", "[2001:db8::1]", "block", START, None)]
    result = judged(spark, [(url, START) for url in expected_blocked], entries)
    assert dict(result.select("url", "blocked").collect()) == expected_blocked


@pytest.mark.usefixtures("as_if_large_corpus")
def test_builds_validity_intervals_and_ignores_invalid_entries(spark):
    def from_epoch(seconds):
        return datetime(1970, 1, 1) + timedelta(seconds=seconds)

    history = [
        ("block", 1, None),
        ("allow", 2, from_epoch(3)),
        ("block", 5, None),
        ("remove", 90_000, None),
    ]
    entries = [
        ("l", "a.example", action, from_epoch(start), end)
        for action, start, end in history
    ]
    entries += [
        ("l", "a.example", "ponder", from_epoch(6), None),
        ("l", "a.example", "allow", None, None),
    ]
    entries += [("l", pattern, "block", START, None) for pattern in (None, "", "/path")]
    intervals = url_lists.validity_intervals(
        create_small_dataframe(spark, entries, ENTRIES_SCHEMA)
    )
    assert rows_of(
        intervals.selectExpr("valid_from / 1e6", "valid_to / 1e6", "action")
    ) == [(1, 2, "block"), (2, 3, "allow"), (5, 90_000, "block")]


def test_preserves_extra_columns_and_handles_empty_inputs(spark):
    captures = create_small_dataframe(
        spark, [("a.example", START), ("a.example", None)], CAPTURES_SCHEMA
    )
    captures = with_clashing_columns(
        captures, "pattern", "blocked", "fetch", "_fetch", "cell"
    )
    entries = create_small_dataframe(
        spark, [("l", "a.example", "block", START, None)], ENTRIES_SCHEMA
    )
    result = url_lists.apply_url_lists(
        captures, with_clashing_columns(entries, "depth", "url")
    )
    assert_columns_preserved(result, "fetch", "_fetch", "cell")
    assert rows_of(result.select("pattern", "blocked")) == [
        (None, False),
        ("a.example", True),
    ]
    assert (
        url_lists.apply_url_lists(captures, entries.limit(0))
        .filter("NOT blocked")
        .count()
        == 2
    )
    assert url_lists.apply_url_lists(captures.limit(0), entries).isEmpty()
