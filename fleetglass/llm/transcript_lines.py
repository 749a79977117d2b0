"""Extract speaker marker and layout features from each line of a transcript."""

import re
from collections.abc import Iterator

ROLES = ("system", "user", "assistant", "tool")
# Common aliases for each role.
ROLE_NAMES = {
    "system": ("system", "sys", "instructions", "context", "developer"),
    "user": (
        "user",
        "human",
        "customer",
        "client",
        "question",
        "q",
        "prompt",
        "me",
        "usuario",
    ),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "answer",
        "a",
        "response",
        "model",
        "reply",
    ),
    "tool": ("tool", "function", "observation"),
}

# A marker is a known role, an unrecognized name encoded by order of first appearance, or absent.
FIRST_NAME, SECOND_NAME, OTHER_NAME, NO_MARKER = range(len(ROLES), len(ROLES) + 4)
# Categorical line features and their cardinalities.
FEATURES = {
    "marker": NO_MARKER + 1,
    "style": 4,
    "after_blank": 2,
    "ending": 4,
    "length": 3,
}
# Marker style is relative to the transcript's first marker. Code block lines have their own style.
SAME_STYLE, OTHER_STYLE, NO_STYLE, IN_CODE = range(4)

_ROLE_INDEX_BY_NAME = {
    name: ROLES.index(role) for role, names in ROLE_NAMES.items() for name in names
}
_NAME_PATTERN = r"[^\W\d_][\w.'-]{0,23}(?: \w[\w.'-]{0,23})?"
_MARKER_PATTERN = re.compile(
    r"(?:[\[(]?\d\d?:\d\d(?::\d\d)?[\])]? )?(?:"
    rf"#{{1,6}} ?({_NAME_PATTERN})(?::|\s*$)|\*\*({_NAME_PATTERN})(?::\*\*|\*\*:)|\[({_NAME_PATTERN})\]:?"
    rf"|<\|?({_NAME_PATTERN})\|?>|({_NAME_PATTERN}) ?:"
    r")(?:[ \t]|\s*$)"
)


def _classify_ending(content: str) -> int:
    return (
        0
        if not content
        else 1 if content[-1] == "?" else 2 if content[-1] in ".!" else 3
    )


def extract_line_features(lines: list[str]) -> Iterator[tuple[int, ...]]:
    """Yield the length of each line's candidate marker, followed by its ``FEATURES`` values."""
    speaker_codes = {}
    first_style = None
    in_code = False
    after_blank = True
    for line in lines:
        marker_len, marker, style = 0, NO_MARKER, NO_STYLE
        if match := _MARKER_PATTERN.match(line):
            name = match[match.lastindex].lower()
            first_style = first_style or match.lastindex
            marker_len = match.end()
            style = SAME_STYLE if match.lastindex == first_style else OTHER_STYLE
            is_speaker_candidate = (
                style == SAME_STYLE and not in_code and name not in ROLE_NAMES["system"]
            )
            if is_speaker_candidate and len(speaker_codes) < 2:
                speaker_codes.setdefault(name, FIRST_NAME + len(speaker_codes))
            marker = _ROLE_INDEX_BY_NAME.get(name, speaker_codes.get(name, OTHER_NAME))
        content = line[marker_len:].strip()
        length_bucket = (len(content) > 40) + (len(content) > 160)
        style = IN_CODE if in_code else style
        yield marker_len, marker, style, int(after_blank), _classify_ending(
            content
        ), length_bucket
        in_code ^= content.startswith("```") and content.count("```") == 1
        after_blank = not line.strip()
