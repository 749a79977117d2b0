"""Parse raw chat transcripts into role-tagged turns and render them in a standard format.

Transcripts may mark speakers by role, by name, or not at all, and lines such as ``Note:`` or a
quoted ``User:`` are false-positive markers. A hidden Markov model (HMM) resolves this ambiguity.
Its states encode a line's role and whether it starts a turn, and Viterbi decoding finds the most
likely sequence. Rows are parsed independently, and training is a single aggregation over all lines.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    arrow_udf,
    col,
    format_string,
    inline,
    lit,
    nullif,
    posexplode,
    replace,
    struct,
    transform,
)

from fleetglass.llm.batches import use_small_batches
from fleetglass.llm.documents import with_column_once
from fleetglass.llm.transcript_lines import FEATURES, ROLES, extract_line_features

TURNS_SCHEMA = "array<struct<role: string, content: string>>"

# State r starts a turn with role r, and state r + len(ROLES) continues it.
_NUM_STATES = 2 * len(ROLES)


@dataclass(frozen=True)
class TurnModel:
    """HMM transition and per-feature emission probabilities, with one row per state.

    ``transitions`` has an extra final row containing the initial state distribution.
    """

    transitions: np.ndarray
    emissions: tuple[np.ndarray, ...]

    def likeliest_states(self, features: np.ndarray) -> list[int]:
        """Return the Viterbi path given one feature row per line. Ties go to the lower state."""
        log_emissions = sum(
            np.log(table.T)[values] for table, values in zip(self.emissions, features.T)
        )
        log_transitions = np.log(self.transitions)
        scores = log_transitions[_NUM_STATES] + log_emissions[0]
        backpointers = np.zeros((len(log_emissions), _NUM_STATES), np.int8)
        for t in range(1, len(log_emissions)):
            candidates = scores[:, None] + log_transitions[:_NUM_STATES]
            backpointers[t], scores = (
                candidates.argmax(axis=0),
                candidates.max(axis=0) + log_emissions[t],
            )
        path = [int(scores.argmax())]
        for prev_states in backpointers[:0:-1]:
            path.append(int(prev_states[path[-1]]))
        return path[::-1]


def _normalize_rows(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=1, keepdims=True)


def default_model() -> TurnModel:
    """Return a heuristic model, used as a prior and when no labelled transcripts are available."""
    n_roles = len(ROLES)
    role_transitions = _normalize_rows(
        np.array([[2, 90, 7, 1], [1, 4, 94, 1], [1, 88, 3, 8], [1, 4, 85, 10]])
    )
    next_state_probs = np.hstack([0.3 * role_transitions, 0.7 * np.eye(n_roles)])
    initial_weights = [20, 75, 4, 1] + [0] * n_roles
    non_role_weights = [[1, 0.2, 1, 2], [14, 2, 1, 6], [2, 14, 1, 6], [0.2, 0.2, 1, 1]]
    start_marker_weights = np.hstack([75 * np.eye(n_roles) + 0.01, non_role_weights])

    def build_emissions(turn_start, continuation: list[float]) -> np.ndarray:
        rows = (
            np.broadcast_to(values, (n_roles, len(continuation)))
            for values in (turn_start, continuation)
        )
        return _normalize_rows(np.vstack(list(rows)))

    emissions = {
        "marker": build_emissions(
            start_marker_weights, [0.1] * n_roles + [0.3, 0.3, 3, 96]
        ),
        "style": build_emissions([88, 0.05, 12, 1e-5], [10, 3, 77, 10]),
        "after_blank": build_emissions([40, 60], [85, 15]),
        "ending": build_emissions([10, 20, 50, 20], [15, 5, 55, 25]),
        "length": build_emissions([40, 40, 20], [40, 40, 20]),
    }
    transitions = _normalize_rows(
        np.vstack([next_state_probs, next_state_probs, initial_weights]) + 1e-30
    )
    return TurnModel(transitions, tuple(emissions[name] for name in FEATURES))


def fit_turn_model(labelled: DataFrame, prior_lines: float = 100) -> TurnModel:
    """Estimate the HMM parameters from all transcripts in ``labelled``.

    The ``lines`` column is an array of structs with ``text``, ``role`` and ``opens_turn``.
    :func:`default_model` contributes ``prior_lines`` pseudocounts per state, so empty input gives
    the default model. Null text is treated as an empty line. Lines with an unknown role or a null
    ``opens_turn`` are not counted.
    """
    use_small_batches(labelled.sparkSession)

    @arrow_udf("array<array<int>>")
    def extract_features(transcripts: pa.Array) -> pa.Array:
        texts = (
            [line or "" for line in lines or []] for lines in transcripts.to_pylist()
        )
        features = [
            [line[1:] for line in extract_line_features(lines)] for lines in texts
        ]
        return pa.array(features, pa.list_(pa.list_(pa.int32())))

    def encode_state(line: Column) -> Column:
        role_idx = nullif(array_position(lit(list(ROLES)), line["role"]), lit(0)) - 1
        return role_idx + len(ROLES) * (~line["opens_turn"]).cast("int")

    states = transform("lines", encode_state)
    steps = arrays_zip(
        array_prepend(states, _NUM_STATES), states, extract_features("lines.text")
    )
    lines = labelled.select(inline(steps)).toDF("before", "now", "features")
    prev_state, state = col("before"), col("now")
    index_pairs = [
        (prev_state, state),
        *((state, col("features")[k]) for k in range(len(FEATURES))),
    ]
    events = (
        struct(row.alias("row"), value.cast("long").alias("value"))
        for row, value in index_pairs
    )
    observations = (
        lines.select(posexplode(array(*events))).select("pos", "col.*").dropna()
    )

    prior = default_model()
    count_tables = [
        prior_lines * table for table in (prior.transitions, *prior.emissions)
    ]
    for table_idx, row, value, count in (
        observations.groupBy(*observations.columns).count().collect()
    ):
        count_tables[table_idx][row, value] += count
    transitions, *emissions = map(_normalize_rows, count_tables)
    return TurnModel(transitions, tuple(emissions))


def _decode_turns(transcript: str | None, model: TurnModel) -> list[tuple[str, str]]:
    if not transcript or transcript.isspace():
        return []
    lines = transcript.replace("\r\n", "\n").strip().split("\n")
    features = np.array(list(extract_line_features(lines)))
    turns = []
    for line, marker_len, state in zip(
        lines, features[:, 0], model.likeliest_states(features[:, 1:])
    ):
        if state < len(ROLES) or not turns:
            turns.append((ROLES[state % len(ROLES)], [line[marker_len:]]))
        else:
            turns[-1][1].append(line)
    return [(role, "\n".join(content).strip()) for role, content in turns]


def parse_transcripts(
    transcripts: DataFrame, model: TurnModel | None = None, text: str = "transcript"
) -> DataFrame:
    """Add ``turns``: each turn's ``role`` and trimmed ``content``, without the speaker marker.

    Transcripts are never truncated, and line endings are normalized to ``\\n``. A null or blank
    transcript has no turns. Rows are parsed independently, so duplicate rows get the same turns.
    """
    use_small_batches(transcripts.sparkSession)
    turn_model = model or default_model()

    @arrow_udf(TURNS_SCHEMA)
    def parse_turns(texts: pa.Array) -> pa.Array:
        turn_type = pa.struct([("role", pa.string()), ("content", pa.string())])
        return pa.array(
            [_decode_turns(raw, turn_model) for raw in texts.to_pylist()],
            pa.list_(turn_type),
        )

    return with_column_once(transcripts, "turns", parse_turns(text))


def render_turns(turns: Column) -> Column:
    """Render turns as ChatML, or as an empty string if there are none.

    ``<|`` in the content is escaped as ``< |`` to prevent injection of an end-of-turn token.
    """

    def render_turn(turn: Column) -> Column:
        content = replace(turn["content"], lit("<|"), lit("< |"))
        return format_string("<|im_start|>%s\n%s<|im_end|>\n", turn["role"], content)

    return array_join(transform(turns, render_turn), "")


def format_chats(
    transcripts: DataFrame, model: TurnModel | None = None, text: str = "transcript"
) -> DataFrame:
    """Add ``turns`` (see :func:`parse_transcripts`) and their ChatML rendering, ``chat``."""
    parsed = parse_transcripts(transcripts, model, text)
    return parsed.withColumn("chat", render_turns(col("turns")))
