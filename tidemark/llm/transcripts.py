"""Chat transcripts as plain text, parsed into turns with roles.

Every line is either the first of a turn or goes on with it. A hidden Markov model has a
state for each role and either case; what it sees of a line is its speaker marker
(``User:``, ``Q:``, ``### Response`` and the like, or an unknown name), whether it asks
something, and its length. The counts behind it come from transcripts whose turns are
known. Viterbi's algorithm finds the likeliest states, and with them the turns, also where
markers are missing or unknown.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Speaker markers by the role that they usually name.
MARKERS = {"system": ("system", "context", "instructions"), "user": ("user", "human", "q", "question", "customer", "instruction"),
           "assistant": ("assistant", "ai", "bot", "a", "answer", "agent", "response")}
_MARKER = re.compile(r"\s*(?:#{2,4} *([A-Za-z]+) *:?(?=\n|$)|(?:\*\*)?([A-Za-z][A-Za-z0-9_]{0,20}) *:(?:\*\*)?(?=\s|$))\s*")
_KNOWN = {word: k + 1 for k, role in enumerate(ROLES) for word in MARKERS[role]}
_SIGHTS = 5 * 2 * 3
_STATES = 2 * len(ROLES)


def see(line: str) -> tuple[int, int]:
    """What the model sees of a line, and where the text after its marker starts."""
    found = _MARKER.match(line)
    marker = _KNOWN.get((found[1] or found[2]).lower(), 4) if found else 0
    body = line[found.end():] if found else line
    size = len(body)
    return (marker * 2 + body.rstrip().endswith("?")) * 3 + (size > 40) + (size > 400), len(line) - len(body)


def learn_model(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log-chances of state after state and of sight in state, from ``labelled``: rows with
    ``turns``, an array of ``role, text`` in order, the text with its marker. Only counts
    leave the tasks. Turns without a known role are passed over."""

    def count(batches):
        moves, sights = np.zeros((_STATES + 1, _STATES), np.int64), np.zeros((_STATES, _SIGHTS), np.int64)
        for batch in batches:
            for turns in batch.column(0).to_pylist():
                last = _STATES
                for turn in turns or ():
                    if turn["role"] in ROLES:
                        for k, line in enumerate((turn["text"] or "").split("\n")):
                            state = ROLES.index(turn["role"]) * 2 + (k > 0)
                            moves[last, state] += 1
                            sights[state, see(line)[0]] += 1
                            last = state
        flat = np.concatenate((moves.ravel(), sights.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["k", "n"])

    counts = np.full((_STATES + 1) * _STATES + _STATES * _SIGHTS, 0.1)
    for row in labelled.select("turns").mapInArrow(count, "k long, n long").groupBy("k").agg(F.sum("n").alias("n")).collect():
        counts[row.k] += row.n
    moves, sights = counts[:(_STATES + 1) * _STATES].reshape(-1, _STATES), counts[(_STATES + 1) * _STATES:].reshape(_STATES, -1)
    return tuple(np.log(x / x.sum(axis=1, keepdims=True)) for x in (moves, sights))


def parse_transcript(text: str, model: tuple[np.ndarray, np.ndarray]) -> list[tuple[str, str]]:
    """Role and text of every turn of a transcript."""
    moves, sights = model
    lines = text.split("\n")
    seen = [see(line) for line in lines]
    score, back = moves[-1] + sights[:, seen[0][0]], np.zeros((len(lines), _STATES), np.int8)
    score[1::2] = -np.inf  # the first line starts a turn
    for k, (sight, _) in enumerate(seen[1:], 1):
        ways = score[:, None] + moves[:-1]
        back[k] = ways.argmax(axis=0)
        score = ways.max(axis=0) + sights[:, sight]
    state, path = int(score.argmax()), []
    for k in range(len(lines) - 1, -1, -1):
        path.append(state)
        state = int(back[k][state])
    turns: list[tuple[str, list[str]]] = []
    for line, (_, cut), state in zip(lines, seen, path[::-1]):
        if state % 2 == 0:
            turns.append((ROLES[state // 2], [line[cut:]]))
        else:
            turns[-1][1].append(line)
    return [(role, "\n".join(body).strip()) for role, body in turns]


def format_turns(transcripts: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Turns of ``transcripts`` (``conv_id``, ``text``): ``conv_id, turn`` (from 0),
    ``role, text`` and ``rendered``, the turn between ``<|role|>`` and ``<|end|>``. Null
    and blank transcripts have no turns."""

    def parse(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, rows = batch.slice(at, 500), []
                for conv, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    if text and text.strip():
                        rows += [(conv, k, role, body, f"<|{role}|>\n{body}\n<|end|>") for k, (role, body) in enumerate(parse_transcript(text, model))]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), *[pa.string()] * 3))],
                                                     ["conv_id", "turn", "role", "text", "rendered"])

    return transcripts.select(F.col("conv_id").cast("long").alias("conv_id"), "text").mapInArrow(
        parse, "conv_id long, turn long, role string, text string, rendered string")
