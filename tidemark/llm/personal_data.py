"""Personal data in texts: strict patterns, and a semi-Markov conditional random field.

The patterns find e-mail addresses, IPv4 addresses, card numbers and international phone
numbers as they are written properly. The field finds other spellings, such as national
phone numbers or ``jane (at) mail (dot) com``. It scores whole spans of tokens by features
that single tokens don't have (digits in all, the check digit, how digits are grouped),
and a dynamic program over spans of bounded length picks boundaries and kinds together.
It is trained on made-up lines by maximum likelihood, in a second or two.

Only words with a digit or an at sign, and their neighbours, are looked at by the field:
no kind can do without both. Around an at sign that is as many tokens as an entity can have.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Longest entity in tokens.
SPAN_TOKENS = 18

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]|[(\[] ?at ?[)\]]", re.I)
#: Characters that the tokens beside an at sign are looked for in.
_REACH = 400
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\S")
#: Flags that ``_features`` knows.
_FLAGS = 28
_CUES = {"email": "mail email contact write", "ip": "ip host server address", "card": "card visa credit paid",
         "phone": "tel phone call fax mobile"}


def valid_check_digit(digits: str) -> bool:
    """Luhn's test of a card number."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _name_length(text: str, low: int, at: int) -> int:
    """Characters before the at sign, back to ``low``, that may stand in an address."""
    step = 64
    while True:
        part = text[max(low, at - step):at]
        name = len(part) - len(part.rstrip(_LOCAL))
        if name < len(part) or at - step <= low:
            return name
        step *= 4


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the strict patterns find, in order."""
    found, last = [], 0
    for m in _DOMAIN.finditer(text):
        name = _name_length(text, last, m.start())
        if name:
            last = m.end()
            found.append((m.start() - name, 0, m.end()))
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x[-3:]) < 256 for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and valid_check_digit(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def _features(tokens: list[str], spaced: list[bool], i: int, j: int) -> list[int] | None:
    """Features of the span of tokens ``i`` to ``j``; None if it can be no entity."""
    own = tokens[i:j]
    numbers = [t for t in own if t[0] in "0123456789"]
    digits = "".join(numbers)
    words = sum(t[0].isalpha() for t in own)
    at = sum(t == "@" or t.lower() == "at" and own[k - 1] in "([" for k, t in enumerate(own))
    if not (7 <= len(digits) <= 19 and not words or at == 1 and words > 2) or not (own[-1][0].isalnum()) or own[0] in ").-/:,;":
        return None
    sizes = [len(t) for t in numbers]
    glued = (i > 0 and not spaced[i] and tokens[i - 1][0] not in "([\"'<:=,;|") or (j < len(tokens) and not spaced[j] and tokens[j][0] not in ".,;:!?)]\"'>|#*&%$")
    before = {t.lower() for t in tokens[max(0, i - 3):i]}
    blanks = sum(spaced[i + 1:j])
    marks = {t for t in own if not t[0].isalnum()}
    # An address whose next part is still to come, and one that takes in a word beside it.
    rest = "".join(tokens[j:j + 3]).lower()
    unended = at == 1 and (own[-1].lower() in ("at", "dot") or rest[1:4] == "dot" or rest[:1] == "." and not any(spaced[j:j + 2]) and rest[1:2].isalnum())
    loose = at == 1 and any(x[0].isalnum() and y[0].isalnum() for x, y in zip(own, own[1:]))
    flags = [
        True, glued, at == 1, at == 1 and own.count(".") + sum(t.lower() == "dot" for t in own) > 0, at == 1 and words - own.count("dot") > 6,
        at == 1 and blanks > 0 and not marks & {"(", "["}, not at and len(digits) < 10, not at and 10 <= len(digits) <= 13,
        not at and len(digits) >= 14, not at and 14 <= len(digits) and valid_check_digit(digits), len(sizes) == 1,
        len(sizes) == 4 and max(sizes) < 4 and marks == {"."}, len(sizes) == 4 and max(sizes) < 4 and all(int(t) < 256 for t in numbers) and marks == {"."},
        own[0] == "+", own[0] == "(" and ")" in own, sizes[-2:] == [3, 4], len(sizes) >= 3 and sizes[-3:] == [3, 3, 4], sizes[-3:] == [4, 4, 4],
        bool(marks & {"/", ":", ",", "=", "_", "$"}), bool(numbers) and numbers[0] in ("19", "20") or any(len(t) == 4 and t[:2] in ("19", "20") for t in numbers),
        *(bool(before & set(cues.split())) for cues in _CUES.values()), len(sizes) > 1 and digits[:1] == "0", sizes == [3, 4] and marks == {"-"}, unended, loose]
    return [k for k, f in enumerate(flags) if f]


def _spans(tokens: list[str], spaced: list[bool]) -> dict[int, list[tuple[int, list[int]]]]:
    """Possible entities by the token after them."""
    ends: dict[int, list[tuple[int, list[int]]]] = {}
    for i in range(len(tokens)):
        for j in range(i + 1, min(len(tokens), i + SPAN_TOKENS) + 1):
            if (f := _features(tokens, spaced, i, j)) is not None:
                ends.setdefault(j, []).append((i, f))
    return ends


def _tokenise(text: str) -> tuple[list[re.Match], list[str], list[bool]]:
    found = list(_TOKEN.finditer(text))
    return found, [m[0] for m in found], [k == 0 or m.start() > found[k - 1].end() for k, m in enumerate(found)]


def best_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """The best-scoring division of ``text`` into entities and other tokens."""
    found, tokens, spaced = _tokenise(text)
    ends = _spans(tokens, spaced)
    if not ends:
        return []
    score, back = [0.0] * (len(tokens) + 1), [None] * (len(tokens) + 1)
    for j in range(1, len(tokens) + 1):
        score[j] = score[j - 1]
        for i, f in ends.get(j, ()):
            own = weights[:, f].sum(axis=1)
            kind = int(own.argmax())
            if score[i] + own[kind] > score[j]:
                score[j], back[j] = score[i] + own[kind], (i, kind)
    out, j = [], len(tokens)
    while j:
        if back[j]:
            out.append((found[back[j][0]].start(), back[j][1], found[j - 1].end()))
        j = back[j][0] if back[j] else j - 1
    return out[::-1]


def _made_up_line(rng: random.Random) -> tuple[str, tuple[int, int, int] | None]:
    """A training line: a few words around an invented entity or a number that is none."""
    n = lambda size: "".join(rng.choice("0123456789") for _ in range(size))
    w = lambda: "".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 8)))
    card = n(15)
    card += next(d for d in "0123456789" if valid_check_digit(card + d))
    bad = card[:-1] + str((int(card[-1]) + rng.randint(1, 9)) % 10)
    at, dot = rng.choice([("@", "."), (" (at) ", " (dot) "), (" [at] ", "."), (" (at) ", ".")])
    year, short = rng.choice(("19", "20")) + n(2), f"{n(3)}-{n(4)}"
    kind, body = rng.choice([
        (0, w() + at + w() + dot + "com"), (0, w() + "." + w() + at + w() + dot + w() + dot + "org"), (0, w() + n(2) + "@" + w() + ".net"),
        (1, ".".join(str(rng.randint(10, 255)) for _ in range(4))), (2, card), (2, "-".join(card[k:k + 4] for k in (0, 4, 8, 12))), (2, " ".join(card[k:k + 4] for k in (0, 4, 8, 12))),
        (3, f"+{n(1)} ({n(3)}) {n(3)}-{n(4)}"), (3, f"({n(3)}) {n(3)}-{n(4)}"), (3, f"{n(3)}-{n(3)}-{n(4)}"), (3, f"{n(3)}.{n(3)}.{n(4)}"), (3, f"+{n(2)} {n(3)} {n(7)}"),
        (3, f"0{n(2)} {n(4)} {n(4)}"), (3, f"0{n(3)} {n(3)} {n(4)}"), (None, short), (None, short), (0, w() + at + w() + dot + w() + dot + rng.choice(("com", "org"))),
        (None, bad), (None, bad), (None, n(rng.randint(7, 13))), (None, n(rng.randint(7, 12))), (None, f"{year}-{rng.randint(10, 12)}-{rng.randint(10, 28)}"), (None, f"{n(3)},{n(3)},{n(3)}"),
        (None, f"{rng.randint(10, 28)}.{rng.randint(10, 12)}.{year}"), (None, f"{n(2)}:{n(2)}-{n(2)}:{n(2)}"), (None, f"{n(2)}.{n(1)}.{n(1)}"), (None, f"{n(3)} {n(3)} {n(2)} {n(2)}"),
        (None, f"{n(5)}{w()}{n(6)}"), (None, f"{w()} @ {w()} {w()}"), (None, ".".join(str(rng.randint(256, 999)) for _ in range(4))), (None, f"{year}-{year} {n(4)}"), (None, f"{n(4)} {n(5)} {n(3)}"),
        (None, " ".join(bad[k:k + 4] for k in (0, 4, 8, 12)))])
    before = " ".join(w() for _ in range(rng.randint(0, 3))) + " "
    # So short a number is a phone's only after a word that says so.
    if body == short and rng.random() < 0.5:
        kind = 3
    if kind is not None and (body == short or rng.random() < 0.2):
        before += rng.choice(_CUES[KINDS[kind]].split()) + " "
    text = before + body + rng.choice(["", ".", " ", ","]) + " " + w()
    return text, None if kind is None else (len(before), kind, len(before) + len(body))


@lru_cache(maxsize=1)
def trained_weights(lines: int = 700, rounds: int = 60) -> np.ndarray:
    """Weight of every feature for every kind, by maximum likelihood on made-up lines:
    the gradient is each line's true features less those expected over all its divisions,
    which forward and backward sums over spans give."""
    rng, examples = random.Random(5), []
    for _ in range(lines):
        text, truth = _made_up_line(rng)
        found, tokens, spaced = _tokenise(text)
        spans = [(i, j, f) for j, own in sorted(_spans(tokens, spaced).items()) for i, f in own]
        if spans:
            flags = np.zeros((len(spans), _FLAGS))
            for k, (_, _, f) in enumerate(spans):
                flags[k, f] = 1
            right = next((k for k, (i, j, _) in enumerate(spans) if truth and (found[i].start(), found[j - 1].end()) == truth[::2]), None)
            examples.append((len(tokens), [s[:2] for s in spans], flags, right, truth and truth[1]))
    weights, total = np.zeros((len(KINDS), _FLAGS)), np.full((len(KINDS), _FLAGS), 1e-6)
    for _ in range(rounds):
        slope = -0.02 * weights
        for size, spans, flags, right, kind in examples:
            scores = flags @ weights.T
            whole = np.logaddexp.reduce(scores, axis=1).tolist()
            ahead, behind = [0.0] + [-np.inf] * size, [-np.inf] * size + [0.0]
            at = 0
            for j in range(1, size + 1):
                ahead[j] = ahead[j - 1]
                while at < len(spans) and spans[at][1] == j:
                    ahead[j] = float(np.logaddexp(ahead[j], ahead[spans[at][0]] + whole[at]))
                    at += 1
            starts = {}
            for k, (i, j) in enumerate(spans):
                starts.setdefault(i, []).append((j, k))
            for i in range(size - 1, -1, -1):
                behind[i] = behind[i + 1]
                for j, k in starts.get(i, ()):
                    behind[i] = float(np.logaddexp(behind[i], behind[j] + whole[k]))
            chance = np.exp(scores + np.array([ahead[i] + behind[j] - ahead[size] for i, j in spans])[:, None])
            slope -= chance.T @ flags
            if right is not None:
                slope[kind] += flags[right]
        total += slope**2
        weights += 1.5 * slope / np.sqrt(total)
    return weights


def _near_numbers(text: str):
    """Stretches of ``text`` around its digits and at signs, with their offsets."""
    low = high = -1
    for m in _TRIGGER.finditer(text):
        before, after = max(0, m.start() - 24), min(len(text), m.end() + 24)
        before = max(text.rfind(" ", 0, before) + 1, m.start() - 64, 0)
        stop = text.find(" ", after, after + 40)
        after = stop if stop >= 0 else min(len(text), after + 40)
        if m[0][0] not in "0123456789":
            near = list(_TOKEN.finditer(text, max(0, m.start() - _REACH), m.start()))[-SPAN_TOKENS:]
            before = min(before, near[0].start()) if near else before
            after = max([after, *(t.end() for t in islice(_TOKEN.finditer(text, m.end(), m.end() + _REACH), SPAN_TOKENS))])
        if before > high:
            if high >= 0:
                yield low, text[low:high]
            low = max(before, high)
        high = max(high, after)
    if high >= 0:
        yield low, text[low:high]


def text_spans(text: str, weights: np.ndarray) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans of the strict patterns, and those with what the field adds beside them."""
    if not _TRIGGER.search(text):
        return [], []
    strict = pattern_spans(text)
    taken = np.array([(s, e) for s, _, e in strict]).reshape(-1, 2)
    more = []
    for at, part in _near_numbers(text):
        for start, kind, end in best_spans(part, weights):
            if not ((taken[:, 0] < at + end) & (taken[:, 1] > at + start)).any():
                more.append((at + start, kind, at + end))
    return strict, sorted({*strict, *more})


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text of ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns ``doc_id``, ``strict`` and ``spans``: arrays of ``kind, start, end`` in code
    points, end exclusive, ordered by start and then kind. ``strict`` holds what the
    patterns find, ``spans`` that and what the field adds; spans of the patterns may
    overlap, added ones overlap none of them. Null and empty texts have none."""
    weights = trained_weights()
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                pairs = [text_spans(t.as_py() or "", weights) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in pair[n]] for pair in pairs], span) for n in (0, 1))],
                    ["doc_id", "strict", "spans"])

    kind = "array<struct<kind:string,start:long,end:long>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, f"doc_id long, strict {kind}, spans {kind}")


def mask_text(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with ``[kind]`` in the place of each span; of overlapping spans the first
    names the kind and all are covered."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in brackets and, where
    there is such a column, ``n_chars`` counted anew for changed texts. Other columns and
    texts without personal data stay as they are."""
    weights, names = trained_weights(), docs.columns

    def mask(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = part.column(names.index("text")).to_pylist()
                masked = [t and mask_text(t, text_spans(t, weights)[1]) for t in texts]
                columns = dict(zip(names, part.columns)) | {"text": pa.array(masked, part.schema.field("text").type)}
                if "n_chars" in columns:
                    sizes = [n if old == new else len(new) for n, old, new in zip(columns["n_chars"].to_pylist(), texts, masked)]
                    columns["n_chars"] = pa.array(sizes, columns["n_chars"].type)
                yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return docs.mapInArrow(mask, docs.schema)
