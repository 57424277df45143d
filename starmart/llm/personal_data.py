"""Find personal data: exact patterns, and a linear-chain conditional random field for what they miss.

The patterns take well-formed e-mail and IP addresses, card numbers and
international phone numbers.  The field labels the tokens around digits and @
signs by their shape, learned from a small labelled table; it finds local phone
numbers, addresses spelled with spaces and the like.  Tokens without a digit or @
are never labelled, so a text falls apart into runs that are decoded exactly and
together by Viterbi's algorithm, one numpy step for all runs of a batch.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.executors import ship_package

KINDS = ["email", "ip", "card", "phone"]
LABELS = ["O"] + [f"{place}-{kind}" for kind in KINDS for place in "BI"]

#: Labelled examples, made up for training: personal data stands in brackets after its kind.
EXAMPLES = """
call me on [phone (0171) 555-0164] after six
tel: [phone 555-0142] or write
phone [phone 555 0199] until noon
his number is [phone 0171 5550 123] at work
reach us at [phone (020) 7946 0018] any day
dial [phone 020 7946 0321] for help
fax [phone 030-5550-1234] please
mobile: [phone 07700 900 461] only
ring [phone (212) 555-0187] today
tel [phone 01632 960 983] before ten
mail [email anna@example] for the key
write to [email j.doe@mailhost] soon
contact [email maria@intranet] about it
ask [email bob@localhost] now
host [ip 10.0.0.7:8080] refused it
from [ip 192.168.0.12/24] to the gate
address [ip 172.16.4.9:443] timed out
card [card 4000.1234.5678.9017] was charged
visa [card 4539/5787/6362/1486] on file
in 2019 we sold 1200 of them
page 12 of 340
it costs 19.99 or 25.50 a month
version 3.2.1 of 2021-04-05
born in 1984 near the river
chapter 7 section 12.4
order 1357246813572468 was sent
the code 8642097531864209 is wrong
number 3141592653589793 follows
at 10:30 on 24/12/2020
room 101 floor 3
about 5 000 people and 12 000 trees
1,250,000 copies in 1999
token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" there
see item 42 and item 17
2 + 2 = 4 and 3 x 5 = 15
from 1914 to 1918
ratio 16:9 or 4:3
5 10 15 20 25
the 1st and the 2nd
meet @ noon
follow @anna there
37.5 degrees and 1013 hPa
license version 2.0, January 2004
id 100200300 and id 100200301
0357246813572468 is the serial
isbn 978 3 16 148410 0 is a book
lat 52.5200 lon 13.4050
"""

_EMAIL_END = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_RUN = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*(?:[ \t]+[^\s0-9@]*[0-9@]\S*)*")
_TOKEN = re.compile(r"\S+")
_CUE = re.compile(r"(\S{1,20})[ \t]+\Z")
_DIGITS = re.compile(r"[^0-9]+")

Span = tuple[int, int, str]


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def exact_spans(text: str) -> list[Span]:
    """Well-formed personal data, searched from the left for each kind on its own; by kind, then start."""
    spans: list[Span] = []
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _EMAIL_LOCAL:
            start -= 1
        found = _EMAIL_END.match(text, at) if start < at else None
        if found:
            last = found.end()
            spans.append((start, last, "email"))
        at = text.find("@", max(last, at + 1))
    if not re.search("[0-9]", text):
        return spans
    spans += [(m.start(), m.end(), "ip") for m in _IP.finditer(text) if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _DIGITS.sub("", m[0]) if m.end() - m.start() <= 40 else ""
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append((m.start(), m.end(), "card"))
    spans += [(m.start(), m.end(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.sub("", m[0])) <= 15]
    return spans


def _shape(token: str) -> str:
    """``d`` for digits, ``x`` for letters, each run once; long tokens end in ``~``."""
    shape = re.sub("[0-9]+", "d", re.sub(r"[^\W\d_]+", "x", token[:64]))
    return shape[:16] + "~" * (len(shape) > 16)


def _features(before: str, tokens: list[str]) -> list[list[str]]:
    """What the field sees of each token of a run that follows the word ``before``."""
    shapes = [_shape(token.rstrip(".,;:!?")) for token in tokens]
    rows = []
    for k, token in enumerate(tokens):
        digits = _DIGITS.sub("", token[:64])
        left, right = shapes[k - 1] if k else "^", shapes[k + 1] if k + 1 < len(shapes) else "$"
        cue = re.sub(r"\W", "", before).lower()
        luhn = "luhn" if 13 <= len(digits) <= 19 and _passes_luhn(digits) else "plain"
        size = f"{min(len(digits), 12)}"
        rows.append(["bias", f"shape={shapes[k]}", f"shape={shapes[k]} digits={size}", f"digits={size} {luhn}", f"left={left} {shapes[k]}", f"right={right} {shapes[k]}", f"cue={cue} first={k == 0}"])
    return rows


class Field:
    """A linear-chain conditional random field over ``LABELS``."""

    def __init__(self, names: dict[str, int], weights: np.ndarray, steps: np.ndarray):
        self.names, self.weights, self.steps = names, weights, steps

    def scores(self, features: list[list[str]]) -> np.ndarray:
        return np.array([self.weights[[self.names[f] for f in row if f in self.names]].sum(axis=0) for row in features])

    def decode(self, runs: list[np.ndarray]) -> list[np.ndarray]:
        """The best labels of each run of token scores; runs are decoded side by side, longest first."""
        order = sorted(range(len(runs)), key=lambda k: -len(runs[k]))
        sizes = np.array([len(runs[k]) for k in order])
        best = np.array([runs[k][0] for k in order])
        came = []
        for t in range(1, sizes[0]):
            active = int(np.searchsorted(-sizes, -t, side="left"))
            ways = best[:active, :, None] + self.steps
            came.append(ways.argmax(axis=1).astype(np.int8))
            best[:active] = ways.max(axis=1) + np.array([runs[k][t] for k in order[:active]])
        labels: list = [None] * len(runs)
        for place, k in enumerate(order):
            path = [int(best[place].argmax())]
            for t in range(sizes[place] - 2, -1, -1):
                path.append(int(came[t][place, path[-1]]))
            labels[k] = np.array(path[::-1])
        return labels


def _read_example(line: str) -> tuple[str, list[Span]]:
    text, spans = "", []
    for plain, kind, value in re.findall(r"([^\[]*)(?:\[(\w+) ([^\]]*)\])?", line):
        text += plain
        if kind:
            spans.append((len(text), len(text) + len(value), kind))
            text += value
    return text, spans


def _runs(text: str) -> Iterable[tuple[str, list[re.Match]]]:
    """Each run of tokens with a digit or @, and the word before it."""
    for run in _RUN.finditer(text):
        cue = _CUE.search(text, max(0, run.start() - 24), run.start())
        yield cue[1] if cue else "", list(_TOKEN.finditer(text, run.start(), run.end()))


def train_field(examples: str = EXAMPLES, passes: int = 150, rate: float = 0.3, decay: float = 0.002) -> Field:
    """Fit the field to labelled lines by gradient ascent on their conditional likelihood."""
    sequences = []
    for line in filter(None, examples.splitlines()):
        text, spans = _read_example(line)
        for before, tokens in _runs(text):
            labels = np.zeros(len(tokens), int)
            for start, end, kind in spans:
                inside = [k for k, token in enumerate(tokens) if token.start() < end and token.end() > start]
                labels[inside] = LABELS.index(f"I-{kind}")
                labels[inside[:1]] = LABELS.index(f"B-{kind}")
            sequences.append((_features(before, [token[0] for token in tokens]), labels))
    names = {name: k for k, name in enumerate(dict.fromkeys(f for rows, _ in sequences for row in rows for f in row))}
    n = len(LABELS)
    allowed = np.array([[not b.startswith("I") or a[1:] == b[1:] and a != "O" for b in LABELS] for a in LABELS])
    starts = np.where([label.startswith("I") for label in LABELS], -30.0, 0.0)
    field = Field(names, np.zeros((len(names), n)), np.where(allowed, 0.0, -30.0))
    indexed = [([np.array([names[f] for f in row]) for row in rows], labels) for rows, labels in sequences]
    for _ in range(passes):
        of_weights, of_steps = -decay * field.weights, np.where(allowed, -decay * field.steps, 0.0)
        for rows, labels in indexed:
            scores = np.array([field.weights[row].sum(axis=0) for row in rows])
            ahead, behind = [scores[0] + starts], [np.zeros(n)]
            for score in scores[1:]:
                ahead.append(np.logaddexp.reduce(ahead[-1][:, None] + field.steps, axis=0) + score)
            for score in scores[:0:-1]:
                behind.append(np.logaddexp.reduce(field.steps + (score + behind[-1])[None, :], axis=1))
            behind.reverse()
            total = np.logaddexp.reduce(ahead[-1])
            for t, row in enumerate(rows):
                error = (np.arange(n) == labels[t]) - np.exp(ahead[t] + behind[t] - total)
                of_weights[row] += error / len(indexed)
                if t:
                    together = np.exp(ahead[t - 1][:, None] + field.steps + (scores[t] + behind[t])[None, :] - total)
                    together[labels[t - 1], labels[t]] -= 1
                    of_steps -= np.where(allowed, together, 0.0) / len(indexed)
        field.weights += rate * len(indexed) ** 0.5 * of_weights
        field.steps += rate * len(indexed) ** 0.5 * of_steps
    return field


def _learned_spans(field: Field, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
    """What the field finds in each text beside the known spans."""
    runs, where = [], []
    scored: dict[tuple, np.ndarray] = {}
    for number, text in enumerate(texts):
        for before, tokens in _runs(text):
            key = (before, *(token[0] for token in tokens))
            if key not in scored:
                scores = field.scores(_features(before, list(key[1:])))
                scores[0, [label.startswith("I") for label in LABELS]] -= 30.0
                scored[key] = scores
            runs.append(scored[key])
            where.append((number, tokens))
    found: list[list[Span]] = [[] for _ in texts]
    for (number, tokens), labels in zip(where, field.decode(runs) if runs else ()):
        k = 0
        while k < len(tokens):
            first, k = k, k + 1
            if labels[first]:
                kind = LABELS[labels[first]][2:]
                while k < len(tokens) and LABELS[labels[k]] == f"I-{kind}":
                    k += 1
                end = tokens[first].start() + len(texts[number][tokens[first].start() : tokens[k - 1].end()].rstrip(".,;:!?"))
                if not any(a < end and b > tokens[first].start() for a, b, _ in known[number]):
                    found[number].append((tokens[first].start(), end, kind))
    return found


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())]))


def _finder(shared) -> Callable[[pa.Array], pa.Array]:
    def find(column: pa.Array) -> pa.Array:
        texts = [text or "" for text in column.to_pylist()]
        exact = [exact_spans(text) for text in texts]
        learned = _learned_spans(shared.value, texts, exact)
        rows = []
        for known, more in zip(exact, learned):
            spans = [(KINDS.index(kind), start, end, True) for start, end, kind in known] + [(KINDS.index(kind), start, end, False) for start, end, kind in more]
            rows.append([{"kind": KINDS[k], "start": start, "end": end, "exact": exact} for k, start, end, exact in sorted(spans)])
        return pa.array(rows, _SPANS)

    return find


def find_personal_data(documents: DataFrame, examples: str = EXAMPLES) -> DataFrame:
    """Add ``personal``, an array of spans (kind, start, end, exact) by kind and start, to every row.

    start and end count characters of ``text``, end excluded; exact tells the patterns'
    spans from learned ones, which never overlap them.  Null and empty texts have no
    spans.  ``examples`` are labelled lines like ``EXAMPLES``.  A column named
    ``personal`` is replaced.
    """
    spark = documents.sparkSession
    ship_package(spark)
    field = spark.sparkContext.broadcast(train_field(examples))
    find = F.arrow_udf(_finder(field), "array<struct<kind:string,start:bigint,end:bigint,exact:boolean>>")
    return documents.withColumn("personal", find("text"))
