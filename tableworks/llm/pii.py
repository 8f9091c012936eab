"""Personal data in texts: generators propose spans, boosted trees select among them.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers; what they find
and their checks confirm always counts. Loose patterns propose further spans of the same
kinds, written less plainly ("ann (at) mail (dot) org", "(020) 555-3824"). A gradient-boosted
ensemble scores each by its format and the words before it. A kind's threshold is the
lowest that keeps the wanted precision on held-out examples. Of overlapping spans the one
with the higher score stays.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.batches import by_size
from tableworks.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Runs are matched whole (possessive, from their first character), so no text makes a search
# slow. Patterns begin with a set of characters, to which a search can skip.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Loose forms, by kind.
_PROPOSALS = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64}+ ?[(\[{] ?at ?[)\]}] ?[\w-]{1,63}(?: ?(?:\.|[(\[{] ?dot ?[)\]}]) ?[A-Za-z]{2,24}){1,4}"),
    "ip": re.compile(r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?::"
                     r"(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?)(?![\w:])"),
    "card": re.compile(r"[0-9](?<![\w./].)[0-9]{3}(?:[./_][0-9]{4}){3}(?![\w/])"),
    "phone": re.compile(r"[(0-9](?<![\w+.-].)(?:(?<=\()[0-9]{2,5}\) ?|(?<=[0-9])[0-9]{1,4}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,4}(?![\w-])"),
}
#: Without these a text can't hold the loose form.
_NEEDED = {"email": re.compile(r"[(\[{] ?at ?[)\]}]"), "ip": re.compile(r"::|:[0-9A-Fa-f]{1,4}:[0-9A-Fa-f]{1,4}:"),
           "phone": re.compile(r"phone|call|tel|mobile|fax|dial|ring|number|reach", re.I)}
_HINTS = {
    "email": re.compile(r"mail|contact|write|reach", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|client", re.I),
    "card": re.compile(r"card|visa|credit|paid|payment", re.I),
    "phone": re.compile(r"phone|call|tel|mobile|fax|dial|ring|number|reach", re.I),
}
_AGAINST = re.compile(r"order|part|serial|version|invoice|isbn|item|ref|code|no\.|id\b|#", re.I)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of what the strict patterns find, leftmost and apart within a kind."""
    spans, last = [], 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > last and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < match.start():
            spans.append(("email", start, match.end()))
            last = match.end()
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0]) if match.end() - match.start() >= 14 else ""
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
            spans.append(("phone", *match.span()))
    return spans


def _features(text: str, kind: str, start: int, end: int) -> list[bool]:
    """Format and context of a proposed span, as yes-or-no questions."""
    span, before = text[start:end], text[max(0, start - 32):start]
    digits = re.sub("[^0-9]", "", span)
    return [kind == k for k in KINDS] + [
        bool(_HINTS[kind].search(before)), bool(_AGAINST.search(before)), luhn(digits) if len(digits) > 1 else False,
        len(set(digits)) > 3, "(" in span, " " in span, "." in span, "dot" in span.lower(), len(digits) > 10,
        9 <= len(digits) <= 12, digits.startswith("0"), "::" in span, len(span) > 6,
        before[-1:].isalnum(), text[end:end + 1] in ("%", "€", "$", "/")]


@dataclass(frozen=True)
class Ensemble:
    """Boosted trees over yes-or-no features, each tree ``depth`` questions deep."""

    questions: np.ndarray  # trees x inner nodes
    values: np.ndarray  # trees x leaves

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(len(features))
        for questions, values in zip(self.questions, self.values):
            total += values[_leaf(features, questions)]
        return 1 / (1 + np.exp(-total))


def _leaf(features: np.ndarray, questions: np.ndarray) -> np.ndarray:
    node = np.zeros(len(features), int)
    while len(node) and node[0] < len(questions):
        node = 2 * node + 1 + features[np.arange(len(node)), questions[node]]
    return node - len(questions)


def boost(features: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> Ensemble:
    """Fit trees one after another to the gradient of the logistic loss."""
    questions, values, total = [], [], np.zeros(len(labels))
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = labels - chance, chance * (1 - chance)
        asked, node = np.zeros(2 ** depth - 1, int), np.zeros(len(labels), int)
        for at in range(len(asked)):
            here = node == at
            yes = features[here].astype(float)
            g, w = gradient[here], weight[here]
            gain = (g @ yes) ** 2 / (w @ yes + 1) + (g.sum() - g @ yes) ** 2 / (w.sum() - w @ yes + 1)
            asked[at] = gain.argmax()
            node[here] = 2 * at + 1 + features[here, asked[at]]
        leaf = node - len(asked)
        value = rate * np.bincount(leaf, gradient, 2 ** depth) / (np.bincount(leaf, weight, 2 ** depth) + 1)
        total += value[leaf]
        questions.append(asked)
        values.append(value)
    return Ensemble(np.array(questions), np.array(values))


def training_texts(count: int, seed: int) -> Iterator[tuple[str, bool]]:
    """Made-up sentences with one loose span each, and whether it is personal data."""
    draw = random.Random(seed)
    digits = lambda n: "".join(draw.choices("0123456789", k=n))
    for _ in range(count):
        kind, real = draw.choice(KINDS), draw.random() < 0.5
        if kind == "email":
            at, dot = draw.choice([("(at)", "(dot)"), ("[at]", "[dot]"), (" (at) ", "."), (" [at] ", " [dot] ")])
            span = f"user{digits(2)}{at}mail{dot}org" if real else f"open [at] {draw.choice(['noon', 'nine'])}. Then"
        elif kind == "ip":
            parts = [f"{draw.randrange(1 << 16):x}" for _ in range(8)]
            kept = draw.randrange(2, 5)
            span = draw.choice([":".join(parts), ":".join(parts[:kept]) + "::" + parts[7]]) if real else draw.choice(
                [":".join(["0"] * 7 + [digits(1)]), draw.choice("abcdef") + "::" + draw.choice(["add", "be", "c", "fade"]), "::"])
        elif kind == "card":
            number = digits(15)
            check = next(d for d in "0123456789" if luhn(number + d) == real)
            span = draw.choice("._/").join(re.findall("....", number + check))
        else:
            a, b, c = digits(3), digits(3), digits(4)
            pairs = " ".join(digits(2) for _ in range(4))
            span = draw.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"0{a[:2]} {digits(4)} {c}", f"0{a[0]} {pairs}",
                                f"0{a}/{b}{c}", f"0{a} {b} {c[:3]}"])
            if not real and draw.random() < 0.5:
                span = draw.choice([f"{a[:2]}-{b[:2]}", f"{a} {b}", f"19{a[:2]}-20{b[:2]}", f"{a[0]}.{b}"])
        hints = {"email": ["mail me:", "contact"], "ip": ["client", "from host"], "card": ["card", "paid by visa"],
                 "phone": ["call", "phone:", "tel."]}[kind]
        against = ["order", "part no.", "serial", "invoice", "ref"]
        words = hints + [""] * (kind != "phone") if real else against + [""] + (["call", "tel."] if kind == "phone" and len(span) < 10 else [])
        yield f"Then {draw.choice(words)} {span} and more", real


@lru_cache(maxsize=1)
def trained(precision: float = 0.98) -> tuple[Ensemble, dict[str, float]]:
    """The ensemble and each kind's threshold, from 4,000 made-up examples, half of them held out."""
    def examples(seed: int) -> tuple[np.ndarray, np.ndarray]:
        found = [(_features(text, *span), real) for text, real in training_texts(2_000, seed) for span in proposed_spans(text)]
        return np.array([f for f, _ in found], int), np.array([real for _, real in found], float)

    ensemble = boost(*examples(1))
    features, labels = examples(2)
    scores, thresholds = ensemble.score(features), {}
    for k, kind in enumerate(KINDS):
        own = features[:, k] == 1
        right = [t for t in np.unique(scores[own]) if labels[own][scores[own] >= t].mean() >= precision]
        thresholds[kind] = float(min(right, default=1.0))
    return ensemble, thresholds


def proposed_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the loose patterns, which may overlap."""
    return [(kind, *match.span()) for kind, pattern in _PROPOSALS.items()
            if kind not in _NEEDED or _NEEDED[kind].search(text) for match in pattern.finditer(text)]


class _Taken:
    """Stretches of a text that are taken, apart and in order."""

    def __init__(self, spans: list[tuple[int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def take(self, start: int, end: int) -> bool:
        """Take a stretch if all of it is free."""
        at = bisect_left(self.starts, end)
        if at and self.ends[at - 1] > start:
            return False
        self.starts.insert(at, start)
        self.ends.insert(at, end)
        return True


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """``(kind, start, end, plain)`` of all personal data, by start, then kind as in ``KINDS``."""
    plain = plain_spans(text)
    spans = [(*span, True) for span in plain]
    if proposed := proposed_spans(text):
        ensemble, thresholds = trained()
        taken = _Taken([span[1:] for span in plain])
        scores = ensemble.score(np.array([_features(text, *span) for span in proposed], int)).tolist()
        for score, (kind, start, end) in sorted(zip(scores, proposed), key=lambda x: (-x[0], x[1][1])):
            if score >= thresholds[kind] and taken.take(start, end):
                spans.append((kind, start, end, False))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())])


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` of every row: kind, start and end in code points, and whether a
    strict pattern found it. Null texts have no spans."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            spans = [[dict(zip(("kind", "start", "end", "plain"), s)) for s in find_spans(text or "")]
                     for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(_SPAN))], ["doc_id", "spans"])

    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"doc_id {docs.schema[id_column].dataType.simpleString()}, "
             "spans array<struct<kind: string, start: bigint, end: bigint, plain: boolean>>")


def redacted(text: str | None) -> str | None:
    """The text with each span replaced by its kind in square brackets."""
    if not text or not (spans := find_spans(text)):
        return text
    parts, last = [], 0
    for kind, start, end, _ in spans:
        if start >= last:
            parts += [text[last:start], f"[{kind.upper()}]"]
        last = max(last, end)
    return "".join(parts) + text[last:]


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns, with personal data in the text replaced."""
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, at):
            text = pa.array(map(redacted, batch.column(at).to_pylist()), batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), text)

    # Plain names on the way, as those of the columns may hold dots.
    plain = docs.toDF(*(f"c{k}" for k in range(len(docs.columns))))
    return plain.mapInArrow(run, plain.schema).toDF(*docs.columns)


def document_spans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the plain spans, all spans."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    found = personal_data(read_table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: s["plain"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
