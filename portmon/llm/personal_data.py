"""Personal data spans: fixed patterns, plus further finds of a weakly supervised span classifier.

E-mail and IP addresses, payment card and phone numbers in their standard
written forms are found by pattern alone and always reported. Looser forms
(spelled-out addresses, phone and card numbers that stand among other digits or
lack a country code, bank accounts, identity numbers) are only candidates. Three labellers vote on every candidate
span of either sort, or abstain: its pattern and check digits, a gazetteer of
known domains, country and area codes, and the words around it.

Nobody labels spans by hand: expectation-maximisation estimates how reliable
each labeller is from how they agree, and the resulting posteriors train a
logistic classifier of span features. Candidates it finds more likely personal
than not join the result. Votes and features take few values, so the models are
fitted on counts of their combinations over all documents, and the counts'
size does not grow with the data.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portmon.llm.weak_labels import estimate_labels

BASE_KINDS = ("email", "ip", "card", "phone")
LOOSE_KINDS = ("email_spelled", "phone_number", "card_number", "iban", "ssn")
KINDS = BASE_KINDS + LOOSE_KINDS

# Possessive repeats and look-behinds keep the scan linear on long runs of one sort of character.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_LOOSE = {
    "email_spelled": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?(?:\(at\)|\[at\]|\x20at\x20)\x20?[A-Za-z0-9-]{1,63}\x20?(?:\(dot\)|\[dot\]|\x20dot\x20)\x20?[A-Za-z]{2,10}(?![A-Za-z])"),
    "phone_number": re.compile(r"(?:\+[0-9]{1,3}\x20?|(?<![0-9+.-]))(?:\([0-9]{3}\)\x20?|(?<![0-9])[0-9]{3}[.\x20-])[0-9]{3}[.\x20-][0-9]{4}(?![0-9])"),
    "card_number": re.compile(r"(?<![0-9])[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"),
    "iban": re.compile(r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Z0-9])"),
    "ssn": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
}

#: Gazetteer: generic top-level domains (those of countries have two letters), countries that issue bank accounts, and words that announce each kind.
DOMAINS = frozenset("com org net edu gov mil int info biz name pro museum coop aero jobs mobi travel app dev cloud online site shop store tech xyz".split())
IBAN_COUNTRIES = frozenset("AT BE BG CH CY CZ DE DK EE ES FI FR GB GR HR HU IE IS IT LI LT LU LV MT NL NO PL PT RO SE SI SK TR".split())
CUES = {
    "email": "mail e-mail contact write", "ip": "ip address host server client login", "card": "card visa mastercard credit pay payment",
    "phone": "phone tel telephone call mobile fax cell", "iban": "iban account bank transfer", "ssn": "ssn social security number",
}
_CUE = {kind: re.compile(rf"\b(?:{'|'.join(map(re.escape, CUES[of].split()))})\b", re.I)
        for kind, of in {**{k: k for k in CUES}, "email_spelled": "email", "phone_number": "phone", "card_number": "card"}.items()}
CONTEXT = 40
#: Ridge penalty against single candidates, so that a rare kind is judged by its own evidence in a corpus of any size.
PENALTY = 0.1


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from each @ outwards so that long words are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of the four standard forms, in code points with exclusive ends; a match that fails its test is dropped."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    return {
        "email": list(_emails(text)),
        "ip": [m.span() for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m.group().split("."))],
        "card": [m.span() for m in _CARD.finditer(text) if 16 <= len(d := digits(m)) <= 19 and _luhn(d)],
        "phone": [m.span() for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15],
    }


_MAYBE = re.compile(r"[0-9@]|\bdot\b|\[dot\]|\(dot\)")


@dataclass(frozen=True)
class Span:
    """A candidate with its votes (1 personal, 0 not, -1 abstains) and features, all with few values."""

    kind: str
    start: int
    end: int
    votes: tuple[int, int, int]
    features: tuple[int, ...]


def _pattern_vote(kind: str, body: str) -> int:
    """Check digits and number ranges. A number in range proves nothing, nor does the form of a spelled-out address."""
    if kind == "iban":
        compact = body.replace(" ", "")
        return int(int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1)
    if kind == "ssn":
        return -1 if body[:3] not in ("000", "666") and body[0] != "9" and body[4:6] != "00" and body[7:] != "0000" else 0
    if kind == "card_number":
        return int(_luhn(re.sub("[^0-9]", "", body)))
    return -1 if kind in ("email_spelled", "phone_number") else 1


def _gazetteer_vote(kind: str, body: str) -> int:
    """Known domains, account countries, card issuers and networks."""
    if kind in ("email", "email_spelled"):
        ending = re.split(r"[^A-Za-z]+", body)[-1].lower()
        return int(len(ending) == 2 or ending in DOMAINS)
    if kind == "iban":
        return int(body[:2] in IBAN_COUNTRIES)
    if kind in ("card", "card_number"):
        return int(body[0] in "3456")
    if kind == "ip":
        return int(body.split(".")[0].lstrip("0") not in ("", "127"))
    return -1


def candidate_spans(text: str) -> list[Span]:
    """All base spans and the loose ones that overlap none of them."""
    if not _MAYBE.search(text):
        return []
    base = base_spans(text)
    found = [(kind, *span) for kind in BASE_KINDS for span in base[kind]]
    taken = sorted(x[1:] for x in found)
    for kind, pattern in _LOOSE.items():
        starts = [x[0] for x in taken]
        for m in pattern.finditer(text):
            near = int(np.searchsorted(starts, m.end()))
            if not any(end > m.start() for _, end in taken[max(0, near - 8):near]):
                found.append((kind, *m.span()))
    others = sorted(x[1] for x in found)
    out = []
    for kind, start, end in found:
        body = text[start:end]
        pattern, known = _pattern_vote(kind, body), _gazetteer_vote(kind, body)
        before = text[max(0, start - CONTEXT):start]
        company = np.searchsorted(others, end + CONTEXT) - np.searchsorted(others, start - CONTEXT) > 1
        cue = bool(_CUE[kind].search(before))
        context = 1 if cue or company else -1 if kind in BASE_KINDS else 0
        out.append(Span(kind, start, end, (pattern, known, context),
                        (KINDS.index(kind), pattern + 1, known + 1, int(cue), int(company), min(sum(map(str.isdigit, body)) // 4, 4))))
    return out


@dataclass(frozen=True)
class SpanModel:
    """Chance of a right vote by labeller, and the classifier's weight for each feature value."""

    reliability: np.ndarray
    weights: dict[tuple[int, int], float]
    bias: float

    def accepts(self, features: tuple[int, ...]) -> bool:
        """Whether a loose span is rather personal than not; of kinds never met in training, only what check digits or a cue confirm."""
        kind, pattern, _, cue, *_ = features
        if (0, kind) not in self.weights:
            return pattern == 2 or (cue == 1 and pattern != 1)
        return self.bias + sum(self.weights.get(x, 0.0) for x in enumerate(features)) > 0


def fit_span_model(votes: np.ndarray, features: np.ndarray, counts: np.ndarray) -> SpanModel:
    """EM over vote combinations with their counts, then a logistic fit of the posteriors on the features.

    The classifier learns from loose spans alone, as it decides on no others:
    the far more frequent standard forms would make it accept anything.
    """
    if not len(counts):
        return SpanModel(np.full(3, 0.8), {}, -1.0)
    posterior, right = estimate_labels(votes, counts)
    loose = features[:, 0] >= len(BASE_KINDS)
    if not loose.any():
        return SpanModel(right, {}, -1.0)
    posterior, features, counts = posterior[loose], features[loose], counts[loose]
    names = sorted({x for row in features.tolist() for x in enumerate(row)})
    inputs = np.array([[x in enumerate(row) for x in names] for row in map(tuple, features.tolist())], dtype=float)
    inputs = np.column_stack((inputs, np.ones(len(inputs))))
    weights = np.zeros(inputs.shape[1])
    for _ in range(100):  # Newton steps with a ridge penalty
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (counts * (chance - posterior)) + PENALTY * weights
        curve = (inputs * (counts * chance * (1 - chance))[:, None]).T @ inputs + PENALTY * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return SpanModel(right, dict(zip(names, weights[:-1].tolist())), float(weights[-1]))


def train(docs: DataFrame, text: str = "text") -> SpanModel:
    """Fit the span model on the candidates of all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(x.votes + x.features for batch in batches for value in batch.column(0) if value.is_valid for x in candidate_spans(value.as_py()))
        yield pa.RecordBatch.from_arrays([pa.array([list(x) for x in seen], pa.list_(pa.int32())), pa.array(list(seen.values()), pa.int64())], ["what", "n"])

    counted = docs.select(text).mapInArrow(count, "what array<int>, n long").groupBy("what").agg(F.sum("n").alias("n")).orderBy("what").collect()
    what = np.array([x["what"] for x in counted], dtype=int).reshape(len(counted), -1 if counted else 3)
    return fit_span_model(what[:, :3], what[:, 3:], np.array([x["n"] for x in counted], dtype=float))


def _accepted(text: str | None, model: SpanModel) -> list[Span]:
    """All base spans of a text and the loose ones that the model accepts, by kind, then start."""
    spans = candidate_spans(text) if text else []
    return sorted((x for x in spans if x.kind in BASE_KINDS or model.accepts(x.features)), key=lambda x: (KINDS.index(x.kind), x.start))


def find_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """``docs`` with ``personal``: an array of (``kind``, ``start``, ``end``) by kind, then start.

    Offsets count code points, ends are exclusive. Null and empty texts have no spans.
    """
    kind = "array<struct<kind: string, start: int, end: int>>"

    @F.arrow_udf(kind)
    def find(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": x.kind, "start": x.start, "end": x.end} for x in _accepted(value.as_py(), model)] for value in texts]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return docs.drop("personal").withColumn("personal", find(F.col(text)))


def redacted(text: Column, model: SpanModel) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one, named by the first.

    Null stays null. Finds and replaces in one pass over the texts.
    """
    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            value = value.as_py()
            parts, done = [], 0
            for span in sorted(_accepted(value, model), key=lambda x: (x.start, -x.end)):
                if span.start >= done:
                    parts += [value[done:span.start], f"<{span.kind.upper()}>"]
                done = max(done, span.end)
            out.append("".join([*parts, value[done:]]) if parts else value)
        return pa.array(out, pa.string())

    return clean(text)
