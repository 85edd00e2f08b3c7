"""Personal data in text: strict patterns, widened by weak supervision.

Strict patterns with checks (:data:`KINDS`) give spans that always count.
Looser candidates - numbers that fail a check, phone numbers without a country
code, addresses written with ``(at)`` - are judged without labelled data:

* four labelers vote on every candidate: the strict pattern, its usual form or
  a list of known endings, the words around it, and its edges;
* expectation-maximisation over the vote counts of the whole corpus estimates
  how reliable each labeler is and how likely each candidate is real;
* a logistic span classifier is trained on those estimates and decides.

Only counts of vote patterns leave the executors, a few hundred at most.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.session import ship_package

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
_AT = re.compile(r"\x20?[(\[]at[)\]]\x20?", re.I)
_AT_LOCAL = re.compile(r"[A-Za-z0-9._%+-]{1,64}\Z")
_AT_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]{1,63})+", re.I)

# Common last parts of mail domains; two letters stand for a country.
ENDINGS = frozenset("com org net edu gov mil int info biz name io app dev".split())
# First digits of card numbers, by issuer.
ISSUERS = ("34", "35", "36", "37", "38", "4", "50", "51", "52", "53", "54", "55", "56", "57", "58", "6",
           "22", "23", "24", "25", "26", "27")
# First digits of international phone numbers: calling codes, of three-digit codes the first two.
CALLING_CODES = ("1", "7", "20", "21", "22", "23", "24", "25", "26", "27", "29", "30", "31", "32", "33", "34", "35", "36", "37", "38", "39",
                 "40", "41", "42", "43", "44", "45", "46", "47", "48", "49", "50", "51", "52", "53", "54", "55", "56", "57", "58", "59",
                 "60", "61", "62", "63", "64", "65", "66", "67", "68", "69", "80", "81", "82", "84", "85", "86", "87", "88", "90", "91", "92", "93", "94", "95", "96", "97", "98", "99")
# Address ranges that belong to nobody: private, local, for examples and multicast.
RESERVED = re.compile(r"(0|10|127|169\.254|192\.168|192\.0\.2|198\.51\.100|203\.0\.113|172\.(1[6-9]|2[0-9]|3[01])|22[4-9]|2[3-5][0-9])\.")
# Words that announce a kind of personal data, and words that announce other numbers.
CUES = {
    "email": re.compile(r"\b(e-?mail|mail|contact|write|reply|courriel|correo)\b", re.I),
    "ip": re.compile(r"\b(ip|address|host|server|client|login)\b", re.I),
    "card": re.compile(r"\b(card|visa|mastercard|amex|credit|payment|carte|tarjeta|karte)\b", re.I),
    "phone": re.compile(r"\b(phone|tel|telephone|call|mobile|fax|cell|telefon|téléphone|teléfono)\b", re.I),
}
OTHER = re.compile(r"\b(version|isbn|issn|order|invoice|release|build|serial|sha|token|key)\b|=\s*\"?\Z", re.I)
AROUND = 40  # characters before a candidate that the context labeler reads

Span = tuple[int, int]


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _emails(text: str) -> Iterator[Span]:
    """Addresses, found from each ``@`` outwards, so that a long run of
    letters is read once and not from each of its letters."""
    done, at = 0, text.find("@")
    while at >= 0:
        if end := _DOMAIN.match(text, at):
            start = at
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                yield start, end.end()
                done = end.end()
        at = text.find("@", max(at + 1, done))


def find(text: str) -> tuple[dict[str, list[Span]], list[tuple[str, int, int]]]:
    """Strict spans by kind, and looser candidates that overlap none of them."""
    base: dict[str, list[Span]] = {k: [] for k in KINDS}
    loose: list[tuple[str, int, int]] = []
    if "@" in text:
        base["email"] = list(_emails(text))
    if "at)" in (low := text.lower() if "(" in text or "[" in text else "") or "at]" in low:
        for m in _AT.finditer(text):
            left, right = _AT_LOCAL.search(text[max(0, m.start() - 64):m.start()]), _AT_DOMAIN.match(text, m.end())
            if left and right:
                loose.append(("email", m.start() - len(left.group()), right.end()))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            good = all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))
            (base["ip"].append(m.span()) if good else loose.append(("ip", *m.span())))
        for m in _CARD.finditer(text):
            digits = _digits(m.group())
            if 16 <= len(digits) <= 19 and _luhn(digits):
                base["card"].append(m.span())
            elif 13 <= len(digits) <= 19:
                loose.append(("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 8 <= len(_digits(m.group())) <= 15:
                base["phone"].append(m.span())
        loose += [("phone", *m.span()) for m in _LOCAL_PHONE.finditer(text)]
    if loose:
        taken = sorted(s for spans in base.values() for s in spans)
        starts, reach = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
        kept = []
        for kind, start, end in sorted(loose, key=lambda c: (c[1], -c[2])):
            before = bisect_left(starts, end)
            if not (before and reach[before - 1] > start) and not (kept and kept[-1][2] > start):
                kept.append((kind, start, end))
        loose = kept
    return base, loose


def votes(text: str, kind: str, start: int, end: int, strict: bool) -> tuple[int, ...]:
    """The labelers' votes on a candidate: 1 for, -1 against, 0 none.  They look
    at the strict pattern (of cards: the check digit), a gazetteer of the kind,
    its usual form, the words before it and its edges."""
    own, before = text[start:end], text[max(0, start - AROUND):start]
    digits = _digits(own)
    if kind == "email":
        ending = re.split(r"[^a-z]+", own.lower())[-1]
        known, form = ending in ENDINGS or len(ending) == 2, len(own) <= 64
    elif kind == "card":
        strict = _luhn(digits)
        known = digits.startswith(ISSUERS)
        form = len(digits) in (15, 16) and (own == digits or re.fullmatch(r"[0-9]{4}([ -])[0-9]{4,6}\1[0-9]{4,5}(\1[0-9]{4})?", own) is not None)
    elif kind == "phone":
        known = digits.startswith(CALLING_CODES) if own.startswith("+") else digits[0] not in "01" and digits[3] not in "01"
        form = 10 <= len(digits) <= 13
    else:
        known = not RESERVED.match(own)
        form = all(p == "0" or not p.startswith("0") for p in own.split(".")) and len(digits) <= 12
    cue = 1 if CUES[kind].search(before) else -1 if OTHER.search(before) else 0
    edges = not (start and text[start - 1].isalnum()) and not text[end:end + 1].isalnum()
    return *(1 if v else -1 for v in (strict, known, form)), cue, 1 if edges else -1


LABELERS = 5
CHECKED, CUE = 0, 3  # places of the votes on the strict pattern and on the words before


@dataclass(frozen=True)
class SpanModel:
    """Reliability of the labelers (share of right votes) and weights of the
    span classifier: one per kind, then one per labeler."""

    reliability: tuple[float, ...]
    weights: tuple[float, ...]

    def accepts(self, kind: str, vote: tuple[int, ...]) -> bool:
        """Whether a candidate counts.  A number that fails its check digit is no
        card unless a word before it announces one."""
        if kind == "card" and vote[CHECKED] < 0 and vote[CUE] < 1:
            return False
        return self.weights[KINDS.index(kind)] + float(np.dot(self.weights[len(KINDS):], vote)) >= 0


def fit_counts(counts: list[tuple[str, tuple[int, ...], int]]) -> SpanModel:
    """Fit on ``(kind, votes, number of candidates)``.  Without candidates
    every labeler counts as equally reliable."""
    labelers = len(counts[0][1]) if counts else LABELERS
    kinds = np.array([KINDS.index(k) for k, _, _ in counts], int)
    v = np.array([x for _, x, _ in counts], float).reshape(-1, labelers)
    n = np.array([c for _, _, c in counts], float)
    real = 1 / (1 + np.exp(-v.sum(1)))  # the majority, to begin with
    right = np.full(labelers, 0.75)
    for _ in range(200):
        before = right
        said = np.abs(v) * n[:, None]
        agreed = np.where(v > 0, real[:, None], 1 - real[:, None]) * said
        right = np.clip((agreed.sum(0) + 3) / (said.sum(0) + 4), 0.05, 0.95)
        prior = (np.bincount(kinds, n * real, len(KINDS)) + 1) / (np.bincount(kinds, n, len(KINDS)) + 2)
        real = 1 / (1 + np.exp(-(v @ np.log(right / (1 - right)) + np.log(prior / (1 - prior))[kinds])))
        if np.abs(right - before).max() < 1e-9:
            break
    x = np.c_[np.eye(len(KINDS))[kinds], v]
    weights = np.concatenate([np.zeros(len(KINDS)), np.log(right / (1 - right))])
    ridge, centre = 1.0, weights.copy()
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (real - p)) - ridge * (weights - centre)
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1]), slope)
        weights = weights + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-9:
            break
    return SpanModel(tuple(right), tuple(weights))


def _candidates(text: str) -> Iterator[tuple[str, tuple[int, ...]]]:
    base, loose = find(text)
    for kind, spans in base.items():
        for start, end in spans:
            yield kind, votes(text, kind, start, end, True)
    for kind, start, end in loose:
        yield kind, votes(text, kind, start, end, False)


def fit(docs: DataFrame) -> SpanModel:
    """Fit on all candidates of column ``text``."""

    @F.arrow_udf("array<string>")
    def patterns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([[" ".join([k, *map(str, v)]) for k, v in _candidates(t.as_py() or "")] for t in batch], pa.list_(pa.string()))

    ship_package(docs.sparkSession)
    rows = docs.select(F.explode(patterns("text")).alias("pattern")).groupBy("pattern").count().collect()
    split = [(r["pattern"].split(), r["count"]) for r in rows]
    return fit_counts([(kind, tuple(map(int, v)), n) for (kind, *v), n in sorted(split)])


def spans(text: str, model: SpanModel) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Strict spans by kind, and all spans by kind: those and the accepted
    candidates, in order of their start."""
    base, loose = find(text)
    every = {k: list(v) for k, v in base.items()}
    for kind, start, end in loose:
        if model.accepts(kind, votes(text, kind, start, end, False)):
            every[kind].append((start, end))
    return base, {k: sorted(v) for k, v in every.items()}


def _written(found: dict[str, list[Span]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k in KINDS for a, b in found[k])


def personal_spans(text: Column | str, model: SpanModel) -> Column:
    """Per text: number of strict spans of each kind (``n``), these spans
    (``base``) and all spans (``spans``) written as ``kind:start:end``, in
    characters, end exclusive.  Null counts as empty and has none."""

    @F.arrow_udf("n array<long>, base string, spans string")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [spans(t.as_py() or "", model) for t in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([[len(b[k]) for k in KINDS] for b, _ in rows], pa.list_(pa.int64())),
                 pa.array([_written(b) for b, _ in rows], pa.string()), pa.array([_written(e) for _, e in rows], pa.string())],
                ["n", "base", "spans"])

    ship_package(SparkSession.active())
    return found(text)


def _redacted(text: str, model: SpanModel) -> str:
    every = sorted((a, b, k) for k, s in spans(text, model)[1].items() for a, b in s)
    out, at = [], 0
    for start, end, kind in every:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)  # of two that overlap, the rest of the later one goes too
    return "".join([*out, text[at:]])


def redact(text: Column | str, model: SpanModel) -> Column:
    """The text with every span replaced by its kind, as in ``<email>``.
    Null stays null."""

    @F.arrow_udf("string")
    def replaced(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([None if t.as_py() is None else _redacted(t.as_py(), model) for t in batch], pa.string())

    ship_package(SparkSession.active())
    return replaced(text)


def locate_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document of a folder: counts and a digest of
    the strict spans, and all spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = docs.select("doc_id", personal_spans("text", fit(docs)).alias("p"))
    return found.select("doc_id", *[F.col("p.n")[i].alias(f"n_{k}") for i, k in enumerate(KINDS)],
                        F.sha2("p.base", 256).alias("base_sha256"), F.col("p.spans").alias("spans"))
