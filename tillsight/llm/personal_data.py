"""Find personal data with patterns and a skip-chain conditional random field.

Patterns find e-mail and IP addresses, card and phone numbers.  The random field
then looks at every token with a digit or an ``@`` and gives it one of these kinds or
none.  Its potentials join a token's form with its label, the labels of neighbouring
tokens, and, over any distance, the labels of tokens that are equal or end in the same
digits.  Loopy message passing spreads what is known about one mention to the others,
so a number that is written out once is also found where it comes back shortened.

The potentials are trained piecewise, each from its own counts, on texts labelled by the
patterns.  Spans found by the patterns are always kept; the field only adds to them.
"""

from __future__ import annotations

import re
from ast import literal_eval
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import slices

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
_MAIL_TAIL = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[0-9@]\S*")
_DIGITS = re.compile(r"[0-9]+")
TAIL_DIGITS = 7
TRAINING_ROWS = 5_000
SURE = 0.9
# Messages have settled once none moves by more; later messages move less and less.
SETTLED, SLOWER = 5e-4, 0.98

Span = tuple[int, int, int]  # kind, start, end


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the four patterns by kind, then start, in code points."""
    spans, free = [], 0
    if "@" in text:
        for tail in _MAIL_TAIL.finditer(text):
            start = tail.start()
            while start > free and text[start - 1] in _MAIL_NAME:
                start -= 1
            if start < tail.start():
                free = tail.end()
                spans.append((0, start, free))
    if _DIGITS.search(text):
        number = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255
        spans += [(1, *m.span()) for m in _IP.finditer(text) if all(map(number, m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append((2, *m.span()))
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15]
    return spans


def tokens(text: str) -> list[tuple[int, int]]:
    """Spans between white space that hold a digit or ``@``, without punctuation around them."""
    found = []
    for m in _TOKEN.finditer(text):
        start, end = m.span()
        while start and not text[start - 1].isspace():
            start -= 1
        word = text[start:end]
        left = word.lstrip("\"'([{<,;:=")
        found.append((start + len(word) - len(left), start + len(word) - len(left) + len(left.rstrip("\"')]}>.,;:!?"))))
    return found


def form(word: str) -> tuple:
    """What the field sees of a token: a few bounded features."""
    digits = sum(map(len, _DIGITS.findall(word)))
    return min(digits, 20), min(word.count("."), 4), "@" in word, word[:1] == "+", any(map(str.isalpha, word[:64]))


def links(words: list[str]) -> list[tuple[int, int]]:
    """Each token and the last one before it that is equal or ends in the same digits."""
    last, found = {}, []
    for i, word in enumerate(words):
        digits = "".join(_DIGITS.findall(word))
        for key in {word.lower()} | ({digits[-TAIL_DIGITS:]} if len(digits) >= TAIL_DIGITS else set()):
            if key in last:
                found.append((last[key], i))
            last[key] = i
    return found


def labels(found: list[tuple[int, int]], spans: list[Span]) -> list[int]:
    """Kind of the pattern span that each token touches."""
    result, by_start = [NONE] * len(found), sorted(spans, key=lambda s: s[1])
    at = 0
    for i, (start, end) in enumerate(found):
        while at < len(by_start) and by_start[at][2] <= start:
            at += 1
        for kind, a, b in by_start[at : at + len(KINDS)]:
            if a < end and b > start:
                result[i] = kind
                break
    return result


@dataclass
class Field:
    """Log potentials: token form and label, neighbouring labels, labels of linked tokens."""

    forms: dict[tuple, np.ndarray]
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def from_counts(cls, counts: Counter) -> Field:
        forms: dict[tuple, np.ndarray] = {}
        pairs = {"chain": np.ones((NONE + 1,) * 2), "skip": np.ones((NONE + 1,) * 2)}
        for (kind, key, label), n in counts.items():
            if kind == "form":
                forms.setdefault(key, np.full(NONE + 1, 0.1))[label] += n
            else:
                pairs[kind][key, label] += n
        ratio = lambda m: np.log(m * m.sum() / np.outer(m.sum(1), m.sum(0)))
        return cls({k: np.log(v / v.sum()) for k, v in forms.items()}, ratio(pairs["chain"]), ratio(pairs["skip"] + pairs["skip"].T))

    def marginals(self, known: np.ndarray, chain: np.ndarray, skip: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Label probabilities of all tokens by sum-product message passing.

        ``known`` are log potentials and ``text`` is the text that each token belongs to.  Each
        text's messages stop when they have settled, whatever the others do.
        """
        ends = np.r_[chain, skip].reshape(-1, 2)
        if not len(ends):
            return np.exp(known) / np.exp(known).sum(1, keepdims=True)
        source, target = np.r_[ends[:, 0], ends[:, 1]], np.r_[ends[:, 1], ends[:, 0]]
        factors = np.exp(np.concatenate([np.repeat(m[None], n, 0) for m, n in
                                         ((self.chain, len(chain)), (self.skip, len(skip)), (self.chain.T, len(chain)), (self.skip.T, len(skip)))]))
        back = np.r_[np.arange(len(ends)) + len(ends), np.arange(len(ends))]
        messages = np.zeros((len(source), NONE + 1))
        belief, moving, step = np.empty_like(known), np.arange(len(source)), 0.5
        while len(moving):
            belief[source[moving]] = known[source[moving]]
            np.add.at(belief, target[moving], messages[moving])
            out = belief[source[moving]] - messages[back[moving]]
            new = np.einsum("ea,eab->eb", np.exp(out - out.max(1, keepdims=True)), factors[moving])
            change = step * (np.log(new / new.sum(1, keepdims=True)) - messages[moving])
            messages[moving] += change
            largest, owner = np.zeros(text.max() + 1), text[source[moving]]
            np.maximum.at(largest, owner, np.abs(change).max(1))
            moving, step = moving[largest[owner] > SETTLED], step * SLOWER
        belief = known.copy()
        np.add.at(belief, target, messages)
        chance = np.exp(belief - belief.max(1, keepdims=True))
        return chance / chance.sum(1, keepdims=True)


def count_potentials(texts: list[str]) -> Counter:
    """Counts of token forms, neighbours and links with the labels given by the patterns."""
    counts: Counter = Counter()
    for text in texts:
        found = tokens(text)
        words, kinds = [text[a:b] for a, b in found], labels(found, pattern_spans(text))
        counts.update(("form", form(w), k) for w, k in zip(words, kinds))
        counts.update(("chain", a, b) for a, b in zip(kinds, kinds[1:]))
        counts.update(("skip", kinds[i], kinds[j]) for i, j in links(words))
    return counts


def find_spans(texts: list[str], field: Field) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns and those that the field adds."""
    base, places, potentials, chain, skip = [], [], [], [], []
    for i, text in enumerate(texts):
        spans = pattern_spans(text)
        base.append(spans)
        found = tokens(text)
        words, first = [text[a:b] for a, b in found], len(places)
        for word, kind in zip(words, labels(found, spans)):
            given = field.forms.get(form(word), np.log(np.full(NONE + 1, 1 / (NONE + 1))))
            potentials.append(np.where(np.arange(NONE + 1) == kind, 0.0, -30.0) if kind != NONE else given)
        places += [(i, a, b, kind != NONE) for (a, b), kind in zip(found, labels(found, spans))]
        chain += [(first + k, first + k + 1) for k in range(len(found) - 1)]
        skip += [(first + a, first + b) for a, b in links(words)]
    added: list[list[Span]] = [[] for _ in texts]
    if places:
        pairs = [np.array(x, np.int64).reshape(-1, 2) for x in (chain, skip)]
        chances = field.marginals(np.array(potentials), *pairs, np.array([place[0] for place in places]))
        for (i, a, b, known), label, chance in zip(places, chances.argmax(1).tolist(), chances.max(1).tolist()):
            if not known and label != NONE and chance >= SURE and b > a:
                start = a
                if added[i] and added[i][-1][0] == label and texts[i][added[i][-1][2] : a].strip(" ()") == "":
                    start = added[i].pop()[1]  # a number written in several parts
                added[i].append((label, start, b))
    return list(zip(base, added))


def _texts(column: pa.Array) -> list[str]:
    return [text or "" for text in column.to_pylist()]


def fit(docs: DataFrame, rows: int = TRAINING_ROWS) -> Field:
    """Train the potentials on at most ``rows`` documents, chosen by a hash of their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for part in slices(batches):
            counts.update(count_potentials(_texts(part.column(0))))
        yield pa.RecordBatch.from_arrays([pa.array([repr(k) for k in counts], pa.string()), pa.array(counts.values(), pa.int64())], ["key", "n"])

    chosen = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
    # Forms have few values each, so there are at most some thousand different counts.
    counted = texts.mapInArrow(run, "key string, n bigint").groupBy("key").agg(F.sum("n").alias("n")).collect()
    return Field.from_counts(Counter({literal_eval(r.key): r.n for r in counted}))


def personal_data(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """Personal data in every row of ``docs`` (doc_id, text).

    Returns ``doc_id`` and ``spans``, structs of ``kind, start, end`` (code points,
    end exclusive) and ``added`` (true if only the random field found it), ordered
    by kind as in ``KINDS``, then start.  Null texts count as empty.
    """
    field = field or fit(docs)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("added", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [
                [{"kind": KINDS[k], "start": a, "end": b, "added": new} for k, a, b, new in
                 sorted([(*s, False) for s in base] + [(*s, True) for s in added])]
                for base, added in find_spans(_texts(part.column(1)), field)
            ]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    schema = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint, added: boolean>>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
