"""Personal data in texts: patterns first, then a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Other
mentions, such as the same number written without its plus sign, fit no
pattern; a conditional random field labels them.  Its nodes are the document's
number-like and address-like mentions.  Neighbours share a potential, and so do
distant mentions with the same core, so what one occurrence shows carries over
to the others by loopy message passing.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tasks import map_rows
from panelcast.llm.text import documents, whole

KINDS = ("email", "ip", "card", "phone")
#: Most documents with mentions that a field is fitted on.
SAMPLE = 2_000
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"\+?(?<![0-9])[0-9(][0-9().\x20-]{5,}[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    # From each @ back over the local part: a search from the left would try
    # every word of the text.
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            out.append((start, free))
        else:
            free = max(free, at)
        at = text.find("@", max(at + 1, free))
    return out


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all pattern matches, by start and then by kind."""
    found = [(s, 0, e) for s, e in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGITS.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
              if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return [(KINDS[k], s, e) for s, k, e in sorted(found)]


def mentions(text: str, base: list[tuple[str, int, int]]) -> list[tuple[int, int, int]]:
    """The field's nodes in text order: (start, end, label); label 0 where no pattern matched.

    Number-like runs and words around an @ that overlap a pattern's span give
    way to it.
    """
    nodes = [(s, e, KINDS.index(k) + 1) for k, s, e in base]
    taken = sorted((s, e) for _, s, e in base)
    loose = [(m.start(), m.end()) for m in _NUMBER.finditer(text)]
    at = text.find("@")
    while at >= 0:
        start, end = at, at + 1
        while start and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        while end < len(text) and text[end] in _LOCAL_CHARS:
            end += 1
        if end - start > 5:
            loose.append((start, end))
        at = text.find("@", end)
    i = 0
    for start, end in sorted(loose):
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if i == len(taken) or taken[i][0] >= end:
            nodes.append((start, end, 0))
    return sorted(nodes)


def core(mention: str) -> str:
    """What repeated mentions have in common: the last ten digits, or the address in lower case."""
    if "@" in mention:
        return mention.lower().strip(".-+%_")
    return _NOT_DIGITS.sub("", mention)[-10:]


def shape(mention: str) -> np.ndarray:
    """Yes-or-no features of a mention's form."""
    digits = _NOT_DIGITS.sub("", mention)
    dots = mention.count(".")
    parts = mention.split(".")
    return np.array([
        1, "@" in mention, mention.startswith("+"), "(" in mention, "-" in mention or " " in mention,
        len(digits) < 7, 7 <= len(digits) < 10, 10 <= len(digits) < 14, 14 <= len(digits) < 20, len(digits) >= 20,
        dots == 0, dots == 3, dots == 3 and all(p.isdigit() and len(p) < 4 for p in parts),
        14 <= len(digits) < 20 and luhn(digits), "@" in mention and "." in mention.partition("@")[2],
    ], np.float64)


N_SHAPE, N_LABELS = 15, len(KINDS) + 1
#: Features that patterns rest on; in training half of the mentions are shown without them.
_TELLING = [2, 3, 4, 13, 14]


def links(cores: list[str]) -> np.ndarray:
    """Pairs of nodes with a common core; each occurrence is tied to the one before it."""
    last, out = {}, []
    for i, c in enumerate(cores):
        if c in last:
            out.append((last[c], i))
        last[c] = i
    return np.array(out, np.int64).reshape(-1, 2)


def pattern_links(cores: list[str], labels: np.ndarray) -> np.ndarray:
    """Pairs of unlabelled nodes and the nearest labelled one with the same core, without those of ``links``."""
    nearest: dict[int, tuple[int, int]] = {}
    for order in (range(len(cores)), reversed(range(len(cores)))):
        last, seen = {}, {}
        for i in order:
            c = cores[i]
            if labels[i]:
                last[c] = i
            elif c in last:
                # A labelled node next in line is tied already.
                near = abs(i - last[c]), -1 if seen[c] == last[c] else last[c]
                nearest[i] = min(nearest.get(i, near), near)
            seen[c] = i
    return np.array([(j, i) for i, (_, j) in sorted(nearest.items()) if j >= 0], np.int64).reshape(-1, 2)


class SkipChainField:
    """Potentials of mentions' forms, of neighbours and of mentions with the same core."""

    def __init__(self):
        self.form = np.zeros((N_LABELS, N_SHAPE))
        self.chain = np.zeros((N_LABELS, N_LABELS))
        self.skip = np.zeros((N_LABELS, N_LABELS))

    def fit(self, docs: list[tuple[np.ndarray, np.ndarray, np.ndarray]], steps: int = 300, rate: float = 0.5,
            decay: float = 1e-3, seed: int = 0) -> SkipChainField:
        """Maximise the pseudo-likelihood of pattern labels; each item has shapes, labels and links.

        Half of the mentions lose the features that patterns test, as if they
        were written carelessly, so that the field learns to use the rest.
        """
        if not docs:
            return self
        rng, eye = np.random.default_rng(seed), np.eye(N_LABELS)
        rows, truth = [], np.concatenate([labels for _, labels, _ in docs])
        for shapes, labels, pairs in docs:
            near, far = np.zeros((2, len(labels), N_LABELS))
            near[1:] += eye[labels[:-1]]
            near[:-1] += eye[labels[1:]]
            np.add.at(far, pairs[:, 0], eye[labels[pairs[:, 1]]])
            np.add.at(far, pairs[:, 1], eye[labels[pairs[:, 0]]])
            shapes = shapes.copy()
            shapes[np.ix_(rng.random(len(labels)) < 0.5, _TELLING)] = 0
            rows.append(np.hstack([shapes, near, far]))
        x = np.vstack(rows)
        weights, speed = np.zeros((N_LABELS, x.shape[1])), 0
        for _ in range(steps):
            slope = (_softmax(x @ weights.T) - eye[truth]).T @ x / len(x) + decay * weights
            speed = 0.9 * speed - rate * slope
            weights = weights + speed
        self.form = weights[:, :N_SHAPE]
        near, far = weights[:, N_SHAPE:N_SHAPE + N_LABELS], weights[:, N_SHAPE + N_LABELS:]
        self.chain, self.skip = (near + near.T) / 2, (far + far.T) / 2
        return self

    def marginals(self, shapes: np.ndarray, labels: np.ndarray, pairs: np.ndarray, still: float = 1e-6) -> np.ndarray:
        """Label probabilities of every mention; labels above 0 are certain.

        Messages are passed until none changes by more than ``still``.  Should
        they swing, ever smaller steps bring them to rest.
        """
        own = shapes @ self.form.T
        known = labels > 0
        own[known] = -50
        own[known, labels[known]] = 50
        n = len(labels)
        chain = np.stack([np.arange(n - 1), np.arange(1, n)], 1)
        source = np.concatenate([chain[:, 0], chain[:, 1], pairs[:, 0], pairs[:, 1]])
        target = np.concatenate([chain[:, 1], chain[:, 0], pairs[:, 1], pairs[:, 0]])
        half, far = len(chain), len(pairs)
        back = np.concatenate([np.arange(half, 2 * half), np.arange(half),
                               np.arange(2 * half + far, 2 * half + 2 * far), np.arange(2 * half, 2 * half + far)])
        potential = np.concatenate([np.broadcast_to(self.chain, (2 * half, N_LABELS, N_LABELS)),
                                    np.broadcast_to(self.skip, (2 * far, N_LABELS, N_LABELS))])
        sent = np.zeros((len(source), N_LABELS))
        step, change, rounds = 0.5, np.inf, 0
        while change > still:
            belief = own.copy()
            np.add.at(belief, target, sent)
            new = _log_sum((belief[source] - sent[back])[:, :, None] + potential)
            move = step * (new - new.max(1, keepdims=True) - sent)
            move[known[target]] = 0  # however many mentions are tied to it, a certain label stays
            sent, change, rounds = sent + move, np.abs(move).max(initial=0), rounds + 1
            if rounds > n + 100:  # by then news from any mention has reached all others
                step *= 0.95
        belief = own.copy()
        np.add.at(belief, target, sent)
        return _softmax(belief)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def _log_sum(x: np.ndarray) -> np.ndarray:
    top = x.max(1, keepdims=True)
    return top[:, 0] + np.log(np.exp(x - top).sum(1))


def graph_of(text: str, nodes: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shapes, labels and links of a document's mentions."""
    words = [text[s:e] for s, e, _ in nodes]
    return (np.array([shape(w) for w in words]), np.array([k for _, _, k in nodes], np.int64),
            links([core(w) for w in words]))


def find_spans(text: str, field: SkipChainField, sure: float = 0.9) -> tuple[list, list]:
    """Pattern spans, and all spans: with those that the field labels with at least ``sure``."""
    base = pattern_spans(text)
    nodes = mentions(text, base)
    if all(k for _, _, k in nodes):
        return base, base
    shapes, labels, pairs = graph_of(text, nodes)
    far = pattern_links([core(text[s:e]) for s, e, _ in nodes], labels)
    chance = field.marginals(shapes, labels, np.concatenate([pairs, far]))
    best = chance[:, 1:].argmax(1)
    added = [(KINDS[b], s, e) for (s, e, k), b, p in zip(nodes, best, chance) if not k and p[b + 1] >= sure]
    return base, sorted(base + added, key=lambda x: (x[1], KINDS.index(x[0])))


def fit_field(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> SkipChainField:
    """Fit on the mentions of at most ``sample`` documents, labelled by the patterns.

    Only the mentions' features leave the tasks.  The sample is drawn by a hash
    of id and text.
    """
    text = whole(text_col)
    rows = (docs.where(text.rlike(r"@|[0-9]{4}|[0-9][-. ][0-9]"))
            .select(F.xxhash64(id_col, text_col).alias("id"), text.alias("text")))
    chosen = rows.select("id").orderBy("id").limit(sample).distinct().withColumnRenamed("id", "chosen")

    def run(rows: dict[str, list]) -> dict[str, list]:
        out = {"id": [], "shapes": [], "labels": [], "links": []}
        for key, text in zip(rows["id"], rows["text"]):
            if nodes := mentions(text, pattern_spans(text)):
                for name, value in zip(out, (key, *(a.tobytes() for a in graph_of(text, nodes)))):
                    out[name].append(value)
        return out

    got = map_rows(rows.join(F.broadcast(chosen), F.col("id") == F.col("chosen")).select("id", "text"), run,
                   "id bigint, shapes binary, labels binary, links binary").toPandas()
    got = got.drop_duplicates("id").sort_values("id")
    return SkipChainField().fit([
        (np.frombuffer(s, np.float64).reshape(-1, N_SHAPE), np.frombuffer(k, np.int64),
         np.frombuffer(p, np.int64).reshape(-1, 2)) for s, k, p in zip(got["shapes"], got["labels"], got["links"])])


def _join(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def personal_data(docs: DataFrame, field: SkipChainField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every whole text.

    Returns one row per input row: the id, ``base`` and ``spans``, the spans of
    the patterns alone and of patterns and field, as kind:start:end in code
    points with the end exclusive, joined by commas.  Null and empty texts have
    none.
    """
    model = docs.sparkSession.sparkContext.broadcast(field)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(rows: dict[str, list]) -> dict[str, list]:
        found = [find_spans(t, model.value) for t in rows["text"]]
        return {"id": rows["id"], "base": [_join(b) for b, _ in found], "spans": [_join(a) for _, a in found]}

    return map_rows(docs.select(F.col(id_col).alias("id"), whole(text_col).alias("text")), run,
                    f"id {kind}, base string, spans string").withColumnRenamed("id", id_col)


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the pattern spans, and all spans."""
    docs = documents(spark, data_dir)
    found = personal_data(docs, fit_field(docs))
    counts = [F.regexp_count("base", F.lit(f"{k}:")).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")
