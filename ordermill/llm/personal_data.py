"""Personal data in texts: exact patterns, and a character network for what they miss.

The network is a bidirectional LSTM over characters with a conditional random
field on top, written in numpy. It learns from labelled spans: a bounded sample of
those that the patterns find anywhere in the texts, partly rewritten in looser forms
(other separators, no plus sign), so that it also finds what the patterns do not
describe. Long texts are read in overlapping windows; each character is decided
by the window in which it lies deepest, whatever window that is, and spans are
read from the joined decisions.

Every kind of data sought has digits or an at sign. The network therefore reads
the surroundings of these characters and skips text without any.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ordermill.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")

_MARKS = re.compile(r"[0-9@]")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A number can only start where a run of digits does, which keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their at signs: the characters before one cannot hold another."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.fullmatch(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, by kind as in ``KINDS``, then start; ends are exclusive."""
    if not _MARKS.search(text):
        return []
    found: list[Span] = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text)
              if 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


# ---- The network -------------------------------------------------------------

#: Tags: 0 outside, then for each kind its first character and the following ones.
TAGS = 1 + 2 * len(KINDS)
WINDOW, OVERLAP = 96, 32
_SYMBOLS = "@.+-()_%: /="
#: Character classes: other, digit, lower, capital, white space, each symbol.
_CLASSES = 5 + len(_SYMBOLS)


def classes_of(text: str) -> np.ndarray:
    """The class of each character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    out = np.zeros(len(codes), np.int64)
    for k, (a, b) in enumerate((("0", "9"), ("a", "z"), ("A", "Z"), ("\t", "\r")), 1):
        out[(codes >= ord(a)) & (codes <= ord(b))] = k
    for k, c in enumerate(_SYMBOLS, 5):
        out[codes == ord(c)] = k
    return out


class Network(NamedTuple):
    """Weights: by direction the gates' input, recurrent and bias terms, then the tag scores and transitions."""

    inputs: np.ndarray  # 2, classes, 4h
    recurrent: np.ndarray  # 2, h, 4h
    gates: np.ndarray  # 2, 4h
    output: np.ndarray  # 2h, tags
    bias: np.ndarray  # tags
    moves: np.ndarray  # tags, tags


def new_network(hidden: int = 16, seed: int = 5) -> Network:
    r = np.random.default_rng(seed)
    gates = np.zeros((2, 4 * hidden))
    gates[:, hidden:2 * hidden] = 1  # remember at first
    return Network(r.normal(0, 0.3, (2, _CLASSES, 4 * hidden)), r.normal(0, hidden ** -0.5 / 2, (2, hidden, 4 * hidden)),
                   gates, r.normal(0, 0.2, (2 * hidden, TAGS)), np.zeros(TAGS), np.zeros((TAGS, TAGS)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _run(net: Network, x: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States of both directions for windows ``x`` (windows, length); and with ``keep`` what training needs."""
    n, length = x.shape
    h = net.recurrent.shape[1]
    states, trail = np.zeros((n, length, 2 * h)), []
    for d in (0, 1):
        state, cell, steps = np.zeros((n, h)), np.zeros((n, h)), []
        for t in range(length) if d == 0 else reversed(range(length)):
            z = net.inputs[d][x[:, t]] + state @ net.recurrent[d] + net.gates[d]
            i, f, o = (_sigmoid(z[:, k * h:(k + 1) * h]) for k in range(3))
            g = np.tanh(z[:, 3 * h:])
            new = f * cell + i * g
            tanh = np.tanh(new)
            if keep:
                steps.append((t, state, cell, i, f, o, g, tanh))
            state, cell = o * tanh, new
            states[:, t, d * h:(d + 1) * h] = state
        trail.append(steps)
    return states, trail


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + np.squeeze(top, axis)


def gradient(net: Network, x: np.ndarray, tags: np.ndarray) -> tuple[float, Network]:
    """Mean negative log-likelihood of ``tags`` for the windows ``x``, and its gradient."""
    n, length = x.shape
    h = net.recurrent.shape[1]
    states, trail = _run(net, x, True)
    scores = states @ net.output + net.bias
    ahead, back = np.zeros_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for t in range(1, length):
        ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + net.moves, 1)
    for t in reversed(range(length - 1)):
        back[:, t] = _log_sum(net.moves + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
    total = _log_sum(ahead[:, -1], 1)
    rows, times = np.arange(n)[:, None], np.arange(length)
    loss = total.sum() - scores[rows, times, tags].sum() - net.moves[tags[:, :-1], tags[:, 1:]].sum()
    d_scores = np.exp(ahead + back - total[:, None, None])
    d_scores[rows, times, tags] -= 1
    d_moves = np.zeros_like(net.moves)
    for t in range(1, length):
        d_moves += np.exp(ahead[:, t - 1, :, None] + net.moves + (scores[:, t] + back[:, t])[:, None, :] - total[:, None, None]).sum(0)
    np.add.at(d_moves, (tags[:, :-1], tags[:, 1:]), -1)
    d_states = d_scores @ net.output.T
    d_inputs, d_recurrent, d_gates = (np.zeros_like(w) for w in net[:3])
    for d in (0, 1):
        d_next, d_cell = np.zeros((n, h)), np.zeros((n, h))
        for t, state, cell, i, f, o, g, tanh in reversed(trail[d]):
            d_state = d_states[:, t, d * h:(d + 1) * h] + d_next
            d_cell = d_cell + d_state * o * (1 - tanh ** 2)
            z = np.hstack([d_cell * g * i * (1 - i), d_cell * cell * f * (1 - f), d_state * tanh * o * (1 - o), d_cell * i * (1 - g ** 2)])
            np.add.at(d_inputs[d], x[:, t], z)
            d_recurrent[d] += state.T @ z
            d_gates[d] += z.sum(0)
            d_next, d_cell = z @ net.recurrent[d].T, d_cell * f
    size = n * length
    parts = (d_inputs, d_recurrent, d_gates, states.reshape(-1, 2 * h).T @ d_scores.reshape(-1, TAGS), d_scores.sum((0, 1)), d_moves)
    return loss / size, Network(*(p / size for p in parts))


def decode(net: Network, x: np.ndarray) -> np.ndarray:
    """The likeliest tags of the windows ``x``."""
    scores = _run(net, x, False)[0] @ net.output + net.bias
    best, came = scores[:, 0], []
    for t in range(1, x.shape[1]):
        paths = best[:, :, None] + net.moves
        came.append(paths.argmax(1))
        best = scores[:, t] + paths.max(1)
    tags = [best.argmax(1)]
    for step in reversed(came):
        tags.append(step[np.arange(len(x)), tags[-1]])
    return np.stack(tags[::-1], 1)


def _tags(length: int, spans: list[Span]) -> np.ndarray:
    out = np.zeros(length, np.int64)
    for kind, a, b in spans:
        k = 1 + 2 * KINDS.index(kind)
        out[a], out[a + 1:b] = k, k + 1
    return out


def _loosened(text: str, span: Span, r: np.random.Generator) -> str:
    """Another way to write the data of ``span``."""
    kind, a, b = span
    data = text[a:b]
    if kind == "phone":
        return data[1:] if r.random() < 0.5 else re.sub(r"[ ().-]+", "-.  "[r.integers(4)], data)
    if kind == "card":
        mark = " -"[r.integers(2)]
        d = _digits(data)
        return mark.join(d[i:i + 4] for i in range(0, len(d), 4))
    return data


class Excerpt(NamedTuple):
    """A place to learn from: part of a text with the spans in it, cut to it. With a ``kind``, the first is a whole span of it."""

    kind: str
    text: str
    spans: list[Span]


def excerpts(text: str) -> Iterator[Excerpt]:
    """The surroundings of each base span of ``text``, then those of all its digits and at signs."""
    found = base_spans(text)
    by_kind = [[s for s in found if s[0] == k] for k in KINDS]

    def cut(first: int, end: int, kind: str = "", own: tuple[Span, ...] = ()) -> Excerpt:
        lo, hi = max(0, first - WINDOW), min(len(text), end + WINDOW)
        near = [s for spans in by_kind for s in spans[bisect_right(spans, lo, key=lambda s: s[2]):bisect_left(spans, hi, key=lambda s: s[1])]]
        return Excerpt(kind, text[lo:hi], [(k, max(a, lo) - lo, min(b, hi) - lo) for k, a, b in [*own, *near]])

    for span in found:
        yield cut(span[1], span[2], span[0], (span,))
    for a, b in _places(text):
        for at in range(a, b, 2 * WINDOW):
            middle = min(at + WINDOW, b)
            yield cut(middle, middle)


def train(samples: list[Excerpt], steps: int = 250, batch: int = 64, seed: int = 5) -> Network:
    """A network that learnt the spans of ``samples``, half of them in looser forms. Without spans it tags nothing."""
    r, net = np.random.default_rng(seed), new_network(seed=seed)
    net.bias[0] = 3.0
    by_kind = [found for k in KINDS if (found := [s for s in samples if s.kind == k])]
    if not by_kind:
        return net._replace(output=np.zeros_like(net.output), bias=np.eye(1, TAGS)[0] * 9)
    plain = [s for s in samples if len(s.text) > WINDOW and not s.kind] or [s for s in samples if len(s.text) > WINDOW]

    def example() -> tuple[np.ndarray, np.ndarray]:
        if plain and r.random() < 0.15:  # text, or digits that are nobody's data
            _, text, spans = plain[r.integers(len(plain))]
            at = r.integers(len(text) - WINDOW)
            inside = [(k, max(a, at) - at, min(b, at + WINDOW) - at) for k, a, b in spans if a < at + WINDOW and b > at]
            return classes_of(text[at:at + WINDOW]), _tags(WINDOW, inside)
        group = by_kind[r.integers(len(by_kind))]
        _, text, ((kind, a, b), *_) = group[r.integers(len(group))]
        data = _loosened(text, (kind, a, b), r) if r.random() < 0.5 else text[a:b]
        lead = r.integers(WINDOW - 10)
        head, tail = _MARKS.sub("x", text[max(0, a - lead):a]), _MARKS.sub("x", text[b:b + WINDOW])
        whole = (" " * WINDOW + head)[-lead:] if lead else ""
        end = min(lead + len(data), WINDOW)
        return classes_of((whole + data + tail + " " * WINDOW)[:WINDOW]), _tags(WINDOW, [(kind, lead, end)])

    mean, square = (Network(*(np.zeros_like(w) for w in net)) for _ in range(2))
    for t in range(1, steps + 1):
        x, tags = (np.stack(v) for v in zip(*(example() for _ in range(batch))))
        _, grad = gradient(net, x, tags)
        scale = min(1.0, 1.0 / (sum(float((g ** 2).sum()) for g in grad) ** 0.5 + 1e-12))
        rate = 0.02 * min(1.0, 2 * (1 - t / (steps + 1)))
        for w, g, m, s in zip(net, grad, mean, square):
            m += 0.1 * (scale * g - m)
            s += 0.01 * ((scale * g) ** 2 - s)
            w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(s / (1 - 0.99 ** t)) + 1e-8)
    return net


def _plausible(kind: str, data: str) -> bool:
    """What a span must have at least, whatever the network thinks of it."""
    n = len(_digits(data))
    if kind == "email":
        return "@" in data[1:-1]
    if kind == "ip":
        return data.count(".") == 3 and n >= 4 and all(p.isdigit() and len(p) < 4 and int(p) < 256 for p in data.split("."))
    return (13 <= n <= 19 if kind == "card" else 8 <= n <= 15) and not re.search(r"[A-Za-z]", data)


def _places(text: str) -> list[tuple[int, int]]:
    """Merged surroundings of the digits and at signs of ``text``."""
    out: list[tuple[int, int]] = []
    for m in _MARKS.finditer(text):
        a, b = max(0, m.start() - OVERLAP), min(len(text), m.end() + OVERLAP)
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], b)
        else:
            out.append((a, b))
    return out


def network_spans(net: Network, texts: list[str], together: int = 512) -> list[list[Span]]:
    """Spans that the network finds in each text."""
    windows = [(i, at, a, b) for i, t in enumerate(texts) for a, b in _places(t)
               for at in range(a, max(a + 1, b - OVERLAP), WINDOW - OVERLAP)]
    tags: list[dict[int, np.ndarray]] = [{} for _ in texts]
    for k in range(0, len(windows), together):
        part = windows[k:k + together]
        x = np.full((len(part), WINDOW), 4, np.int64)
        for row, (i, at, _, b) in zip(x, part):
            c = classes_of(texts[i][at:min(b, at + WINDOW)])
            row[:len(c)] = c
        for (i, at, a, b), found in zip(part, decode(net, x)):
            # Half of each overlap goes to either window.
            lo = at if at == a else at + OVERLAP // 2
            hi = b if at + WINDOW >= b else at + WINDOW - OVERLAP // 2
            tags[i][lo] = found[lo - at:hi - at]
    out: list[list[Span]] = []
    for text, pieces in zip(texts, tags):
        spans: list[Span] = []
        open_kind, start, last = 0, 0, -1
        for lo in sorted(pieces):
            for at, tag in enumerate(pieces[lo].tolist(), lo):
                kind = (tag + 1) // 2
                if open_kind and (kind != open_kind or tag % 2 or at != last + 1):
                    spans.append((KINDS[open_kind - 1], start, last + 1))
                    open_kind = 0
                if kind and not open_kind:
                    open_kind, start = kind, at
                last = at
        if open_kind:
            spans.append((KINDS[open_kind - 1], start, last + 1))
        out.append([s for s in spans if _plausible(s[0], text[s[1]:s[2]])])
    return out


def all_spans(base: list[Span], more: list[Span]) -> list[Span]:
    """``base`` and those of ``more`` that touch none of them, by kind, then start. The latter don't overlap each other."""
    free, taken, at, end = [], sorted((a, b) for _, a, b in base), 0, 0
    for span in sorted(more, key=lambda s: s[1]):
        while at < len(taken) and taken[at][0] < span[2]:
            end = max(end, taken[at][1])
            at += 1
        if end <= span[1]:
            free.append(span)
    return sorted([*base, *free], key=lambda s: (KINDS.index(s[0]), s[1]))


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= done:
            out += [text[done:a], f"[{kind}]"]
        done = max(done, b)
    return "".join([*out, text[done:]])


# ---- On Spark ----------------------------------------------------------------

_SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
FOUND = [StructField("base", ArrayType(_SPAN)), StructField("spans", ArrayType(_SPAN)), StructField("redacted", StringType())]


def training_excerpts(docs: DataFrame, each: int = 400) -> list[Excerpt]:
    """Up to ``each`` excerpts of every kind, and as many without personal data, from anywhere in the whole texts.

    Tasks cut the excerpts and keep those with the smallest hashes, so that
    neither they nor the driver gather more than these.
    """
    texts = docs.select("text").where(F.col("text").rlike("[0-9@]"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[str, dict[int, Excerpt]] = {k: {} for k in ("", *KINDS)}
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for found in excerpts(text):
                    best[found.kind][xxhash.xxh64_intdigest(found.text) >> 1] = found
                for kind, held in best.items():
                    if len(held) > 4 * each:
                        best[kind] = {h: held[h] for h in sorted(held)[:each]}
        rows = [(kind, h, found.text, found.spans) for kind, held in best.items() for h, found in sorted(held.items())[:each]]
        kinds, hashes, parts, spans = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(hashes, pa.int64()), pa.array(parts, pa.string()),
                                          _span_lists(spans)], ["kind", "hash", "text", "spans"])

    picked = stored(docs.sparkSession, texts.mapInArrow(pick, StructType([
        StructField("kind", StringType()), StructField("hash", LongType()), StructField("text", StringType()),
        StructField("spans", ArrayType(_SPAN))])), "personal-data-excerpts")
    rows = [r for kind in ("", *KINDS) for r in picked.where(F.col("kind") == kind).dropDuplicates(["hash"]).orderBy("hash").limit(each).collect()]
    return [Excerpt(r["kind"], r["text"], [tuple(s) for s in r["spans"]]) for r in rows]


def _span_lists(rows) -> pa.Array:
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in r] for r in rows], span)


def find_personal_data(docs: DataFrame, net: Network | None = None) -> DataFrame:
    """``docs`` (needs ``text``) with the personal data of each text.

    Adds ``base``, spans of the exact patterns; ``spans``, those and the
    network's; and ``redacted``, the text with the spans replaced. A span is a
    ``kind`` of ``KINDS`` with ``start`` and ``end`` in characters, end exclusive.
    All columns of ``docs`` are kept; columns with the new names are replaced.

    A null text has no spans and stays null. Repeated rows each get theirs. The
    network is trained on ``docs`` unless one is given.
    """
    model = net or train(training_excerpts(docs))  # some 30 KB, sent with the tasks
    kept = docs.drop(*(f.name for f in FOUND))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            marked = [i for i, t in enumerate(texts) if t and _MARKS.search(t)]
            base, spans, clean = [[] for _ in texts], [[] for _ in texts], list(texts)
            for i, more in zip(marked, network_spans(model, [texts[i] for i in marked])):
                base[i] = base_spans(texts[i])
                spans[i] = all_spans(base[i], more)
                clean[i] = redacted(texts[i], spans[i])
            yield pa.RecordBatch.from_arrays([*batch.columns, _span_lists(base), _span_lists(spans), pa.array(clean, pa.string())],
                                             [*batch.schema.names, *(f.name for f in FOUND)])

    return kept.mapInArrow(find, StructType([*kept.schema.fields, *FOUND]))


def listed(spans: str) -> F.Column:
    """A column of spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digest(found: DataFrame) -> DataFrame:
    """``doc_id``, counts by kind and texts of the spans that ``find_personal_data`` found."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def digest_of(spans: list[Span]) -> str:
    """The ``base_sha256`` of ``spans``, for checks outside Spark."""
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
