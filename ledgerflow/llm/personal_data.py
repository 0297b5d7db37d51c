"""Find e-mail and IP addresses, card and phone numbers in texts.

Patterns find values written the usual way.  A character-level bidirectional
LSTM with CRF transitions, trained on what the patterns found, also reads
values written to escape them, such as ``name (at) host (dot) com``.  It
labels overlapping windows; every character takes the label of the window it
is in the middle of, and spans run on across windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: No value of any kind is without one of these.
TRIGGER = re.compile(r"[0-9@]|[(\[]\s?at\s?[)\]]", re.IGNORECASE)
DIGIT = re.compile(r"[0-9]")
#: Every address has the first and every IP address the second, however they are written.
AT = re.compile(r"@|[(\[]\s*at\s*[)\]]", re.IGNORECASE)
SPELLED_IP = re.compile(r"[0-9](?:[\s.()\[\]dot]++[0-9]++){3}", re.IGNORECASE)

#: Characters labelled at a time, twice as many as each window decides about.
WINDOW = 128
MIDDLE = WINDOW // 2
SIDE = (WINDOW - MIDDLE) // 2
#: Labels: 0 outside; 1 + 2 k starts a value of kind k, 2 + 2 k continues it.
LABELS = 1 + 2 * len(KINDS)


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap, in time linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of every value the patterns find; kinds are numbered as in ``KINDS``."""
    found = [(0, *span) for span in _emails(text)]
    for kind, pattern, valid in ((1, IP, _is_ip), (2, CARD, _is_card), (3, PHONE, _is_phone)):
        found += [(kind, *match.span()) for match in pattern.finditer(text) if valid(match[0])]
    return found


def _plain(value: str) -> str:
    """An address as it would usually be written: without blanks and brackets, and with signs for words."""
    value = re.sub(r"\s*[(\[]\s*at\s*[)\]]\s*", "@", value, flags=re.IGNORECASE)
    value = re.sub(r"\s*[(\[]\s*(dot|\.)\s*[)\]]\s*", ".", value, flags=re.IGNORECASE)
    return re.sub(r"\s*([@.])\s*", r"\1", value)


def is_value(kind: int, text: str) -> bool:
    """Whether a labelled span can be a value of its kind, however it is written."""
    if kind == 0:
        plain = _plain(text)
        return next(_emails(plain), None) == (0, len(plain))
    if kind == 1:
        match = IP.fullmatch(_plain(text))
        return bool(match) and _is_ip(match[0])
    return (_is_card if kind == 2 else _is_phone)(text)


#: Other ways to write a value, for training: what to replace by what.
REWRITES = (
    ((("@", " (at) "), (".", " (dot) ")), (("@", "[at]"), (".", "[dot]")), (("@", " @ "),), (("@", " [at] "),)),
    (((".", " . "),), ((".", "[.]"),), ((".", "(.)"),)),
    ((("", "."),), (("", "/"),), (("", "_"),)),
    ((("+", ""),), (("+", "00 "),), (("+", ""), (" ", "/")), (("+", ""), (" ", ""), ("(", ""), (")", ""))),
)


def rewritten(kind: int, value: str, way: int) -> str:
    """The value in another spelling; cards get a mark between groups of four digits."""
    rules = REWRITES[kind][way % len(REWRITES[kind])]
    if kind == 2:
        digits = _digits(value)
        return rules[0][1].join(digits[k : k + 4] for k in range(0, len(digits), 4))
    for old, new in rules:
        value = value.replace(old, new)
    return value


def encode(text: str) -> np.ndarray:
    """Character classes: printable ASCII each for itself, then white space, other letters and other signs."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    return np.where((codes > 0x20) & (codes < 0x7F), codes - 0x1F, np.where(codes <= 0x20, 1, np.where(codes >= 0xC0, 96, 97)))


CLASSES = 98


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _forbidden() -> np.ndarray:
    """Transitions into the middle of a value that has not started."""
    before, after = np.meshgrid(np.arange(LABELS), np.arange(LABELS), indexing="ij")
    inside = (after > 0) & (after % 2 == 0)
    return np.where(inside & (before != after) & (before != after - 1), -1e4, 0.0).astype(np.float32)


@dataclass
class Tagger:
    """Weights of the two LSTM directions, the output layer and the CRF transitions."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, hidden: int = 24, seed: int = 0) -> Tagger:
        random = np.random.default_rng(seed)
        weights = {"out": random.normal(0, 0.2, (2 * hidden, LABELS)), "bias": np.zeros(LABELS), "moves": np.zeros((LABELS, LABELS))}
        for side in ("left", "right"):
            # Each character class has its own input to the four gates.
            weights[f"{side}_in"] = random.normal(0, 0.3, (CLASSES, 4 * hidden))
            weights[f"{side}_in"][:, hidden : 2 * hidden] += 1.0
            weights[f"{side}_on"] = random.normal(0, hidden**-0.5, (hidden, 4 * hidden))
        return cls({name: weight.astype(np.float32) for name, weight in weights.items()})

    def _run(self, side: str, codes: np.ndarray, steps: list | None = None) -> np.ndarray:
        """Hidden states of one direction over ``codes`` (windows by characters); ``steps`` gets what is needed to go back."""
        own, on = self.weights[f"{side}_in"], self.weights[f"{side}_on"]
        size = len(on)
        h, c = np.zeros((2, len(codes), size), np.float32)
        states = np.empty((*codes.shape, size), np.float32)
        for t in range(codes.shape[1]):
            gates = own[codes[:, t]] + h @ on
            opened = _sigmoid(gates[:, : 3 * size])
            new = np.tanh(gates[:, 3 * size :])
            i, f, o = opened[:, :size], opened[:, size : 2 * size], opened[:, 2 * size :]
            before, c = c, f * c + i * new
            bent = np.tanh(c)
            if steps is not None:
                steps.append((h, before, i, f, o, new, bent))
            h = o * bent
            states[:, t] = h
        return states

    def _run_back(self, side: str, codes: np.ndarray, steps: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        on = self.weights[f"{side}_on"]
        size = len(on)
        own_slope, on_slope, every = np.zeros_like(self.weights[f"{side}_in"]), np.zeros_like(on), []
        to_h, to_c = np.zeros((2, len(codes), size), np.float32)
        for t in range(codes.shape[1] - 1, -1, -1):
            h, before, i, f, o, new, bent = steps[t]
            to_h = to_h + slope[:, t]
            to_c = to_c + to_h * o * (1 - bent**2)
            gates = np.concatenate(
                [to_c * new * i * (1 - i), to_c * before * f * (1 - f), to_h * bent * o * (1 - o), to_c * i * (1 - new**2)], axis=1
            )
            every.append(gates)
            on_slope += h.T @ gates
            to_h, to_c = gates @ on.T, to_c * f
        # Sum the slopes of each character class.
        order = np.argsort(codes.T[::-1].ravel(), kind="stable")
        classes, starts = np.unique(codes.T[::-1].ravel()[order], return_index=True)
        own_slope[classes] = np.add.reduceat(np.concatenate(every)[order], starts, axis=0)
        return {f"{side}_in": own_slope, f"{side}_on": on_slope}

    def _scores(self, codes: np.ndarray, steps: tuple[list | None, list | None] = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        left, right = self._run("left", codes, steps[0]), self._run("right", codes[:, ::-1], steps[1])
        states = np.concatenate([left, right[:, ::-1]], axis=2)
        return states @ self.weights["out"] + self.weights["bias"], states

    def slopes(self, codes: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss of the labelled windows and its gradient."""
        left_steps, right_steps = [], []
        scores, states = self._scores(codes, (left_steps, right_steps))
        moves = self.weights["moves"] + _forbidden()
        n, length, _ = scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + moves, axis=1)
        for t in range(length - 2, -1, -1):
            behind[:, t] = _log_sum(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
        total = _log_sum(ahead[:, -1], axis=1)
        every, at = np.arange(n)[:, None], np.arange(length)
        gold = scores[every, at, labels].sum() + moves[labels[:, :-1], labels[:, 1:]].sum()
        slope = np.exp(ahead + behind - total[:, None, None])
        slope[every, at, labels] -= 1
        move_slope = np.zeros_like(moves)
        for t in range(1, length):
            pair = ahead[:, t - 1, :, None] + moves + (scores[:, t] + behind[:, t])[:, None, :] - total[:, None, None]
            move_slope += np.exp(pair).sum(axis=0)
        np.add.at(move_slope, (labels[:, :-1], labels[:, 1:]), -1)
        slope /= n
        to_states = slope @ self.weights["out"].T
        size = to_states.shape[2] // 2
        return (total.sum() - gold) / n, {
            "out": np.tensordot(states, slope, axes=([0, 1], [0, 1])),
            "bias": slope.sum(axis=(0, 1)),
            "moves": move_slope / n,
            **self._run_back("left", codes, left_steps, to_states[..., :size]),
            **self._run_back("right", codes[:, ::-1], right_steps, to_states[:, ::-1, size:]),
        }

    def fit(self, codes: np.ndarray, labels: np.ndarray, rounds: int = 8, batch: int = 64, rate: float = 0.02, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        step, steps = 0, rounds * -(-len(codes) // batch)
        for _ in range(rounds):
            order = random.permutation(len(codes))
            for at in range(0, len(codes), batch):
                chosen = order[at : at + batch]
                _, slopes = self.slopes(codes[chosen], labels[chosen])
                step += 1
                norm = max(1.0, np.sqrt(sum((s**2).sum() for s in slopes.values())) / 5)
                for name, slope in slopes.items():
                    mean[name] = 0.9 * mean[name] + 0.1 * slope / norm
                    square[name] = 0.99 * square[name] + 0.01 * (slope / norm) ** 2
                    change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                    self.weights[name] -= rate * (1 - step / (steps + 1)) * change

    def label(self, codes: np.ndarray) -> np.ndarray:
        """The most likely labels of each window as a whole."""
        scores, _ = self._scores(codes)
        moves = self.weights["moves"] + _forbidden()
        best, came = scores[:, 0], []
        for t in range(1, codes.shape[1]):
            options = best[:, :, None] + moves
            came.append(options.argmax(axis=1))
            best = scores[:, t] + options.max(axis=1)
        path = [best.argmax(axis=1)]
        for previous in reversed(came):
            path.append(np.take_along_axis(previous, path[-1][:, None], axis=1)[:, 0])
        return np.stack(path[::-1], axis=1)

    def spans(
        self, texts: Iterable[tuple[str, list[tuple[int, int, int]]]], windows: int = 256
    ) -> Iterator[list[tuple[int, int, int]]]:
        """Labelled spans of each text, given with what the patterns found in it, as ``(kind, start, end)``.

        Only windows that :func:`blocks_to_label` names are labelled.
        Most texts have few, and a step through one window takes nearly as
        long as through many, so texts are labelled together.
        """
        waiting, count = [], 0
        for text, base in texts:
            waiting.append(windows_of(text, blocks_to_label(text, base)))
            count += len(waiting[-1][0])
            if count >= windows:
                yield from self._spans_together(waiting, windows)
                waiting, count = [], 0
        yield from self._spans_together(waiting, windows)

    def _spans_together(self, waiting: list[tuple[np.ndarray, np.ndarray]], windows: int) -> Iterator[list[tuple[int, int, int]]]:
        if not waiting:
            return
        codes = np.concatenate([codes for _, codes in waiting])
        labels = np.empty((len(codes), MIDDLE), np.uint8)
        for at in range(0, len(codes), windows):
            labels[at : at + windows] = self.label(codes[at : at + windows])[:, SIDE : SIDE + MIDDLE]
        done = 0
        for blocks, _ in waiting:
            yield labelled_spans(blocks, labels[done : done + len(blocks)])
            done += len(blocks)


def may_hold_value(text: str) -> bool:
    """False if :func:`is_value` holds for no part of the text, of any kind."""
    return bool(AT.search(text) or SPELLED_IP.search(text)) or len(_digits(text)) >= 9


def blocks_to_label(text: str, base: list[tuple[int, int, int]]) -> list[int]:
    """Numbers of the blocks of ``MIDDLE`` characters in which a value may stand that the patterns did not find.

    Values are sought near triggers and never overlap one in ``base``.  That
    leaves stretches between such values and the blocks far from triggers; one
    that may hold a value is labelled as a whole, with the character on either
    side, so that a span running out of it is seen to do so.
    """
    near = {match.start() // MIDDLE + d for match in TRIGGER.finditer(text) for d in (-1, 0, 1)}
    near &= set(range(-(-len(text) // MIDDLE)))
    closed = [(start, end) for _, start, end in base]
    closed += [(at * MIDDLE, (at + 1) * MIDDLE) for at in range(-(-len(text) // MIDDLE)) if at not in near]
    chosen, at = set(), 0
    for start, end in [*sorted(closed), (len(text), len(text))]:
        if start > at and may_hold_value(text[at:start]):
            chosen.update(range((at - 1) // MIDDLE, start // MIDDLE + 1))
        at = max(at, end)
    return sorted(chosen & near)


def windows_of(text: str, blocks: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The block numbers, and the character classes of the window around each."""
    numbers = np.array(blocks, dtype=np.int64)
    if not blocks:
        return numbers, np.empty((0, WINDOW), np.uint8)
    codes = np.concatenate([np.zeros(SIDE, np.uint8), encode(text).astype(np.uint8), np.zeros(WINDOW, np.uint8)])
    return numbers, codes[numbers[:, None] * MIDDLE + np.arange(WINDOW)]


def labelled_spans(blocks: np.ndarray, labels: np.ndarray) -> list[tuple[int, int, int]]:
    """Labels of the characters in ``blocks`` as ``(kind, start, end)``; values run on into the next block."""
    found: list[tuple[int, int, int]] = []
    place, labels = (blocks[:, None] * MIDDLE + np.arange(MIDDLE)).ravel(), labels.ravel()
    for p, label in zip(place[labels > 0].tolist(), labels[labels > 0].tolist(), strict=True):
        kind = (label - 1) // 2
        if label % 2 == 0 and found and found[-1][0] == kind and found[-1][2] == p:
            found[-1] = (kind, found[-1][1], p + 1)
        else:
            found.append((kind, p, p + 1))
    return found


def training_window(text: str, spans: list[tuple[int, int, int]], centre: int, way: int | None) -> tuple[str, np.ndarray]:
    """The surroundings of a place, with its values labelled and, given a ``way``, written differently."""
    start = max(0, centre - WINDOW // 2)
    pieces, labels, at = [], [], start
    for kind, s, e in sorted(spans, key=lambda span: span[1]):
        if s < at or e > start + WINDOW:
            continue
        value = text[s:e] if way is None else rewritten(kind, text[s:e], way)
        pieces += [text[at:s], value]
        labels += [0] * (s - at) + [1 + 2 * kind] + [2 + 2 * kind] * (len(value) - 1)
        at = e
    rest = text[at : start + WINDOW]
    labels += [0] * len(rest)
    return "".join([*pieces, rest])[:WINDOW], np.array(labels[:WINDOW] + [0] * (WINDOW - len(labels)))


def train(docs: DataFrame, max_documents: int = 500, id_column: str = "doc_id", text_column: str = "text") -> Tagger | None:
    """Train on windows around values that the patterns found and around other triggers.

    At most ``max_documents`` documents give one window each, chosen by a hash
    of their text; every value is also shown in other spellings.  Without any
    value there is no model.
    """

    def sample(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            places = base_spans(text)
            centre = places[len(text) % len(places)][1] if places else next(TRIGGER.finditer(text)).start()
            start = max(0, centre - WINDOW)
            near = [(k, s - start, e - start) for k, s, e in places if s >= start and e <= start + 3 * WINDOW]
            rows.append({"text": text[start : start + 3 * WINDOW], "centre": centre - start, "spans": [list(span) for span in near]})
        return pa.array(rows, pa.struct([("text", pa.string()), ("centre", pa.int32()), ("spans", pa.list_(pa.list_(pa.int32())))]))

    sample.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    chosen = (
        docs.select(F.col(text_column).alias("text"), F.xxhash64(text_column).alias("order"))
        .where(F.col("text").rlike(r"[0-9@]"))
        .groupBy("order").agg(F.first("text").alias("text")).orderBy("order").limit(max_documents)
    )
    rows = chosen.select("order", F.arrow_udf(sample, "text string, centre int, spans array<array<int>>")("text").alias("w")).select("order", "w.*")
    windows = []
    for row in sorted(rows.collect(), key=lambda row: row.order):
        spans = [tuple(span) for span in row.spans]
        ways = (None, row.order, row.order + 1) if spans else (None,)
        windows += [training_window(row.text, spans, row.centre, way) for way in ways]
    if not any(labels.any() for _, labels in windows):
        return None
    codes = np.zeros((len(windows), WINDOW), dtype=np.int64)
    for number, (text, _) in enumerate(windows):
        codes[number, : len(text)] = encode(text)
    model = Tagger.new()
    model.fit(codes, np.stack([labels for _, labels in windows]))
    return model


def find_personal_data(docs: DataFrame, model: Tagger | None, text_column: str = "text") -> DataFrame:
    """Add ``spans`` to every document: ``kind``, ``start``, ``end`` (characters) and whether a pattern found it.

    Spans are sorted by kind, then start.  What the model adds must still
    have the digits or the form of its kind, and never overlaps what the
    patterns found.  Null and empty texts have no spans; a column named
    ``spans`` is replaced.
    """

    def search(texts: pa.Array) -> pa.Array:
        every_text = texts.to_pylist()
        rows = [[] for _ in every_text]
        held = {number: base_spans(text) for number, text in enumerate(every_text) if text and TRIGGER.search(text)}
        labelled = model.spans((every_text[number], base) for number, base in held.items()) if model else ([] for _ in held)
        for (number, base), spans in zip(held.items(), labelled, strict=True):
            text = every_text[number]
            taken = np.zeros(len(text) + 1, dtype=bool)
            for _, start, end in base:
                taken[start:end] = True
            added = [
                (kind, start, end) for kind, start, end in spans
                if not taken[start:end].any() and is_value(kind, text[start:end])
            ]
            every = sorted([(*span, True) for span in base] + [(*span, False) for span in added])
            rows[number] = [{"kind": KINDS[k], "start": s, "end": e, "base": b} for k, s, e, b in every]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])))

    search.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    found = F.arrow_udf(search, "array<struct<kind: string, start: int, end: int, base: boolean>>").asNondeterministic()
    return docs.withColumn("spans", found(F.col(text_column)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many values of each kind the patterns find, their digest, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train(docs))
    base = F.filter("spans", lambda span: span["base"])
    kinds = F.transform(base, lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
