"""Finding personal data: rules for what is certain, boosted trees for the rest.

Strict patterns find emails, IP addresses, card and phone numbers. They miss
what is written in disguise or runs into a neighbouring number. Generators with
high recall therefore propose every stretch that could be meant, overlaps
included. Boosted trees rate the proposals by format and context, and those
above a threshold calibrated on held-out examples are added, best first.

The trees learn from the texts themselves. Proposals that a strict pattern
confirms are the positive examples, as is the same data rewritten in the ways
that the patterns miss. Proposals away from all confirmed data are negative, as
is rewritten data taken for another kind or together with the number beside it;
other parts of it teach nothing, and the longest good proposal wins. Every text
is learned from; equal examples are added up first, so the trees train on far
fewer rows. They are a few kilobytes, and the rating runs inside the scan.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from math import exp
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stage
from ledgerline.llm.secret_scan import SPANS
from ledgerline.session import ship_package

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
#: Share of correct proposals among those added.
PRECISION = 0.98

EMAIL_USER_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: What may stand for ``@`` and the host after it.
AT = re.compile(r"@|\x20?[(\[]at[)\]]\x20?|\x20at\x20")
LOOSE_USER = re.compile(r"[\w.%+-]{1,64}\Z")
LOOSE_HOST = re.compile(r"[\w-]+(?:(?:\.|\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)[\w-]+)+")
NUMBERS = re.compile(r"[0-9][0-9\x20().\-/]*")
#: Digits of the longest number of any kind.
MOST_DIGITS = 19
DIGIT_BEFORE = re.compile(r"[0-9]([\x20().\-/]+)\+?\Z")
DIGIT_AFTER = re.compile(r"([\x20().\-/]+)[0-9]")
CUES = re.compile(r"(?i)(mail|contact)|(\bip\b|host|server)|(card|visa|credit)|(phone|tel|call|mobile)")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> Iterator[Span]:
    """What the strict patterns find, kind by kind; matches that fail their check are dropped."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in EMAIL_USER_CHARACTERS:
            start -= 1
        host = EMAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            yield Span("email", start, done)
        at = text.find("@", max(at + 1, done))
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found[0].split(".")):
            yield Span("ip", *found.span())
    for found in CARD.finditer(text):
        digits = _digits(found[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            yield Span("card", *found.span())
    for found in PHONE.finditer(text):
        if 9 <= len(_digits(found[0])) <= 15:
            yield Span("phone", *found.span())


def proposals(text: str) -> Iterator[Span]:
    """Every stretch that could be personal data, overlapping ones too."""
    for mark in AT.finditer(text):
        user = LOOSE_USER.search(text, max(0, mark.start() - 64), mark.start())
        host = LOOSE_HOST.match(text, mark.end())
        if user and host:
            yield Span("email", user.start(), host.end())
    for area in NUMBERS.finditer(text):
        groups = [(area.start() + found.start(), area.start() + found.end()) for found in re.finditer("[0-9]+", area[0])]
        for i, (start, _) in enumerate(groups):
            while start and text[start - 1] in "+(":
                start -= 1
            size = 0
            for n, (first, end) in enumerate(islice(groups, i, None), 1):
                size += end - first
                if size > MOST_DIGITS:
                    break
                if n == 4 and size <= 12:
                    yield Span("ip", start, end)
                if size >= 12:
                    yield Span("card", start, end)
                if 7 <= size <= 15:
                    yield Span("phone", start, end)


def features(text: str, span: Span) -> list[float]:
    """Format of the stretch, then its surroundings."""
    inside = text[span.start:span.end]
    groups = re.findall("[0-9]+", inside) or [""]
    digits = "".join(groups)
    before, after = text[max(0, span.start - 24):span.start], text[span.end:span.end + 4]
    left, right = DIGIT_BEFORE.search(before[-4:]), DIGIT_AFTER.match(after)
    cue = [found.lastindex - 1 for found in CUES.finditer(before)]
    return [float(value) for value in (
        *(span.kind == kind for kind in KINDS),
        len(inside), len(digits), len(groups), len(groups[0]), len(groups[-1]), max(map(len, groups)),
        inside.count("."), inside.count("-"), inside.count(" "), inside.count("/"),
        inside.startswith("+"), inside.count("(") == inside.count(")") > 0, inside.count("(") != inside.count(")"),
        "@" in inside, bool(re.search(r"[(\[](?:at|dot)[)\]]", inside)), " dot " in inside,
        12 <= len(digits) <= 19 and passes_luhn(digits), all(len(group) <= 3 and int(group or 0) <= 255 for group in groups),
        before[-1:].isalnum(), after[:1].isalnum(),
        *(1 + (not beside[1].isspace()) if beside else 0 for beside in (left, right)),  # a number beside it, after a space or closer
        KINDS.index(span.kind) in cue, bool(cue))]


N_FEATURES = len(features("", Span("ip", 0, 0)))


def _rewritten(kind: str, plain: str) -> Iterator[str]:
    """``plain`` in the ways of writing that the strict patterns miss; numbers also as they are, for other numbers beside them."""
    groups = re.findall("[0-9]+", plain)
    if kind != "email":
        yield plain
    if kind == "email":
        user, host = plain.split("@")
        for at, dot in ((" at ", " dot "), ("(at)", "."), ("[at]", "[dot]"), (" (at) ", " (dot) ")):
            yield user + at + host.replace(".", dot)
    elif kind == "ip":
        for dot in ("-", " ", "/", ". ", " . "):
            yield dot.join(groups)
    elif kind == "card":
        digits = "".join(groups)
        for size in (4, 1):
            for gap in (".", "/", " - "):
                yield gap.join(digits[i:i + size] for i in range(0, len(digits), size))
    else:
        yield plain[1:]
        yield "00" + plain[1:]
        # Without a gap after it, the country code can't be told from the rest.
        if len(groups) > 1 and len("".join(groups[1:])) >= 7:
            yield re.sub(r"^\+[0-9]+[^0-9(]*", "", plain)
            for gap in (" ", ".", "-", "/", ""):
                yield gap.join(groups[1:])
                yield "0" + gap.join(groups[1:])
            national = "".join(groups[1:])
            odd = len(national) % 2
            pairs = [national[:odd]] * odd + [national[i:i + 2] for i in range(odd, len(national), 2)]
            for gap in (" ", ".", "-"):
                yield gap.join(pairs)
                yield f"00{groups[0]} (0){gap.join(pairs)}"


def disguised(text: str, span: Span) -> Iterator[tuple[str, Span]]:
    """The personal data in its surroundings, rewritten; numbers also between other numbers."""
    before, after = text[max(0, span.start - 24):span.start], text[span.end:span.end + 8]
    for hidden in _rewritten(span.kind, text[span.start:span.end]):
        for left, right in (("", ""),) if span.kind == "email" else (("", ""), ("27 ", " 3052")):
            start = len(before) + len(left)
            yield before + left + hidden + right + after, Span(span.kind, start, start + len(hidden))


def examples(text: str) -> Iterator[tuple[list[float], float]]:
    """Features and label of the proposals in the text, and of its personal data in disguise."""
    known = set(strict_spans(text))
    places = {(span.start, span.end) for span in known}
    taken = sorted(places)
    for span in proposals(text):
        if span in known or (span.start, span.end) in places or not _overlaps(taken, span):
            yield features(text, span), float(span in known)
    for span in known:
        for hidden, place in disguised(text, span):
            yield features(hidden, place), 1.0
            for other in proposals(hidden):
                if other != place and other.start <= place.start and other.end >= place.end:
                    yield features(hidden, other), 0.0


class Trees(NamedTuple):
    """Boosted trees as nested tuples ``(feature, limit, at most, above)``, with weights."""

    trees: list
    weights: list[float]
    threshold: float

    def chance(self, values: list[float]) -> float:
        total = 0.0
        for node, weight in zip(self.trees, self.weights):
            while isinstance(node, tuple):
                feature, limit, low, high = node
                node = low if values[feature] <= limit else high
            total += weight * node
        return 1 / (1 + exp(-2 * total))


def _read_tree(lines: Iterator[str]) -> tuple | float:
    """A tree from the lines of its printed form."""
    line = next(lines)
    if "Predict" in line:
        return float(line.split(":")[1])
    feature, limit = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
    low = _read_tree(lines)
    next(lines)  # the opposite condition
    return int(feature), float(limit), low, _read_tree(lines)


def _examples(df: DataFrame, text: str) -> DataFrame:
    """``values``, ``label``, ``held`` and ``weight`` of the examples in all texts, for training and the held-out quarter.

    Equal formats and contexts are one example, shared between its labels by how
    often it had each. It weighs as the logarithm of its count, so copies and
    common templates don't outweigh rare data.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter((tuple(values), label, held) for value, held in zip(batch.column("text"), batch.column("held").to_pylist())
                            for values, label in examples(value.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array([one[0] for one in found], pa.list_(pa.int32())),
                                              pa.array([one[1] for one in found], pa.float64()),
                                              pa.array([one[2] for one in found], pa.bool_()),
                                              pa.array(found.values(), pa.int64())], ["values", "label", "held", "n"])

    texts = df.select(F.col(text).alias("text")).filter(F.col("text").rlike("[@0-9]"))
    found = (texts.withColumn("held", F.pmod(F.xxhash64("text"), F.lit(4)) == 0)
             .mapInArrow(rows, "values array<int>, label double, held boolean, n bigint")
             .groupBy("values", "held").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("label")).alias("right")))
    weight, share = F.log2(1 + F.col("all")), F.col("right") / F.col("all")
    both = F.array(F.struct(F.lit(1.0).alias("label"), (weight * share).alias("weight")),
                   F.struct(F.lit(0.0).alias("label"), (weight * (1 - share)).alias("weight")))
    return found.select("values", "held", F.inline(both)).filter("weight > 0")


def train_trees(df: DataFrame, text: str) -> Trees | None:
    """Train on the examples of all texts; None without both kinds of example."""
    ship_package(df.sparkSession)
    found = stage(_examples(df, text).withColumn("features", array_to_vector(F.col("values").cast("array<double>"))), "span-examples")
    training = found.filter("NOT held").select("features", "label", "weight")
    if training.select("label").distinct().count() < 2:
        return None
    model: GBTClassificationModel = GBTClassifier(maxIter=10, maxDepth=5, seed=5, weightCol="weight").fit(training)
    rated = model.transform(found.filter("held").select("features", "label", "weight"))
    counts = (rated.groupBy(F.floor(vector_to_array("probability")[1] * 100).alias("percent"))
              .agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all"))
              .orderBy(F.desc("percent")).collect())  # 101 at most
    threshold, right, total = 1.0, 0.0, 0.0
    for row in counts:
        right, total = right + row["right"], total + row["all"]
        if right >= PRECISION * total and row["percent"] >= 50:
            threshold = row["percent"] / 100
    trees = [_read_tree(iter(tree.toDebugString.strip().splitlines()[1:])) for tree in model.trees]
    return Trees(trees, list(model.treeWeights), threshold)


def find_personal(text: str, trees: Trees | None) -> list[tuple[str, int, int, bool]]:
    """Spans as (kind, start, end, whether a strict pattern found it)."""
    strict = list(strict_spans(text))
    taken = sorted((span.start, span.end) for span in strict)
    added = []
    if trees:
        free = [span for span in proposals(text) if not _overlaps(taken, span)]
        rated = [(trees.chance(features(text, span)), span) for span in free]
        good = sorted((one for one in rated if one[0] >= trees.threshold),
                      key=lambda one: (-one[0], one[1].start - one[1].end, one[1]))
        wider = _wider([span for _, span in good])
        for _, part in good:
            span = next((span for span in wider[part] if not _overlaps(taken, span)), None)
            if span:
                insort(taken, (span.start, span.end))
                added.append(span)
    spans = [(*span, True) for span in strict] + [(*span, False) for span in added]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _wider(spans: list[Span]) -> dict[Span, list[Span]]:
    """For each span, itself after the longer ones that contain it, longest first; ``spans`` has the best first."""
    rank, wider, near = {span: i for i, span in enumerate(spans)}, {}, []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        near = [other for other in near if other.end > span.start]
        longer = [other for other in near if other.end >= span.end and other[1:] != span[1:]]
        wider[span] = [*sorted(longer, key=lambda other: (other.start - other.end, rank[other])), span]
        near.append(span)
    return wider


def _overlaps(taken: list[tuple[int, int]], span: Span) -> bool:
    """``taken`` is sorted; strict spans may overlap each other, so a few neighbours are looked at."""
    i = bisect_left(taken, (span.end,))
    return any(end > span.start for _, end in taken[max(0, i - len(KINDS)):i])


def scan_personal(df: DataFrame, text: str, trees: Trees | None, out: str = "personal") -> DataFrame:
    """Add ``out``, the personal data of the whole text in order of its start.

    Positions are code points, the end exclusive. ``base`` marks what a strict
    pattern found. Null and empty texts have none.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf(SPANS)
    def spans_of(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "base")
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
        return pa.array([[dict(zip(names, span)) for span in find_personal(value.as_py() or "", trees)] for value in texts], kind)

    return df.withColumn(out, spans_of(F.col(text)))
