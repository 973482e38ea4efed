"""Byte-level BPE as a finite-state transducer, and streaming decoding.

A token sequence is the BPE encoding of a text exactly when every neighbouring
pair of its tokens is the encoding of the pair's own bytes. That condition is
local, so the merges compile into a nondeterministic transducer: a hypothesis
is the tokens chosen so far plus the bytes of the token being read. The
transducer is determinised while it runs. A deterministic state is the set of
live hypotheses; tokens on which all of them agree are emitted at once, so the
output lags the input by a bounded number of bytes, and no merge loop runs over
the text. States are made while there is room for them; a rare piece that
leaves the known ones is encoded by following its hypotheses directly.

Decoding feeds token bytes through a UTF-8 state machine that keeps an
unfinished character between tokens, so ids can be decoded as they arrive.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from array import array
from collections.abc import Callable, Iterable
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ship_package

#: Splits a text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


#: States and neighbour checks that one worker keeps, and words or pieces with their ids.
MAX_STATES = 10_000
MAX_NEIGHBOURS = 200_000
MAX_PIECES = 150_000

#: Parts up to which searching a list for the next merge is faster than keeping a queue.
SHORT = 128

#: Rank of a merge that doesn't come.
NEVER = 1 << 60


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a file with one ``base64 id`` line per token."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(parts: list, rank_of: Callable) -> list:
    """Join neighbouring parts, lowest rank first and then leftmost, until no pair has a rank."""
    n = len(parts)
    if n <= SHORT:
        parts, ranks = list(parts), [NEVER if (rank := rank_of(pair)) is None else rank for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < NEVER:
            i = ranks.index(best)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            for j in (i - 1, i):
                if 0 <= j < len(ranks):
                    rank = rank_of((parts[j], parts[j + 1]))
                    ranks[j] = NEVER if rank is None else rank
        return parts
    parts, after, before = list(parts), list(range(1, n + 1)), list(range(-1, n - 1))
    queue = [(rank, i) for i, pair in enumerate(zip(parts, parts[1:])) if (rank := rank_of(pair)) is not None]
    heapq.heapify(queue)
    while queue:
        rank, i = heapq.heappop(queue)
        j = after[i]
        if parts[i] is None or j >= n or rank_of((parts[i], parts[j])) != rank:
            continue  # one of the two has been joined to something else
        parts[i] += parts[j]
        parts[j] = None
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (rank := rank_of((parts[i], parts[k]))) is not None:
                heapq.heappush(queue, (rank, i))
        h = before[i]
        if h >= 0 and (rank := rank_of((parts[h], parts[i]))) is not None:
            heapq.heappush(queue, (rank, h))
    return [part for part in parts if part is not None]


class _State:
    """A set of hypotheses; ``arcs`` maps a byte to the emitted tokens and the next state."""

    __slots__ = ("arcs", "hypotheses")

    def __init__(self, hypotheses: tuple):
        self.hypotheses = hypotheses
        self.arcs: dict[int, tuple[tuple[int, ...], _State]] = {}


class Transducer:
    """Encodes one piece of text at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # The vocabulary as a tree of bytes: children by (node, byte), and the id that ends at a node.
        self.children: dict[int, int] = {}
        self.ends: list[int] = [-1]
        self.inner: set[int] = {0}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self.inner.add(node)
                if (node << 8 | byte) not in self.children:
                    self.children[node << 8 | byte] = len(self.ends)
                    self.ends.append(-1)
                node = self.children[node << 8 | byte]
            self.ends[node] = rank
        self.edges: dict[tuple[bytes, int], tuple] = {}
        self.neighbours: dict[int, bool] = {}  # by the first id << 20 | the second
        self.longest = max(map(len, ranks), default=0)
        self.start = _State((((), -1, 0),))
        self.states = {self.start.hypotheses: self.start}

    def _edge(self, token: bytes, side: int) -> tuple:
        """Parts that stand at one end of ``token`` while it is built, each with the rank that ends it.

        Side 0 is the left end, side -1 the right one. Empty if the merges never build the token.
        """
        known = self.edges.get((token, side))
        if known is None:
            known, rank = ((token, NEVER),), self.ranks[token]
            if len(token) > 1:
                single = [token[i:i + 1] for i in range(len(token))]
                halves = merge(single, lambda pair: r if (r := self.ranks.get(pair[0] + pair[1], rank)) < rank else None)
                parts = self._edge(halves[side], side) if len(halves) == 2 else ()
                known = parts and (*((part, min(end, rank)) for part, end in parts), *known)
            self.edges[token, side] = known
        return known

    def _fits(self, before: int, token: int) -> bool:
        """Whether ``token`` may follow ``before`` (-1: the start of the piece).

        It may if no merge joins a part of one to a part of the other before each is whole.
        """
        starts = self._edge(self.tokens[token], 0)
        ends = self._edge(self.tokens[before], -1) if before >= 0 else starts
        fits = bool(ends and starts)
        if fits and before >= 0:
            for end, end_until in ends:
                for start, start_until in starts:
                    rank = self.ranks.get(end + start, NEVER)
                    fits = fits and not (rank < end_until and rank <= start_until)
        if len(self.neighbours) >= MAX_NEIGHBOURS:
            self.neighbours.clear()
        self.neighbours[before << 20 | token] = fits
        return fits

    def _arc(self, state: _State, byte: int) -> tuple[tuple[int, ...], _State]:
        # A hypothesis: ids not emitted yet, the last whole token, the tree node of the bytes since.
        grown = []
        for waiting, before, node in state.hypotheses:
            node = self.children.get(node << 8 | byte)
            if node is None:
                continue
            if node in self.inner:
                grown.append((waiting, before, node))
            token = self.ends[node]
            if token >= 0:
                fits = self.neighbours.get(before << 20 | token)
                if fits or fits is None and self._fits(before, token):
                    grown.append(((*waiting, token), token, 0))
        agreed = 0
        first = grown[0][0]
        while agreed < len(first) and all(waiting[agreed:agreed + 1] == first[agreed:agreed + 1] for waiting, _, _ in grown):
            agreed += 1
        if agreed:
            grown = [(waiting[agreed:], before, node) for waiting, before, node in grown]
        hypotheses = tuple(grown)
        target = self.states.get(hypotheses)
        if target is None:
            target = self.states[hypotheses] = _State(hypotheses)
        arc = state.arcs[byte] = (first[:agreed], target)
        return arc

    def _follow(self, piece: bytes) -> tuple[int, ...]:
        """Encode without states: take one hypothesis at a time, longest token first.

        The encoding of a beginning is unique, so an end that led nowhere never will.
        """
        rank_of, known, longest, n = self.ranks.get, self.neighbours.get, self.longest, len(piece)
        ids, starts, tried, dead = [-1], [], [], set()
        at, end = 0, min(n, longest)
        while at < n:
            before = ids[-1] << 20
            while end > at:
                token = rank_of(piece[at:end])
                if token is not None and end not in dead:
                    fits = known(before | token)
                    if fits or fits is None and self._fits(ids[-1], token):
                        break
                end -= 1
            if end > at:
                ids.append(token)
                starts.append(at)
                tried.append(end)
                at, end = end, min(n, end + longest)
            else:
                dead.add(at)
                ids.pop()
                at, end = starts.pop(), tried.pop() - 1
        return tuple(ids[1:])

    def encode(self, piece: bytes) -> tuple[int, ...]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return (whole,)
        out: list[int] = []
        state = self.start
        for byte in piece:
            arc = state.arcs.get(byte)
            if arc is None:
                if len(self.states) >= MAX_STATES:
                    return self._follow(piece)
                arc = self._arc(state, byte)
            emitted, state = arc
            if emitted:
                out.extend(emitted)
        out.extend(next(waiting for waiting, _, node in state.hypotheses if not node))
        return tuple(out)


class Irregular(Exception):
    """A text has white space other than single spaces between words."""


class Words(dict):
    """Maps a word to the result for it and the space before it.

    The split pattern never joins characters across a single space that has
    words on both sides, so most texts can be looked up word by word.
    """

    def __init__(self, result_of: Callable[[str], object]):
        super().__init__()
        self.result_of = result_of

    def __missing__(self, word: str):
        if not word or word[0].isspace() or word[-1].isspace():
            raise Irregular
        if len(self) >= MAX_PIECES:
            self.clear()
        result = self[word] = self.result_of(" " + word)
        return result

    def results(self, text: str) -> list:
        """The results of all parts of ``text``, in order."""
        first, *words = text.split(" ")
        try:
            if first[-1:].isspace():
                raise Irregular
            return [self.result_of(first), *map(self.__getitem__, words)]
        except Irregular:
            return [self.result_of(text)]


class Encoder(dict):
    """Maps a piece to its ids; the transducer fills in pieces not seen lately."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.transducer = Transducer(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words = Words(self.encode_part)

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= MAX_PIECES:
            self.clear()
        ids = self[piece] = self.transducer.encode(piece.encode())
        return ids

    def encode_part(self, text: str) -> tuple[int, ...]:
        pieces = self.split(text)
        if len(pieces) == 1:  # kept as a word, so not a second time as a piece
            return self.get(text) or self.transducer.encode(text.encode())
        return tuple(chain.from_iterable(map(self.__getitem__, pieces)))

    def encode(self, text: str) -> Iterable[int]:
        return chain.from_iterable(self.words.results(text))


#: Lead bytes of UTF-8: first, last, bytes that follow, range of the next byte.
UTF8_LEADS = (
    (0xC2, 0xDF, 1, 0x80, 0xBF),
    (0xE0, 0xE0, 2, 0xA0, 0xBF),
    (0xE1, 0xEC, 2, 0x80, 0xBF),
    (0xED, 0xED, 2, 0x80, 0x9F),
    (0xEE, 0xEF, 2, 0x80, 0xBF),
    (0xF0, 0xF0, 3, 0x90, 0xBF),
    (0xF1, 0xF3, 3, 0x80, 0xBF),
    (0xF4, 0xF4, 3, 0x80, 0x8F),
)
_BETWEEN = (0, 0, 0, b"")


def utf8_step(state: tuple, byte: int) -> tuple[str, tuple]:
    """Text completed by ``byte`` and the next state; broken bytes give U+FFFD."""
    missing, low, high, held = state
    if missing and low <= byte <= high:
        held += bytes((byte,))
        return (held.decode(), _BETWEEN) if missing == 1 else ("", (missing - 1, 0x80, 0xBF, held))
    broken = "�" if missing else ""
    if byte < 0x80:
        return broken + chr(byte), _BETWEEN
    for first, last, more, low, high in UTF8_LEADS:
        if first <= byte <= last:
            return broken, (more, low, high, bytes((byte,)))
    return broken + "�", _BETWEEN


class _Steps(dict):
    """From one state: each token's text and the state after it."""

    def __init__(self, state: tuple, decoder: Decoder):
        super().__init__()
        self.state, self.decoder = state, decoder

    def __missing__(self, token: int) -> tuple[str, _Steps]:
        text, state = [], self.state
        for byte in self.decoder.tokens[token]:
            done, state = utf8_step(state, byte)
            text.append(done)
        step = self[token] = ("".join(text), self.decoder.after(state))
        return step


class Decoder:
    """Decodes ids as they come; call ``finish`` after the last one."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.steps: dict[tuple, _Steps] = {}
        self.reset()

    def after(self, state: tuple) -> _Steps:
        if state not in self.steps:
            self.steps[state] = _Steps(state, self)
        return self.steps[state]

    def reset(self) -> None:
        self.now = self.after(_BETWEEN)

    def feed(self, ids: Iterable[int]) -> str:
        out, now = [], self.now
        for token in ids:
            text, now = now[token]
            out.append(text)
        self.now = now
        return "".join(out)

    def finish(self) -> str:
        rest = "�" if self.now.state[0] else ""
        self.reset()
        return rest


_CODERS: dict[tuple[type, str], object] = {}


def _coder(kind: type, digest: str, ranks: dict[bytes, int]):
    """One coder per vocabulary and worker process, kept between tasks."""
    if (kind, digest) not in _CODERS:
        _CODERS[kind, digest] = kind(ranks)
    return _CODERS[kind, digest]


def _shared(df: DataFrame, ranks: dict[bytes, int]):
    """The vocabulary on every executor; its size doesn't depend on the data."""
    ship_package(df.sparkSession)
    digest = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    return digest, df.sparkSession.sparkContext.broadcast(ranks)


def encode(df: DataFrame, text: str, ranks: dict[bytes, int], out: str = "token_ids") -> DataFrame:
    """Add ``out``, the ids of the whole text. Null and empty texts give an empty list."""
    digest, shared = _shared(df, ranks)

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        encoder = _coder(Encoder, digest, shared.value)
        ids, ends = array("i"), array("i", [0])
        for value in texts:
            ids.extend(encoder.encode(value.as_py() or ""))
            ends.append(len(ids))
        # The arrays are handed on as they are: a copy of a batch's ids would take as much memory again.
        return pa.ListArray.from_arrays(*(pa.Array.from_buffers(pa.int32(), len(values), [None, pa.py_buffer(values)])
                                          for values in (ends, ids)))

    # Spark would repeat a deterministic function in every expression that reads its result.
    return df.withColumn(out, ids_of.asNondeterministic()(F.col(text)))


def decode(df: DataFrame, ids: str, ranks: dict[bytes, int], out: str = "decoded") -> DataFrame:
    """Add ``out``, the text of the ids. A null list gives the empty text."""
    digest, shared = _shared(df, ranks)

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        decoder = _coder(Decoder, digest, shared.value)
        texts = []
        for row in lists:
            values = row.values
            texts.append((decoder.feed(values.to_pylist()) if values is not None else "") + decoder.finish())
        return pa.array(texts, pa.string())

    return df.withColumn(out, text_of(F.col(ids)))
