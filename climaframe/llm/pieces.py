"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary, and back."""

from __future__ import annotations

import hashlib
import heapq
import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaframe.sources.panels import read_input

SPACE = "▁"  # how pieces write a space
CACHED = 500_000  # units from which a task forgets those it has seen
TEXTS_AT_ONCE = 500
UNITS_AT_ONCE = 20_000
UNKNOWN = 10.0  # a character without a piece scores this much below the worst piece
FLATTEN = 100  # ranks from which the frequency of pieces falls off; see piece_scores


@dataclass
class Pieces:
    """``ids``: piece with plain spaces -> (id, score); ``data``: the bytes of each id;
    ``units``: cuts a text where no piece can cross.

    The beginnings of pieces form a tree. ``steps`` has its sorted steps, node << 21 | next
    character, and ``nodes`` where each leads; ``node_ids`` has the piece that ends at a
    node, or -1, and ``node_scores`` its score.
    """

    ids: dict[str, tuple[int, float]]
    data: list[bytes]
    byte_ids: list[int]
    units: str
    longest: int = field(init=False)
    unknown: float = field(init=False)
    steps: np.ndarray = field(init=False)
    nodes: np.ndarray = field(init=False)
    node_ids: np.ndarray = field(init=False)
    node_scores: np.ndarray = field(init=False)

    def __post_init__(self):
        self.longest = max(map(len, self.ids), default=1)
        self.unknown = min((score for _, score in self.ids.values()), default=0.0) - UNKNOWN
        begun = ["", *sorted({p[:n] for p in self.ids for n in range(1, len(p) + 1)})]
        number = {p: k for k, p in enumerate(begun)}
        steps = np.array([number[p[:-1]] << 21 | ord(p[-1]) for p in begun[1:]], dtype=np.int64)
        order = np.argsort(steps)
        self.steps, self.nodes = steps[order], order + 1
        self.node_ids, self.node_scores = map(np.array, zip(*[self.ids.get(p, (-1, 0.0)) for p in begun]))


def _unit_pattern(pieces: list[str]) -> str:
    """A pattern of text units that every piece lies within.

    Spaces start a unit. Letters part from other signs, but for those letters that some
    piece joins to a sign; if too many do, only spaces part units.
    """
    joint: set[str] = set()
    for _ in range(8):
        letters = rf"[^\W\d_{re.escape(''.join(sorted(joint)))}]"
        pattern = rf" *(?:{letters}+|(?:(?!{letters})[^ ])+)| +"
        crossing = [p for p in pieces if not re.fullmatch(pattern, p)]
        if not crossing:
            return pattern
        joint.update(c for p in crossing for c in p if re.fullmatch(letters, c))
    return r" *[^ ]+| +"


def piece_scores(scores: list[float]) -> list[float]:
    """Log-probabilities of pieces from the scores of their model.

    A unigram model has them. A BPE model numbers its merges instead, 0, -1, -2 and so on,
    and sums of such ranks mean nothing. They tell how frequent a piece is, though: its
    probability is taken to be in inverse proportion to its rank plus ``FLATTEN``.
    """
    if any(score != int(score) for score in scores):
        return scores
    shares = [1 / (min(-score, len(scores)) + FLATTEN) for score in scores]
    total = sum(shares)
    return [math.log(share / total) for share in shares]


def load_pieces(model_file: str) -> Pieces:
    """Read the pieces of a SentencePiece model and score them; see ``piece_scores``."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain, data, byte_ids = {}, [], [0] * 256
    for i in range(len(model)):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            data.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            data.append(b"")
        else:
            plain[piece.replace(SPACE, " ")] = i
            data.append(piece.replace(SPACE, " ").encode())
    scores = piece_scores([model.get_score(i) for i in plain.values()])
    ids = {piece: (i, score) for (piece, i), score in zip(plain.items(), scores)}
    if any(re.search("[^ ] ", p) for p in ids):
        raise ValueError("a piece spans two words")
    return Pieces(ids, data, byte_ids, _unit_pattern(list(ids)))


def segmentations(unit: str, pieces: Pieces, n_best: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``n_best`` segmentations of highest total score, best first, as (score, ids).

    A forward Viterbi pass gives the best score up to each position. It is the exact
    estimate for an A* search back from the end, which meets the segmentations in order.
    """
    size = len(unit)
    best = [0.0] + [float("-inf")] * size
    into: list[list[tuple[int, tuple[int, ...], float]]] = [[]]
    for end in range(1, size + 1):
        edges = []
        for start in range(max(0, end - pieces.longest), end):
            if found := pieces.ids.get(unit[start:end]):
                edges.append((start, (found[0],), found[1]))
                if best[start] + found[1] > best[end]:
                    best[end] = best[start] + found[1]
        if not edges or edges[-1][0] != end - 1:
            codes = tuple(pieces.byte_ids[b] for b in unit[end - 1].encode("utf-8", "surrogatepass"))
            edges.append((end - 1, codes, pieces.unknown))
            best[end] = max(best[end], best[end - 1] + pieces.unknown)
        into.append(edges)
    found_paths, turn, visits = [], 0, [0] * (size + 1)
    agenda = [(-best[size], 0, size, 0.0, None)]
    while agenda and len(found_paths) < n_best:
        _, _, at, after, path = heapq.heappop(agenda)
        if not at:
            ids: list[int] = []
            while path:
                ids += path[0]
                path = path[1]
            found_paths.append((after, tuple(ids)))
            continue
        visits[at] += 1
        if visits[at] > n_best:
            continue
        for start, codes, score in into[at]:
            turn -= 1  # of equal scores, the latest goes on, so ties don't widen the search
            heapq.heappush(agenda, (-(after + score + best[start]), turn, start, after + score, (codes, path)))
    return found_paths


def _edges(points: np.ndarray, ends: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, ...]:
    """All pieces within units, as (first character, length, id, score).

    ``ends`` has the end of each character's unit. A character that is no piece gets the id
    -1 - its code point.
    """
    known, found = np.zeros(len(points), dtype=bool), []
    first = at = np.arange(len(points))
    node = np.zeros(len(points), dtype=np.int64)
    while len(first) and len(pieces.steps):
        step = node << 21 | points[at]
        k = np.minimum(np.searchsorted(pieces.steps, step), len(pieces.steps) - 1)
        on = pieces.steps[k] == step
        first, at, node = first[on], at[on] + 1, pieces.nodes[k[on]]
        whole = pieces.node_ids[node] >= 0
        found.append((first[whole], (at - first)[whole], pieces.node_ids[node[whole]], pieces.node_scores[node[whole]]))
        if len(found) == 1:
            known[first[whole]] = True
        inside = at < ends[first]
        first, at, node = first[inside], at[inside], node[inside]
    other = np.flatnonzero(~known)
    found.append((other, np.ones_like(other), -1 - points[other], np.full(len(other), pieces.unknown)))
    return tuple(map(np.concatenate, zip(*found)))


def _with_bytes(ids: np.ndarray, sizes: np.ndarray, byte_ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Replace each negative id, a character without a piece, by the ids of its UTF-8 bytes."""
    other = ids < 0
    if not other.any():
        return ids, sizes
    points = np.where(other, -1 - ids, 0)
    width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
    data = points[other].astype(np.uint32).tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
    spread = np.repeat(ids, width)
    spread[np.repeat(other, width)] = np.array(byte_ids)[np.frombuffer(data, np.uint8)]
    return spread, np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights=width, minlength=len(sizes)).astype(np.int64)


def best_segmentations(units: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The best segmentation of every unit, none of them empty.

    Returns all ids in one row, their number in each unit, each unit's score, and how much
    less its second-best segmentation scores. One Viterbi pass keeps the two best scores up
    to each position; all units advance together.
    """
    points = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    lengths = np.fromiter(map(len, units), np.int64, len(units))
    ends = np.cumsum(lengths)
    start, length, codes, gains = _edges(points, np.repeat(ends, lengths), pieces)
    place = np.arange(len(points)) - np.repeat(ends - lengths, lengths)
    order = np.argsort(place[start], kind="stable")
    cuts = np.cumsum(np.bincount(place[start]))
    tail = start + np.repeat(np.arange(len(units)), lengths)[start]  # a unit has one position more than characters
    start, head, codes, gains = tail[order], (tail + length)[order], codes[order], gains[order]

    last = ends + np.arange(len(units))
    origin = last - lengths
    best, second = np.full((2, len(points) + len(units)), -np.inf)
    came = np.zeros(len(best), dtype=np.int64)
    best[origin] = 0.0
    for a, b in zip([0, *cuts], cuts):  # edges from one place on lead to different positions
        to, score, other = head[a:b], best[start[a:b]] + gains[a:b], second[start[a:b]] + gains[a:b]
        old = best[to]
        wins = score > old
        second[to] = np.maximum(second[to], np.where(wins, np.maximum(old, other), score))
        best[to] = np.where(wins, score, old)
        came[to[wins]] = np.arange(a, b)[wins]

    path, at, unit = [], last, np.arange(len(units))
    while len(at):
        path.append((unit, codes[came[at]]))
        at = start[came[at]]
        going = at > origin[unit]
        at, unit = at[going], unit[going]
    owner, ids = (np.concatenate(side[::-1]) for side in zip(*path))
    order = np.argsort(owner, kind="stable")
    ids, sizes = _with_bytes(ids[order], np.bincount(owner, minlength=len(units)), pieces.byte_ids)
    return ids.astype(np.int32), sizes, best[last], best[last] - second[last]


class Numbers(dict):
    """Numbers its keys from 0 as they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes whole texts unit by unit and remembers the units seen."""

    def __init__(self, pieces: Pieces, n_best: int):
        self.pieces, self.n_best, self.find = pieces, n_best, re.compile(pieces.units, re.S).findall
        self._forget()

    def _forget(self) -> None:
        self.known = Numbers()
        self.ways: dict[str, list] = {}
        self.ids, self.sizes, self.scores, self.losses = np.zeros(0, np.int32), *np.zeros((1, 0), np.int64), *np.zeros((2, 0))

    def _number(self, units: list[str]) -> np.ndarray:
        """The number of each unit, once those not seen before are segmented."""
        if len(self.known) > CACHED:
            self._forget()
        before = len(self.known)
        numbers = np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))
        new = list(islice(self.known, before, None))
        found = [best_segmentations(new[i:i + UNITS_AT_ONCE], self.pieces) for i in range(0, len(new), UNITS_AT_ONCE)]
        self.ids, self.sizes, self.scores, self.losses = map(
            np.concatenate, zip((self.ids, self.sizes, self.scores, self.losses), *found))
        return numbers

    def _others(self, unit: str) -> list[tuple[float, tuple[int, ...]]]:
        """What each of the next best segmentations of a unit loses, and its ids."""
        if unit not in self.ways:
            k = self.known[unit]
            end = int(self.sizes[:k + 1].sum())
            best = tuple(self.ids[end - self.sizes[k]:end].tolist())
            found = segmentations(unit, self.pieces, self.n_best)
            self.ways[unit] = [(found[0][0] - s, ids) for s, ids in found if ids != best][:self.n_best - 1]
        return self.ways[unit]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[list[dict] | None]]:
        """Best ids of all texts in one row, the offsets of each text in it, and for each text
        its ``n_best`` segmentations as changes to them.

        Units are independent, so the n best of a text change at most n - 1 units: those
        whose second-best way loses least.
        """
        cut = [self.find(" " + t) if t else [] for t in texts]
        units = list(chain.from_iterable(cut))
        number = self._number(units)
        sizes, losses = self.sizes[number], self.losses[number]
        first = np.cumsum([0, *map(len, cut)])
        begin = np.cumsum(np.append(0, sizes))  # of each unit's ids in the result
        source = (np.cumsum(self.sizes) - self.sizes)[number]
        ids = self.ids[np.repeat(source - begin[:-1], sizes) + np.arange(begin[-1])]
        scores = np.cumsum(np.append(0.0, self.scores[number]))[first]

        n_best: list[list[dict] | None] = []
        for text, a, b, score in zip(texts, first, first[1:], np.diff(scores).tolist()):
            if text is None:
                n_best.append(None)
                continue
            ways: list[tuple[float, list]] = [(0.0, [])]
            n = min(self.n_best - 1, int(b - a))
            for k in (a + np.argpartition(losses[a:b], n - 1)[:n]).tolist() if n else []:
                options = [(0.0, []), *((loss, [(k, other)]) for loss, other in self._others(units[k]))]
                ways = heapq.nsmallest(self.n_best, ((p + q, x + y) for p, x in ways for q, y in options), key=lambda w: w[0])
            n_best.append([{"score": score - loss, "changes": [
                {"start": int(begin[k] - begin[a]), "length": int(sizes[k]), "ids": list(other)}
                for k, other in sorted(changes)]} for loss, changes in ways])
        return ids, begin[first], n_best


def decode_column(ids: pa.ListArray, pieces: Pieces) -> pa.Array:
    """The text of each row of piece ids; null ids give a null text."""
    data = pa.array(pieces.data, pa.binary()).take(ids.flatten())
    offsets = pa.array(np.cumsum(np.append(0, pc.fill_null(ids.value_lengths(), 0))), pa.int32())
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, data, mask=ids.is_null()), b"")
    joined = pc.binary_replace_slice(joined, 0, 1, b"")  # the space that encoding puts first
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:  # the ids of a text never end within a character, but others may
        return pa.array([t and t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())


def encode_texts(docs: DataFrame, pieces: Pieces, n_best: int = 3, key: str = "doc_id", text: str = "text",
                 check: bool = False) -> DataFrame:
    """Encode every whole text into piece ids.

    Returns ``key``, ids (the best segmentation) and n_best: up to ``n_best`` segmentations
    in order, each with its score and the changes to ``ids`` (start, length and new ids).
    Characters without a piece become byte pieces. An empty text has no ids; a null text
    has null in both columns. Of equal scores, any order may come. Other columns are not read.

    With ``check``, the ids are decoded again at once, and two columns follow: decoded_sha256, the
    digest of the decoded text, and restored, whether it equals the given one.
    """
    changes = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))]))
    kind = pa.list_(pa.struct([("score", pa.float64()), ("changes", changes)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pieces, n_best)
        for whole in batches:
            for first in range(0, whole.num_rows, TEXTS_AT_ONCE):
                keys, given = whole.slice(first, TEXTS_AT_ONCE).columns
                texts = given.to_pylist()
                ids, offsets, ways = encoder.encode(texts)
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids), mask=pa.array([t is None for t in texts]))
                columns = {key: keys, "ids": ids, "n_best": pa.array(ways, kind)}
                if check:
                    decoded = decode_column(ids, pieces)
                    data = decoded.cast(pa.binary()).to_pylist()
                    columns["decoded_sha256"] = pa.array([None if t is None else hashlib.sha256(t).hexdigest() for t in data])
                    columns["restored"] = pc.or_(pc.fill_null(pc.equal(decoded, given), False), pc.and_(decoded.is_null(), given.is_null()))
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids array<int>, n_best array<struct<"
             "score: double, changes: array<struct<start: int, length: int, ids: array<int>>>>>"
             + (", decoded_sha256 string, restored boolean" if check else ""))


def decode_ids(encoded: DataFrame, pieces: Pieces, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(key, text) for every row of piece ids; null ids give a null text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(first, TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([batch.column(0), decode_column(batch.column(1), pieces)], [key, "text"])

    return encoded.select(key, ids).mapInArrow(run, f"`{key}` {encoded.schema[key].dataType.simpleString()}, text string")


def document_pieces_job(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids and three best segmentations of every stored document, and what its ids decode to.

    ``model_file`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    pieces = load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_texts(read_input(spark, data_dir, "documents"), pieces, check=True)
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "n_best", "decoded_sha256", "restored")
