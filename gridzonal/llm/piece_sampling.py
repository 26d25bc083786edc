"""Sampled subword encoding: several distinct segmentations of each text, and decoding.

The pieces of a SentencePiece model span a lattice over a text. A segmentation's probability is
the product of its pieces' probabilities. Gumbel top-k draws ``k`` different segmentations
without replacement: every segmentation's log-probability gets Gumbel noise, and the ``k`` highest
sums win. A best-first search finds them without listing the rest: the noise of the best one
below a branch is drawn first, and branches are followed in its order.

Where no piece holds two neighbouring bytes of a text side by side, as at most spaces, every
segmentation has a cut. So the lattice falls into short units. Equal units are solved once per block
of texts, and all of a block's texts walk through their units side by side in NumPy.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridzonal.llm.words import LETTERS, PERIOD, POWERS, mix, segment_sums, span_hashes

BLOCK_BYTES = 3 << 19
# A longer unit is also cut where no piece of the vocabulary stands across a place; what is left is solved whole.
UNIT_BYTES = 32
TABLE_BITS = 21
# Branches with a smaller log-probability are not followed: that one of them is among the best is less likely than a bit error.
LEAST_LOG = -50.0
SEGMENTATION = pa.struct([("ids", pa.list_(pa.int32())), ("log_prob", pa.float64()), ("inclusion", pa.float64())])
SEGMENTATION_DDL = "array<struct<ids: array<int>, log_prob: double, inclusion: double>>"


def table_place(hashes: np.ndarray, table: int) -> np.ndarray:
    """Where a hash belongs in a lookup table."""
    return (hashes >> np.uint64(64 - TABLE_BITS * (table + 1))) & np.uint64((1 << TABLE_BITS) - 1)


@dataclass
class Pieces:
    """The pieces of a vocabulary as bytes, each with its id and probability.

    ``texts`` is indexed by id; pieces that never stand in a text, such as control symbols, are
    empty. ``single`` has the id of each byte's own piece, for characters that no piece has.
    """

    texts: list[bytes]
    single: list[int]
    probabilities: np.ndarray

    @cached_property
    def lookup(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes and ids of all beginnings of pieces, and tables from a hash to its place there.

        The id is 0 where a beginning is no piece, and where it is a single byte's piece. The first
        table goes by a hash's first bits. A beginning that loses its place in it to another is in
        the next table, which goes by the next bits; places without one hold 0.
        """
        single = set(self.single)
        known = {text: i for i, text in enumerate(self.texts) if text and i not in single}
        begun = sorted({text[:size] for text in known for size in range(1, len(text) + 1)})
        ids = np.array([known.get(text, 0) for text in begun])
        ends = np.cumsum([len(text) for text in begun])
        data = np.frombuffer(b"".join(begun), dtype=np.uint8)
        starts = np.concatenate([[0], ends[:-1]])
        places = np.arange(len(data)) - np.repeat(starts, ends - starts)
        hashes = np.add.reduceat(LETTERS[data] * POWERS[places], starts)
        hashes, ids = np.concatenate([[np.uint64(0)], hashes]), np.concatenate([[0], ids]).astype(np.int32)
        tables = np.zeros((64 // TABLE_BITS, 1 << TABLE_BITS), dtype=np.int32)
        left = np.arange(1, len(ids))
        for number, table in enumerate(tables):
            table[table_place(hashes[left], number)] = left
            left = left[table[table_place(hashes[left], number)] != left]
        if len(left):
            raise ValueError("the vocabulary is too large for the lookup tables")
        return hashes, ids, tables

    @cached_property
    def neighbours(self) -> np.ndarray:
        """Which bytes, by row, have which bytes after them in a piece or a character."""
        found = np.zeros((256, 256), dtype=bool)
        found[:, 0x80:0xC0] = True
        data, bounds = self.joined
        inside = np.flatnonzero(~np.isin(np.arange(1, len(data)), bounds))
        found[data[inside], data[inside + 1]] = True
        return found

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.texts))

    @cached_property
    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """All pieces' bytes in a row, and where each begins and the last ends."""
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in self.texts])])
        return np.frombuffer(b"".join(self.texts), dtype=np.uint8), bounds


def read_pieces(spark: SparkSession, model_path: str) -> Pieces:
    """The vocabulary of a SentencePiece model file with byte pieces, read by Spark from any store.

    A unigram model has log-probabilities as scores. A BPE model has merge ranks, and common
    pieces merge first; by Zipf's law the piece of rank r is given a probability in proportion
    to 1 / (r + 1).
    """
    import sentencepiece

    content = spark.read.format("binaryFile").load(model_path).select("content").first()[0]
    model = sentencepiece.SentencePieceProcessor(model_proto=bytes(content))
    size = model.vocab_size()
    names, scores = [model.id_to_piece(i) for i in range(size)], np.array([model.get_score(i) for i in range(size)])
    single = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, single)):
        raise ValueError("the model has no piece for each byte, so it can't encode every text")
    texts = [b"" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    for byte, i in enumerate(single):
        texts[i] = bytes([byte])
    plain = np.array([bool(t) for t in texts])
    plain[single] = False
    ranks = -scores[plain]
    if (ranks == np.round(ranks)).all():
        weights = np.where(plain, 1 / (np.clip(-scores, 0, size) + 1), 1 / (size + 1))
    else:
        weights = np.exp(np.where(plain, scores, scores[plain].min() - 10))
    return Pieces(texts, single, weights / weights[plain].sum())


@dataclass
class Lattice:
    """All ways through a set of units, as edges sorted by the place that they start from.

    Node n's edges are ``first[n]`` to ``first[n + 1]``, the longest piece first; ``share`` is the part
    of the ways from there on, by probability, that an edge has, and ``reach`` the sum of shares up
    to it, 1 or more for a node's last edge. ``onward`` is the node that an edge leads to, -1 at the
    end of the unit; ``begin`` is each unit's first node.
    """

    begin: np.ndarray
    first: np.ndarray
    piece: np.ndarray
    share: np.ndarray
    reach: np.ndarray
    onward: np.ndarray

    def follow(self, node: np.ndarray, draw: np.ndarray) -> np.ndarray:
        """The edge that each ``draw`` between 0 and 1 picks at its node."""
        edge = self.first[node]
        later = np.flatnonzero(draw >= self.reach[edge])
        while len(later):
            edge[later] += 1
            later = later[draw[later] >= self.reach[edge[later]]]
        return edge


def char_size(lead: np.ndarray) -> np.ndarray:
    """Bytes of the UTF-8 character that begins with each byte."""
    return 1 + (lead >= 0xC0).astype(np.int8) + (lead >= 0xE0) + (lead >= 0xF0)


def piece_edges(data: np.ndarray, stop: np.ndarray, pieces: Pieces) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """All pieces that stand in units written in a row: where they begin, their ids and their size.

    ``stop`` says for each byte where its unit ends.
    """
    hashes, ids, tables = pieces.lookup
    padded = np.concatenate([data, np.zeros(pieces.longest, dtype=np.uint8)])
    heads = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
    covered, found = np.zeros(len(data), dtype=bool), []
    at, total = heads, np.zeros(len(heads), dtype=np.uint64)
    for size in range(1, pieces.longest + 1):
        held = np.flatnonzero(at + size <= stop[at])
        if not len(held):
            break
        at = at[held]
        total = total[held] + LETTERS[padded[at + (size - 1)]] * POWERS[size - 1]
        spot = tables[0][table_place(total, 0)]
        for number in range(1, len(tables)):
            other = np.flatnonzero((hashes[spot] != total) & (spot > 0))
            spot[other] = tables[number][table_place(total[other], number)]
        # Only what begins a piece may grow into a longer one.
        begun = np.flatnonzero((hashes[spot] == total) & (spot > 0))
        at, total, piece = at[begun], total[begun], ids[spot[begun]]
        whole = np.flatnonzero(piece)
        found.append((at[whole], piece[whole], size))
        if size <= 4:
            covered[at[whole][char_size(data[at[whole]]) == size]] = True
    # Characters without a piece of their own go byte by byte.
    lead = heads[~covered[heads]]
    for k in range(4):
        rest = lead[char_size(data[lead]) > k] + k
        found.append((rest, np.array(pieces.single, dtype=np.int32)[data[rest]], 1))
    return found


def build_lattice(data: np.ndarray, start: np.ndarray, end: np.ndarray, pieces: Pieces) -> Lattice:
    """The lattice of the units ``data[start:end]``; a node is a byte of the units written in a row."""
    length = end - start
    begin = np.cumsum(length) - length
    count = int(length.sum())
    data = data[np.repeat(start - begin, length) + np.arange(count)]
    stop = np.repeat(begin + length, length)
    found = piece_edges(data, stop, pieces)

    # Edges in the order of their nodes, the longest first.
    edges = np.zeros(count, dtype=np.int64)
    for at, _, _ in found:
        edges[at] += 1
    first = np.concatenate([[0], np.cumsum(edges)])
    free = first[:-1].copy()
    piece, to = np.zeros(first[-1], dtype=np.int32), np.zeros(first[-1], dtype=np.int32)
    for at, ids, size in reversed(found):
        place = free[at]
        piece[place], to[place] = ids, at + size
        free[at] += 1

    # From the end back: the probability of all ways from a node to the end of its unit. Those of a
    # long unit are too small for a float, so their logarithms are summed.
    node = np.repeat(np.arange(count, dtype=np.int32), edges)
    left = (stop - np.arange(count)).astype(np.int16 if length.max() < 1 << 15 else np.int64)[node]
    by_left = np.argsort(left, kind="stable")
    bounds = np.searchsorted(left[by_left], np.arange(1, length.max() + 2))
    onwards, weight = np.zeros(count), pieces.probabilities[piece]
    logs = length.max() > UNIT_BYTES
    if logs:
        weight = np.log(weight)
    join, total_of, none = (np.add, np.logaddexp, 0.0) if logs else (np.multiply, np.add, 1.0)
    ends = to == stop[node]
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        held = by_left[low:high]
        if len(held):
            weight[held] = join(weight[held], np.where(ends[held], none, onwards[np.minimum(to[held], count - 1)]))
            own = node[held]
            heads = np.flatnonzero(np.diff(own, prepend=-1))
            onwards[own[heads]] = total_of.reduceat(weight[held], heads)
    share = np.minimum(np.exp(weight - onwards[node]), 1) if logs else weight / np.maximum(onwards[node], 1e-300)
    share[edges[node] == 1] = 1
    total = np.concatenate([[0], np.cumsum(share)])
    reach = total[1:] - total[first[:-1]][node]
    reach[first[1:][edges > 0] - 1] = 2
    return Lattice(begin, first, piece, share, reach, np.where(ends, -1, to))


def unit_starts(data: np.ndarray, bounds: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Where units begin: at a text, and only where no piece stands across the place."""
    starts = np.zeros(len(data), dtype=bool)
    starts[1:] = ~pieces.neighbours[data[:-1], data[1:]]
    starts[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    begin = np.flatnonzero(starts)
    length = np.diff(np.append(begin, len(data)))
    begin, length = begin[length > UNIT_BYTES], length[length > UNIT_BYTES]
    if len(begin):
        first = np.cumsum(length) - length
        places = np.repeat(begin - first, length) + np.arange(length.sum())
        held = data[places]
        across = np.zeros(len(held) + 1, dtype=np.int64)
        for at, _, size in piece_edges(held, np.repeat(first + length, length), pieces):
            if size > 1:
                across[at + 1] += 1
                across[at + size] -= 1
        starts[places[(np.cumsum(across[:-1]) == 0) & ((held & 0xC0) != 0x80)]] = True
    return np.flatnonzero(starts)


def uniform(keys: np.ndarray) -> np.ndarray:
    """A number between 0 and 1, neither included, for each 64-bit key."""
    return ((mix(keys) >> np.uint64(12)).astype(np.float64) + 0.5) / float(1 << 52)


def walk(lattice: Lattice, unit: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A random way through each unit by its key: all edges in order, and how many each unit has."""
    node, alive, steps = lattice.begin[unit], np.arange(len(unit)), []
    taken = np.zeros(len(unit), dtype=np.int64)
    while len(alive):
        edge = lattice.follow(node, uniform(keys[alive] + np.uint64(len(steps))))
        steps.append((alive, edge))
        taken[alive] += 1
        on = lattice.onward[edge] >= 0
        alive, node = alive[on], lattice.onward[edge[on]]
    edges = np.zeros(taken.sum(), dtype=np.int64)
    first = np.cumsum(taken) - taken
    for step, (at, edge) in enumerate(steps):
        edges[first[at] + step] = edge
    return edges, taken


def truncated_gumbel(place: np.ndarray, most: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Gumbel noise around ``place`` given that it is below ``most``; -inf where ``place`` is."""
    with np.errstate(divide="ignore", over="ignore"):
        return place - np.log(np.exp(place - most) - np.log(draw))


@dataclass
class Ways:
    """One way through each text: its edges in a row, and where each text begins in them.

    ``reached`` is the log-probability up to and with each edge, and ``noise`` the noisy score of
    the best way that leaves there for another edge, given that none exceeds the text's ``most``.
    """

    edges: np.ndarray
    bounds: np.ndarray
    reached: np.ndarray
    noise: np.ndarray

    @classmethod
    def of(cls, lattice: Lattice, edges: np.ndarray, bounds: np.ndarray, most: np.ndarray, keys: np.ndarray) -> Ways:
        share, size = lattice.share[edges], np.diff(bounds)
        logs = np.log(share)
        total = np.concatenate([[0], np.cumsum(logs)])
        reached = total[1:] - np.repeat(total[bounds[:-1]], size)
        with np.errstate(divide="ignore"):
            places = reached - logs + np.log1p(-share)
        near = np.flatnonzero(places > LEAST_LOG)
        text = np.repeat(np.arange(len(size), dtype=np.int32), size)[near]
        draws = uniform(keys[text] + (near - bounds[text]).astype(np.uint64))
        noise = np.full(len(edges), -np.inf)
        noise[near] = truncated_gumbel(places[near], most[text], draws)
        return cls(edges, bounds, reached, noise)


@dataclass
class Search:
    """The search in one text: samples so far, and the open branches, best first.

    A branch is (noisy score below zero, sample, edge's place in it, edges that are taken there).
    """

    rng: np.random.Generator
    branches: list[tuple[float, int, int, tuple[int, ...]]]
    marks: list[np.ndarray]

    def open(self, ways: Ways, text: int, since: int, k: int) -> None:
        """Open the best branches of the newest sample, from its edge ``since`` on."""
        low, high = ways.bounds[text] + since, ways.bounds[text + 1]
        noise = ways.noise[low:high]
        for i in (np.argpartition(-noise, k)[: k + 1] if len(noise) > k + 1 else np.arange(len(noise))).tolist():
            if noise[i] > -np.inf:
                heapq.heappush(self.branches, (-float(noise[i]), len(self.marks) - 1, since + i, (int(ways.edges[low + i]),)))

    def leave(self, lattice: Lattice, samples: list[Ways], text: int, fresh: np.ndarray, mark: np.ndarray) -> tuple[np.ndarray, int, float]:
        """A new sample from the best branch: its edges, the branch's place and its noisy score.

        It takes another edge at the branch, ends the unit at random and goes on by the way ``fresh``.
        """
        below, parent, place, used = heapq.heappop(self.branches)
        ways, begin = samples[parent], samples[parent].bounds[text]
        node = int(np.searchsorted(lattice.first, ways.edges[begin + place], side="right")) - 1
        others = [e for e in range(lattice.first[node], lattice.first[node + 1]) if e not in used]
        shares = lattice.share[others]
        edge = others[min(int(np.searchsorted(np.cumsum(shares), self.rng.random() * shares.sum(), side="right")), len(others) - 1)]
        left = float(shares.sum() - lattice.share[edge])
        if len(others) > 1 and left > 0:
            before = ways.reached[begin + place - 1] if place else 0.0
            noise = float(truncated_gumbel(before + np.log(left), -below, self.rng.random()))
            heapq.heappush(self.branches, (-noise, parent, place, (*used, edge)))
        middle = [edge]
        while (node := int(lattice.onward[middle[-1]])) >= 0:
            middle.append(int(lattice.follow(np.array([node]), np.array([self.rng.random()]))[0]))
        unit = int(np.searchsorted(self.marks[parent], place, side="right"))
        self.marks.append(np.concatenate([self.marks[parent][:unit], mark[unit:] - mark[unit] + place + len(middle)]))
        return np.concatenate([ways.edges[begin : begin + place], middle, fresh[mark[unit] :]]), place, -below


def encode_block(data: np.ndarray, bounds: np.ndarray, seeds: np.ndarray, pieces: Pieces, k: int) -> pa.Array:
    """The sampled segmentations of each text of a block."""
    count = len(bounds) - 1
    start = unit_starts(data, bounds, pieces)
    if not len(start):
        return list_array_of([], np.zeros(count + 1, dtype=np.int64))
    end = np.append(start[1:], len(data))
    hashes = span_hashes(data, start, end)
    # Hashes repeat their weights after PERIOD bytes, so units longer than that are not shared.
    hashes = np.where(end - start > PERIOD, mix(hashes + start.astype(np.uint64)), hashes)
    _, example, unit = np.unique(hashes, return_index=True, return_inverse=True)
    lattice = build_lattice(data, start[example], end[example], pieces)
    first = np.searchsorted(start, bounds)
    row = np.repeat(np.arange(count), np.diff(first))
    place = (start - bounds[row]).astype(np.uint64)
    keys = [mix(seeds + np.uint64(sample)) for sample in range(k)]
    edges, taken = walk(lattice, unit, keys[0][row] + place)
    mark = np.concatenate([[0], np.cumsum(taken)])
    most = -np.log(-np.log(uniform(seeds)))
    samples = [Ways.of(lattice, edges, mark[first], most, ~keys[0])]
    full = np.flatnonzero(np.diff(first)).tolist()
    searches = {t: Search(np.random.default_rng(int(seeds[t])), [], [mark[first[t] : first[t + 1] + 1] - mark[first[t]]]) for t in full}
    for text, search in searches.items():
        search.open(samples[0], text, 0, k)
    # Each round gives every text one more sample, as long as it has another segmentation.
    for sample in range(1, k):
        edges, taken = walk(lattice, unit, keys[sample][row] + place)
        mark = np.concatenate([[0], np.cumsum(taken)])
        parts, size, since = [np.zeros(0, dtype=np.int64)], np.zeros(count, dtype=np.int64), {}
        for text, search in searches.items():
            if search.branches:
                low, high = first[text], first[text + 1]
                fresh, own = edges[mark[low] : mark[high]], mark[low : high + 1] - mark[low]
                way, since[text], most[text] = search.leave(lattice, samples, text, fresh, own)
                parts.append(way)
                size[text] = len(way)
        samples.append(Ways.of(lattice, np.concatenate(parts), np.concatenate([[0], np.cumsum(size)]), most, ~keys[sample]))
        for text, at in since.items():
            searches[text].open(samples[-1], text, at + 1, k)

    found, ends = [], [0]
    for text in range(count):
        if text in searches:
            limit = -searches[text].branches[0][0] if searches[text].branches else -np.inf
            for ways in samples[: len(searches[text].marks)]:
                low, high = ways.bounds[text], ways.bounds[text + 1]
                score = float(ways.reached[high - 1])
                found.append((lattice.piece[ways.edges[low:high]], score, -math.expm1(-math.exp(min(score - limit, 700.0)))))
        ends.append(len(found))
    return list_array_of(found, np.array(ends))


def list_array_of(found: list[tuple[np.ndarray, float, float]], ends: np.ndarray) -> pa.Array:
    sizes = np.concatenate([[0], np.cumsum([len(ids) for ids, _, _ in found])]).astype(np.int32)
    ids = pa.array(np.concatenate([ids for ids, _, _ in found]) if found else np.zeros(0), pa.int32())
    values = pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(sizes), ids), pa.array([s for _, s, _ in found], pa.float64()), pa.array([i for *_, i in found], pa.float64())],
        fields=list(SEGMENTATION),
    )
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def text_blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """Bytes and text bounds of a column, block by block, with the rows that each block covers."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK_BYTES, side="right")) - 1)
        yield data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at], at, to
        at = to


def decode_column(column: pa.Array, pieces: Pieces) -> pa.Array:
    """The text of each list of ids, without the space before its first word."""
    data, bounds = pieces.joined
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy())])
    length = bounds[flat + 1] - bounds[flat]
    first = np.cumsum(length) - length
    held = data[np.repeat(bounds[flat] - first, length) + np.arange(length.sum())]
    sizes = segment_sums(length, rows)
    kept = np.ones(len(held), dtype=bool)
    kept[(np.cumsum(sizes) - sizes)[sizes > 0]] = False
    ends = np.concatenate([[0], np.cumsum(np.maximum(sizes - 1, 0))])
    texts = pa.Array.from_buffers(pa.large_string(), len(column), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(held[kept])])
    return pc.if_else(column.is_valid(), texts, None)


def sample_segmentations(
    docs: DataFrame, pieces: Pieces, keep: list[str], key: str = "doc_id", text: str = "text", *, k: int = 2, seed: int = 7,
) -> DataFrame:
    """The columns ``keep`` of every row, ``segmentations`` and ``restored``.

    ``segmentations`` has up to ``k`` different ones of each whole text, each with ``ids``,
    ``log_prob`` (0 for the only possible one) and ``inclusion``, the probability that the sample
    holds it given the noise of the best one left out. A text with fewer segmentations gets all of
    them; null and empty texts get none. ``restored`` says whether the first one, decoded, gives
    the text again. Equal texts with equal keys get equal samples on every run; a null key is a
    key like others.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *_, texts, hashes = batch.columns
            texts, seeds = texts.cast(pa.large_string()).fill_null(""), hashes.to_numpy(zero_copy_only=False).view(np.uint64)
            for data, bounds, at, to in text_blocks(texts):
                found = encode_block(data, bounds, seeds[at:to], pieces, k)
                full = pc.list_value_length(found).to_numpy() > 0
                decoded = decode_column(found.flatten().field("ids").take(pa.array(found.offsets.to_numpy()[:-1][full])), pieces)
                restored = np.ones(to - at, dtype=bool)
                restored[full] = pc.equal(decoded, pc.utf8_slice_codeunits(texts[at:to].filter(pa.array(full)), 1)).to_numpy(zero_copy_only=False)
                columns = [*batch.slice(at, to - at).columns[:-2], found, pa.array(restored)]
                yield pa.RecordBatch.from_arrays(columns, [*keep, "segmentations", "restored"])

    # Words at the start of a text are encoded as those inside it, after a space.
    spaced = F.when(F.col(text) != "", F.concat(F.lit(" "), F.col(text)))
    added = StructType.fromDDL(f"segmentations {SEGMENTATION_DDL}, restored boolean")
    kind = StructType([*docs.select(*keep).schema.fields, *added.fields])
    return docs.select(*keep, spaced.alias("spaced text"), F.xxhash64(F.lit(seed), F.col(key)).alias("seed of row")).mapInArrow(encode, kind)


def decode_ids(ids: Column, pieces: Pieces) -> Column:
    """The text that was encoded as ``ids``; empty for no ids, null for null."""
    return F.arrow_udf(lambda column: decode_column(column, pieces).cast(pa.string()), "string")(ids)
