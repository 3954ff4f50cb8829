"""Scoring texts by a word n-gram model whose unknown words are spelled out.

The model predicts each word of a text from the two before it.  Counts of word n-grams grow with
the corpus and fit no single machine, so each group of documents deals its distinct n-grams out
by hash and gets back how often the training texts have them.  An n-gram's hash covers all its
words, so that the successors of a frequent context spread over all shards.

Below single words stands a model of spelling, which predicts each character (byte) of a word
from the ones before it.  So no word is impossible, and no context has more than 256 successors.
Its tries are split by the last character of the context and written to shared storage, one file
each, which workers map into memory.  In a file, each level lists contexts by what came one
character earlier; Elias-Fano coded pointers lead from a context to its extensions and to its
successors, whose smoothed probabilities are quantised to one byte.  A query walks to the longest
known context and searches the successor within that context's range, backing off to shorter
contexts.

Beside it stands the plain baseline of how often each word occurs in the training texts.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import WordHasher, mix, send_few_rows, slices, storage, text_of
from encore.session import scratch_folder

# Words of an n-gram, and characters of one in the model of spelling.
ORDER = 3
SPELLING_ORDER = 6
# Weight of the next shorter context, in occurrences.
PRIOR = 64.0
_BYTE = np.uint64(8)
_LAST = np.uint64(255)
# Words that a task gathers before it deals out their n-grams.
GROUP_WORDS = 2_000_000
# Characters of text whose n-grams one shard counts, at most on average.
SHARD_CHARS = 32_000_000
# Characters that a worker handles at once.
_SLICE = 1_000_000
# Words that a task holds, counted by slice of text, before it takes their spelling apart.
_WORDS = 400_000
_END = np.uint64(0x5E17)
_EMPTY = pa.array([""])
_ODD = np.uint64(1)
# Bits of an n-gram's hash.
_BITS = 56


class Monotone:
    """Elias-Fano coded rising numbers: low bits packed, high bits as gaps in a bit vector."""

    @staticmethod
    def pack(values: np.ndarray) -> dict[str, np.ndarray]:
        n, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // max(n, 1)).bit_length() - 1)
        ones = (values >> width) + np.arange(n)
        bits = np.zeros(-(-(int(ones[-1]) + 1 if n else 1) // 64) * 64, np.uint8)
        bits[ones] = 1
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        low = ((values[:, None] >> np.arange(width)) & 1).astype(np.uint8).ravel()
        return {"high": words,
                "before": np.cumsum(np.append(0, np.bitwise_count(words)))[:-1].astype(np.uint32),
                "low": np.append(np.packbits(low, bitorder="little"), np.zeros(4, np.uint8)),
                "width": np.array([width], np.uint8)}

    def __init__(self, high: np.ndarray, before: np.ndarray, low: np.ndarray,
                 width: np.ndarray) -> None:
        self.high, self.before, self.low, self.width = high, before, low, int(width[0])

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The numbers at these positions: select in the bit vector, then the low bits."""
        # Numbers of another type would have the whole array converted first.
        word = np.searchsorted(self.before, at.astype(self.before.dtype), "right") - 1
        rest, bits = at - self.before[word], self.high[word]
        position = word * 64
        for half in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count(bits & np.uint64((1 << half) - 1))
            beyond = rest >= ones
            rest = rest - np.where(beyond, ones, 0)
            bits = np.where(beyond, bits >> np.uint64(half), bits)
            position = position + np.where(beyond, half, 0)
        start = at * self.width
        near = sum(self.low[(start >> 3) + i].astype(np.int64) << (8 * i) for i in range(4))
        return ((position - at) << self.width) | (near >> (start & 7)) & ((1 << self.width) - 1)


def quantised(values: np.ndarray) -> dict[str, np.ndarray]:
    """Each value as one of 256 levels that are spread like the values."""
    levels = np.quantile(values, np.linspace(0, 1, 256))
    middles = (levels[1:] + levels[:-1]) / 2
    return {"codes": np.searchsorted(middles, values).astype(np.uint8),
            "levels": levels.astype(np.float32)}


def recent_first(grams: np.ndarray, order: int) -> np.ndarray:
    """n-grams with their context reversed, so that contexts sort by the latest character."""
    out = np.zeros_like(grams)
    for i in range(1, order):
        out = (out << _BYTE) | ((grams >> np.uint64(8 * i)) & _LAST)
    return (out << _BYTE) | (grams & _LAST)


def build_trie(grams: np.ndarray, counts: np.ndarray, single: np.ndarray,
               order: int) -> dict[str, np.ndarray]:
    """Arrays of the trie of all n-grams whose contexts end with the same character.

    ``grams`` hold ``order`` characters, the predicted one lowest.  Probabilities are smoothed
    by Witten and Bell: a context with t different successors among c gives t / (c + t) of its
    weight to the next shorter context, down to ``single``, the probabilities without one.
    """
    arrays: dict[str, np.ndarray] = {}
    codes = parents = np.empty(0, np.uint64)
    chances = np.empty(0)
    for k in range(2, order + 1):
        short = recent_first(grams & np.uint64((1 << (8 * k)) - 1), k)
        known, inverse = np.unique(short, return_inverse=True)
        n = np.bincount(inverse, counts)
        contexts, starts = np.unique(known >> _BYTE, return_index=True)
        ends = np.append(starts, len(known))
        kinds, total = np.diff(ends), np.add.reduceat(n, starts)
        if k == 2:
            lower = single[known & _LAST]
        else:
            shorter = ((known >> np.uint64(16)) << _BYTE) | (known & _LAST)
            lower = chances[np.searchsorted(codes, shorter)]
            reach = np.searchsorted(contexts >> _BYTE, parents)
            arrays |= {f"{k}.child.{x}": v for x, v in
                       Monotone.pack(np.append(reach, len(contexts))).items()}
        spread = np.repeat(kinds / (total + kinds), kinds)
        codes, parents = known, contexts
        chances = n / np.repeat(total + kinds, kinds) + spread * lower
        arrays |= {f"{k}.next.{x}": v for x, v in Monotone.pack(ends).items()}
        arrays |= {f"{k}.chance.{x}": v for x, v in quantised(np.log10(chances)).items()}
        arrays |= {f"{k}.back.{x}": v for x, v in
                   quantised(np.log10(kinds / (total + kinds))).items()}
        arrays[f"{k}.symbol"] = (known & _LAST).astype(np.uint8)
        arrays[f"{k}.label"] = (contexts & _LAST).astype(np.uint8)
    return arrays


def to_bytes(arrays: dict[str, np.ndarray]) -> bytes:
    """Arrays one after the other at multiples of eight, behind a list of what they are."""
    index, parts, at = {}, [], 0
    for name, array in arrays.items():
        data = array.tobytes()
        index[name] = [array.dtype.str, at, len(array)]
        parts.append(data.ljust(-(-len(data) // 8) * 8, b"\0"))
        at += len(parts[-1])
    head = json.dumps(index).encode()
    head = head.ljust(-(-len(head) // 8) * 8)
    return len(head).to_bytes(8, "little") + head + b"".join(parts)


class Trie:
    """A trie file as written by ``to_bytes``, used in place."""

    def __init__(self, data: pa.Buffer, order: int) -> None:
        size = int.from_bytes(memoryview(data)[:8], "little")
        index = json.loads(bytes(memoryview(data)[8:8 + size]))
        get = lambda name: np.frombuffer(data, index[name][0], index[name][2],
                                         8 + size + index[name][1])
        pointers = lambda name: Monotone(*(get(f"{name}.{x}")
                                           for x in ("high", "before", "low", "width")))
        self.levels = []
        for k in range(2, order + 1):
            self.levels.append({
                "child": pointers(f"{k}.child") if k > 2 else None, "next": pointers(f"{k}.next"),
                "symbol": get(f"{k}.symbol"), "label": get(f"{k}.label"),
                "chance": (get(f"{k}.chance.codes"), get(f"{k}.chance.levels")),
                "back": (get(f"{k}.back.codes"), get(f"{k}.back.levels"))})

    @staticmethod
    def _search(values: np.ndarray, low: np.ndarray, high: np.ndarray,
                wanted: np.ndarray) -> np.ndarray:
        """Position of each wanted value within its own sorted range, or -1."""
        end, last = high, len(values) - 1
        for _ in range(9):
            middle = (low + high) >> 1
            less = (middle < high) & (values[np.minimum(middle, last)] < wanted)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        return np.where((low < end) & (values[np.minimum(low, last)] == wanted), low, -1)

    def log_chances(self, grams: np.ndarray, single: np.ndarray) -> np.ndarray:
        """log10 of the probability of each n-gram's last character after the others.

        Neighbours with the same context are looked up together, so sorted n-grams take least.
        """
        contexts = grams >> _BYTE
        starts = np.flatnonzero(np.diff(contexts, prepend=~contexts[:1]))
        context = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(grams))))
        contexts = contexts[starts]
        nodes = [np.zeros(len(contexts), np.int64)]
        for k, level in enumerate(self.levels[1:], 1):
            known = np.flatnonzero(nodes[-1] >= 0)
            at, node = nodes[-1][known], np.full(len(contexts), -1)
            label = ((contexts[known] >> np.uint64(8 * k)) & _LAST).astype(np.uint8)
            node[known] = self._search(level["label"], level["child"][at],
                                       level["child"][at + 1], label)
            nodes.append(node)
        out, open_ = np.zeros(len(grams)), np.arange(len(grams))
        symbols = (grams & _LAST).astype(np.uint8)
        for level, node in zip(reversed(self.levels), reversed(nodes)):
            there = node[context[open_]] >= 0
            rows = open_[there]
            wanted, low, high = np.zeros(len(node), bool), np.zeros_like(node), np.zeros_like(node)
            wanted[context[rows]] = True
            low[wanted], high[wanted] = level["next"][node[wanted]], level["next"][node[wanted] + 1]
            at = node[context[rows]]
            found = self._search(level["symbol"], low[context[rows]], high[context[rows]],
                                 symbols[rows])
            hit = found >= 0
            codes, values = level["chance"]
            out[rows[hit]] += values[codes[found[hit]]]
            codes, values = level["back"]
            out[rows[~hit]] += values[codes[at[~hit]]]
            open_ = np.concatenate([open_[~there], rows[~hit]])
        out[open_] += np.log10(single[symbols[open_]])
        return out


def grams_of(texts: list[str] | list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the texts, one for each character and one for the end of each text, and
    where each text's begin.  Letters A-Z are lower-cased and blanks run together; the end is a
    line feed, and so is what lies before a text."""
    coded = (t if isinstance(t, bytes) else t.encode("utf-8", "surrogatepass") for t in texts)
    return grams_of_words([b" ".join(t.lower().split()) for t in coded], order)


def grams_of_words(words: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """``grams_of`` for texts that are taken as they are, such as words in lower case."""
    ends = b"\n" * order
    grams = np.frombuffer(ends[1:] + ends.join(words) + b"\n", np.uint8).astype(np.uint64)
    width = 1
    while width < order:
        more = min(width, order - width)
        grams[more:] |= grams[:-more] << np.uint64(8 * more)
        width += more
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(np.append(0, sizes))
    shift = np.repeat(np.arange(1, len(words) + 1) * (order - 1), sizes)
    return grams[np.arange(starts[-1]) + shift], starts[:-1]


def summed(grams: np.ndarray, counts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of ``order`` characters, sorted, and the sum of each one's counts.

    Counts are sorted along in the bits that an n-gram leaves free, which takes far less time than
    finding the order of the n-grams; what doesn't fit there is added afterwards.
    """
    free = np.uint64(64 - 8 * order)
    fits = np.uint64((1 << int(free)) - 1)
    counts = counts.astype(np.uint64)
    marked = np.sort((grams << free) | (counts & fits))
    known = marked >> free
    starts = np.flatnonzero(np.diff(known, prepend=~known[:1]))
    known, sums = known[starts], np.add.reduceat(marked & fits, starts).astype(np.int64)
    large = np.flatnonzero(counts > fits)
    np.add.at(sums, np.searchsorted(known, grams[large]), (counts[large] & ~fits).astype(np.int64))
    return known, sums


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, in the order and with the limits of ``WordHasher``, and for each
    text where its words begin (one entry more than texts)."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    words = lists.flatten()
    # Blanks at either end of a text leave an empty word there.
    there = pc.not_equal(pc.binary_length(words), 0)
    return words.filter(there), np.append(0, np.cumsum(np.array(there)))[np.array(lists.offsets)]


def joined(words: pa.Array) -> str:
    """Words in one text, which is handed to Python much faster than each on its own."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py()


def spelling_grams(words: pa.Array, counts: np.ndarray,
                   order: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct character n-grams of counted words, each standing alone, and how often each
    occurs.  A word may be listed more than once."""
    coded = words.dictionary_encode()
    sums = np.zeros(len(coded.dictionary), np.int64)
    np.add.at(sums, np.array(coded.indices), counts)
    grams, starts = grams_of_words(joined(coded.dictionary).encode().split(b" "), order)
    return summed(grams, np.repeat(sums, np.diff(np.append(starts, len(grams)))), order)


def count_grams(rows: DataFrame, order: int) -> DataFrame:
    """(gram, n) of the spelling of the training rows of ``rows`` (id, text, held_out), summed up
    per task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        words: list[pa.Array] = []
        counts: list[np.ndarray] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            return summed(np.concatenate([g for g, _ in held]),
                          np.concatenate([n for _, n in held]), order)

        def take_apart() -> None:
            held.append(spelling_grams(pa.concat_arrays(words), np.concatenate(counts), order))
            words.clear()
            counts.clear()

        for batch in batches:
            for part, _ in slices(batch, budget=_SLICE):
                counted = split_words(part.column("text"))[0].value_counts()
                # The end of a text is an empty word.
                words += [counted.field("values"), _EMPTY]
                counts += [np.array(counted.field("counts")), np.array([len(part)])]
                if sum(map(len, words)) > _WORDS:
                    take_apart()
                    if sum(len(g) for g, _ in held[1:]) > 2 * len(held[0][0]):
                        held = [merged()]
        if words:
            take_apart()
        if held:
            grams, n = merged()
            for i in range(0, len(grams), 100_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[i:i + 100_000].astype(np.int64)),
                     pa.array(n[i:i + 100_000].astype(np.int64))], ["gram", "n"])

    return rows.where(~F.col("held_out")).select("text").mapInArrow(count, "gram bigint, n bigint")


def write_model(rows: DataFrame, folder: str, order: int) -> tuple[np.ndarray, dict[int, str]]:
    """Count the spelling of the training rows and write its tries below ``folder``.

    Returns the probabilities of single characters, and the file of each trie by the last
    character of its contexts (at most 256 names).
    """
    spark = rows.sparkSession
    path = f"{folder}/grams"
    count_grams(rows, order).groupBy("gram").agg(F.sum("n").alias("n")).write.parquet(path)
    grams = spark.read.parquet(path)
    single = np.zeros(256)
    for row in grams.groupBy(F.col("gram").bitwiseAND(255).alias("c")).agg(F.sum("n")).collect():
        single[row[0]] = row[1]
    kinds = (single > 0).sum()
    single = (single + kinds / 256) / (single.sum() + kinds) if kinds else np.full(256, 1 / 256)

    def build(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        trie = build_trie(np.array(table["gram"]).astype(np.uint64), np.array(table["n"]),
                          single, order)
        files, root = storage(folder)
        files.create_dir(f"{root}/tries", recursive=True)
        # A repeated task writes another file; the one that its result names counts.
        name = f"tries/{uuid.uuid4().hex}"
        with files.open_output_stream(f"{root}/{name}") as out:
            out.write(to_bytes(trie))
        return pa.table({"last": pa.array([key[0].as_py()], pa.int64()), "name": [name]})

    last = F.shiftright("gram", 8).bitwiseAND(255).alias("last")
    built = grams.select(last, "gram", "n").groupBy("last").applyInArrow(
        build, "last bigint, name string").collect()
    return single, {row["last"]: row["name"] for row in built}


class Spelling:
    """Scores words with the tries in a folder, opening each when first needed."""

    def __init__(self, folder: str, single: np.ndarray, names: dict[int, str],
                 order: int) -> None:
        self.folder, self.single, self.names, self.order = folder, single, names, order

    def open(self) -> None:
        """Get ready in the process that scores; before, the model is only its description."""
        self.files, self.root = storage(self.folder)
        self.tries: dict[int, Trie | None] = {}
        self.keys = np.zeros(1 << 21, np.uint64)
        self.values = np.zeros(1 << 21, np.float32)

    def _trie(self, last: int) -> Trie | None:
        if last not in self.tries:
            if last not in self.names:
                self.tries[last] = None
            else:
                path = f"{self.root}/{self.names[last]}"
                file = (pa.memory_map(path) if self.files.type_name == "local"
                        else self.files.open_input_file(path))
                self.tries[last] = Trie(file.read_buffer(), self.order)
        return self.tries[last]

    def scores(self, words: list[bytes]) -> np.ndarray:
        """log10 of the probability of each word's characters and its end."""
        grams, starts = grams_of_words(words, self.order)
        # Frequent n-grams are remembered in a table with one place for each hash.
        place = ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)).astype(np.int64)
        values = self.values[place]
        missed = np.flatnonzero(self.keys[place] != grams)
        wanted, inverse = np.unique(grams[missed], return_inverse=True)
        found = np.zeros(len(wanted))
        last = (wanted >> _BYTE) & _LAST
        for c in np.unique(last).tolist():
            rows, trie = np.flatnonzero(last == c), self._trie(c)
            found[rows] = (np.log10(self.single[(wanted[rows] & _LAST).astype(int)])
                           if trie is None else trie.log_chances(wanted[rows], self.single))
        values[missed] = found[inverse]
        self.keys[place[missed]], self.values[place[missed]] = grams[missed], values[missed]
        # Two n-grams of one slice may want the same place: what stays is looked up again.
        wrong = self.keys[place[missed]] != grams[missed]
        self.keys[place[missed[wrong]]] = 0
        return np.add.reduceat(values.astype(float), starts)


def packed(values: np.ndarray) -> bytes:
    """Numbers compressed with their first bytes together, then their second bytes and so on."""
    data = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return data.nbytes.to_bytes(8) + pa.compress(pa.py_buffer(data), "zstd", asbytes=True)


def unpacked(data: pa.BinaryScalar, kind: type) -> np.ndarray:
    """The numbers that ``packed`` stored."""
    data = data.as_py()
    raw = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def word_grams(words: np.ndarray, sizes: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each word, a row for each length up to ``order``, and
    which of them there are.

    ``words`` are the hashes of the texts' words, each text closed by its end, and ``sizes`` how
    many each text has.  What lies before a text counts as one more end; n-grams that would reach
    further back don't exist and have the hash 0.  Hashes of single words are odd, others even.
    """
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams, there = np.zeros((order, len(words)), np.uint64), np.ones((order, len(words)), bool)
    grams[0] = words
    for k in range(1, order):
        there[k] = place >= k - 1
        # The word before a text's first is the end of another text.
        longer = mix(np.roll(grams[k - 1], 1) * np.uint64(0x9E3779B97F4A7C15) + words)
        grams[k] = np.where(there[k], (longer >> np.uint64(64 - _BITS)) & ~_ODD, np.uint64(0))
    return grams, there


def places_of(grams: np.ndarray) -> tuple[int, np.ndarray]:
    """How many different n-grams there are among these hashes, and the place of each in their order.

    The first bits of each hash are sorted with its position behind them, which takes far less
    time than finding the order of whole hashes.
    """
    grams = grams.ravel()
    bits = len(grams).bit_length()
    cut = np.uint64(max(0, _BITS + bits - 64))
    keys = (grams >> cut) << np.uint64(bits)
    keys |= np.arange(len(grams), dtype=np.uint64)
    keys.sort()
    keys &= np.uint64((1 << bits) - 1)
    order = keys.view(np.int64)
    ordered = grams[order]
    # The few different hashes with the same first bits may still lie in each other's way.
    mixed = ordered[1:][ordered[1:] < ordered[:-1]] >> cut
    for first in np.unique(mixed):
        a, b = np.searchsorted(ordered >> cut, np.array([first, first + _ODD]))
        order[a:b] = order[a:b][np.argsort(ordered[a:b])]
        ordered[a:b].sort()
    places = np.empty(len(grams), np.int64)
    places[order] = np.cumsum(np.diff(ordered, prepend=ordered[:1]) != 0)
    return int(places[order[-1]]) + 1 if len(order) else 0, places


def deal_grams(rows: DataFrame, spelling: Spelling, order: int, shards: int) -> DataFrame:
    """Deal out which word n-grams the texts have.

    Each row holds the distinct n-grams of one shard in one group of documents (``block``),
    sorted, and how often the group's training texts have them.  ``file`` names what else the
    last step needs of the group: ids, fold and numbers of tokens of its documents, their words
    as places in the group's vocabulary, and that vocabulary's hashes and spelling scores.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        spelling.open()
        spelling.files.create_dir(f"{spelling.root}/groups", recursive=True)
        parts: list[pa.RecordBatch] = []
        words: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        # The different words of each slice, after the end of a text; ``words`` are places in these.
        hashes, spelled = [np.array([_END])], [_EMPTY]
        done = held = 0

        def dealt() -> pa.RecordBatch:
            vocabulary, first, places = np.unique(np.concatenate(hashes), return_index=True,
                                                  return_inverse=True)
            names = joined(pa.concat_arrays(spelled).take(pa.array(first))).encode().split(b" ")
            part_of = np.cumsum(np.fromiter(map(len, names), np.int64, len(names)) + 1) // _SLICE
            cuts = [0, *(np.flatnonzero(np.diff(part_of)) + 1).tolist(), len(names)]
            scores = [spelling.scores(names[a:b]) for a, b in zip(cuts, cuts[1:])]
            places = places.astype(np.uint32)[np.concatenate(words)]
            group = pa.RecordBatch.from_pydict({
                name: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                for name, values in (
                    ("ids", pa.concat_arrays([p.column(0) for p in parts])),
                    ("held_out", pa.concat_arrays([p.column(2) for p in parts])),
                    ("tokens", pa.array(np.concatenate(sizes), pa.int64())))} | {
                "places": [packed(places)],
                "vocabulary": [packed(vocabulary)],
                "spelling": [packed(np.concatenate(scores).astype(np.float32))]})
            # A repeated task writes another file; those that its rows name count.
            file = f"groups/{uuid.uuid4().hex}"
            with (spelling.files.open_output_stream(f"{spelling.root}/{file}") as out,
                  pa.ipc.new_stream(out, group.schema) as writer):
                writer.write_batch(group)
            return dealt_group(f"{TaskContext.get().partitionId()}-{done}", file, group,
                               vocabulary[places], order, shards)

        for batch in batches:
            for part, _ in slices(batch, budget=_SLICE):
                found, bounds = split_words(part.column("text"))
                found = found.dictionary_encode()
                before = sum(map(len, hashes))
                hashed, _ = hasher([joined(found.dictionary)])
                hashes.append((hashed >> np.uint64(64 - _BITS)) | _ODD)
                spelled.append(found.dictionary)
                parts.append(part)
                words.append(np.insert(np.array(found.indices) + before, bounds[1:], 0))
                sizes.append(np.diff(bounds) + 1)
                held += len(words[-1])
                if held >= GROUP_WORDS:
                    yield dealt()
                    parts, words, sizes = [], [], []
                    hashes, spelled = hashes[:1], spelled[:1]
                    done, held = done + 1, 0
        if parts:
            yield dealt()

    return rows.mapInArrow(work, "block string, file string, shard int, grams binary, "
                                 "counts binary")


def dealt_group(name: str, file: str, group: pa.RecordBatch, words: np.ndarray, order: int,
                shards: int) -> pa.RecordBatch:
    """The rows of ``deal_grams`` for one group of documents."""
    sizes = np.array(group["tokens"][0].values)
    training = np.repeat(~np.array(group["held_out"][0].values, bool), sizes)
    # With the fold as lowest bit, one sort brings equal n-grams together and keeps their counts.
    marked = np.sort(((word_grams(words, sizes, order)[0] << _ODD) | training).ravel())
    grams = marked >> _ODD
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    grams = grams[starts]
    counts = np.add.reduceat(marked & _ODD, starts).astype(np.uint32)
    # Shards are ranges of hashes, so the sorted n-grams of each lie together.
    limits = [(i << _BITS) // shards for i in range(1, shards)]
    cuts = [0, *np.searchsorted(grams, np.array(limits, np.uint64)).tolist(), len(grams)]
    dealt = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    # A repeated task must name its groups alike, but only if they hold the same.
    block = f"{name}-{zlib.crc32(words)}"
    return pa.RecordBatch.from_pydict({
        "block": [block] * len(dealt), "file": [file] * len(dealt),
        "shard": pa.array([i for i, _, _ in dealt], pa.int32()),
        "grams": pa.array([packed(np.diff(grams[a:b], prepend=np.uint64(0)))
                           for _, a, b in dealt], pa.binary()),
        "counts": pa.array([packed(counts[a:b]) for _, a, b in dealt], pa.binary())})


def sum_grams(table: pa.Table) -> pa.Table:
    """Replace each group's counts of one shard's n-grams by those of all groups together.

    The first row also tells how many different words the shard's training texts have, and how
    many in all.
    """
    grams = [np.cumsum(unpacked(x, np.uint64), dtype=np.uint64) for x in table["grams"]]
    known = np.sort(np.concatenate(grams))
    known = known[np.append(True, known[1:] != known[:-1])]
    total = np.zeros(len(known), np.int64)
    for g, n in zip(grams, table["counts"]):
        total[np.searchsorted(known, g)] += unpacked(n, np.uint32)
    single = total[(known & _ODD) > 0]
    rest = [0] * (len(table) - 1)
    return pa.table({
        "block": table["block"], "file": table["file"], "shard": table["shard"],
        "counts": pa.array([packed(total[np.searchsorted(known, g)]) for g in grams], pa.binary()),
        "kinds": pa.array([int((single > 0).sum()), *rest], pa.int64()),
        "total": pa.array([int(single.sum()), *rest], pa.int64())})


def log_chances(counts: np.ndarray, there: np.ndarray, spelling: np.ndarray, kinds: int,
                tokens: int) -> np.ndarray:
    """log10 of the probability of each word after the ones before it.

    ``counts`` has a row for each length of n-gram.  A context that occurs c times leaves
    PRIOR / (c + PRIOR) of its weight to the next shorter one; single words leave as much to
    their spelling as there are different words.
    """
    weight = max(kinds, 1)
    with np.errstate(divide="ignore"):
        logs = np.log(counts)
    out = (np.logaddexp(logs[0], np.log(weight) + spelling * np.log(10))
           - np.log(tokens + weight))
    for k in range(1, len(counts)):
        longer = (np.logaddexp(logs[k], np.log(PRIOR) + out)
                  - np.log(np.roll(counts[k - 1], 1) + PRIOR))
        out = np.where(there[k], longer, out)
    return out / np.log(10)


def score_corpus(docs: DataFrame, held_out: F.Column, order: int = ORDER,
                 folder: str | None = None) -> DataFrame:
    """Scores of all documents by models of those that ``held_out`` (on doc_id) doesn't name.

    Returns one row per row of ``docs``: doc_id, held_out, n_tokens (words and one end), n_known
    (tokens that the training texts have), train_tokens, base_score (log10 probability by word
    frequencies with one added to each) and score (log10 probability by n-grams of ``order``
    words).  NULL and empty texts consist of their end alone; rows with a NULL id count as
    training texts; repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    folder = folder or scratch_folder(spark, "language-model")
    send_few_rows(spark)
    rows = docs.select(docs["doc_id"].alias("id"), text_of(docs).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    spelling = Spelling(folder, *write_model(rows, folder, SPELLING_ORDER), SPELLING_ORDER)
    chars = rows.agg(F.sum(F.char_length("text"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-chars // SHARD_CHARS))
    (deal_grams(rows, spelling, order, shards).groupBy("shard")
     .applyInArrow(sum_grams, "block string, file string, shard int, counts binary, "
                              "kinds bigint, total bigint").write.parquet(f"{folder}/counts"))
    stored = spark.read.parquet(f"{folder}/counts")
    size = stored.agg(F.sum("kinds"), F.sum("total")).first()
    kinds, total = size[0] or 0, size[1] or 0

    def gather(table: pa.Table) -> pa.Table:
        table = table.sort_by("shard")
        files, root = storage(folder)
        with files.open_input_stream(f"{root}/{table['file'][0].as_py()}") as file:
            group = pa.ipc.open_stream(file).read_next_batch()
        sizes = np.array(group["tokens"][0].values)
        words = unpacked(group["places"][0], np.uint32)
        grams, there = word_grams(unpacked(group["vocabulary"][0], np.uint64)[words], sizes, order)
        known, places = places_of(grams)
        sums = np.concatenate([unpacked(x, np.int64) for x in table["counts"]])
        if len(sums) != known:
            raise RuntimeError("a repeated task read its rows in another order; store them first")
        counts = sums[places].reshape(grams.shape)
        starts = np.cumsum(sizes) - sizes
        chances = log_chances(counts, there, unpacked(group["spelling"][0], np.float32)[words],
                              kinds, total)
        return pa.table({
            "doc_id": group["ids"][0].values, "held_out": group["held_out"][0].values,
            "n_tokens": sizes,
            "n_known": np.add.reduceat((counts[0] > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(sizes), total),
            "base_score": (np.add.reduceat(np.log10(counts[0] + 1), starts)
                           - sizes * np.log10(total + kinds + 1)),
            "score": np.add.reduceat(chances, starts)})

    kind = rows.schema["id"].dataType.simpleString()
    return stored.drop("kinds", "total").groupBy("block").applyInArrow(
        gather, f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, "
                "train_tokens bigint, base_score double, score double")


def language_scores(docs: DataFrame) -> DataFrame:
    """Scores of all documents by models of six sevenths of them, chosen by checksum."""
    return score_corpus(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
