"""Encode texts as a SentencePiece model does, and find their n most probable segmentations.

The ids of a text are those of the model's own encoder, so a language model trained
with it can read them.  All ways to cut a text into pieces form a lattice.  A forward
Viterbi pass gives the best score from the start to every position.  A backward A*
search from the end uses these scores as its heuristic; they are exact, so complete
segmentations leave the queue in order of their score.  Scores are log-probabilities
of pieces: those in the model or, where it holds merge ranks only, from counts over a corpus.

No piece continues past a space or line break, so the lattice falls apart into
words.  The distinct words of many texts are solved together, one character of all
words at a time, and the n best segmentations of a text differ from the best one in
the n-1 words with the smallest loss.

One space is put before the text.  Characters without a piece are written as bytes.
So is a text's own U+2581, which the model takes for a space, so that decoding restores every text.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.executors import map_batches, release_memory, ship_package

SPACE = "▁"  # stands for a space in the model's pieces
#: Longer words are solved one by one.
LONG_WORD = 64
#: Bytes of text whose words are solved together: more takes less time, fewer less memory.
BYTES_AT_ONCE = 1 << 22
_CHARACTERS_AT_ONCE = 1 << 20
_IDS_AT_ONCE = 1 << 18
_TEXTS_AT_ONCE = 1000
_CHARACTER_BITS = 21

ENCODED = "ids array<int>, restored boolean, likeliest array<int>, score double, alternatives array<struct<score:double,changes:array<struct<at:int,drop:int,ids:array<int>>>>>"
_ALTERNATIVES = pa.list_(pa.struct([
    ("score", pa.float64()),
    ("changes", pa.list_(pa.struct([("at", pa.int32()), ("drop", pa.int32()), ("ids", pa.list_(pa.int32()))]))),
]))


_NO_PIECE = (None, 0.0)
_NO_IDS = np.empty(0, np.int32)


class Solved(NamedTuple):
    """Best segmentations of words: all ids, and per word their place and count, score and loss to the next best."""

    ids: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    scores: np.ndarray
    losses: np.ndarray


class PieceModel:
    """Pieces and log-probabilities of a SentencePiece model with byte fallback.

    ``counts`` tells how often each piece occurs, for models without probabilities; without
    it all their pieces are equally likely.
    """

    def __init__(self, model: bytes, counts: np.ndarray | None = None):
        from sentencepiece import SentencePieceProcessor

        self.source = source = SentencePieceProcessor(model_proto=model)
        ids = range(source.vocab_size())
        bytes_of = {f"<0x{b:02X}>": b for b in range(256)}
        self.byte_ids = [source.piece_to_id(name) for name in bytes_of]
        if not all(source.is_byte(i) for i in self.byte_ids):
            raise ValueError("the model has no byte pieces, so some texts could not be restored")
        usable = [i for i in ids if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        pieces = {source.id_to_piece(i): i for i in usable}
        if any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", piece) for piece in pieces):
            raise ValueError("a piece of this model goes on after a space or line break")
        scores = {i: source.get_score(i) for i in usable}
        if all(score == int(score) for score in scores.values()):
            # These are merge ranks, not log-probabilities.
            counts = np.zeros(len(ids)) if counts is None else counts
            scores = {i: np.log((counts[i] + 1) / (counts.sum() + len(ids))) for i in usable}
        self.pieces = {piece.replace(SPACE, " "): (i, float(scores[i])) for piece, i in pieces.items()}
        self.byte_score = min(score for _, score in self.pieces.values())
        #: Every end of a piece, so that a search towards the left knows when to stop.
        self.ends = dict.fromkeys((piece[start:] for piece in self.pieces for start in range(1, len(piece))), _NO_PIECE) | self.pieces
        numbers = {end: number for number, end in enumerate(self.ends)}
        #: Number of the end of a piece after one more character to its left.
        self.steps = pa.array([numbers.get(end[1:], len(numbers)) << _CHARACTER_BITS | ord(end[0]) for end in numbers], pa.int64())
        self.piece_of_end = np.array([-1 if i is None else i for i, _ in self.ends.values()], np.int32)
        self.single = np.full(1 << _CHARACTER_BITS, -1, np.int32)
        for piece in self.pieces:
            if len(piece) == 1:
                self.single[ord(piece)] = numbers[piece]
        self.longest = max(map(len, self.pieces))
        self.scores = np.zeros(len(ids))
        for i, score in self.pieces.values():
            self.scores[i] = score
        self.scores[self.byte_ids] = self.byte_score
        texts = [b""] * len(ids)
        for piece, (i, _) in self.pieces.items():
            texts[i] = piece.encode()
        for b, i in enumerate(self.byte_ids):
            texts[i] = bytes([b])
        self.flat = np.frombuffer(b"".join(texts), np.uint8)
        self.sizes = np.array([len(text) for text in texts])
        self.places = np.cumsum(self.sizes) - self.sizes

    def own_ids(self, words: list[str]) -> list[list[int]]:
        """The ids that the model's own encoder gives each of the words."""
        # It puts a space before every text; words that begin without one follow a line break.
        spaced = [word[1:] if word[0] == " " else "\n" + word for word in words]
        found = self.source.encode(spaced, num_threads=1) if words else []
        for k, word in enumerate(words):
            if SPACE in word:
                found[k] = [i for part in re.split(f"({SPACE})", word) if part for i in (self._spelled(part)[1] if part == SPACE else self.own_ids([part])[0])]
            elif word[0] != " ":
                found[k] = found[k][2:]
            elif word == " ":
                found[k] = [self.source.piece_to_id(SPACE)]
        return found

    def _spelled(self, character: str) -> tuple[float, tuple[int, ...]]:
        """Score and ids of a character written as bytes."""
        data = character.encode()
        return self.byte_score * len(data), tuple([self.byte_ids[b] for b in data])

    def _arriving(self, word: str, end: int) -> list[tuple[int, float, tuple[int, ...]]]:
        """The pieces (start, score, ids) of ``word`` that end at ``end``."""
        edges = []
        get = self.ends.get
        for start in range(end - 1, -1, -1):
            found = get(word[start:end])
            if found is None:
                break
            if found[0] is not None:
                edges.append((start, found[1], (found[0],)))
        if not edges or edges[0][0] != end - 1:
            edges.append((end - 1, *self._spelled(word[end - 1])))
        return edges

    def solve(self, words: pa.StringArray) -> Solved:
        """The best segmentation of each of the (distinct, non-empty) words."""
        sizes = pc.utf8_length(words).to_numpy()
        characters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        alone = (sizes > LONG_WORD) | (np.minimum.reduceat(self.single[characters], starts) < 0)
        together = np.flatnonzero(~alone)
        together = together[np.argsort(-sizes[together], kind="stable")]
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes[together]) // _CHARACTERS_AT_ONCE)) + 1
        order, parts = [], []
        for some in np.split(together, cuts):
            if len(some):
                order.append(some)
                parts.append(self._solve_together(characters, starts[some], sizes[some].astype(np.int64)))
        for k in np.flatnonzero(alone):
            order.append([k])
            parts.append(self._solve_alone(words[int(k)].as_py()))
        ids, counts, scores, losses = map(np.concatenate, zip(*parts))
        back = np.argsort(np.concatenate(order))
        return Solved(ids, (np.cumsum(counts) - counts)[back], counts[back], scores[back], losses[back])

    def _solve_together(self, characters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids, their count, score and loss to the next best, of words sorted from long to short.

        Column k holds the k-th character of all words that have one; those are the first
        words, so a word has the same row in each column.
        """
        rows = np.arange(len(sizes))
        alive = np.searchsorted(-sizes, -np.arange(sizes[0]))
        offsets = np.concatenate([[0], np.cumsum(alive)])
        column = np.repeat(np.arange(sizes[0]), alive)
        row = np.arange(offsets[-1]) - offsets[column]
        grid = characters[starts[row] + column]

        # All pieces by length, as the places where they end and their ids.
        at, state = np.arange(offsets[-1]), self.single[grid]
        matches = [(at, self.piece_of_end[state])]
        for size in range(2, self.longest + 1):
            inside = column[at] >= size - 1
            at, state = at[inside], state[inside].astype(np.int64)
            before = grid[offsets[column[at] - size + 1] + row[at]]
            state = pc.index_in(pa.array(state << _CHARACTER_BITS | before), value_set=self.steps).fill_null(-1).to_numpy()
            at, state = at[state >= 0], state[state >= 0]
            piece = self.piece_of_end[state]
            matches.append((at[piece >= 0], piece[piece >= 0]))
        bounds = [np.searchsorted(ends, offsets) for ends, _ in matches]

        # Scores after 0, 1, 2... characters of each word.
        places = np.concatenate([[0], len(sizes) + offsets])
        best, second = np.zeros(places[-1]), np.full(places[-1], -np.inf)
        chosen, chosen_size = matches[0][1].copy(), np.ones(offsets[-1], np.int64)
        for k, count in enumerate(alive):
            here = slice(places[k + 1], places[k + 1] + count)
            score = self.scores[chosen[offsets[k] : offsets[k + 1]]]
            best[here] = best[places[k] : places[k] + count] + score
            second[here] = second[places[k] : places[k] + count] + score
            for size in range(2, min(k + 1, self.longest) + 1):
                some = slice(bounds[size - 1][k], bounds[size - 1][k + 1])
                if some.start == some.stop:
                    continue
                ends, pieces = matches[size - 1][0][some], matches[size - 1][1][some]
                score = self.scores[pieces]
                came = places[k + 1 - size] + ends - offsets[k]
                to = len(sizes) + ends
                total, old = best[came] + score, best[to]
                second[to] = np.maximum(np.maximum(second[to], second[came] + score), np.minimum(total, old))
                better = total > old
                best[to[better]] = total[better]
                chosen[ends[better]] = pieces[better]
                chosen_size[ends[better]] = size

        path, left, counts = [], sizes.copy(), np.zeros(len(sizes), np.int64)
        active = rows
        while len(active):
            ends = offsets[left[active] - 1] + active
            path.append((active, chosen[ends]))
            counts[active] += 1
            left[active] -= chosen_size[ends]
            active = active[left[active] > 0]
        ids, last = np.empty(counts.sum(), np.int32), np.cumsum(counts) - 1
        for step, (active, pieces) in enumerate(path):
            ids[last[active] - step] = pieces
        final = places[sizes] + rows
        return ids, counts, best[final], best[final] - second[final]

    def _solve_alone(self, word: str) -> tuple[list, ...]:
        """The same for one word of any length and any characters."""
        best, second, back = [0.0], [-np.inf], [(0, ())]
        for end in range(1, len(word) + 1):
            first, next_best, chosen = -np.inf, -np.inf, (0, ())
            for start, score, ids in self._arriving(word, end):
                total = best[start] + score
                next_best = max(next_best, second[start] + score, min(total, first))
                if total > first:
                    first, chosen = total, (start, ids)
            best.append(first)
            second.append(next_best)
            back.append(chosen)
        at, ids = len(word), []
        while at:
            at, piece = back[at]
            ids.extend(reversed(piece))
        return ids[::-1], [len(ids)], [best[-1]], [best[-1] - second[-1]]

    def segmentations(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best (score, ids) of a word."""
        arriving, before = [[]], [0.0]
        for end in range(1, len(word) + 1):
            arriving.append(self._arriving(word, end))
            before.append(max(before[start] + score for start, score, _ in arriving[-1]))
        queue, found, pushed = [(-before[-1], 0, len(word), 0.0, ())], [], 0
        while queue and len(found) < n:
            total, _, at, behind, path = heapq.heappop(queue)
            if not at:
                ids: list[int] = []
                while path:
                    piece, path = path
                    ids.extend(piece)
                found.append((-total, ids))
                continue
            for start, score, piece in arriving[at]:
                pushed -= 1  # of equal scores the longest path goes on, so ties do not multiply
                heapq.heappush(queue, (-round(before[start] + score + behind, 6), pushed, start, score + behind, (piece, path)))
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space put before it."""
        return self.spell(ids)[1:].decode("utf-8", "replace")

    def spell(self, ids: np.ndarray) -> bytes:
        """The bytes that the pieces stand for."""
        parts = []
        for at in range(0, len(ids), _IDS_AT_ONCE):
            some = ids[at : at + _IDS_AT_ONCE]
            sizes = self.sizes[some]
            ends = np.cumsum(sizes)
            parts.append(self.flat[np.repeat(self.places[some] - ends + sizes, sizes) + np.arange(ends[-1])].tobytes())
        return b"".join(parts)


def _alternatives(segmentations: Callable, losses: np.ndarray, sizes: np.ndarray, score: float, n: int) -> list[dict]:
    """The ``n - 1`` best texts after the first, as their score and changes to the best one.

    ``segmentations(k)`` gives the n best ones of the k-th word.
    """
    nearest = np.argpartition(losses, n - 2)[: n - 1].tolist() if len(losses) >= n else range(len(losses))
    best: list[tuple[float, list[tuple[int, int]]]] = [(0.0, [])]
    others = {}
    for k in sorted(nearest):
        others[k] = segmentations(k)
        more = [others[k][0][0] - value for value, _ in others[k]]
        best = heapq.nsmallest(n, [(loss + extra, changes + [(k, j)] if j else changes) for loss, changes in best for j, extra in enumerate(more)])
    edit = lambda k, j: {"at": int(sizes[:k].sum()), "drop": int(sizes[k]), "ids": others[k][j][1]}
    return [{"score": score - loss, "changes": [edit(*change) for change in changes]} for loss, changes in best[1:]]


def _spaced(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, each after a space, and where each begins; null has none."""
    spaced = pc.binary_join_element_wise("", texts, " ").fill_null("")
    offsets = np.frombuffer(spaced.buffers()[1], np.int32)[: len(spaced) + 1]
    return np.frombuffer(spaced.buffers()[2] or b"", np.uint8)[: offsets[-1]], offsets


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """The words of all texts in a row, and where those of each text begin and end.

    A word is a run of other characters with the spaces before it, spaces alone, or a line break.
    """
    space, line = data == ord(" "), data == ord("\n")
    begins = line.copy()
    begins[1:] |= line[:-1] | (space[1:] & ~space[:-1])
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.append(np.flatnonzero(begins), len(data)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    first, last = np.searchsorted(starts, offsets[:-1]), np.searchsorted(starts, offsets[1:])
    return words.dictionary_encode(), first, np.where(np.diff(offsets) == 1, first, last)  # an empty text has no words


def _joined(flat: np.ndarray, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ids of some words in a row."""
    upto = np.cumsum(counts)
    return flat[np.repeat(places - upto + counts, counts) + np.arange(upto[-1])]


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([_NO_IDS, *parts]), pa.int32()))


def _encode(model: PieceModel, texts: pa.Array, n: int) -> pa.StructArray:
    data, offsets = _spaced(texts)
    words, first, last = _words(data, offsets)
    ids, likeliest, scores, restored, alternatives = [], [], [], [], []
    rows = words.indices.to_numpy()
    own = model.own_ids(words.dictionary.to_pylist())
    own_counts = np.array([len(some) for some in own], np.int64)
    own_places, flat = np.cumsum(own_counts) - own_counts, np.array([i for some in own for i in some], np.int32)
    solved = model.solve(words.dictionary) if n and len(rows) else None
    segmentations = cache(lambda row: model.segmentations(words.dictionary[row].as_py(), n))
    for start, end, begin, stop in zip(first, last, offsets[:-1], offsets[1:]):
        some = rows[start:end]
        ids.append(_joined(flat, own_places[some], own_counts[some]) if len(some) else _NO_IDS)
        restored.append(start == end or model.spell(ids[-1]) == data[begin:stop].tobytes())
        if start == end or not n:
            likeliest.append(_NO_IDS)
            scores.append(0.0 if n else None)
            alternatives.append([])
            continue
        counts = solved.counts[some]
        likeliest.append(_joined(solved.ids, solved.places[some], counts))
        scores.append(float(solved.scores[some].sum()))
        alternatives.append(_alternatives(lambda k: segmentations(int(some[k])), solved.losses[some], counts, scores[-1], n) if n > 1 else [])
    columns = {"ids": _lists(ids), "restored": pa.array(restored, pa.bool_()), "likeliest": _lists(likeliest), "score": pa.array(scores, pa.float64()), "alternatives": pa.array(alternatives, _ALTERNATIVES)}
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _encoder(shared, n: int, bytes_at_once: int = BYTES_AT_ONCE) -> Callable[[pa.Array], pa.Array]:
    def encode(texts: pa.Array) -> pa.Array:
        upto = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(upto // bytes_at_once)) + 1).tolist(), len(texts)]
        encoded = pa.concat_arrays([_encode(shared.value, texts[start:end], n) for start, end in zip(cuts, cuts[1:])])
        release_memory()
        return encoded

    return encode


def _decoder(shared) -> Callable[[pa.Array], pa.Array]:
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in lists], pa.string())

    return decode


def share_model(spark: SparkSession, path: str, corpus: DataFrame | None = None):
    """Read the model file at ``path`` here and send it to the executors (about 2 MB).

    ``corpus`` gives a model without piece probabilities those of its pieces in column ``text``.
    """
    ship_package(spark)
    with open(path, "rb") as file:
        data = file.read()
    model = spark.sparkContext.broadcast(PieceModel(data))
    if corpus is None:
        return model

    def count(batches):
        total = np.zeros(len(model.value.scores), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                spaced, offsets = _spaced(batch.column(0)[at : at + _TEXTS_AT_ONCE])
                words, _, _ = _words(spaced, offsets)
                times = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                own = model.value.own_ids(words.dictionary.to_pylist())
                np.add.at(total, np.array([i for ids in own for i in ids], np.int64), np.repeat(times, [len(ids) for ids in own]))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"piece": used, "n": total[used]})

    counts = np.zeros(len(model.value.scores), np.int64)
    for row in map_batches(corpus.select("text"), count, "piece bigint, n bigint").groupBy("piece").agg(F.sum("n").alias("n")).collect():  # one row per piece
        counts[row.piece] = row.n
    return spark.sparkContext.broadcast(PieceModel(data, counts))


def encode_texts(documents: DataFrame, model, n: int = 0, bytes_at_once: int = BYTES_AT_ONCE) -> DataFrame:
    """Add ids, restored, likeliest, score and alternatives to every row of ``documents``.

    ids are the model's own for ``text``; restored tells whether decoding them gives the text
    back.  likeliest holds the ids of the most probable segmentation, score its log-probability and
    alternatives the ``n - 1`` next best, each as its score and changes to likeliest: at
    place ``at``, ``drop`` ids give way to others.  With ``n`` 0 these stay empty.  Null and empty
    texts have no ids.  ``model`` comes from ``share_model``.  Existing columns with these
    names are replaced.  ``bytes_at_once`` changes time and memory only.
    """
    encode = F.arrow_udf(_encoder(model, n, bytes_at_once), ENCODED)
    return documents.withColumn("_encoded", encode("text")).withColumns({c: F.col(f"_encoded.{c}") for c in ("ids", "restored", "likeliest", "score", "alternatives")}).drop("_encoded")


def decode_ids(documents: DataFrame, model, column: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of the piece ids in ``column``; null ids give null, none give an empty text."""
    return documents.withColumn("decoded", F.arrow_udf(_decoder(model), "string")(column))
