"""SentencePiece encoding and decoding with shared prefixes.

A text is cut into marked words: a space becomes the mark ``▁``, which only
begins words, and a line break stands alone. Distinct words are sorted, which
lays them out as a trie in depth-first order. The forward pass over a word
keeps, for every prefix, the last piece of its best segmentation; the next
word reuses that state for the prefix it shares and goes on from there. Which
pieces end at a letter follows from that letter and the longest end of the
prefix before it that begins a piece, so this is worked out once for each such
end and not searched again in every word.

The models read here rank pieces by merge order, so the best segmentation is
the one that merging yields. It is built forward as well: the pieces before
the last one segment the shorter prefix, and two neighbours fit if merging
their joint text gives back just these two. Characters without a piece become
byte pieces. Ids equal those of the sentencepiece library.

Null texts are encoded as empty ones, to no ids. Repeated rows are encoded
alike, an empty table gives an empty result, further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.blocks import arrow_schema
from martlet.llm.words import text_slices

MARK = "▁"
# Words, piece pairs and ends of prefixes that a worker remembers. Beyond it the pairs
# and ends start anew, and of the words those used last stay.
REMEMBERED = 200_000


def cut_words(offsets: np.ndarray, data: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """The words of texts with the spaces before them, and the number of words before each text."""
    begins = np.zeros(len(data) + 1, bool)
    begins[:-1] = data == 10
    begins[1:] |= begins[:-1]
    space = data == 32
    begins[1:-1] |= space[1:] & ~space[:-1]
    begins[offsets] = True
    places = np.flatnonzero(begins)
    words = pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(data))
    return words, np.searchsorted(places, offsets)


def end_to_end(values: np.ndarray, bounds: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[bounds[i]:bounds[i + 1]]`` for all i in ``numbers``, joined, and where each begins and ends."""
    sizes = bounds[numbers + 1] - bounds[numbers]
    edges = np.concatenate([[0], np.cumsum(sizes)])
    places = np.repeat(bounds[numbers] - edges[:-1], sizes)
    places += np.arange(len(places))
    return values[places], edges


class PieceModel:
    """The pieces of a SentencePiece model of merge-ranked pieces with byte fallback."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
        names = [model.id_to_piece(i) for i in range(size)]
        self.ids = {names[i]: i for i in range(size) if not special[i] and not model.is_byte(i)}
        self.ranks = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.names = names
        self.lengths = list(map(len, names))
        self.packed = [i.to_bytes(4, "little") for i in range(size)]
        self.beginnings = {piece[:end] for piece in self.ids for end in range(len(piece) + 1)}
        texts = [b"" if special[i] else names[i].replace(MARK, " ").encode() for i in range(size)]
        for value, i in self.byte_ids.items():
            texts[i] = bytes([value])
        self.texts = np.frombuffer(b"".join(texts), np.uint8)
        self.text_bounds = np.cumsum([0, *map(len, texts)])
        self._merges: dict[int, list[tuple[float, str, str]]] = {}
        self._fits: dict[int, bool] = {}
        self._endings: dict[str, tuple[str, list[tuple[int, int]]]] = {}
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def merges(self, piece: int) -> list[tuple[float, str, str]]:
        """(rank of the next merge, first part, last part) at every step of merging a piece's letters.

        Joins the best-ranked neighbours until none form a piece; then the rank is minus infinity.
        """
        known = self._merges.get(piece)
        if known is None:
            parts, known = list(self.name(piece)), []
            while True:
                rank, at = max(((self.ranks.get(a + b, -np.inf), -i)
                                for i, (a, b) in enumerate(zip(parts[:-1], parts[1:]))), default=(-np.inf, 0))
                known.append((rank, parts[0], parts[-1]))
                if rank == -np.inf:
                    break
                parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
            if piece >= 0:
                self._merges[piece] = known
        return known

    def name(self, piece: int) -> str:
        """The text of a piece; a character without one counts as the negative of its code point, less one."""
        return self.names[piece] if piece >= 0 else chr(-piece - 1)

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the joint text of two pieces gives back just these two.

        Each side merges as it would alone, unless a merge across the border comes first.
        """
        if len(self._fits) > REMEMBERED:
            self._fits.clear()
        before, after = self.merges(left), self.merges(right)
        apart = before[-1][2] == self.name(left) and after[-1][1] == self.name(right)
        i = j = 0
        while apart:
            (left_rank, _, end), (right_rank, begin, _) = before[i], after[j]
            across = self.ranks.get(end + begin, -np.inf)
            # Of equal ranks the leftmost merge comes first.
            apart = across <= left_rank or across < right_rank
            if left_rank == right_rank == -np.inf:
                break
            if left_rank >= right_rank:
                i += 1
            else:
                j += 1
        self._fits[left * len(self.names) + right] = apart
        return apart

    def endings(self, text: str) -> tuple[str, list[tuple[int, int]]]:
        """The longest end of ``text`` that begins a piece, and the pieces it ends with.

        Pieces are pairs of length and id, longest first.
        """
        if len(self._endings) > REMEMBERED:
            self._endings.clear()
        ends = [text[start:] for start in range(len(text) + 1)]
        known = self._endings[text] = (next(end for end in ends if end in self.beginnings),
                                       [(len(end), self.ids[end]) for end in ends if end in self.ids])
        return known

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each of the sorted ``words`` as little-endian 32-bit integers."""
        before = ""
        # For every prefix, its longest end that begins a piece, and its last piece.
        open_, last = [""], [0]
        endings, fits, packed, size = self._endings, self._fits, self.packed, len(self.names)
        lengths = self.lengths
        for word in words:
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del open_[shared + 1:], last[shared + 1:]
            state, end = open_[shared], shared
            for letter in word[shared:]:
                end += 1
                text = state + letter
                state, pieces = endings.get(text) or self.endings(text)
                for length, piece in pieces:
                    if length == end:
                        break
                    left = last[end - length]
                    known = fits.get(left * size + piece)
                    if known or known is None and self.fits(left, piece):
                        break
                else:
                    piece = self.ids.get(letter, -ord(letter) - 1)
                open_.append(state)
                last.append(piece)
            before = word
            found, end = [], len(word)
            while end:
                piece = last[end]
                if piece >= 0:
                    found.append(packed[piece])
                    end -= lengths[piece]
                else:
                    found.extend(packed[self.byte_ids[b]] for b in reversed(chr(-piece - 1).encode("utf-8", "replace")))
                    end -= 1
            yield b"".join(found[::-1])

    def ids_of(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, which are remembered for later calls."""
        recent, older = self._recent, self._older
        missing = [word for word in words if word not in recent]
        recent.update((word, older[word]) for word in missing if word in older)
        new = sorted(word for word in missing if word not in older)
        recent.update(zip(new, self.encode_words([word.replace(" ", MARK) for word in new])))
        if len(recent) > REMEMBERED // 2:
            self._older, self._recent = recent, {}
        return [recent[word] for word in words]

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Ids of whole texts, some texts at a time."""
        marked = pc.binary_join_element_wise(" ", pc.replace_substring(texts, MARK, " "), "")
        for _, offsets, data in text_slices(pc.if_else(pc.equal(texts, ""), "", marked)):
            words, bounds = cut_words(offsets, data)
            words = words.dictionary_encode()
            ids = self.ids_of(words.dictionary.to_pylist())
            values, edges = end_to_end(np.frombuffer(b"".join(ids), "<i4"),
                                       np.cumsum([0, *(len(value) // 4 for value in ids)]), words.indices.to_numpy())
            yield pa.ListArray.from_arrays(pa.array(edges[bounds].astype(np.int32)), pa.array(values))

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; the mark before the first word is dropped."""
        return end_to_end(self.texts, self.text_bounds, ids)[0][1:].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=1)
def piece_model(model_file: str) -> PieceModel:
    """The model of a file; tasks that follow one another in a worker share it and its words."""
    return PieceModel(model_file)


def encode_texts(documents: DataFrame, model_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Encodes whole texts: doc_id and ``ids``."""
    schema = "doc_id long, ids array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                first = 0
                for ids in model.encode(part.column(1)):
                    yield pa.record_batch([part.column(0).slice(first, len(ids)), ids], schema=arrow_schema(schema))
                    first += len(ids)

    return documents.select(F.col(id_column).cast("long"), text_column).mapInArrow(run, schema)


def decode_texts(encoded: DataFrame, model_file: str, ids_column: str = "ids") -> DataFrame:
    """Adds ``decoded``, the text of each row's ids; null ids give null."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = piece_model(model_file)
        for batch in batches:
            yield pd.Series([None if ids is None else model.decode(np.asarray(ids)) for ids in batch],
                            dtype=object)

    return encoded.withColumn("decoded", decode(F.col(ids_column)))
