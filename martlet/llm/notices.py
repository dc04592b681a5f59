"""Finding short license notices in texts, misspelt ones included.

Texts are compared as words: A-Z lower-cased, white space and ASCII
punctuation between words ignored. A notice written with up to ``errors``
edits still holds one of ``errors + 1`` parts of the phrase unchanged. Those
parts are searched exactly; only around a hit does a bounded-error match run,
which confirms the notice and reports its words and edits.

Null texts are empty and hold no notice. Repeated rows are scanned alike, an
empty table gives an empty result, and further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Notice:
    label: str
    phrase: str
    errors: int = 0
    # A word after the phrase that must stand exactly, such as a version. The
    # phrase then takes no digits as misspellings.
    exactly: str = ""


# Phrases that must stand exactly.
EXACT_NOTICES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)

# Phrases in which misspellings are allowed. Names of licenses differ from one
# another by more edits than each phrase allows.
FUZZY_NOTICES = (
    Notice("mit", "under the mit license", 1),
    Notice("bsd", "under the bsd license", 1),
    Notice("apache", "under the apache license", 2),
    Notice("apache-2", "apache license version", 2, "2"),
    Notice("gpl", "gnu general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("cc-by", "creative commons attribution", 2),
)

_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Words of UTF-8 text: runs of ASCII letters, digits and any other characters."""
    return text.lower().translate(_WORD_BYTES).split()


def parts_of(phrase: str, count: int) -> list[bytes]:
    """``count`` parts of nearly equal length that make up the phrase."""
    cuts = [len(phrase) * i // count for i in range(count + 1)]
    return [phrase[a:b].encode() for a, b in zip(cuts[:-1], cuts[1:])]


def _places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def _matches(pattern: regex.Pattern, text: str, start: int, end: int) -> Iterator[regex.Match]:
    """The best match between two positions, and those before and after it."""
    waiting = [(start, end)]
    while waiting:
        start, end = waiting.pop()
        match = pattern.search(text, start, end)
        if match:
            yield match
            waiting += [(start, match.start()), (match.end(), end)]


def _pattern(notice: Notice) -> regex.Pattern:
    letters, ending = (":[^0-9]", f" {regex.escape(notice.exactly)}") if notice.exactly else ("", "")
    return regex.compile(
        rf"(?b)(?<=\s)(?:{regex.escape(notice.phrase)}){{e<={notice.errors}{letters}}}{ending}(?=\s)")


class NoticeFinder:
    """Finds notices in one text after another."""

    def __init__(self, notices: Sequence[Notice]):
        self._exact = [(n, f" {n.phrase} ".encode()) for n in notices if not n.errors]
        self._fuzzy = [(n, parts_of(n.phrase, n.errors + 1), _pattern(n)) for n in notices if n.errors]

    def find(self, words: list[bytes]) -> list[tuple[str, int, int, int, str]]:
        """(label, first word, words, edits, matched text) of every place, in order."""
        text = b" %b " % b" ".join(words)
        found = []
        for notice, phrase in self._exact:
            for at in _places(text, phrase):
                found.append((notice.label, text.count(b" ", 0, at), phrase.count(b" ") - 1, 0,
                              notice.phrase))
        for notice, parts, pattern in self._fuzzy:
            seen = set()
            reach = 4 * (len(notice.phrase) + notice.errors)
            for part in parts:
                for at in _places(text, part):
                    start = text.rfind(b" ", 0, max(1, at - reach))
                    start = max(start, 0)
                    end = text.find(b" ", at + len(part) + reach)
                    window = text[start:end + 1 if end >= 0 else len(text)].decode("utf-8", "replace")
                    for match in _matches(pattern, window, 0, len(window)):
                        first = text.count(b" ", 0, start) + window.count(" ", 0, match.start()) - 1
                        if first not in seen:
                            seen.add(first)
                            found.append((notice.label, first, match[0].count(" ") + 1,
                                          sum(match.fuzzy_counts), match[0]))
        return sorted(found, key=lambda place: (place[1], place[0]))


def find_notices(documents: DataFrame, notices: Sequence[Notice] = (*EXACT_NOTICES, *FUZZY_NOTICES),
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scans whole texts for notices.

    Returns per document doc_id, n_words and ``places``: label, first_word
    (from 0), words, errors, and the matched text as written in words.
    """
    place = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("words", pa.int64()),
                       ("errors", pa.int64()), ("exact", pa.bool_()), ("text", pa.string())])
    out = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("places", pa.list_(place))])
    notices = tuple(notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = NoticeFinder([n for n in notices if not n.errors])
        loose = NoticeFinder([n for n in notices if n.errors])
        for batch in batches:
            counts, places = [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                words = words_of(text) if text else []
                counts.append(len(words))
                places.append([dict(zip(("label", "first_word", "words", "errors", "text", "exact"),
                                        (*found, finder is exact)))
                               for finder in (exact, loose) for found in finder.find(words)]
                              if words else [])
            yield pa.record_batch([batch.column(0).cast(pa.int64()), pa.array(counts, pa.int64()),
                                   pa.array(places, out.field(2).type)], schema=out)

    schema = ("doc_id long, n_words long, places array<struct<label string, first_word long, "
              "words long, errors long, exact boolean, text string>>")
    return documents.select(F.col(id_column).cast("long"), text_column).mapInArrow(run, schema)


def notice_report(found: DataFrame) -> DataFrame:
    """One line per document: where exact notices stand, all labels, and the best match.

    ``score`` is the largest share of a notice's characters that needed no
    edit; 0 without a notice, 1 for an exact one.
    """
    exact = F.filter("places", lambda p: p["exact"])
    labels = lambda places: F.array_join(
        F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    shares = F.transform("places", lambda p: F.greatest(
        F.lit(0.0), 1 - p["errors"] / F.greatest(F.length(p["text"]), F.lit(1))))
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda p: p["first_word"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda p: p["first_word"])).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(shares), F.lit(0.0)).alias("score"))
