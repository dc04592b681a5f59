"""The text and vector operators against brute force on small invented rows.

All texts, chat turns and notices here are made up for the tests, odd ones
(nulls, empty and repeated rows, clashing column names) included.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martlet.llm import (chat, exact_search, language_model, line_dedup, multi_index,
                         near_duplicates, notices, packing, subwords, toxicity)
from martlet.llm.words import shingles, word_hashes

TOKENS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, score string, line long"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    plain = [" ".join(rng.choice(words) for _ in range(rng.randint(6, 90))) for _ in range(60)]
    near = []
    for text in plain[:20]:
        parts = text.split()
        parts[len(parts) // 2] = "changed"
        near.append(" ".join(parts))
    return [*plain, *near, plain[0], plain[0].upper(), "", None, "one two", "ONE  two", "é ü x", " \n "]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, "own", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered_words(text):
    return (text or "").encode().lower().split()


def test_near_duplicates_equal_brute_force(documents, empty, texts):
    sets = []
    for text in texts:
        words = lowered_words(text)
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    rows = near_duplicates.near_duplicate_groups(documents).collect()
    assert len(rows) == len(texts) + 2
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id is not None} == {
        i: (len(sets[i]), component[i]) for i in range(len(texts))}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_texts_under_one_id_are_grouped_apart(spark, texts):
    rows = [(3, texts[0]), (5, texts[60]), (5, texts[1]), (8, texts[2])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(frame).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == [
        (3, 3, True), (5, 3, False), (5, 5, True), (8, 8, True)]


def test_one_row_of_each_group_stays(spark, texts):
    rows = [(3, texts[0]), (3, texts[0]), (None, texts[0]), (5, texts[60]), (5, texts[1]),
            (None, texts[2]), (None, texts[2]), (7, ""), (7, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, frame, "")
    assert Counter(map(tuple, kept.collect())) == Counter(
        [(3, texts[0]), (5, texts[1]), (None, texts[2]), (7, ""), (7, None)])


def test_long_lists_are_compared_in_blocks(documents, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.near_duplicate_groups(documents).collect()}
    monkeypatch.setattr(near_duplicates, "LIST_BLOCK", 1)
    monkeypatch.setattr(near_duplicates, "SET_BLOCK", 50)
    assert {tuple(r) for r in near_duplicates.near_duplicate_groups(documents).collect()} == whole


def test_edit_distance_equals_the_plain_table():
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, before = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        return row[-1]

    rng = random.Random(3)
    for _ in range(2000):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randint(0, 8))) for _ in "ab")
        for limit in (0, 1, 2, 3):
            assert line_dedup.edit_distance(a, b, limit) == min(plain(a, b), limit + 1)
            codes, lengths = line_dedup.padded([a, "other", b], limit)
            assert line_dedup.any_within(2, np.array([0]), codes, lengths, limit) == (plain(a, b) <= limit)


def test_lines_within_two_edits_are_found_and_removed(spark, empty):
    rng = random.Random(5)
    lines = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randint(25, 60))) for _ in range(40)]
    changed = [line[:9] + "Z" + line[10:20] + line[21:] for line in lines[:15]]
    rows = [(i, f"{line}\nshort", "own", 1) for i, line in enumerate([*lines, *changed, lines[0]])]
    rows += [(90, f"{lines[1]}\nnew line that nothing repeats\n{lines[1]}", None, None),
             (91, None, None, None), (92, "", None, None), (None, lines[2], None, None)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    firsts = (line_dedup.line_occurrences(frame, 20, "doc_id", "text")
              .groupBy("line").agg(F.min("doc_id").alias("first")))
    assert line_dedup.varied_lines(frame, firsts).count() == 15
    result = line_dedup.dedupe_lines(frame)
    assert result.columns == frame.columns
    kept = {r.doc_id: r.text for r in result.collect()}
    assert len(kept) == len(rows)
    assert kept[0] == f"{lines[0]}\nshort"
    assert all(kept[i] == line for i, line in enumerate(lines) if i)
    assert all(kept[i] == "" for i in range(40, 56))
    assert kept[90] == "new line that nothing repeats" and kept[91] is None and kept[None] == lines[2]
    assert line_dedup.dedupe_lines(empty).count() == 0


def like_a_kept_line(lines):
    """Positions of the lines within two edits of an earlier one that stays."""
    kept, gone = [], set()
    for i, line in enumerate(lines):
        if any(line_dedup.edit_distance(line, other, 2) <= 2 for other in kept):
            gone.add(i)
        else:
            kept.append(line)
    return gone


def test_shingle_sets_of_many_texts_equal_those_of_single_ones():
    # Made up for the test: missing, empty, short and repetitive texts between longer ones.
    texts = ["one two three four five six", None, "", "  ", "a", "a b", "one two three four five", "x " * 40, "End of it"]
    got = list(near_duplicates.shingle_sets(pa.array(texts), 5))
    assert len(got) == len(texts)
    for text, values in zip(texts, got):
        words, _ = word_hashes(np.array([0, len(text or "")]), np.frombuffer((text or "").encode(), np.uint8))
        assert values.tolist() == sorted(set(shingles(words, 5).tolist()))


def test_pairs_are_estimated_only_in_the_list_of_their_smallest_shared_hash(monkeypatch):
    sketch = list(range(10, 22))
    table = pa.table({"n_shingles": [12, 12], "sketch": [sketch, sketch], "block": [0, 0], "low": [0, 0], "high": [0, 0]})
    compared = []
    count = near_duplicates.shared_counts
    monkeypatch.setattr(near_duplicates, "shared_counts", lambda *args: compared.append(len(args[1])) or count(*args))
    assert near_duplicates._may_match(table, 10, 0.75).tolist() == [True, True]
    assert near_duplicates._may_match(table, 13, 0.75).tolist() == [False, False]
    assert compared == [24, 6]  # all hashes in the first list, only the smaller ones in the other


def test_chains_of_near_lines_keep_what_resembles_no_kept_line(spark):
    line, lines = "a line that changes two letters at a time", []
    for i in range(9):
        lines.append(line)
        line = line[:4 * i] + "ZZ" + line[4 * i + 2:]
    frame = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(3)
    kept = {row.doc_id for row in line_dedup.dedupe_lines(frame).where("text != ''").collect()}
    assert kept == set(range(9)) - like_a_kept_line(lines) == {0, 2, 4, 6, 8}


def test_large_family_of_lines_is_compared_across_blocks(spark):
    rng = random.Random(11)
    base = "every line of this family says nearly the same thing"
    lines = []
    while len(lines) < 150:
        line = list(base)
        for _ in range(rng.randint(0, 3)):
            line[rng.randrange(len(line))] = rng.choice("xyz")
        if "".join(line) not in lines:
            lines.append("".join(line))
    frame = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(3)
    expected = like_a_kept_line(lines)
    assert len(expected) < 149
    firsts = (line_dedup.line_occurrences(frame, 20, "doc_id", "text")
              .groupBy("line").agg(F.min("doc_id").alias("first")))
    for block in (7, 2000):
        found = line_dedup.varied_lines(frame, firsts, block=block).join(firsts, "line")
        assert {row["first"] for row in found.collect()} == expected


def test_short_lines_go_only_if_equal(spark):
    rows = [(1, "Of.\n\nOf.\nOn.\n\nx"), (2, "x\r\n\r\nOf.\n\r\nIf."), (3, "Of."), (None, "Of.\nOf.")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    kept = {r.doc_id: r.text for r in line_dedup.dedupe_lines(frame).collect()}
    assert kept == {1: "Of.\n\nOn.\n\nx", 2: "x\r\n\r\n\r\nIf.", 3: "", None: "Of.\nOf."}


def test_near_lines_count_characters_not_bytes(spark):
    rng = random.Random(13)
    lines = ["un \u00e9l\u00e8ve attentif lit cette phrase", "un eleve attentif lit cette phrase",
             "both lines agree up to one long dash \u2014", "both lines agree up to one long dash "]
    for _ in range(40):
        base = [rng.choice("ab\u00e9\u00e8\u00fc\u6f22\u5b57\u2014\U0001f600 ") for _ in range(rng.randint(20, 40))]
        lines.append("".join(base))
        for _ in range(3):
            line = list(base)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(line))
                line[at:at + rng.randint(0, 1)] = rng.choice(["", "e", "\u00e9", "\u6f22"])
            lines.append("".join(line))
    lines = list(dict.fromkeys(lines))
    frame = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(3)
    expected = like_a_kept_line(lines)
    assert {1, 3} < expected
    firsts = (line_dedup.line_occurrences(frame, 20, "doc_id", "text")
              .groupBy("line").agg(F.min("doc_id").alias("first")))
    found = line_dedup.varied_lines(frame, firsts).join(firsts, "line")
    assert {row["first"] for row in found.collect()} == expected


def test_packing_places_every_token_once(documents, empty, texts):
    pieces = packing.token_pieces(documents.where("doc_id > 0"), TOKENS, 64).cache()
    measured = pieces.select("doc_id", "piece", (F.octet_length("ids") / 4).cast("long").alias("length"))
    places = packing.place_pieces(measured, 64)
    rows = sorted((r.sequence_id, r.offset, r.length) for r in places.collect())
    filled = Counter()
    for sequence, offset, length in rows:
        assert offset == filled[sequence]
        filled[sequence] += length
    assert max(filled.values()) <= 64
    gaps = []  # first fit, largest first
    for length in sorted((length for _, _, length in rows), reverse=True):
        at = next((i for i, gap in enumerate(gaps) if gap >= length), len(gaps))
        gaps[at:at + 1] = [(gaps[at] if at < len(gaps) else 64) - length]
    assert len(filled) <= len(gaps)
    assert sum(len(r.ids) for r in packing.packed_sequences(pieces, places).collect()) == 4 * sum(filled.values())
    assert packing.pack_documents(empty, TOKENS).count() == 0


def test_word_tokens_equal_the_tokenizer(texts):
    from tokenizers import Tokenizer

    from martlet.llm.tokens import WordTokens

    plain, mine = Tokenizer.from_file(TOKENS), WordTokens(TOKENS)
    for text in [*filter(None, texts), "It's 12,000. É, İ, ΑΣ. <|endoftext|> <|ENDOFTEXT|>"]:
        assert np.frombuffer(mine.encode(text.encode()), "<u4").tolist() == \
            plain.encode(text, add_special_tokens=False).ids


def test_pieces_equal_the_library_and_decode(documents, empty, texts):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = subwords.decode_texts(subwords.encode_texts(documents, PIECES), PIECES).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = "no id here" if r.doc_id is None else texts[r.doc_id] or ""
        assert list(r.ids) == library.encode(text) and r.decoded == text
    assert subwords.encode_texts(empty, PIECES).count() == 0


def test_new_words_of_known_pieces_need_no_search(monkeypatch):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    model = subwords.PieceModel(PIECES)
    known = ["▁international", "▁nation", "▁▁é\U0001d4b3x"]
    assert [np.frombuffer(ids, "<i4").tolist() for ids in model.encode_words(known)] == [
        library.encode(word[1:]) for word in known]
    # Every letter follows an end of a prefix that was seen, and every two pieces have met.
    for search in ("endings", "fits"):
        monkeypatch.setattr(model, search, None)
    assert list(model.encode_words(["▁inter", "▁internation"])) == [
        np.array(library.encode(word), "<i4").tobytes() for word in ("inter", "internation")]


def test_notices_exact_and_misspelt(spark, empty):
    cases = ["Released under the MIT license.", "released undr the mit license", "cc-by-nc 4.0, cc by nc",
             "the gnu generel public licence", "under the mpl license", "", None,
             "Licensed under the Apache License, Version 2.0"]
    frame = spark.createDataFrame([(i, text, None, None) for i, text in enumerate(cases)], SCHEMA)
    rows = {r.doc_id: r for r in notices.notice_report(notices.find_notices(frame)).collect()}
    assert [rows[i].base_labels for i in range(8)] == ["mit", "", "cc-by-nc", "", "", "", "", "apache-2"]
    assert [rows[i].labels for i in range(8)] == ["mit", "mit", "cc-by-nc", "gpl", "", "", "", "apache,apache-2"]
    assert (rows[2].n_base, rows[2].first_word, rows[2].last_word, rows[2].n_words) == (2, 0, 5, 8)
    assert rows[0].score == 1 and 0.9 < rows[1].score < 1 and rows[5].score == 0
    assert notices.find_notices(empty).count() == 0


def test_misspelt_notice_before_a_better_one_is_found():
    finder = notices.NoticeFinder([notices.Notice("mit", "under the mit license", 1)])
    text = b"undr the mit license or under the mit license or under the mit licence"
    assert [place[1:4] for place in finder.find(notices.words_of(text))] == [(0, 4, 1), (5, 4, 0), (10, 4, 1)]


def test_misspelt_apache_heading_keeps_its_version(spark):
    cases = {"Apache Licence, Version 2.0": "apache-2", "apache license, version 2": "apache-2",
             "Apache Licence, Version 1.1": "", "Apache License, Version 1.2": "", "Apache License, Version 20": ""}
    frame = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    rows = notices.notice_report(notices.find_notices(frame)).collect()
    assert {r.doc_id: r.labels for r in rows} == dict(enumerate(cases.values()))


def test_chat_keeps_only_maximal_conversations(spark):
    turns = [(1, 0, "user", "hi"), (1, 1, "bot", "hello"), (2, 0, "user", "hi"),
             (3, 0, "user", "hi"), (3, 1, "bot", "hello"), (3, 2, "user", "bye <|bot|>"), (3, 2, "user", "bye <|bot|>"),
             (4, 0, "user", "hi"), (4, 1, "bot", "hello"), (4, 2, "user", "bye <|bot|>"), (5, 0, None, None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat.render_conversations(frame).collect()}
    assert set(rows) == {3, 5} and rows[3].n_turns == 3
    assert rows[3].text == "<|user|>\nhi\n<|bot|>\nhello\n<|user|>\nbye < |bot|>\n"
    assert chat.render_conversations(frame.limit(0)).count() == 0


def test_vector_searches_against_brute_force(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(900, 8)).round(2)
    values[100:300] = values[100]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(1000, None), (1001, [None] * 8), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    whole = np.floor(256 * values)
    exact = exact_search.exact_top_k(frame, F.col("vec_id") % 50 == 0, 5).collect()
    want = {}
    for query in range(0, 900, 50):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:5]
        want.update({(query, rank): (i, scores[i]) for rank, i in enumerate(order, 1)})
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in exact} == want
    near = multi_index.approximate_top_k(frame, F.col("vec_id") % 20 == 0, 20).collect()
    hits = 0
    for query in range(0, 900, 20):
        scores = values @ values[query]
        scores[query] = -np.inf
        kth = np.sort(scores)[-20]
        hits += sum(r.score >= kth - 1e-9 for r in near if r.query_id == query)
    assert hits >= 0.9 * len(near) and len(near) == 45 * 20
    for search in (exact_search.exact_top_k, multi_index.approximate_top_k):
        assert search(frame.limit(0), F.col("vec_id") % 20 == 0, 3).count() == 0


def test_large_components_and_repeated_rows(spark):
    rng = np.random.default_rng(3)
    for scale in (3e3, 3e5):
        values = rng.normal(size=(300, 8)) * scale
        rows = [(i, [float(x) for x in row], "own") for i, row in enumerate(values)]
        odd = [rows[0], rows[50], rows[7], (900, [1.0, 2.0], "short"), (901, None, "none"), (None, rows[1][1], "no id")]
        frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, score string")
        whole = [[int(x) for x in row] for row in np.floor(values * 256)]
        want = set()
        for query in range(0, 300, 50):
            scores = {i: sum(a * b for a, b in zip(whole[query], row)) for i, row in enumerate(whole) if i != query}
            order = sorted(scores, key=lambda i: (-scores[i], i))[:5]
            want |= {(query, rank, i, scores[i]) for rank, i in enumerate(order, 1)}
        assert {tuple(r) for r in exact_search.exact_top_k(frame, F.col("vec_id") % 50 == 0, 5).collect()} == want
    near = multi_index.approximate_top_k(frame, F.col("vec_id") % 50 == 0, 5).collect()
    assert len({(r.query_id, r.vec_id) for r in near}) == len(near) == 30


def test_a_word_of_many_letters_becomes_pieces(spark):
    text = "made up " + "abcdefgh" * 25_000
    rows = subwords.decode_texts(subwords.encode_texts(
        spark.createDataFrame([(1, text)], "doc_id long, text string"), PIECES), PIECES).collect()
    assert rows[0].decoded == text


def test_language_model_base_counts_and_gain(documents, empty, texts):
    trains = F.col("doc_id") % 7 != 2
    rows = language_model.score_texts(documents, trains).collect()
    counts = Counter()
    for i, text in [*enumerate(texts), (0, texts[0])]:
        if i % 7 != 2:
            counts.update([*lowered_words(text), "end"])
    total, known = sum(counts.values()), len(counts)
    for r in rows:
        if r.doc_id is not None:
            tokens = [*lowered_words(texts[r.doc_id]), "end"]
            base = sum(np.log10((counts[t] + 1) / (total + known + 1)) for t in tokens)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (
                len(tokens), sum(t in counts for t in tokens), total)
            assert r.base_score == pytest.approx(base)
    assert len(rows) == len(texts) + 2 and sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert language_model.score_texts(empty, trains).count() == 0


def test_toxicity_finds_unseen_misspellings(spark, empty):
    rng = random.Random(2)
    words = ["".join(rng.choice("aeinorst") for _ in range(5)) for _ in range(300)]
    text = lambda *more: " ".join([*(rng.choice(words) for _ in range(30)), *more])
    rows = [(i, text("blorgified" if i % 2 else rng.choice(words)), i % 2) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(frame.drop("toxic"), frame.drop("text"))
    clean = text()
    asked = spark.createDataFrame([(0, text("blorgifid")), (1, clean), (2, ""), (3, None), (4, clean)],
                                  "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(asked, model).collect()}
    assert got[0] > 0.5 > got[1] == got[4] and got[2] == got[3] == pytest.approx(0.5, abs=0.01)
    assert toxicity.score_toxicity(empty, toxicity.train_toxicity(empty, frame.limit(0))).count() == 0


def test_toxicity_reads_documents_in_many_tasks(spark, tmp_path):
    folder = str(tmp_path)

    def note_task(batches):
        from pyspark import TaskContext

        open(os.path.join(folder, str(TaskContext.get().taskAttemptId())), "w").close()
        yield from batches

    frame = spark.range(40).selectExpr("id AS doc_id", "concat('word', id) AS text", "int(id % 2) AS toxic")
    read = frame.select("doc_id", "text").repartition(4).mapInArrow(note_task, "doc_id long, text string")
    toxicity.train_toxicity(read, frame.select("doc_id", "toxic"))
    assert len(os.listdir(folder)) >= 4
