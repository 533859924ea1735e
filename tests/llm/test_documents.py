"""Corpus operators against plain versions of what they compute, on rows made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import drop_near_duplicates
from veracity.llm.edit_fingerprints import edited_fingerprints
from veracity.llm.near_duplicates import near_duplicates, shingle_set
from veracity.llm.packing import WordTokens, pack_sequences, token_pieces
from veracity.llm.quality_classifier import fit_quality_classifier, score_quality
from veracity.llm.quality_rules import apply_quality_rules, fit_trees
from veracity.llm.repeated_passages import remove_repeats
from veracity.llm.secrets import find_secrets, fit_string_models, labelled_strings, mask_secrets

SCHEMA = "doc_id long, text string, band string, start int"  # the last two clash with working names


def made_up_texts(seed: int = 3) -> dict[int, str | None]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefgäßéñ") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    base = [rng.choice(words) for _ in range(160)]
    passage = " ".join(rng.choice(words) for _ in range(60))
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "ONE", 5: "two words", 6: "ab " * 900}
    for i in range(10, 60):
        kind, own = i % 5, [rng.choice(words) for _ in range(rng.randint(5, 200))]
        if kind == 0:  # near copies
            own = [rng.choice(words) if rng.random() < 0.03 else w for w in base]
        if kind == 1:
            own.insert(len(own) // 2, passage)
        texts[i] = " ".join(own)
    return texts | {90: texts[12], 91: texts[12], 92: " ".join(words * 30)}


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 7) for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("crowd", [1, 2000])
def test_repeated_passages_match_brute_force(docs, texts, crowd):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(t[k:k + 200] for t in data.values() for k in range(len(t) - 199))
    for row in remove_repeats(docs, crowd=crowd).collect():
        text = data[row.doc_id]
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                gone[k:k + 200] = True
        assert bytes(row.kept) == bytes(b for b, g in zip(text, gone) if not g)
        assert (row.n_bytes, row.n_removed) == (len(text), int(gone.sum()))
        assert row.n_spans == sum(g and not before for g, before in zip(gone, [False, *gone]))


def test_whole_characters_stay(spark):
    common = "é" + "x" * 250
    docs = spark.createDataFrame([(1, "Ã" + common[1:] + "a"), (2, common + "b")], "doc_id long, text string")
    for row in remove_repeats(docs, whole_characters=True).collect():
        bytes(row.kept).decode()
        assert row.n_removed >= 250


@pytest.mark.parametrize("size, percent, block", [(3, 85, 200_000), (5, 80, 500)])
def test_near_duplicates_match_brute_force(docs, texts, size, percent, block):
    sets = {}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(size, len(found))
        sets[i] = {tuple(found[k:k + n]) for k in range(len(found) - n + 1)} if found else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    rows = near_duplicates(docs, size, percent, block_shingles=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_shingle_sets_keep_no_words_in_memory():
    text = [b"word%d" % i for i in range(100_000)]
    tracemalloc.start()
    try:
        assert len(shingle_set(text, 3)) == len(text) - 2
        assert tracemalloc.get_traced_memory()[0] < 1 << 20
    finally:
        tracemalloc.stop()


def test_common_words_get_the_tokenizers_ids_without_it():
    """Words made up for the test, of all that the fast way takes and some that it must leave."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokens = WordTokens(file.read())
    rng = random.Random(5)
    plain = {"".join(rng.choice("aeinrsthoÀÉéßüÿABZ0129.,!?|>%-_/") for _ in range(rng.randint(1, 20))) for _ in range(5000)}
    odd = {"it's", "<|endoftext|>", "İ", "e\u0301", "×", "÷2", "a\0b", "a\0", "ŉ", "漢字", "x" * 90}
    words = [w.encode() for w in plain | odd]
    fast = tokens.pairs.encode(words)
    assert {w.encode() for w in plain} == fast.keys()
    tokens.learn([words])
    for word in words:
        ids = tokens.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        assert tokens[word] == np.array(ids, "<u4").tobytes(), word


def test_packing_holds_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack_sequences(token_pieces(docs, path, capacity=256), capacity=256, slot_rows=5).collect()
    tokenizer, pieces = Tokenizer.from_file(path), {(r.doc_id, r.piece): r for r in rows}
    assert len(pieces) == len(rows)
    for doc_id, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        for k in range(0, len(ids), 256):
            row, own = pieces.pop((doc_id, k // 256)), ids[k:k + 256]
            assert (row.start, row.length, row.ids_crc32) == (k, len(own), zlib.crc32(own.tobytes()))
    assert not pieces
    ends = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 256
    first_fit: list[int] = []
    for length in sorted((r.length for r in rows), reverse=True):
        at = next((i for i, used in enumerate(first_fit) if used + length <= 256), len(first_fit))
        first_fit[at:at + 1] = [length + (first_fit[at] if at < len(first_fit) else 0)]
    assert len(ends) <= len(first_fit)


def test_secrets(spark):
    # All credentials here are made up for the test.
    random_key = "kJ8sLq2Zx9Vb7Nm4Wp3Rt6Yh"
    texts = ["", None, "é password: 'abcdefghijkl' and secret=short", "AKIA" + "B7" * 8, "f" * 16 + " " + "f" * 15,
             f"use {random_key} now", "internationalization_of_documents", 'TOKEN = "' + "0a" * 20 + '"']
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prose = spark.createDataFrame([(i, "ordinary words of several languages identify documents here " * 9)
                                   for i in range(40)], "doc_id long, text string")
    found = find_secrets(docs, fit_string_models(labelled_strings(prose)))
    rows = {r.doc_id: r for r in found.withColumn("masked", mask_secrets(found.text, found.secrets)).collect()}
    spans = {i: [(s.kind, s.start, s.end) for s in r.secrets] for i, r in rows.items()}
    assert spans == {0: [], 1: [], 2: [("assign", 2, 25)], 3: [("access", 0, 20)], 4: [("hex", 0, 16)],
                     5: [("random", 4, 28)], 6: [], 7: [("assign", 0, 49), ("hex", 9, 49)]}
    assert rows[2].masked == "é [secret]' and secret=short"
    assert rows[7].masked == '[secret]"'


def test_quality_models_learn_and_respect_directions(spark):
    rng = random.Random(5)
    good = [" ".join(rng.choice(["of", "the", "stone", "river", "walks", "old"]) + str(rng.randint(0, 99))
                     for _ in range(rng.randint(20, 90))) for _ in range(300)]
    texts = good[:150] + [t.replace(" ", "### ") for t in good[150:]]
    docs = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 300, 2)] + [(301, None)],
                                   "doc_id long, quality int")
    scored = score_quality(docs, fit_quality_classifier(docs, labels)).collect()
    assert all(r.predicted == int(r.doc_id < 150) for r in scored if r.doc_id < 300)
    assert len(scored) == 302 and all(0 <= r.score <= 1 for r in scored)
    x = np.random.default_rng(1).normal(size=(2000, 2))
    trees = fit_trees(x, (x[:, 0] + np.sin(3 * x[:, 1]) + np.sin(9 * x[:, 0]) > 0).astype(int), (1, 0))
    line = np.column_stack([np.linspace(-3, 3, 200), np.zeros(200)])
    assert (np.diff(trees.score(line)) >= -1e-12).all()
    rows = apply_quality_rules(docs.limit(0), fit_trees(np.zeros((0, 11)), np.zeros(0)))
    assert rows.count() == 0


def test_edited_texts_are_more_alike_than_others(docs, texts):
    order = sorted(texts)
    rows = {r.doc_id: r for r in edited_fingerprints(docs, 4).collect()}
    for i, following in zip(order, order[1:] + order[:1]):
        text, other = texts[i] or "", texts[following] or ""
        quarter = len(text) // 4
        assert rows[i].edited == text[:len(text) - quarter] + other[:quarter]
        assert 0 <= rows[i].near_next <= 1
    assert rows[90].fingerprint == rows[91].fingerprint == rows[12].fingerprint
    assert np.mean([r.near_edited for r in rows.values()]) > np.mean([r.near_next for r in rows.values()]) + 0.2


def test_fingerprints_count_repeats(spark):
    passage = " ".join(f"word{i * i}" for i in range(400)) + "\n"
    docs = spark.createDataFrame([(1, passage * 2), (2, passage * 100), (3, passage * 2)], "doc_id long, text string")
    rows = {r.doc_id: r for r in edited_fingerprints(docs, 1).collect()}
    assert rows[1].near_next < 0.2 and rows[2].near_next < 0.2
    assert rows[3].near_next == 1


def test_fingerprints_of_text_without_spaces(spark):
    rng = random.Random(5)
    text = "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(3000))
    docs = spark.createDataFrame([(1, text), (2, "中" + text), (3, None), (4, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in edited_fingerprints(docs, 1).collect()}
    assert rows[1].near_next > 0.9
    assert rows[3].fingerprint == rows[4].fingerprint == []


def test_documents_without_an_id_stay(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text), (2, text), (None, text), (None, None)], "doc_id long, text string")
    left = drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == [(0, ""), (0, text), (1, text)]


def test_empty_tables(no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert remove_repeats(no_docs).count() == 0
    assert near_duplicates(no_docs).count() == 0
    assert pack_sequences(token_pieces(no_docs, path)).count() == 0
    assert edited_fingerprints(no_docs, 3).count() == 0
    assert find_secrets(no_docs, fit_string_models(labelled_strings(no_docs))).count() == 0


def test_special_tokens_and_letters_that_gain_marks_keep_the_tokenizers_ids(spark):
    """Texts made up for the test: a special token's string, and a capital that becomes letter and mark."""
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["ends here<|endoftext|> or not", "İ! İstanbul, İİ?!", "<|startoftext|>"]
    tokenizer = Tokenizer.from_file(file)
    expected = [zlib.crc32(np.array(tokenizer.encode(t, add_special_tokens=False).ids + [1], "<u4").tobytes()) for t in texts]
    found = token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file).collect()
    assert [r.ids_crc32 for r in sorted(found)] == expected


def test_secrets_in_very_long_texts(spark):
    """Texts made up for the test: one unbroken random string, and very many keys."""
    rng = random.Random(2)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["%016x" % rng.getrandbits(64) for _ in range(20_000)]
    docs = spark.createDataFrame([(1, "".join(rng.choices(symbols, k=500_000))), (2, " é ".join(keys))], "doc_id long, text string")
    ordinary = spark.createDataFrame([(i, "readWholeTable parse_request_header ordinary identifiers") for i in range(50)], "doc_id long, text string")
    rows = {r.doc_id: r.secrets for r in find_secrets(docs, fit_string_models(labelled_strings(ordinary))).collect()}
    assert [(s.start, s.end, s.kind) for s in rows[1]] == [(0, 500_000, "random")]
    assert [(s.start, s.end, s.kind) for s in rows[2]] == [(19 * i, 19 * i + 16, "hex") for i in range(20_000)]
