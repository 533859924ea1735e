"""Token alignment against whole-text encoding by both libraries and a plain walk over the bytes."""

import hashlib
import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from veracity.llm.token_alignment import align_tokens, byte_level_alphabet, last_of_group
from veracity.session import scratch_path

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Texts made up for the test, with odd white space, characters of several bytes and special tokens' strings.
TEXTS = ["The quick brown fox isn't here", "the the  the", "naïve 日本語 😀 text", "", None, " ", "a ", "tab\tand\n\nlines  ",
         "<|endoftext|> stays plain", "mark ▁ inside", "x" * 3000, "unbroken" * 500, "The quick brown fox isn't here",
         "12345 67,890.12", "İstanbul!", " lead"]


def _plain_groups(a, b, bytes_a, bytes_b):
    """Adds the token that ends first until both have covered as many bytes."""
    groups, i, k = [], 0, 0
    while i < len(a):
        start, end_a, end_b = (i, k), len(bytes_a[a[i]]), len(bytes_b[b[k]])
        i, k = i + 1, k + 1
        while end_a != end_b:
            if end_a < end_b:
                end_a, i = end_a + len(bytes_a[a[i]]), i + 1
            else:
                end_b, k = end_b + len(bytes_b[b[k]]), k + 1
        groups.append((a[start[0]:i], b[start[1]:k]))
    return groups


def _expected():
    tokenizer, pieces = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    tokenizer.encode_special_tokens = True
    alphabet = byte_level_alphabet()
    bytes_a = {i: bytes(alphabet.get(c, 0) for c in t) for t, i in tokenizer.get_vocab().items()}
    bytes_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]
    found = {}
    for n, text in enumerate(TEXTS):
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        spelt = (" " + (text or "")).encode()
        same = b"".join(bytes_a[i] for i in a) == spelt == b"".join(bytes_b[i] for i in b)
        found[n] = (len(a), len(b), _plain_groups(a, b, bytes_a, bytes_b)) if text and same else (0, 0, [])
    counts = Counter((g[0][-1], g[1][-1]) for _, _, groups in found.values() for g in groups)
    highest = Counter()
    for (_, b), count in counts.items():
        highest[b] = max(highest[b], count)
    rows = {}
    for n, (n_a, n_b, groups) in found.items():
        links = [(g[0][-1], g[1][-1]) for g in groups]
        rows[n] = (n_a, n_b, len(groups), len(links), sum(counts[p] == highest[p[1]] for p in links),
                   sum(counts[p] for p in links),
                   ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups))
    return rows


def test_alignment_equals_whole_text_encoding(spark):
    docs = spark.createDataFrame([(n, t, "x", 1) for n, t in enumerate(TEXTS)],
                                 "doc_id long, text string, groups string, n_a int").repartition(3)
    aligned = align_tokens(docs, A, B, scratch_path(spark, "aligned")).collect()
    assert all(r.groups_sha256 == (hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "") for r in aligned)
    found = {r.doc_id: tuple(r)[1:-1] for r in aligned}
    expected = _expected()
    assert expected[9] == (0, 0, 0, 0, 0, 0, "") and expected[8][0] > 5     # a text with the space mark has no tokens
    assert found == expected


def test_pointers_lead_to_the_last_token_of_each_group():
    #  A: 0-2 2-5 5-6 6-9,  B: 0-3 3-5 5-9
    last = last_of_group(np.array([2, 5, 6, 9]), np.array([3, 5, 9]))
    assert last.tolist() == [5, 5, 6, 6, 5, 5, 6]


def test_no_texts_and_no_rows(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (None, "")], "doc_id long, text string")
    assert [tuple(r)[1:] for r in align_tokens(rows, A, B, scratch_path(spark, "aligned")).collect()] == [(0, 0, 0, 0, 0, 0, "", "")] * 3
    assert align_tokens(rows.limit(0), A, B, scratch_path(spark, "aligned")).count() == 0
