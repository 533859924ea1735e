"""Fingerprints against a plain version that goes through each text's k-mers one by one."""

import random
from collections import Counter, defaultdict

import xxhash

from veracity.llm.edit_fingerprints import with_fingerprint

HIGH = -1 << 31


def chained_hash(*parts: bytes) -> int:
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value - (1 << 64) if value >> 63 else value


def as_bytes(value: int, size: int = 8) -> bytes:
    return value.to_bytes(size, "little", signed=True)


def plain_fingerprint(text: str | None) -> list[int]:
    codes, seen, bins = (text or "").encode("utf-32-be"), Counter(), defaultdict(list)
    for at in range(0, max(len(codes) - 40, 0) + 1, 4) if codes else ():
        found = chained_hash(codes[at:at + 40]) & HIGH
        number, seen[found] = seen[found], seen[found] + 1
        if number:
            found = chained_hash(as_bytes(found), as_bytes(number, 4)) & HIGH
        bins[found >> 58].append((found, at))
    out = []
    for name in sorted(bins):
        pair = sorted(sorted(bins[name])[:2], key=lambda x: x[1])
        pair_hash = chained_hash(as_bytes(pair[0][0]), as_bytes(pair[-1][0])) % (1 << 64)
        out.append((name << 58 | pair_hash >> 6) >> 32)
    return out


def test_fingerprints_equal_a_plain_version(spark):
    rng = random.Random(11)
    words = ["".join(rng.choice("abcé中😀 ") for _ in range(rng.randint(1, 8))) for _ in range(60)]
    texts = [None, "", "a", "nine char", "ten chars!", "ab" * 700, "x" * 3000, " \n\t" * 50]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 900))) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.found for r in with_fingerprint(docs, "text", "found").collect()}
    assert found == {i: plain_fingerprint(text) for i, text in enumerate(texts)}
