"""Finds credentials in texts, by fixed patterns and by how random a string looks.

Patterns find assignments to a password-like name, cloud access keys and long hexadecimal strings.
Any other long string is judged by two character Markov models, one of random strings and one of
ordinary identifiers: it counts as a secret where the log-likelihood ratio of the two is high.
All work on texts is column expressions. Only the models' character-pair counts reach the driver,
and there are no more of those than pairs of characters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"""(?=[PpSsTtAa])((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}"
LONG_STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{6,}"
KINDS = ("assign", "access", "hex", "random")
ALPHABET = 64
#: Matches of a text that are placed together.
BLOCK = 128
#: Weight of a character's overall share, in pairs.
PRIOR = 16


def _spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Matches of ``pattern`` that pass ``keep``, as structs (start, rank, end, kind)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def add(state, pair):
        start = state.at + F.length(pair.gap)
        end = start + F.length(pair.match)
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                        end.alias("end"), F.lit(kind).alias("kind"))
        kept = F.concat(state.spans, F.array(span))
        if keep is not None:
            kept = F.when(keep(pair.match), kept).otherwise(state.spans)
        return F.struct(kept.alias("spans"), end.alias("at"))

    gaps = F.split(text, pattern, -1)
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(gaps) - 1).alias("gap"), found.alias("match"))

    # Appending to an array copies it, so matches are placed block by block, then the blocks.
    start = F.struct(none.alias("spans"), F.lit(0).alias("at"))
    blocks = F.get(F.transform(F.array(pairs), lambda all_: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(all_), F.lit(1)), F.lit(BLOCK)),
        lambda first: F.aggregate(F.slice(all_, first, BLOCK), start, add))), F.lit(0))

    def move(state, block):
        moved = F.transform(block.spans, lambda s: F.struct(
            (s.start + state.at).alias("start"), s.rank.alias("rank"), (s.end + state.at).alias("end"), s.kind.alias("kind")))
        return F.struct(F.concat(state.blocks, F.array(moved)).alias("blocks"), (state.at + block.at).alias("at"))

    no_blocks = F.array().cast("array<array<struct<start:int,rank:int,end:int,kind:string>>>")
    placed = F.aggregate(blocks, F.struct(no_blocks.alias("blocks"), F.lit(0).alias("at")), move)
    return F.when(F.size(found) > 0, F.flatten(placed.blocks)).otherwise(none)


def _pair_codes(string: Column) -> Column:
    """A number for each pair of characters in a row, and a null for the last character."""
    characters = F.transform(F.split(string, ""), F.ascii)
    # Bound once by the outer transform; the inner one looks it up for every character.
    return F.get(F.transform(F.array(characters), lambda all_: F.transform(
        all_, lambda c, i: c * 128 + F.get(all_, i + 1))), F.lit(0))


def labelled_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_docs: int = 2000) -> DataFrame:
    """Samples for the models: rows (string, is_random).

    Identifiers are the longer words of the ``max_docs`` documents whose ids hash lowest. Random
    strings are digests of the same documents, written as keys are: hexadecimal, base64, capitals.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sample = docs.select(F.xxhash64(id_col).alias("h"), text.alias("t")).orderBy("h", "t").limit(max_docs)
    named = F.concat_ws(" ", "h", "t")
    digest = F.unhex(F.sha2(named, 256))
    keys = F.array(F.sha2(named, 224), F.base64(digest), F.regexp_replace(F.upper(F.base64(digest)), "[+/=]", "7"))
    known = F.transform(keys, lambda s: F.struct(s.alias("string"), F.lit(True).alias("is_random")))
    words = F.transform(F.regexp_extract_all("t", F.lit(IDENTIFIER), F.lit(0)),
                        lambda s: F.struct(s.alias("string"), F.lit(False).alias("is_random")))
    return sample.select(F.explode(F.concat(known, words)).alias("s")).select("s.*").where(
        ~F.col("is_random") & ~F.col("string").rlike("^[0-9a-f]*[0-9][0-9a-f]*$") | F.col("is_random"))


def fit_string_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios, random to ordinary, of each pair of ASCII characters in a row.

    ``samples`` has string and is_random. The chance of a character after another leans on how
    common it is in all, as far as the pair is rare.
    """
    counts = (samples.select("is_random", F.explode(_pair_codes(F.col("string"))).alias("code"))
              .where("code is not null").groupBy("is_random", "code").count().collect())
    pairs: dict[bool, dict[int, int]] = {True: {}, False: {}}
    firsts: dict[bool, dict[int, int]] = {True: {}, False: {}}
    seconds: dict[bool, dict[int, int]] = {True: {}, False: {}}
    for label, code, n in counts:
        if code < 128 * 128:
            pairs[label][code] = n
            firsts[label][code // 128] = firsts[label].get(code // 128, 0) + n
            seconds[label][code % 128] = seconds[label].get(code % 128, 0) + n
    totals = {label: sum(n.values()) for label, n in seconds.items()}

    def log_chance(label: bool, code: int) -> float:
        common = (seconds[label].get(code % 128, 0) + 0.5) / (totals[label] + 0.5 * ALPHABET)
        return math.log((pairs[label].get(code, 0) + PRIOR * common) / (firsts[label].get(code // 128, 0) + PRIOR))

    return [round(log_chance(True, c) - log_chance(False, c), 4) for c in range(128 * 128)]


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text",
                 threshold: float = 12.0, output_col: str = "secrets") -> DataFrame:
    """Adds an array of structs (start, rank, end, kind), sorted; null and empty texts have none.

    Positions count code points, ``end`` is exclusive. ``threshold`` is the log-likelihood ratio
    from which on a long string without a pattern counts as random. A string that overlaps a
    pattern's match is not listed again.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")

    def is_random(string):
        return F.aggregate(_pair_codes(string), F.lit(0.0), lambda total, code: total + F.coalesce(
            F.get(table, code), F.lit(0.0))) >= threshold

    known = F.concat(
        _spans(text, ASSIGN, "assign", lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 12),
        _spans(text, ACCESS, "access", lambda m: F.length(m) >= 18), _spans(text, HEX, "hex"))
    both = docs.withColumn("_known", known).withColumn("_long", _spans(text, LONG_STRING, "random", is_random))
    new = F.filter("_long", lambda s: ~F.exists("_known", lambda k: (k.start < s.end) & (s.start < k.end)))
    return (both.withColumn(output_col, F.sort_array(F.concat("_known", new))).drop("_known", "_long"))


def mask_secrets(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with each run of overlapping secrets replaced by ``mask``."""
    def add(state, span):
        gap = F.concat(state.text, F.substr(text, state.at + 1, span.start - state.at), F.lit(mask))
        return F.struct(F.when(span.start >= state.at, gap).otherwise(state.text).alias("text"),
                        F.greatest(state.at, span.end).alias("at"))

    done = F.aggregate(secrets, F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), add,
                       lambda s: F.concat(s.text, F.substr(text, s.at + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, done).otherwise(text)
