"""The filter audit against running the filters one by one in every order."""

from itertools import permutations

from veracity.llm.filter_audit import audit_filters, text_failures

LONG = " ".join(f"word{i}" for i in range(250))
# Texts made up for the test: copies, junk, capitals and odd white space.
TEXTS = [(1, "web", LONG), (2, "web", LONG), (3, None, LONG), (4, "", "short text"), (5, "web", "same " * 300),
         (6, "web", LONG + " 100%"), (7, "books", "SHOUTING " + LONG.upper()), (8, "books", None), (9, "web", ""),
         (10, "web", "a b\x0bc\x1cd e " * 60), (11, "books", "É" * 400), (12, "web", "short text"),
         (13, "web", "short text"), (14, "books", "#" + "x " * 500)]
LABELS = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (6, None, 1), (7, 1, None), (12, 1, 0), (12, 0, 0), (99, 1, 1)]


def _words(text):
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def _failing(doc_id, text, docs):
    words = _words(text)
    return {f for f, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
        "E": any(i < doc_id and t == text for i, _, t in docs)}.items() if fails}


def _expected():
    docs = [(i, part or "", text or "") for i, part, text in TEXTS]
    good, toxic = {i for i, q, _ in LABELS if q == 1}, {i for i, _, t in LABELS if t == 1}
    rows = {}
    for part in {p for _, p, _ in docs}:
        mine = {i: _failing(i, t, docs) for i, p, t in docs if p == part}
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in mine[i]}
                left -= gone
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in m for m in mine.values()) - len(gone),
                    sum(m == {f} for m in mine.values()), len(gone & good), len(gone & toxic)]
        for f in "ABCDE":
            mean = sum(r[1] for (p, order, step), r in rows.items() if p == part and order[step - 1] == f)
            for (p, order, step), r in rows.items():
                if p == part and order[step - 1] == f:
                    r.append(mean)
    return {k: tuple(v) for k, v in rows.items()}


def test_audit_equals_running_every_order(spark):
    docs = spark.createDataFrame([(*d, 5, "x") for d in TEXTS],
                                 "doc_id long, source string, text string, mask int, part string").repartition(3)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = audit_filters(text_failures(docs), labels).collect()
    assert len(found) == 3 * 600
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == _expected()


def test_rows_without_ids_and_repeated_rows_are_no_copies(spark):
    docs = spark.createDataFrame([(None, "web", "t"), (None, "web", "t"), (4, "web", "t"), (4, "web", "t"), (5, "web", "t")],
                                 "doc_id long, source string, text string")
    assert sorted((r.doc_id or 0, r.mask >> 4) for r in text_failures(docs).collect()) == [
        (0, 0), (0, 0), (4, 0), (4, 0), (5, 1)]


def test_counts_beyond_32_bits_stay_apart(spark):
    """A part with five thousand million documents, given as one row for many."""
    from veracity.llm.filter_audit import outcome_integers

    total = 5_000_000_000 * outcome_integers("AB")[0b01] + 7 * outcome_integers("AB")[0b11]
    assert [total >> 64 * n & (1 << 64) - 1 for n in range(4)] == [5_000_000_007, 0, 7, 5_000_000_000]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(text_failures(docs), labels).count() == 0
