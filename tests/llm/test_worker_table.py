"""Tables that the tasks of a Python worker share."""

from veracity.llm.arrow_text import worker_table


def test_a_table_is_kept_until_another_is_asked_for():
    first = worker_table(dict, (("a", 1),))
    assert worker_table(dict, (("a", 1),)) is first
    assert worker_table(list, "ab") == ["a", "b"]
    again = worker_table(dict, (("a", 1),))
    assert again == first and again is not first


def _resident_mb() -> int:
    with open("/proc/self/status", encoding="ascii") as file:
        return next(int(line.split()[1]) for line in file if line.startswith("VmRSS")) // 1024


def test_a_freed_table_returns_its_memory_to_the_system():
    last = worker_table(lambda: [bytes(2000) for _ in range(100_000)])[-1]    # lies behind all others
    full = _resident_mb()
    worker_table(tuple)
    assert len(last) == 2000 and _resident_mb() < full - 150
