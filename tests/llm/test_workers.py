"""What a Python worker keeps in memory."""

import re
from pathlib import Path

from rowaudit.llm import workers


def held():
    """MB of memory of this process, without mapped files."""
    return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1024


def test_memory_goes_back_between_steps():
    before = held()
    # The few texts that stay lie between the others, so that the freed memory has no end that could be cut off.
    texts = [bytes(5000) for _ in range(40_000)]
    full = held()
    few = texts[::1000]
    del texts
    workers.release()
    assert full - before > 150
    assert held() - before < 50
    assert len(few) == 40


def test_one_large_object_is_kept_at_a_time():
    made = []
    for key in ("a", "a", "b", "a"):
        assert workers.kept(("test", key), lambda: made.append(key) or key) == key
    assert made == ["a", "b", "a"]
    workers.release()
