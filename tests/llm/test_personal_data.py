"""Personal data patterns against their plain regular expressions, and on very long runs."""

import random
import re
import time

from crawlframe.llm import personal_data as P

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOOK = re.compile(r"(?<![\w.])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}(?!\w)|[\w.%+-]+@[\w.-]*\w")
# Made-up pieces of addresses and numbers.
PIECES = ["1234567", "a@b.c", "@", "-", "+", ".", "x", " ", "12.3.4.5", "é", "(", ")", "_", "0"]


def test_same_matches_as_the_plain_expressions():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(14)))
        assert list(P.addresses(text)) == [m.span() for m in EMAIL.finditer(text)]
        assert P.lookalikes(text) == [m.span() for m in LOOK.finditer(text)]


def test_address_part_with_thousands_of_zeros():
    assert P.written(P.base_spans("0" * 5000 + ".1.1.1")) == "ip:0:5006"
    assert P.base_spans("9" * 5000 + ".1.1.1") == []


def test_runs_of_a_million_characters_take_seconds():
    started = time.monotonic()
    for text in ("a" * 10**6 + "1", "1" * 10**6, "a-" * 500_000 + "@", "+1 " * 300_000):
        assert P.base_spans(text) == []
        P.lookalikes(text)
    assert time.monotonic() - started < 30
