"""Title parsing against plain-Python versions of each rule, on generated titles.

The generated titles are made up for the test: short strings over an alphabet that
favours parentheses, digits, spaces, dashes and quotes, so every rule's edge cases
come up often.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cinerank.functions.titles import MODES, parse_title

PIECES = st.sampled_from(["(", ")", "1995", "2006-2007", "19", " ", "  ", '"', "Heat", "é", "-", "x", "(1950)", "(2001) "])
TITLES = st.lists(st.lists(PIECES, max_size=8).map("".join), min_size=50, max_size=120)
Y = r"[0-9]{4}"


def expected(mode: str, t: str):
    if mode == "span":
        m = re.fullmatch(rf"(.*)\((?:{Y}-)?({Y})\) *", t, re.S)
        return (m.group(1).strip(" "), int(m.group(2))) if m else (t, None)
    if mode in ("strip_all", "suffix"):
        m = re.fullmatch(rf"(.+)\(({Y})\)", t, re.S)
        if not m:
            return (t, None)
        title = re.sub(rf"\({Y}\)", "", t) if mode == "strip_all" else m.group(1)
        return (title.strip(" "), int(m.group(2)))
    if mode == "strict":
        m = re.fullmatch(rf"(.+) \(({Y})\)", t, re.S)
        return (m.group(1), int(m.group(2))) if m else (None, None)
    if mode == "last":
        m = re.match(rf".*\(({Y})\)", t, re.S)
        base = t.replace(f"({m.group(1)})", "") if m else t
        return (base.replace('"', "").strip(" "), int(m.group(1)) if m else None)
    if mode == "truncate":
        m = re.match(rf"(.+) \(({Y})\)", t, re.S)
        return (m.group(1), int(m.group(2))) if m else ("", None)
    raise AssertionError(mode)


@settings(max_examples=15, deadline=None, derandomize=True)
@given(TITLES)
def test_every_mode_matches_its_plain_rule(spark, titles):
    df = spark.createDataFrame([(t,) for t in titles], "title STRING")
    cols = []
    for mode in MODES:
        title, year = parse_title("title", mode)
        cols += [title.alias(f"{mode}_t"), year.alias(f"{mode}_y")]
    for row in df.select("title", *cols).collect():
        for mode in MODES:
            assert (row[f"{mode}_t"], row[f"{mode}_y"]) == expected(mode, row["title"]), (mode, row["title"])
