"""CSV line handling against Python's csv module on generated catalogue lines.

The lines are made up for the test: well-formed CSV rows whose title holds commas,
quotes, spaces and non-Latin letters, some of them cut short at a random point.
"""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from cinerank.sources import lines

TEXT = st.text(alphabet=st.sampled_from(list('ab ,"é()19-|ж')), max_size=12)
ROWS = st.lists(
    st.tuples(st.integers(0, 10_000), TEXT, TEXT, st.integers(0, 40)),
    min_size=30,
    max_size=80,
)


def to_line(movie_id: int, title: str, genres: str) -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow([movie_id, title, genres])
    return buf.getvalue()


@settings(max_examples=10, deadline=None, derandomize=True)
@given(ROWS)
def test_line_validation_and_typed_rows_match_python_csv(spark, rows):
    raw = []
    for movie_id, title, genres, cut in rows:
        line = to_line(movie_id, title, genres)
        raw.append(line[: len(line) - cut] if cut < len(line) and cut % 3 == 0 else line)
    df = spark.createDataFrame([(i + 1, line) for i, line in enumerate(raw)], "line_no BIGINT, line STRING")
    got = {r.line_no: r.valid for r in lines.validate_lines(
        df.unionByName(spark.createDataFrame([(0, "header")], "line_no BIGINT, line STRING")), "movies"
    ).collect()}
    parsed = {r.line_no: tuple(r.f) for r in df.select("line_no", lines.csv_fields("line").alias("f")).collect()}
    for i, line in enumerate(raw, start=1):
        try:
            fields = next(csv.reader([line], strict=True))
        except csv.Error:
            fields = None
        well_formed = fields is not None and len(fields) == 3 and fields[0].isdigit()
        assert got[i] == well_formed, line
        if well_formed:
            assert parsed[i] == tuple(v if v != "" else None for v in fields), line
