"""Film groups, similar movies, current ratings, recommendations and spreadsheet imports on made-up rows."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinerank.operators.components import connected_components
from cinerank.plans import film_groups
from cinerank.sources import sinks
from cinerank.sources.tables import MOVIES_SCHEMA, read_ratings
from cinerank.streaming import current_ratings
from tests.helpers import assert_same_rows, spark_rows


def test_components_of_stars_chains_and_rings(spark, tmp_path):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(1000, 1300)]
    star = [(5000, i) for i in range(2000, 2400)] + [(2, 5000), (2, 5000), (None, 7), (9, 9)]
    ring = [(i, 3000 + (i + 1) % 50) for i in range(3000, 3050)]
    loose = [(rng.randrange(6000, 6400), rng.randrange(6000, 6400)) for _ in range(180)]
    links = chain + star + ring + loose
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    want = {(x, root(x)) for x in list(parent) if root(x) != x}
    table = spark.createDataFrame(links, "a long, b long").repartition(4)
    assert set(spark_rows(connected_components(table, f"{tmp_path}/found"))) == want
    assert connected_components(table.limit(0), f"{tmp_path}/none").count() == 0


def test_ids_of_one_film(spark):
    titles = [
        (1, "Amélie (2001)"), (9, "AMÉLIE (2001)  "), (9, "Amelie (2001)"), (4, "amelie (1999-2001)"),
        (5, "Amelie (2002)"), (6, None), (7, "(2001)"), (8, "(2001)"), (10, "Straße (1990)"), (11, "STRASSE (1990)"),
        (12, "はな (1990)"), (13, "ハナ (1990)"), (14, "No year"), (15, "No year"),
    ]
    movies = spark.createDataFrame([(i, t, None) for i, t in titles], MOVIES_SCHEMA)
    found = dict(spark_rows(film_groups.same_film_groups(movies)))
    assert found == {i: i for i, _ in titles} | {9: 1, 4: 1, 11: 10}


def test_current_ratings_do_not_depend_on_parts(spark, odd, tmp_path):
    ratings = read_ratings(spark, odd)
    part = F.pmod(F.xxhash64("userId", "timestamp"), F.lit(3))
    for name, order in (("forwards", (0, 1, 2)), ("back_and_again", (2, 1, 1, 0, 2))):
        current_ratings.create_table(spark, f"{tmp_path}/{name}")
        for i in order:
            current_ratings.apply_part(spark, f"{tmp_path}/{name}", ratings.where(part == i))
        assert_same_rows(current_ratings.current_ratings(spark, f"{tmp_path}/{name}"), odd, current_ratings.CURRENT_RATINGS_SQL)


def test_keys_with_tabs_and_breaks_read_back(spark, tmp_path):
    keys = ["Drama", "a\tb", "100%", "%09", "a\nb\r", ""]  # made-up genres
    rows = [(k, 1, f"t{i}", 1990, 3.5) for i, k in enumerate(keys)]
    ranked = spark.createDataFrame(rows, "genre string, rank int, title string, year int, rating double")
    sinks.write_keyed_text(ranked, f"{tmp_path}/keyed", "genre", ["title"])
    assert sorted(spark_rows(sinks.read_keyed_text(spark, f"{tmp_path}/keyed", "genre", "title string"))) == sorted((k, t) for k, _, t, *_ in rows)
    sinks.write_grouped_text(ranked, f"{tmp_path}/grouped")
    assert sorted(r.genre for r in sinks.read_grouped_text(spark, f"{tmp_path}/grouped").collect()) == sorted(keys)
