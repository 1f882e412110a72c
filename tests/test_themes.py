"""Theme discovery on posts made up from planted themes."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from murmur.operators import feed, themes
from murmur.plans import advanced
from murmur.sources.tables import read_table
from tests.conftest import sf_folder, spark_rows

PLANTED = ["money owners greed profit banks debt", "fans protest stadium banner march gates", "players wages contract agent transfer captain"]


def made_up_posts(spark):
    rng = random.Random(4)
    rows = [(str(i), " ".join(["#SuperLeague @club", *rng.choices(PLANTED[i % 3].split(), k=7), "the", "https://example.org/money"])) for i in range(600)]
    return spark.createDataFrame([*rows, ("600", "#SuperLeague"), ("601", None)], "id_str string, text string")


def test_planted_themes_are_found_and_stay_the_same(spark):
    found = themes.themes_of(made_up_posts(spark), themes=3)
    rows = found.collect()
    assert len(rows) == 602
    by_plan = collections.defaultdict(collections.Counter)
    for r in rows:
        if int(r.id_str) < 600:
            by_plan[int(r.id_str) % 3][r.theme] += 1
    main = [counts.most_common(1)[0] for _, counts in sorted(by_plan.items())]
    assert len({theme for theme, _ in main}) == 3 and all(n >= 190 for _, n in main)
    words = {r.theme: set(r.top_words) for r in rows}
    assert all(set(PLANTED[i].split()) <= words[theme] for i, (theme, _) in enumerate(main))
    assert {(r.theme, r.share) for r in rows if int(r.id_str) >= 600} == {(1, 0.0)}
    again = themes.themes_of(made_up_posts(spark).repartition(5), themes=3)
    assert {r.id_str: r.theme for r in again.collect()} == {r.id_str: r.theme for r in rows}


def test_every_matching_post_has_a_theme(spark):
    folder = sf_folder("odd")
    found = advanced.discussion_themes(spark, folder)
    matching = feed.filter_mentions(read_table(spark, folder, "posts")).select("id_str").distinct()
    assert spark_rows(found.select("id_str")) == spark_rows(matching)
    assert found.filter("theme IS NULL OR size(top_words) = 0").count() == 0
    assert themes.themes_of(read_table(spark, folder, "posts").filter(F.lit(False))).count() == 0
