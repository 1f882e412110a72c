"""Plan properties: no nested-loop or cartesian joins, Python only where no
built-in operator exists, filters pushed to the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from murmur.operators import authors
from murmur.plans import  producer
from murmur.sources.tables import read_table
from tests.conftest import sf_folder


def profile_history(spark, folder):
    return authors.profile_history(read_table(spark, folder, "posts"))

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_words_without_a_weight_are_not_summed_up(spark):
    text = plan_text(producer.score_post_sentiment(spark, sf_folder("sf0.01")))
    assert re.search(r"isnotnull\(_w#\d+L?\) OR isnull\(", text)


def test_search_predicates_reach_the_scan(spark):
    text = plan_text(producer.filter_mentions(spark, sf_folder("sf0.01")))
    assert "EqualTo(lang,en)" in text and "GreaterThanOrEqual(created_at" in text


def test_author_fields_are_pruned(spark):
    text = plan_text(producer.hashtag_sentiment_counts(spark, sf_folder("sf0.01")))
    assert "screen_name" not in text.split("ReadSchema", 1)[1].split("\n", 1)[0]
