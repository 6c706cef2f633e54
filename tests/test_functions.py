"""Column functions on edge-case values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from catalog_etl.functions import (
    clean_description,
    collapse_whitespace,
    drop_replacement_chars,
    genre_names,
    get_or_default,
    html_to_text,
    platform_names,
    release_year,
    tag_list,
)
from catalog_etl.functions.text import markup_to_text
from catalog_etl.schemas import GENRES_TYPE, PLATFORMS_TYPE


def one(spark, value, fn, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(fn(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "body, expected",
    [("{}", "No description available"), ('{"description": null}', None), ('{"description": ""}', ""),
     ('{"description": "x"}', "x")],
)
def test_description_default_only_when_key_absent(spark, body, expected):
    df = spark.createDataFrame([(body,)], "b string")
    value = F.get_json_object("b", "$.description")
    got = df.select(get_or_default(F.col("b"), value, "description", "No description available").alias("r")).first().r
    assert got == expected


@pytest.mark.parametrize(
    "released, year",
    [("2019-04-02", "2019"), (None, None), ("", None), ("TBA", "TBA"), ("2020/01/02", "2020/01/02"), ("-5", "")],
)
def test_release_year(spark, released, year):
    assert one(spark, released, release_year) == year


@pytest.mark.parametrize(
    "platforms, expected",
    [
        ([{"platform": {"name": "Xbox"}}, {"platform": {"name": "PC"}}, {"platform": {"name": "PC"}}], "Xbox, PC, PC"),
        ([{"platform": {"name": "PC"}}, {"platform": None}, {"platform": {"name": None}}], "PC"),
        ([], ""),
        (None, ""),
    ],
)
def test_platform_names(spark, platforms, expected):
    df = spark.createDataFrame([(platforms,)], f"v {PLATFORMS_TYPE.simpleString()}")
    assert df.select(platform_names(F.col("v")).alias("r")).first().r == expected


def test_genre_names_keep_empty_and_skip_missing(spark):
    genres = [{"name": "A"}, {"name": None}, {"name": ""}, {"name": "B"}]
    df = spark.createDataFrame([(genres,)], f"v {GENRES_TYPE.simpleString()}")
    assert df.select(genre_names(F.col("v")).alias("r")).first().r == "A, , B"


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a</p><p>b</p>", "ab"),
        ("a<br>b", "ab"),
        ("&amp;lt;", "&lt;"),
        ("&lt;b&gt;x", "<b>x"),
        ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
        ('<a title="x>y">z</a>', "z"),
        ('<script>t="</p>"</script><!-- c -->x', "x"),
        ("<style>p{}</style><template><b>t</b></template>y", "y"),
        ("", ""),
    ],
)
def test_html_to_text(spark, html, text):
    assert markup_to_text(html) == text
    assert one(spark, html, html_to_text) == text


def test_html_to_text_keeps_null(spark):
    assert one(spark, None, html_to_text) is None


def test_replacement_chars_and_whitespace(spark):
    assert one(spark, "a�b", drop_replacement_chars) == "ab"
    assert one(spark, "\ta b\x1f", collapse_whitespace) == "a b"
    assert one(spark, "a​b", collapse_whitespace) == "a​b"


@pytest.mark.parametrize(
    "value, expected", [(None, None), ("", ""), ("<p> </p>", ""), ("a � b", "a b"), ("<p>x&nbsp;&nbsp;y</p>", "x y")]
)
def test_clean_description(spark, value, expected):
    assert one(spark, value, clean_description) == expected


def test_tag_list(spark):
    assert one(spark, "PC, PlayStation, , pc, Xbox", tag_list) == ["pc", "playstation", "xbox"]
