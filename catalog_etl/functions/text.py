"""Turning HTML descriptions into plain text.

Markup removal needs a real HTML tokenizer (script bodies may hold '</p>', attribute values may
hold '>'), so it runs in Python on Arrow batches with the standard library's `html.parser`.
Deleting U+FFFD and collapsing white space are plain JVM expressions.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The Unicode white space Python's str.isspace() accepts: 29 code points. U+200B is not one.
WHITESPACE_RUN = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)
REPLACEMENT_CHAR = "�"

# Elements whose content is not text of the document.
_HIDDEN_ELEMENTS = frozenset({"script", "style", "template"})


class _TextCollector(HTMLParser):
    """Collects character data outside comments and script, style and template elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.hidden_depth = 0

    def handle_starttag(self, tag, attrs):
        if tag in _HIDDEN_ELEMENTS:
            self.hidden_depth += 1

    def handle_endtag(self, tag):
        if tag in _HIDDEN_ELEMENTS and self.hidden_depth:
            self.hidden_depth -= 1

    def handle_data(self, data):
        if not self.hidden_depth:
            self.parts.append(data)

    def unknown_decl(self, data):
        if data.startswith("CDATA[") and not self.hidden_depth:
            self.parts.append(data[len("CDATA[") :])


def markup_to_text(html: str | None) -> str | None:
    """Text content of an HTML fragment, entities decoded once, no separator added between tags."""
    if not html:
        return html
    if "<" not in html and "&" not in html:
        return html
    collector = _TextCollector()
    collector.feed(html)
    collector.close()
    return "".join(collector.parts)


@F.pandas_udf(T.StringType())
def _html_to_text_udf(html: pd.Series) -> pd.Series:
    return html.map(markup_to_text, na_action="ignore")


def html_to_text(c: Column) -> Column:
    """Drop tags, comments and script/style/template content; decode entities once."""
    return _html_to_text_udf(c)


def drop_replacement_chars(c: Column) -> Column:
    """Delete every U+FFFD replacement character."""
    return F.replace(c, F.lit(REPLACEMENT_CHAR), F.lit(""))


def collapse_whitespace(c: Column) -> Column:
    """Turn each run of Unicode white space into one space, then trim the ends."""
    return F.btrim(F.regexp_replace(c, WHITESPACE_RUN, " "), F.lit(" "))


def clean_description(c: Column) -> Column:
    """HTML description to plain text. Null and '' pass through unchanged."""
    return collapse_whitespace(drop_replacement_chars(html_to_text(c)))
