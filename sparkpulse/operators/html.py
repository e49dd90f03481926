"""Extraction from stored HTML pages on the executors.

A small event-driven parser (standard library ``html.parser``) walks each
page once; ``mapInPandas`` runs it over Arrow batches, so pages are parsed
where they are stored and only the extracted fields move. The parser
tolerates the usual breakage of crawled pages: unclosed ``<p>`` and
``<article>`` elements, stray end tags, and end tags inside scripts (the
standard parser keeps script text raw).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin, urlparse

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_SPACE = re.compile(r"\s+")


def collapse(text: str) -> str:
    return _SPACE.sub(" ", text).strip()


def _classes(attrs: dict) -> set:
    return set((attrs.get("class") or "").split())


class _ListingParser(HTMLParser):
    """Collects article cards: id, time[datetime], title link text and href,
    and tag link texts. A new ``<article>`` closes an unclosed one."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cards, self.card = [], None
        self.in_title = self.in_tag = False
        self.title_parts, self.tag_parts = [], []

    def _close_card(self):
        if self.card is not None:
            self.card["title"] = collapse("".join(self.title_parts))
            self.cards.append(self.card)
        self.card, self.in_title, self.in_tag = None, False, False
        self.title_parts, self.tag_parts = [], []

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "article":
            self._close_card()
            self.card = {"id": a.get("id"), "time": None, "link": None, "tags": []}
        elif self.card is None:
            return
        elif tag == "time" and self.card["time"] is None:
            self.card["time"] = a.get("datetime")
        elif tag == "a":
            cls = _classes(a)
            if "tm-title__link" in cls and self.card["link"] is None:
                self.card["link"] = a.get("href")
                self.in_title = True
            elif "tm-tag" in cls:
                self.in_tag, self.tag_parts = True, []

    def handle_endtag(self, tag):
        if tag == "article":
            self._close_card()
        elif tag == "a" and self.card is not None:
            if self.in_tag:
                self.card["tags"].append(collapse("".join(self.tag_parts)))
            self.in_title = self.in_tag = False

    def handle_data(self, data):
        if self.in_title:
            self.title_parts.append(data)
        elif self.in_tag:
            self.tag_parts.append(data)

    def close(self):
        super().close()
        self._close_card()


def listing_cards(html: str, base: str) -> list[dict]:
    p = _ListingParser()
    p.feed(html or "")
    p.close()
    out = []
    for c in p.cards:
        out.append({**c, "link": urljoin(base, c["link"]) if c["link"] else None})
    return out


class _LinkParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            href = dict(attrs).get("href")
            if href:
                self.hrefs.append(href)


ARTICLE_PATH = re.compile(r"^/ru/articles/\d+/$")


def article_links(html: str, base: str) -> list[str]:
    """Absolute links whose path is an article path, in page order."""
    p = _LinkParser()
    p.feed(html or "")
    p.close()
    out = []
    for h in p.hrefs:
        full = urljoin(base, h)
        if ARTICLE_PATH.match(urlparse(full).path or ""):
            out.append(full)
    return out


class _ArticleParser(HTMLParser):
    """h1 text, the first time[datetime], and the text of the body div
    (``article-formatted-body``) including nested elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.title_parts, self.body_parts = [], []
        self.time = None
        self.in_h1 = False
        self.body_depth = 0
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag in ("script", "style"):
            self.skip += 1
        if tag == "h1" and not self.title_parts:
            self.in_h1 = True
        elif tag == "time" and self.time is None:
            self.time = a.get("datetime")
        if tag == "div":
            if self.body_depth:
                self.body_depth += 1
            elif "article-formatted-body" in _classes(a):
                self.body_depth = 1

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self.skip:
            self.skip -= 1
        if tag == "h1":
            self.in_h1 = False
        elif tag == "div" and self.body_depth:
            self.body_depth -= 1

    def handle_data(self, data):
        if self.skip:
            return
        if self.in_h1:
            self.title_parts.append(data)
        if self.body_depth:
            self.body_parts.append(data)


def article_fields(html: str) -> dict:
    p = _ArticleParser()
    p.feed(html or "")
    p.close()
    return {"title": collapse("".join(p.title_parts)), "time": p.time, "body": collapse("".join(p.body_parts))}


CARD_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("card_id", T.StringType()),
    T.StructField("published", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

LINK_SCHEMA = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("link", T.StringType())])

ARTICLE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("published", T.StringType()),
    T.StructField("body", T.StringType()),
])


def _cards_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = []
        for pid, url, html in zip(b["page_id"], b["url"], b["html"]):
            for c in listing_cards(html, url):
                rows.append((pid, c["id"], c["time"], c["title"], c["link"], c["tags"]))
        yield pd.DataFrame(rows, columns=[f.name for f in CARD_SCHEMA.fields])


def _links_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = [(pid, link) for pid, url, html in zip(b["page_id"], b["url"], b["html"]) for link in article_links(html, url)]
        yield pd.DataFrame(rows, columns=["page_id", "link"])


def _article_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = []
        for pid, url, fetched, html in zip(b["page_id"], b["url"], b["fetched_at"], b["html"]):
            f = article_fields(html)
            rows.append((pid, url, fetched, f["title"], f["time"], f["body"]))
        yield pd.DataFrame(rows, columns=[f.name for f in ARTICLE_SCHEMA.fields])


def extract_cards(pages: DataFrame) -> DataFrame:
    """One row per article card of each page (page_id, url, html)."""
    return pages.select("page_id", "url", "html").mapInPandas(_cards_batches, CARD_SCHEMA)


def extract_links(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "url", "html").mapInPandas(_links_batches, LINK_SCHEMA)


def extract_articles(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "url", "fetched_at", "html").mapInPandas(_article_batches, ARTICLE_SCHEMA)
