import json
import re
from urllib.parse import urljoin, urlparse

import pandas as pd
import pytest

from table_checks import duck, to_pandas
from sparkpulse.operators.html import article_fields, listing_cards
from sparkpulse.plans import web as W


def _resp(root, ep):
    return duck(root, f"SELECT * FROM api_responses WHERE endpoint = '{ep}'")


def _posts(root):
    posts = {}
    for body in _resp(root, "wall.get").body:
        for it in json.loads(body)["response"]["items"]:
            posts[it["id"]] = it
    return posts


def cnt(it, key):
    v = it.get(key)
    return None if v is None else v.get("count")


def test_wall_posts(spark, root):
    got = to_pandas(W.wall_posts_ingest(spark, root)).set_index("post_id")
    posts = _posts(root)
    assert len(got) == len(posts)
    for pid, it in posts.items():
        g = got.loc[pid]
        assert g.text == it["text"] and g.owner_id == it["owner_id"]
        assert pd.Timestamp(g.posted_at).timestamp() == pytest.approx(it["date"])
        for k in ("comments", "likes", "reposts"):
            v = cnt(it, k)
            assert (pd.isna(g[k]) and v is None) or g[k] == v


def _top(root):
    posts = _posts(root)
    act = {p: sum(cnt(it, k) or 0 for k in ("comments", "likes", "reposts")) for p, it in posts.items()}
    return sorted(act, key=lambda p: (-act[p], p))[:50], posts


def test_top_posts_and_comments(spark, root):
    top, posts = _top(root)
    got = to_pandas(W.wall_top_posts(spark, root)).sort_values("rank")
    assert got.post_id.tolist() == top
    comments = {}
    for pid, body in zip(_resp(root, "wall.getComments").post_id, _resp(root, "wall.getComments").body):
        for it in json.loads(body)["response"]["items"]:
            comments.setdefault(pid, {})[it["id"]] = it
    got_c = to_pandas(W.top_post_comments(spark, root))
    exp = {(p, c) for p in top for c, it in comments.get(p, {}).items() if (it.get("text") or "").strip()}
    assert set(zip(got_c.post_id, got_c.comment_id)) == exp
    rec = to_pandas(W.comment_count_reconciliation(spark, root))
    per = rec[rec.post_id.notna()].set_index("post_id")
    for p in top:
        declared = cnt(posts[p], "comments") or 0
        assert per.loc[p].declared == declared and per.loc[p].loaded == len(comments.get(p, {}))
    total = rec[rec.post_id.isna()].iloc[0]
    assert total.gap == per.gap.sum()


def test_breach_report(spark, root):
    exp = set()
    for rid, body in zip(_resp(root, "breach.lookup").response_id, _resp(root, "breach.lookup").body):
        j = json.loads(body)
        for email, s in j["summary"].items():
            for b in set(s["breaches"]):
                if str(b) in j["breaches"]:
                    exp.add((rid, email, b, j["breaches"][str(b)]["site"]))
    got = to_pandas(W.breach_report(spark, root))
    assert set(zip(got.response_id, got.email, got.breach_id, got.site)) == exp
    assert got.publish_date.notna().all()


def test_listing_parser_survives_breakage():
    # made-up markup for the test: an unclosed card and a closing tag inside a script
    html = ("<script>var s='</article></p>';</script><article id=7><time datetime='2024-01-02T03:04:05Z'>x</time>"
            "<h2><a class='tm-title__link' href='/ru/articles/7/'><span> Privacy  news </span></a></h2>"
            "<a class='tm-tag' href='/hub/x/'>Malware</a><p>unclosed"
            "<article id=8><a class='tm-title__link' href='https://h.test/ru/articles/8/'>Other</a></article>")
    cards = listing_cards(html, "https://h.test/ru/all/")
    assert [c["id"] for c in cards] == ["7", "8"]
    assert cards[0]["title"] == "Privacy news" and cards[0]["tags"] == ["Malware"]
    assert cards[0]["link"] == "https://h.test/ru/articles/7/"


def test_article_parser():
    html = ("<h1><span>Title</span></h1><time datetime='2024-05-01T00:00:00Z'></time><script>x='</div>'</script>"
            "<div class='article-formatted-body'><div><p>One  two<p>three</div> four</div><div>after</div>")
    f = article_fields(html)
    assert f == {"title": "Title", "time": "2024-05-01T00:00:00Z", "body": "One twothree four"}


def test_blog_jobs(spark, root):
    pages = duck(root, "SELECT * FROM web_pages")
    listing = pages[pages.kind == "listing"]
    ids = set()
    for html in listing.html:
        ids |= set(re.findall(r"<article id=(\d+)", html))
    got = to_pandas(W.blog_listing_extract(spark, root))
    assert set(got.article_id.astype(str)) <= ids and got.article_id.is_unique
    for r in got.itertuples():
        text = [r.title.lower()] + [t.lower() for t in r.tags]
        assert list(r.matched) == [k for k in W.LISTING_KEYWORDS if any(k in t for t in text)]
    links = to_pandas(W.blog_link_extract(spark, root))
    exp = set()
    for pid, url, html in zip(listing.page_id, listing.url, listing.html):
        for h in re.findall(r'href="([^"]+)"', html):
            full = urljoin(url, h)
            if re.match(r"^/ru/articles/\d+/$", urlparse(full).path):
                exp.add((pid, full))
    assert set(zip(links.page_id, links.link)) == exp
    arts = to_pandas(W.blog_article_search(spark, root))
    assert arts.url.is_unique
    for r in arts.itertuples():
        assert list(r.matched) == [p for p in W.ARTICLE_PATTERNS if re.search(p, r.body, re.I)]
