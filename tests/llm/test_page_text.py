import os
import re
from html import unescape

from pingworks.llm import page_text
from pingworks.llm.page_text import extract_text, main_text

PROSE = "The council has decided that the bridge will be closed for all of the summer, and the buses will take another way. " * 2


def test_parts_around_an_article_go():
    page = f"""<html><head><title>x</title></head><body><header><h1>Daily</h1><nav><a href=/>Home</a></nav></header>
    <div class="cookie-notice"><p>{PROSE}</p></div><div class="content"><h1>Bridge closed</h1><p>{PROSE}&amp;&nbsp;more<br>here</p>
    <ul><li>one<li>two</ul><p>Short end.</p><form><p>Sign up</p><input></form></div><aside><p>{PROSE}</p></aside>
    <script>var a = "</p><p>no";</script><h3>3 Comments</h3><p>{PROSE} I agree</p></div><footer>{PROSE}</footer></body></html>"""
    assert main_text(page) == f"Bridge closed\n{PROSE}& more here\none\ntwo\nShort end."


def test_running_text_is_told_from_unmarked_lists(monkeypatch):
    # Made-up page without any telling names: key words above, the article, and a footer in a division of its own.
    keys = "Bridges Ferries Tunnels Harbours Railways Motorways Airports Canals Stations Depots "
    page = f"""<div><a href=/>Home</a> <a href=/b>Traffic</a></div><div><p>{keys}</p></div>
    <div><h2>Bridge closed</h2><p>{PROSE}</p><table><tr><td>{keys}</table><p>Short end.</p></div><div>{keys * 2}</div>"""
    prose = PROSE.strip()
    assert main_text(page) == f"Bridge closed\n{prose}\nShort end."
    assert main_text(page.replace("<table><tr><td>", "<ul><li>").replace("</table>", "</ul>")) == (
        f"Bridge closed\n{prose}\n{keys.strip()}\nShort end.")
    monkeypatch.setattr(page_text, "STOP_WORDS", set())
    assert main_text(page) != f"Bridge closed\n{prose}\nShort end."


def test_odd_pages(spark):
    pages = [None, "", "<p>", "no markup &lt;b", "<article><p>a</article>", "<script>x", "<!-- <p>a</p>", "</div></p>", "<article></article>"]
    table = spark.createDataFrame([(i, None, h, "t") for i, h in enumerate(pages)], "page_id long, url string, html string, text string")
    assert [r.text for r in extract_text(table).orderBy("id").collect()] == ["", "", "", "no markup <b", "a", "", "", "", ""]
    assert extract_text(table.limit(0)).count() == 0


def test_articles_of_the_pages_table(spark, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "pages.parquet"))
    html = {r.page_id: r.html for r in pages.collect()}
    for r in extract_text(pages).collect():
        blocks = re.split(r"</?(?:p|h1)>", re.search(r"<article>(.*?)</article>", html[r.id], re.S)[1])
        texts = (re.sub(r"\s+", " ", unescape(re.sub(r"<[^>]*>", "", b.replace("<br>", " ")))).strip() for b in blocks)
        assert r.text == "\n".join(t for t in texts if t)
        assert r.text == main_text(html[r.id].replace("article>", "div>"))  # no page depends on that element
