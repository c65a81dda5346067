"""Brute-force anchor extraction with the standard library's HTML parser, for tests."""

from __future__ import annotations

from html.parser import HTMLParser


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            href = None
            for k, v in attrs:
                if k == "href":
                    href = v
                    break
            self.hrefs.append(href)


def anchors(html: str) -> list:
    p = _Anchors()
    p.feed(html)
    p.close()
    return p.hrefs


def wanted_links(pages, all_of=("2025", "parquet"), any_of=("yellow", "green")):
    """(page_id, position, href) rows, as the scraping job defines them."""
    out = []
    for page_id, html in pages:
        if html is None:
            continue
        pos = 0
        for h in anchors(html):
            if h and all(t in h for t in all_of) and any(t in h for t in any_of):
                pos += 1
                out.append((page_id, pos, h))
    return out
