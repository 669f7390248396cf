"""Plain-Python versions of the jobs, written from their stated semantics.

They walk rows one at a time, the slow obvious way, so the Spark jobs can be
checked against them on whole test tables.
"""

from __future__ import annotations

import hashlib
import re
from html.parser import HTMLParser
from urllib.parse import urljoin

HUB_EXT = (".csv", ".xls", ".xlsx", ".zip")
LIB_EXT = (".xlsx", ".xls", ".csv", ".pdf", ".zip")


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[dict] = []
        self.open: list[dict] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        href = None
        for name, value in attrs:
            if name == "href":
                href = "" if value is None else value
        if href is None:
            return
        a = {"href": href, "parts": []}
        self.found.append(a)
        self.open.append(a)

    def handle_endtag(self, tag):
        if tag == "a" and self.open:
            self.open.pop()

    def handle_data(self, data):
        for a in self.open:
            a["parts"].append(data.strip())


def anchors(html: str) -> list[tuple[str, str]]:
    """(href, text) of every anchor with an href, in document order."""
    p = _Anchors()
    p.feed(html)
    p.close()
    return [(a["href"], "".join(a["parts"])) for a in p.found]


def is_data_link(href: str, exts) -> bool:
    low = href.lower()
    return any(e in low for e in exts)


def site_of(url: str) -> str:
    m = re.match(r"^([a-zA-Z][a-zA-Z0-9+.\-]*://[^/?#]*)", url)
    return m.group(1) if m else ""


def prefix_url(site: str, href: str) -> str:
    if href.startswith("/"):
        return site + href
    if not href.startswith("http"):
        return site + "/" + href
    return href


def file_type(href: str) -> str:
    return href.split(".")[-1].lower().split("?")[0]


def categories(text: str, href: str, taxonomy: list[tuple[str, list[str]]]) -> list[str]:
    s = f"{text} {href}".lower()
    return [cat for cat, kws in taxonomy if any(k.lower() in s for k in kws)]


def url_key(url: str) -> str:
    return hashlib.md5(url.encode("utf-8")).hexdigest()


def resolve(base: str, href: str) -> str:
    return urljoin(base, href)


def greedy_two_key(rows, claimed_a=(), claimed_b=()):
    """rows: (order, a, b) in any order; returns accepted orders, sequentially."""
    seen_a, seen_b = set(claimed_a), set(claimed_b)
    out = []
    for order, a, b in sorted(rows):
        if a in seen_a or b in seen_b:
            continue
        seen_a.add(a)
        seen_b.add(b)
        out.append(order)
    return out


def stop_page(pages: list[tuple[int, int]], run: int = 5):
    """pages: (page_no, new_links) of fetched pages; first page where run empties end."""
    count = 0
    for page_no, n in sorted(pages):
        if n == 0:
            count += 1
            if count >= run:
                return page_no
        else:
            count = 0
    return None


def latest_usable(pages):
    """Latest usable fetch per (listing_id, page_no): by fetched_at, then fetch_id."""
    best = {}
    for p in pages:
        if not p["fetch_ok"] or p["html"] is None:
            continue
        k = (p["listing_id"], p["page_no"])
        if k not in best or (p["fetched_at"], p["fetch_id"]) > (best[k]["fetched_at"], best[k]["fetch_id"]):
            best[k] = p
    return best


def taxonomy(rules):
    """[(category, [keywords])] in category_rank order."""
    by_cat: dict[str, tuple[int, list[str]]] = {}
    for r in rules:
        rank, kws = by_cat.setdefault(r["category"], (r["category_rank"], []))
        kws.append(r["keyword"])
    return [(c, kws) for c, (rank, kws) in sorted(by_cat.items(), key=lambda kv: (kv[1][0], kv[0]))]


def library_discovery(listings, pages, rules, total_pages, max_empty=5):
    """The page-by-page library crawl, as a loop: {listing_id: [(url, title, categories, file_type, page_no, pos)]}."""
    tax = taxonomy(rules)
    snap = latest_usable(pages)
    out = {}
    for lst in listings:
        if lst["layout"] != "library":
            continue
        lid = lst["listing_id"]
        site = site_of(lst["listing_url"])
        n = total_pages.get(lid, 999)
        seen, kept, empty = set(), [], 0
        for page_no in range(n):
            p = snap.get((lid, page_no))
            if p is None:
                continue
            new = 0
            for pos, (href, text) in enumerate(anchors(p["html"])):
                if not is_data_link(href, LIB_EXT):
                    continue
                cats = categories(text, href, tax)
                if not cats:
                    continue
                url = prefix_url(site, href)
                if url in seen:
                    continue
                seen.add(url)
                new += 1
                kept.append((url, text, cats, file_type(href), page_no, pos))
            empty = 0 if new else empty + 1
            if empty >= max_empty:
                break
        out[lid] = kept
    return out
