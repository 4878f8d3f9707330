"""Labelled web pages for training the extraction of main text.

The pages are made up: random words in the layouts that sites commonly use, with
semantic tags or with class names only.  Each block of text is known to belong to
the article or not.
"""

from __future__ import annotations

import random

SYLLABLES = "ba de fi ko lu ma ne pi ro su ta ve wi zo an er in on st th".split()
ARTICLE_NAMES = ["content", "post-content", "entry-content", "article-body", "story", "main-content", "post", "text", "body-text", "blog-post", "main", "article", "copy", "page-body"]
WRAPPERS = ["wrapper", "container", "page", "site", "layout", "row", "column", "inner", "app", "root"]
OUTSIDE = {
    "nav": ["menu", "navbar", "nav", "main-menu", "breadcrumbs", "topnav"],
    "header": ["header", "site-header", "masthead", "top-bar", "banner"],
    "aside": ["sidebar", "related", "widget", "side-column", "recommended", "popular-posts", "share"],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner-ad"],
    "notice": ["notice", "cookie-notice", "cookie-banner", "alert", "consent", "gdpr", "popup", "message", "modal"],
    "form": ["newsletter", "subscribe", "search", "login", "contact-form", "signup"],
    "comments": ["comments", "comment-list", "comment", "discussion", "replies", "responses", "disqus"],
    "footer": ["footer", "site-footer", "copyright", "bottom", "legal"],
}
HEADINGS = {"comments": ["Comments", "Reader comments", "3 responses", "Leave a reply"], "aside": ["Related", "Popular", "More stories", "See also"]}


class _Page:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.parts: list[str] = []
        self.labels: list[bool] = []
        # one page in sixteen names nothing: only their links and wording tell menus and footers from text
        self.plain = self.random.random() < 1 / 16

    def words(self, low: int, high: int) -> str:
        r = self.random
        words = ["".join(r.choices(SYLLABLES, k=r.randint(2, 4))) for _ in range(r.randint(low, high))]
        for i in range(r.randint(5, 14), len(words), r.randint(6, 15)):
            words[i] += r.choice([",", ".", "."])
        return " ".join(words).capitalize()

    def block(self, tag: str, text: str, main: bool) -> None:
        self.parts.append(f"<{tag}>{text}</{tag}>")
        self.labels.append(main)

    def article(self) -> None:
        r = self.random
        tag, name = ("td", "") if self.plain else r.choice([("article", ""), ("main", ""), ("div", "name"), ("div", "name"), ("div", "name"), ("section", "name"), ("div", "")])
        attribute = f' {r.choice(["class", "id"])}="{r.choice(ARTICLE_NAMES)}"' if name else ""
        self.parts.append(f"<{tag}{attribute}>")
        if r.random() < 0.8:
            self.block("h1", self.words(3, 12), True)
        for _ in range(r.randint(1, 12)):
            kind = r.random()
            if kind < 0.75:
                # short paragraphs and sentences without an end occur in articles too
                text = self.words(*r.choice([(1, 6), (8, 40), (30, 120), (60, 200)])) + r.choice([".", ".", ".", ""])
                if r.random() < 0.2:
                    text = f'{self.words(2, 8)} <a href="/x">{self.words(1, 4)}</a> {text}'
                self.block("p", text, True)
            elif kind < 0.85:
                self.block(r.choice(["h2", "h3"]), self.words(2, 8), True)
            elif kind < 0.93:
                self.parts.append("<ul>")
                for _ in range(r.randint(2, 5)):
                    self.block("li", self.words(3, 25), True)
                self.parts.append("</ul>")
            else:
                self.block(r.choice(["blockquote", "pre", "td"]), self.words(5, 50), True)
            if r.random() < 0.12:
                self.outside(r.choice(["advert", "aside", "form"]))
        self.parts.append(f"</{tag}>")

    def outside(self, kind: str) -> None:
        r = self.random
        semantic = kind in ("nav", "header", "aside", "form", "footer") and r.random() < 0.6
        tag = kind if semantic else r.choice(["div", "div", "section", "ul" if kind == "nav" else "div"])
        if self.plain:
            tag, attribute = r.choice(["td", "div"]), ""
        else:
            attribute = "" if semantic and r.random() < 0.6 else f' {r.choice(["class", "id"])}="{r.choice(OUTSIDE[kind])}"'
        if self.plain and kind != "footer":
            kind = "nav"
        self.parts.append(f"<{tag}{attribute}>")
        if kind in HEADINGS and r.random() < 0.6:
            self.block("h3", r.choice(HEADINGS[kind]), False)
        if kind == "nav" or kind == "aside" and r.random() < 0.5:
            links = [f'<a href="/x">{self.words(1, 5)}</a>' for _ in range(r.randint(2, 8))]
            if r.random() < 0.3:
                links = [r.choice([" ", " | ", " - ", "<br>"]).join(links)]
            for link in links:
                self.block(r.choice(["td", "p", "div"]) if self.plain else "li", link, False)
        elif kind == "header" and r.random() < 0.6:
            self.block(r.choice(["h1", "h2", "p"]), self.words(1, 5), False)
        elif kind == "footer":
            self.block("p", f"&copy; {r.randint(1999, 2030)} {self.words(2, 20)}", False)
        elif kind == "comments":
            for _ in range(r.randint(1, 6)):
                self.block(r.choice(["p", "div", "li"]), self.words(4, 60) + ".", False)
        else:
            for _ in range(r.randint(1, 3)):
                self.block(r.choice(["p", "div"]), self.words(1, 25) + r.choice(["", "."]), False)
        self.parts.append(f"</{tag}>")


def make_page(seed: int) -> tuple[str, list[bool]]:
    """A page and, for each of its blocks in page order, whether it belongs to the article."""
    page = _Page(seed)
    if page.random.random() < 0.1:
        # a page that is nothing but its text
        if page.random.random() < 0.3:
            return page.words(1, 40), [True]
        for _ in range(page.random.randint(1, 4)):
            page.block(page.random.choice(["p", "div", "section"]), page.words(1, 60), True)
        return "".join(page.parts), page.labels
    wrappers = page.random.choices(WRAPPERS, k=page.random.randint(0, 2))
    page.parts += [f'<div class="{name}">' for name in wrappers]
    for kind in ("notice", "header", "nav", "advert", "aside"):
        if page.random.random() < (0.8 if kind == "nav" else 0.35):
            page.outside(kind)
    page.article()
    for kind in ("advert", "form", "comments", "aside", "notice", "footer"):
        if page.random.random() < (0.8 if kind == "footer" else 0.4):
            page.outside(kind)
    page.parts += ["</div>" for _ in wrappers]
    return f"<html><head><title>{page.words(2, 8)}</title></head><body>{''.join(page.parts)}</body></html>", page.labels
