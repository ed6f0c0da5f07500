"""Labelled training pages: made-up layouts in which every block's role is known."""

from __future__ import annotations

import random

#: Class and id names by the role of the part that carries them.
BOILERPLATE = {
    "menu": ["nav", "menu", "navbar", "breadcrumb", "main-nav", "topnav", "links"],
    "header": ["header", "masthead", "site-header", "topbar", "branding"],
    "footer": ["footer", "site-footer", "copyright", "colophon", "bottom"],
    "sidebar": ["sidebar", "aside", "widget", "related", "rail", "recommended", "tags", "trending"],
    "notice": ["cookie", "consent", "notice", "banner", "alert", "popup", "modal", "gdpr"],
    "advert": ["ad", "ads", "advert", "sponsored", "promo", "advertisement", "ad-slot"],
    "form": ["newsletter", "subscribe", "signup", "search", "login", "contact-form"],
    "comments": ["comments", "comment", "comment-list", "replies", "discussion", "respond", "disqus"],
    "share": ["share", "social", "toolbar", "byline-share"],
}
CONTENT = ["content", "article", "post", "entry", "story", "article-body", "post-content", "main-text", "text"]
_TAGS = {"menu": ["nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "div"], "sidebar": ["aside", "div"], "form": ["form", "div"], "comments": ["section", "div", "ol"]}


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choice("aeioubdfglmnrst") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize() + rng.choice([".", ".", "", "!", "?"])


def _aside(rng: random.Random, role: str) -> list[tuple[str, int | None]]:
    """A part outside the article's text, as markup pieces with the label of their text."""
    tag = rng.choice(_TAGS.get(role, ["div", "section", "p"]))
    name = "" if tag in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.6 else f' {rng.choice(["class", "class", "id"])}="{rng.choice(BOILERPLATE[role])}"'
    out: list[tuple[str, int | None]] = [(f"<{tag}{name}>", None)]
    for _ in range(rng.randint(1, 6)):
        if role in ("menu", "share") or rng.random() < 0.3:
            out += [("<li><a href='/x'>", None), (_words(rng, 1, 4), 0), ("</a></li>", None)]
        elif role == "form" and rng.random() < 0.5:
            out += [("<label>", None), (_words(rng, 1, 5), 0), ("</label><input><button>", None), (_words(rng, 1, 2), 0), ("</button>", None)]
        else:
            inner = rng.choice(["p", "div", "li", "h3"]) if tag != "p" else "span"
            out += [(f"<{inner}>", None), (_words(rng, 1, 60 if role in ("comments", "advert", "notice") else 20), 0), (f"</{inner}>", None)]
    return [*out, (f"</{tag}>", None)]


def labelled_page(rng: random.Random) -> list[tuple[str, int | None]]:
    """One page as pieces: markup (label None), main text (1) and other text (0)."""
    often = rng.choice([0.0, 0.3, 0.7, 0.7, 0.9])
    part = lambda *roles: [x for role in roles if rng.random() < often for x in _aside(rng, role)]
    # Simple pages have their text right in the body.
    wrapper = "" if rng.random() < 0.15 else rng.choice(["<article>", "<article>", "<main>", f'<div class="{rng.choice(CONTENT)}">', f'<article class="{rng.choice(CONTENT)}">', f'<div id="{rng.choice(CONTENT)}">'])
    body: list[tuple[str, int | None]] = [("<h1>", None), (_words(rng, 1, 14), 1), ("</h1>", None)] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 14)):
        tag = rng.choice(["p"] * 8 + ["h2", "h3", "li", "blockquote", "pre", "td", "div"])
        low, high = rng.choice([(1, 3), (3, 30), (30, 150), (100, 300)])
        body += [(f"<{tag}>" + rng.choice(["", "", "<b>"]), None), (_words(rng, low, high), 1), (f"</{tag}>", None)]
        if rng.random() < 0.05:  # a list of sources or further reading that belongs to the article
            body.append(("<ul>", None))
            for _ in range(rng.randint(1, 5)):
                body += [("<li><a href='/x'>", None), (_words(rng, 1, 12), 1), ("</a></li>", None)]
            body.append(("</ul>", None))
        if rng.random() < 0.05:
            body += [("<aside><p>", None), (_words(rng, 1, 60), 0), ("</p></aside>", None)]
        if rng.random() < 0.08:
            body += part(rng.choice(["advert", "share", "sidebar", "form"]))
    if rng.random() < 0.3:
        body += part("comments")
    return [
        ("<body>", None), *part("notice", "header", "menu", "advert"), (wrapper, None), *body, (f"</{wrapper[1:].split()[0].strip('>')}>" if wrapper else "", None),
        *part("share", "comments", "sidebar", "form", "advert", "footer", "notice"), ("</body>", None),
    ]
