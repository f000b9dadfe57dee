"""Made-up page layouts with known main text, to train the block labeller on."""

from __future__ import annotations

import random

#: Elements that hold an article, and those that hold everything else, as name and attributes.
MAIN = ["article", "main", "div class=content", "div class=post-body", "div id=main-text", "section class=story",
        "div class=entry-content", "td class=text", "div class=article-body"]
OTHER = {
    "menu": ["nav", "ul class=menu", "div class=navbar", "div id=navigation", "div class=breadcrumbs", "div role=navigation"],
    "head": ["header", "div class=header", "div id=masthead", "div class=top-bar"],
    "foot": ["footer", "div class=footer", "div id=footer", "div class=copyright"],
    "side": ["aside", "div class=sidebar", "div class=widget", "div class=related", "section class=recommended"],
    "advert": ["div class=ad", "div class=advert", "div class=banner-ads", "div id=sponsored", "div class=promo", "aside class=ad"],
    "notice": ["div class=cookie-notice", "div class=notice", "div class=alert", "div class=consent", "div class=newsletter"],
    "form": ["form", "form class=search", "div class=login-form", "form class=subscribe"],
    "comments": ["section class=comments", "div id=comments", "ol class=comment-list", "div class=reader-comments", "div class=replies"],
}
PHRASES = {
    "menu": ["home", "about us", "contact", "products", "news"], "head": ["welcome", "our site", "daily news"],
    "foot": ["© all rights reserved", "privacy policy", "terms of use", "imprint"], "side": ["read also", "most popular", "tags"],
    "advert": ["buy now", "special offer", "free shipping today"], "notice": ["we use cookies", "accept all", "sign up for our newsletter"],
    "form": ["search", "your email", "log in", "password"], "comments": ["reply", "i agree with this", "posted by a reader"],
}


def _element(kind: str, inside: str) -> str:
    return f"<{kind}>{inside}</{kind.split()[0]}>"


def _sentences(rng: random.Random, most: int) -> str:
    word = lambda: "".join(rng.choice(["an", "be", "co", "der", "en", "es", "la", "ti", "on", "ur", "the"]) for _ in range(rng.randint(1, 4)))
    return " ".join(" ".join(word() for _ in range(rng.randint(1, 14))).capitalize() + "." for _ in range(rng.randint(1, most)))


def _other(rng: random.Random, kind: str) -> str:
    texts = [rng.choice(PHRASES[kind]) if rng.random() < 0.4 else _sentences(rng, 3 if kind in ("comments", "advert", "side") else 1)
             for _ in range(rng.randint(1, 6))]
    shape = rng.choice(["p", "li", "div", "a", "label", ""]) if kind != "menu" else rng.choice(["li", "a"])
    if shape == "li":
        inside = _element("ul", "".join(f"<li><a href=x>{t}</a></li>" if rng.random() < 0.6 else f"<li>{t}</li>" for t in texts))
    else:
        inside = "".join(_element(shape, t) if shape else t + "<br>" for t in texts)
    return _element(rng.choice(OTHER[kind]), inside)


#: Begins every block of main text.
MARK = "¤"


def layout(rng: random.Random) -> str:
    """A page in which each block of main text begins with ``MARK``."""
    parts, same = [], _sentences(rng, 1) if rng.random() < 0.4 else None
    for _ in range(rng.choice([rng.randint(1, 12), rng.randint(1, 12), rng.randint(1, 60)])):
        kind = rng.choices(["p", "h2", "li", "blockquote", "pre", "td"], [14, 2, 2, 1, 1, 1])[0]
        text = MARK + (same if same and rng.random() < 0.7 else _sentences(rng, 1 if kind == "h2" or rng.random() < 0.3 else 6))
        parts.append(f"<p><b>{text}<br>" if kind == "p" and rng.random() < 0.2 else _element(kind, text))
    title = _element("h1", MARK + _sentences(rng, 1)) if rng.random() < 0.9 else ""
    within = [_other(rng, rng.choice(["advert", "comments", "side", "notice", "form"])) for _ in range(rng.choice([0, 0, 1, 2]))]
    for other in within:
        parts.insert(rng.randint(1, len(parts)), other)
    body = title + "".join(parts)
    body = _element(rng.choice(MAIN), body) if rng.random() < 0.93 else body
    before = [_other(rng, k) for k in ("head", "menu", "notice", "advert", "form", "side") if rng.random() < 0.45]
    after = [_other(rng, k) for k in ("comments", "side", "advert", "menu", "notice", "foot") if rng.random() < 0.45]
    page = "".join([*before, body, *after])
    page = _element(rng.choice(["div class=page", "div id=wrapper"]), page) if rng.random() < 0.3 else page
    return f"<html><body>{page}</body></html>"
