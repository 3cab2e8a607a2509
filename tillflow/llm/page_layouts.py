"""Composes web pages whose article text is known, to train the page model on."""

from __future__ import annotations

import random
from collections.abc import Iterator

#: Stands in every run of text that belongs to the article.
ARTICLE_MARK = "\x02"

ARTICLE_NAMES = "content post entry story article-body main-content text post-content blog-post page-content".split()
#: Parts that are no article text: element names, and class names that such parts carry.
OTHER_PARTS = {
    "menu": (("nav", "div", "ul"), ("menu", "navbar", "main-nav", "breadcrumb", "pagination")),
    "header": (("header", "div"), ("header", "masthead", "topbar", "site-header")),
    "footer": (("footer", "div"), ("footer", "site-footer", "copyright", "legal")),
    "sidebar": (("aside", "div", "section"), ("sidebar", "widget", "related", "recommended")),
    "notice": (("div", "section", "aside", "p"), ("notice", "cookie-consent", "alert", "newsletter", "popup", "promo")),
    "advert": (("div", "aside", "section", "p"), ("ad", "ads", "advert", "sponsored", "ad-banner", "advertisement")),
    "form": (("form", "div"), ("search-form", "login", "signup", "contact-form")),
    "comments": (("section", "div", "ul"), ("comments", "comment-list", "discussion", "replies")),
    "share": (("div", "ul"), ("share", "social", "tags", "related")),
}
#: Class names of article paragraphs that sound like other parts.
MISLEADING_NAMES = "message notice alert promo related-story search-result tags-intro header-note".split()
PLAIN_ELEMENTS = frozenset("div section ul p".split())


def layouts(pages: int, seed: int) -> Iterator[str]:
    draw = random.Random(seed)
    for _ in range(pages):
        yield _page(draw)


def _words(draw: random.Random, least: int, most: int) -> str:
    words = ["".join(draw.choices("aeionrstlhdu", k=draw.randint(1, 9))) for _ in range(draw.randint(least, most))]
    words = [w + draw.choice([",", ".", ". "]) if draw.random() < 0.12 else w for w in words]
    return " ".join(words).capitalize() + draw.choice([".", ".", ".", ""])


def _links(draw: random.Random) -> str:
    return "<ul>" + "".join(f'<li><a href="/x">{_words(draw, 1, 3)}</a></li>' for _ in range(draw.randint(2, 9))) + "</ul>"


def _other(draw: random.Random, part: str) -> str:
    tags, names = OTHER_PARTS[part]
    tag = draw.choice(tags)
    named = tag in PLAIN_ELEMENTS or draw.random() < 0.5
    name = f' {draw.choice(["class", "class", "id"])}="{draw.choice(names)}"' if named else ""
    if tag == "p":
        inside = _words(draw, 2, 30)
    elif part == "menu":
        inside = _links(draw)
    elif part == "form":
        inside = f"<label>{_words(draw, 1, 4)}</label><input name=q><button>{_words(draw, 1, 2)}</button>"
    elif part == "comments":
        comment = draw.choice(["<p>{}</p>", "<div class=comment><b>{}</b><p>{}</p></div>", "<li>{}</li>"])
        inside = "".join(comment.format(_words(draw, 1, 40), _words(draw, 3, 60)) for _ in range(draw.randint(1, 6)))
    else:
        pieces = [_words(draw, 2, 40), f"<p>{_words(draw, 2, 40)}</p>", f"<h3>{_words(draw, 1, 5)}</h3>", _links(draw)]
        inside = "".join(draw.sample(pieces, draw.randint(1, 2)))
    return f"<{tag}{name}>{inside}</{tag}>"


def _article(draw: random.Random) -> str:
    def text(least: int, most: int) -> str:
        return ARTICLE_MARK + _words(draw, least, most)

    parts = [f"<h1>{text(1, 16)}</h1>"] if draw.random() < 0.85 else []
    for _ in range(draw.choice([0, 1, 2, 4, 8, 16, 30])):
        kind = draw.random()
        if kind < 0.02:
            parts.append(f'<p class="{draw.choice(MISLEADING_NAMES)}">{text(35, 90)}</p>')
        elif kind < 0.75:
            parts.append(f"<p>{text(1, draw.choice([3, 20, 90]))}</p>")
        elif kind < 0.82:
            parts.append(f"<p><b>{text(3, 60)}<br>")
        elif kind < 0.88:
            parts.append(f"<h2>{text(1, 8)}</h2>")
        elif kind < 0.92:
            parts.append("<ul>" + "".join(f"<li>{text(1, 15)}</li>" for _ in range(draw.randint(1, 5))) + "</ul>")
        elif kind < 0.95:
            parts.append(f"<blockquote>{text(3, 40)}</blockquote>")
        elif kind < 0.97:
            parts.append(f'<p>{text(2, 9)} <a href="/y">{_words(draw, 1, 4)}</a> {_words(draw, 1, 9)}</p>')
        else:
            parts.append(f"<table><tr><td>{text(1, 4)}</td><td>{text(1, 4)}</td></tr></table>")
    if draw.random() < 0.12:
        tag = draw.choice(["ul", "ol"])
        sources = "".join(f'<li><a href="/z">{text(5, 16)}</a></li>' for _ in range(draw.randint(1, 12)))
        parts.append(f"<h2>{text(1, 3)}</h2><{tag}>{sources}</{tag}>")
    if not parts:
        parts = [f"<p>{text(1, 40)}</p>"]
    for part in ("advert", "share", "notice", "form", "sidebar"):
        if draw.random() < 0.12:
            parts.insert(draw.randint(0, len(parts)), _other(draw, part))
    if draw.random() < 0.15:
        parts.append(_other(draw, "comments"))
    inside = "".join(parts)
    name = f' class="{draw.choice(ARTICLE_NAMES)}"'
    shape = draw.random()
    if shape < 0.5:
        return f"<article{name if draw.random() < 0.3 else ''}>{inside}</article>"
    if shape < 0.6:
        return f"<main{name if draw.random() < 0.3 else ''}>{inside}</main>"
    if shape < 0.85:
        return f"<div{name}>{inside}</div>"
    return f"<div>{inside}</div>" if shape < 0.93 else inside


def _page(draw: random.Random) -> str:
    if draw.random() < 0.06:
        text = ARTICLE_MARK + _words(draw, 1, 60)
        return draw.choice(["{}", "<p>{}", "<div>{}</div>", "<body><p>{}</p></body>"]).format(text)
    before = [_other(draw, p) for p in ("header", "menu", "notice", "advert", "sidebar", "form") if draw.random() < 0.4]
    after = [_other(draw, p) for p in ("comments", "share", "sidebar", "advert", "notice", "footer") if draw.random() < 0.4]
    middle = _article(draw) if draw.random() < 0.97 else ""
    if draw.random() < 0.3:
        middle = f'<div class="{draw.choice(["wrapper", "container", "row", "main"])}">{middle}{after.pop(0) if after else ""}</div>'
    return f"<html><head><title>{_words(draw, 2, 9)}</title></head><body>{''.join(before)}{middle}{''.join(after)}</body></html>"
