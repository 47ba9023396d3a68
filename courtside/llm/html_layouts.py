"""Generated web pages in many layouts, with the main text marked, to train the block tagger on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: A private-use character that marks main text in generated pages.
MAIN = ""

#: Element, class or id names that sites use for each part of a page.
NAMES = {
    "menu": "nav menu navbar navigation topnav breadcrumb breadcrumbs toolbar submenu",
    "header": "header masthead topbar branding site-header logo",
    "notice": "notice cookie cookies consent banner alert gdpr popup modal newsletter paywall",
    "advert": "ad ads advert advertisement adbox sponsor sponsored promo promotion",
    "side": "aside sidebar widget rail related recommended trending secondary popular",
    "comments": "comments comment discussion replies respond thread disqus comment-list",
    "footer": "footer copyright legal site-footer colophon bottom imprint",
    "share": "share social sharing follow buttons tags meta byline",
    "main": "article main content post entry story post-content entry-content article-body text body",
    "wrap": "page wrapper container site layout row column inner outer wrap",
}
#: Words that typical page furniture uses, in the languages of the web's larger part.
PHRASES = ("home about contact login register subscribe search menu privacy terms cookies accept settings share "
           "tweet reply comments next previous more read all rights reserved © advertisement sponsored startseite "
           "kontakt impressum datenschutz anmelden suche kommentare accueil connexion recherche commentaires "
           "mentions légales inicio contacto buscar comentarios aviso legal").split()


class Page:
    """One random page; ``main`` text carries the mark."""

    def __init__(self, rng: np.random.Generator):
        self.rng = rng

    def chance(self, p: float) -> bool:
        return self.rng.random() < p

    def words(self, low: int, high: int, phrases: float = 0.0) -> str:
        """Invented words, mixed with furniture phrases; any text may be shouted or full of symbols."""
        made, style = [], self.rng.random()
        between = " | " if style < 0.05 else f"{self.rng.choice(['###', '%%%', '***', '!!', ' - ', '&&& '])} " if style < 0.1 else " "
        for _ in range(int(self.rng.integers(low, high + 1))):
            letters = self.rng.integers(97, 123, int(self.rng.integers(1, 10)))
            made.append(str(self.rng.choice(PHRASES)) if self.chance(phrases) else "".join(map(chr, letters)))
        text = between.join(made)
        return (text.upper() if 0.08 < style < 0.12 else text.capitalize()) + "." * self.chance(0.6)

    def part(self, kind: str, inner: str, tags: str = "div section") -> str:
        """An element that shows its kind by its tag, a class, an id, or several of them."""
        names = NAMES[kind].split()
        if names[0] in ("nav", "header", "aside", "footer", "article") and self.chance(0.5):
            tag = "main" if kind == "main" and self.chance(0.3) else names[0]
            return f"<{tag}>{inner}</{tag}>" if self.chance(0.6) else f'<{tag} class="{self.rng.choice(names)}">{inner}</{tag}>'
        tag, key = self.rng.choice(tags.split()), "id" if self.chance(0.3) else "class"
        return f'<{tag} {key}="{self.rng.choice(names)}">{inner}</{tag}>'

    def links(self, phrases: float) -> str:
        items = [f'<a href="/x">{self.words(1, 3, phrases)}</a>' for _ in range(self.rng.integers(2, 7))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.chance(0.7) else " | ".join(items)

    def prose(self, low: int = 1, high: int = 4) -> str:
        """Furniture text in sentences: adverts, notices and comments read like articles."""
        text = [self.words(1, 25, 0.1) for _ in range(self.rng.integers(low, high + 1))]
        return "".join(f"<p>{t}</p>" for t in text) if self.chance(0.5) else "\n".join(text)

    def furniture(self, kind: str) -> str:
        if kind in ("menu", "side", "share"):
            return self.part(kind, self.links(0.3) if self.chance(0.7) else self.prose())
        if kind == "comments":
            one = lambda: self.part("comments", self.words(1, 2) + self.prose(1, 2), "div li")
            return self.part(kind, "<h3>" + self.words(1, 3, 0.5) + "</h3>" + "".join(one() for _ in range(self.rng.integers(1, 5))))
        if kind == "notice" and self.chance(0.4):
            return f"<form><label>{self.words(1, 6, 0.5)}</label><input><button>{self.words(1, 2, 0.8)}</button></form>"
        return self.part(kind, self.prose(1, 2))

    def article(self) -> str:
        mark = lambda text: MAIN + text
        out = [f"<h1>{mark(self.words(1, 12))}</h1>"] if self.chance(0.85) else []
        for _ in range(int(self.rng.integers(1, 12))):
            kind, text = self.rng.random(), mark(self.words(1, 45))
            if kind < 0.72:
                out.append(f"<p>{text}" + "</p>" * self.chance(0.9))
            elif kind < 0.8:
                out.append(f"<p><b>{text}<br>" + (mark(self.words(1, 20)) if self.chance(0.5) else ""))
            elif kind < 0.86:
                out.append(f"<h2>{text}</h2>")
            elif kind < 0.91:
                out.append("<ul>" + "".join(f"<li>{mark(self.words(1, 12))}</li>" for _ in range(3)) + "</ul>")
            elif kind < 0.94:
                out.append(f"<blockquote>{text}</blockquote>")
            elif kind < 0.96:
                out.append(f"<table><tr><td>{text}</td><td>{mark(self.words(1, 4))}</td></tr></table>")
            else:
                out.append(self.furniture(str(self.rng.choice(["advert", "share", "side", "notice"]))))
        return self.part("main", "".join(out)) if self.chance(0.93) else "<div>" + "".join(out) + "</div>"

    def html(self) -> str:
        before = [self.furniture(k) for k in ("header", "menu", "notice", "advert", "side") if self.chance(0.5)]
        after = [self.furniture(k) for k in ("share", "advert", "comments", "side", "notice", "footer") if self.chance(0.5)]
        body = "".join([*before, self.article(), *after])
        if self.chance(0.4):
            body = self.part("wrap", body)
        page = (f"<!DOCTYPE html><html><head><title>{self.words(1, 10)}</title></head><body>{body}</body></html>")
        return page[: int(len(page) * self.rng.uniform(0.5, 1))] if self.chance(0.1) else page


def layouts(count: int, seed: int) -> Iterator[str]:
    """``count`` random pages, the same for the same seed."""
    rng = np.random.default_rng(seed)
    for _ in range(count):
        yield Page(rng).html()
