"""Made-up page layouts whose parts are known, for the main-text network to learn from."""

from __future__ import annotations

import html

import numpy as np

# Stands before each block of main text of a made-up page; a private character that pages don't use.
MARK = "\ue000"

# Elements that sites use for each part of a page: the tag, then its class or id.
ARTICLE = ("article", "article", "article", "article post", "main", "div content", "div post-content", "div entry-content", "div article-body",
           "div story-text", "section article", "div main-content", "div post", "div hentry", "div body-text", "div page-content",
           "div", "section", "div text")
OUTER = ("div page", "div wrapper", "div container", "div site", "main", "div row", "div main", "div layout", "div inner", "div content-area")
HEADER = ("header", "header site-header", "div header", "div masthead", "div top-bar", "div site-branding", "div page-header")
MENU = ("nav", "nav", "nav navbar", "div menu", "div navigation", "div nav", "div breadcrumbs", "div main-menu", "div topnav", "div navbar-collapse")
NOTICE = ("div cookie-notice", "div cookie-banner", "div consent", "div gdpr", "div alert", "div notice", "div notification",
          "section cookies", "dialog", "div disclaimer", "div popup", "div modal", "div warning-message", "div paywall")
ADVERT = ("div ad", "div ad", "div ads", "div advert", "div advertisement", "aside ad", "div sponsored", "div promo", "div banner",
          "section promotion", "div ad-slot", "div sponsor", "div adbox")
SIDEBAR = ("aside", "aside sidebar", "div sidebar", "div widget", "div secondary", "div related", "section related-posts", "div recommended",
           "div popular", "div side-column", "div rail", "div tags", "div share", "div social", "aside widget-area", "div teaser",
           "div author-bio", "div more-stories", "section trending")
FORM = ("form", "form search", "form newsletter", "div subscribe", "form login", "form contact", "div signup", "form poll")
COMMENTS = ("section comments", "div comments", "div comment-list", "div discussion", "section replies", "div responses", "ol commentlist",
            "div reader-comments", "div disqus", "div feedback")
FOOTER = ("footer", "footer", "footer site-footer", "div footer", "div copyright", "div bottom", "div legal", "div colophon")

# What such parts often say, in the languages of the pages.
SAYS = {
    "menu": "Home|About|Contact|News|Blog|Login|Start|Über uns|Kontakt|Accueil|À propos|Inicio|Noticias|Sport|Politics|Shop|FAQ",
    "notice": "This site uses cookies.|We use cookies to improve your experience.|Accept|Accept all|Wir verwenden Cookies.|Akzeptieren|"
              "Ce site utilise des cookies.|Accepter|Este sitio usa cookies.|Aceptar|Your browser is out of date.|Please enable JavaScript.",
    "advert": "Advertisement|Sponsored|Anzeige|Publicité|Publicidad|Buy now|Special offer|Save 50% today|Learn more",
    "sidebar": "Related articles|Read more|Most popular|Share|Tweet|Tags|Recent posts|Mehr zum Thema|À lire aussi|Más leídas|Follow us|About the author",
    "form": "Subscribe to our newsletter|Your email|Send|Search|Name|Password|Sign up|E-Mail|Suchen|Rechercher|Buscar|Abonnieren|Vote",
    "comments": "Reply|Comments|3 comments|Leave a comment|Antworten|Kommentare|Répondre|Commentaires|Responder|Comentarios|Report|2 hours ago|Like",
    "footer": "All rights reserved|Privacy policy|Terms of use|© 2024|Impressum|Datenschutz|Mentions légales|Aviso legal|Contact|Imprint",
}


class _Page:
    def __init__(self, rng: np.random.Generator, texts: list[str]):
        self.rng, self.texts = rng, texts or ["text"]
        self.plain = rng.random() < 0.15  # a site whose names say nothing

    def pick(self, options):
        return options[self.rng.integers(len(options))]

    def chance(self, share: float) -> bool:
        return self.rng.random() < share

    def words(self, most: int) -> str:
        """Up to ``most`` words in a row from one of the texts."""
        words = self.pick(self.texts).split()
        n = int(self.rng.integers(1, most + 1))
        at = int(self.rng.integers(max(len(words) - n, 0) + 1))
        return html.escape(" ".join(words[at:at + n]))

    def within(self, kind: str, inside: str) -> str:
        tag, _, name = kind.partition(" ")
        if self.plain:
            name = "".join(self.pick("bcdfghklmnprst") for _ in range(4))
            tag = tag if self.chance(0.5) else "div"
        elif name and self.chance(0.2):
            name += self.pick((" clearfix", " block", " box", "-wrapper", "-container", " col", " is-visible"))
        key = self.pick(("class", "class", "id"))
        return f'<{tag}{f" {key}={chr(34)}{name}{chr(34)}" if name else ""}>{inside}</{tag}>'

    def links(self, part: str) -> str:
        texts = [self.pick(SAYS[part].split("|")) if self.chance(0.3) else self.words(self.pick((1, 1, 3, 8))) for _ in range(self.rng.integers(1, 11))]
        if self.chance(0.8):
            return f'<ul>{"".join(f"<li><a href=/x>{text}</a></li>" for text in texts)}</ul>'
        return " | ".join(f"<a href=/x>{text}</a>" for text in texts)

    def lines(self, part: str, most: int = 40) -> str:
        """A few blocks of any length: what the part often says, or text like that of an article."""
        blocks = [self.pick(SAYS[part].split("|")) if self.chance(0.4) else self.words(self.pick((3, 12, most))) for _ in range(self.rng.integers(1, 4))]
        tags = self.pick((("",), ("p",), ("p",), ("p", "h2", "h3", "div"), ("div", "span")))
        return "".join(f"<{tag}>{text}</{tag}>" if (tag := self.pick(tags)) else f" {text} " for text in blocks)

    def heading(self, part: str) -> str:
        tag = self.pick(("h2", "h3", "h4"))
        return f"<{tag}>{self.pick(SAYS[part].split('|'))}</{tag}>"

    def comments(self) -> str:
        one = self.pick(("div comment", "li comment", "article comment", "div reply", "li", "div comment-body", "p"))
        said = [self.within(one, f"<div>{self.words(2)}</div><p>{self.words(60)}</p>" + ("<a href=#>Reply</a>" if self.chance(0.5) else ""))
                if one != "p" else f"<p>{self.words(60)}</p>" for _ in range(self.rng.integers(1, 7))]
        title = self.heading("comments") if self.chance(0.7) else ""
        return self.within(self.pick(COMMENTS), title + "".join(said))

    def form(self) -> str:
        asked = self.pick(SAYS["form"].split("|"))
        return self.within(self.pick(FORM), f"<label>{asked}</label><input name=q><button>{self.pick(SAYS['form'].split('|'))}</button>"
                           + (f"<p>{self.words(20)}</p>" if self.chance(0.4) else ""))

    def aside(self) -> str:
        """Something that may stand anywhere on a page, also within an article."""
        kind = self.rng.integers(5)
        if kind == 0:
            return self.within(self.pick(NOTICE), self.lines("notice"))
        if kind == 1:
            return self.form()
        if kind == 2:
            inside = self.links("sidebar") if self.chance(0.5) else self.lines("sidebar")
            return self.within(self.pick(SIDEBAR), (self.heading("sidebar") if self.chance(0.4) else "") + inside)
        return self.within(self.pick(ADVERT), self.lines("advert"))

    def main(self, tag: str, most: int) -> str:
        text = MARK + self.words(most)
        if self.chance(0.15):
            text = f"<{(style := self.pick(('b', 'em', 'a href=/x', 'span')))}>{text}</{style.split()[0]}>"
        if self.chance(0.1):
            text += f" <a href=/x>{self.words(3)}</a> {self.words(10)}"
        return f"<{tag}>{text}" + ("" if tag == "p" and self.chance(0.1) else f"</{tag}>")

    def article(self) -> str:
        parts = [self.main("h1", 15)] if self.chance(0.8) else []
        if parts and self.chance(0.15):
            parts = [f"<header>{parts[0]}</header>"]
        size = self.pick((20, 80, 80, 150))
        for _ in range(self.rng.integers(1, self.pick((3, 8, 25)))):
            kind = self.rng.random()
            if kind < 0.8:
                parts.append(self.main("p", 4 if self.chance(0.15) else size))
            elif kind < 0.86:
                parts.append(self.main(self.pick(("h2", "h3")), 8))
            elif kind < 0.91:
                parts.append(f'<ul>{"".join(self.main("li", 15) for _ in range(self.rng.integers(1, 6)))}</ul>')
            elif kind < 0.95:
                parts.append(self.main(self.pick(("blockquote", "pre", "div", "figcaption", "td")), 40))
            else:
                parts.append(self.aside())
        if self.chance(0.1):
            parts.append(self.comments())
        return self.within(self.pick(ARTICLE), "".join(parts))

    def page(self) -> str:
        before, after = [], []
        for share, part in ((0.5, lambda: self.within(self.pick(HEADER), self.pick(("<h1>{}</h1>", "<a href=/>{}</a>", "<div>{}</div>")).format(self.words(4))
                                                      + (self.links("menu") if self.chance(0.4) else ""))),
                            (0.8, lambda: self.within(self.pick(MENU), self.links("menu"))), (0.5, self.aside), (0.2, self.aside)):
            if self.chance(share):
                before.append(part())
        for share, part in ((0.3, self.aside), (0.4, self.comments), (0.3, self.aside), (0.2, self.form)):
            if self.chance(share):
                after.append(part())
        middle = "".join(before[len(before) // 2:]) + self.article() + "".join(after)
        for _ in range(self.rng.integers(0, 3)):
            middle = self.within(self.pick(OUTER), middle)
        end = self.within(self.pick(FOOTER), self.lines("footer") if self.chance(0.6) else self.links("footer")) if self.chance(0.8) else ""
        return f'<html><body>{"".join(before[:len(before) // 2])}{middle}{end}</body></html>'


def made_up_page(rng: np.random.Generator, texts: list[str]) -> str:
    """A page of random layout with words of ``texts``; ``MARK`` stands in each block of its main text."""
    return _Page(rng, texts).page()
