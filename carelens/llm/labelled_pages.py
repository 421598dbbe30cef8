"""Labelled web pages that teach the main-text model how sites are laid out.

They are made up by rule: random words laid out the way sites lay out articles,
menus, notices, adverts, forms, comments and footers, with and without telling
element and class names.
"""

from __future__ import annotations

import random
from html import escape

from pyspark.sql import DataFrame, SparkSession

PAGES = 1000
#: Names of elements that say nothing about what they hold.
NEUTRAL = "wrapper container page story text body column row inner block grid layout site center wrap col".split()
SYLLABLES = "an be ca de el fo gu ha in jo ka le mi no or pa que ri so te un va wi xe yo zu ción tion ß é ü ng st".split()


def page_pair(r: random.Random) -> tuple[str, str]:
    """One made-up page and its main text."""
    main: list[str] = []

    def word() -> str:
        return "".join(r.choice(SYLLABLES) for _ in range(r.choice((1, 1, 2, 2, 3, 4))))

    def words(low: int, high: int) -> str:
        return " ".join(word() for _ in range(r.randint(low, high)))

    def sentence(low: int = 2, high: int = 18) -> str:
        parts = words(low, high).split(" ")
        text = " ".join(w + "," if r.random() < 0.08 and i < len(parts) - 1 else w for i, w in enumerate(parts))
        return text[0].upper() + text[1:] + r.choice("....!?")

    def prose(low: int, high: int) -> str:
        return " ".join(sentence() for _ in range(r.randint(low, high)))

    def link(text: str) -> str:
        return f'<a href="/{word()}">{escape(text)}</a>'

    def named(tag: str, *names: str) -> tuple[str, str]:
        """An element that tells its purpose by tag, by class or id, or (rarely) not at all."""
        how = r.random()
        if how < 0.35 and tag != "div":
            return f"<{tag}>", f"</{tag}>"
        name = r.choice(names)
        name = r.choice((name, f"{word()} {name}", f"{name}-{word()}", f"site-{name}", f"{name}_box"))
        if how < 0.995:
            kind = r.choice(("div", "div", "section", tag))
            return f'<{kind} {r.choice(("class", "class", "id"))}="{name}">', f"</{kind}>"
        return "<div>", "</div>"

    def menu() -> str:
        a, b = named("nav", "menu", "nav", "navigation", "navbar", "breadcrumb", "links", "toc")
        items = [link(words(1, 2)) for _ in range(r.randint(3, 12))]
        if r.random() < 0.7:
            return a + "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" + b
        return a + r.choice((" | ", " ", " &middot; ")).join(items) + b

    def header() -> str:
        a, b = named("header", "header", "masthead", "top", "branding", "logo")
        inner = r.choice((f"<p>{words(1, 4)}</p>", f"<div>{link(words(1, 3))}</div>", f"<h2>{words(1, 3)}</h2>"))
        return a + inner + (form() if r.random() < 0.3 else "") + (menu() if r.random() < 0.4 else "") + b

    def wrapped(tag: str, names: tuple[str, ...], low: int, high: int) -> str:
        a, b = named(tag, *names)
        text = prose(low, high)
        return a + r.choice((text, f"<p>{text}</p>", f"<p>{text} {link(words(1, 3))}</p>")) + b

    def notice() -> str:
        names = ("cookie", "notice", "consent", "banner", "alert", "gdpr", "popup", "modal", "warning", "message")
        return wrapped("div", names, 1, 4)

    def advert() -> str:
        names = ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "sponsor", "banner")
        return wrapped("div", names, 1, 3)

    def form() -> str:
        a, b = r.choice((("<form>", "</form>"), ('<form class="newsletter">', "</form>"), ('<form id="search">', "</form>")))
        return f"{a}<label>{words(1, 4)}</label><input><p>{prose(1, 2)}</p><button>{words(1, 2)}</button>{b}"

    def sidebar() -> str:
        a, b = named("aside", "sidebar", "related", "widget", "recommended", "popular", "trending", "share", "social")
        items = "".join(f"<li>{link(words(3, 9))}</li>" for _ in range(r.randint(2, 8)))
        teaser = f"<p>{prose(1, 3)}</p>" if r.random() < 0.5 else ""
        return f"{a}<h3>{words(1, 3)}</h3>{teaser}<ul>{items}</ul>{b}"

    def comments() -> str:
        a, b = named("div", "comments", "comment", "discussion", "replies", "responses", "disqus", "reviews")
        out = f"<h3>{r.randint(1, 99)} {word()}</h3>"
        for _ in range(r.randint(1, 7)):
            out += f'<div class="{r.choice(("comment", "reply", "post-comment"))}"><b>{word()}</b><p>{prose(1, 5)}</p></div>'
        return a + out + b

    def footer() -> str:
        a, b = named("footer", "footer", "copyright", "bottom", "legal", "colophon")
        return a + r.choice(("&copy; ", "Copyright ", "")) + r.choice((words(1, 3) + " &middot; ", "")) + sentence() + b

    def article() -> str:
        def block(tag: str, text: str) -> str:
            if r.random() < 0.15:  # articles also hold text that is not good prose
                text = r.choice((text.upper(), text.rstrip(".!?"), text.replace(" ", " | "), text.replace(" ", "## ") + "##"))
            main.append(text)
            shown = escape(text, quote=False)
            if r.random() < 0.2:
                shown = shown.replace(" ", r.choice((" <b>", " <i>", "\n  ")), 1)
            elif r.random() < 0.2 and " " in shown:
                head, _, tail = shown.partition(" ")
                shown = f'<a href="/{word()}">{head}</a> {tail}'
            return f"<{tag}>{shown}" + r.choice((f"</{tag}>", f"</{tag}>", "<br>" if tag == "p" else f"</{tag}>"))

        a, b = r.choice(
            (
                ("<article>", "</article>"),
                ("<article>", "</article>"),
                ("<main>", "</main>"),
                ("<main><article>", "</article></main>"),
                ("<section>", "</section>"),
                ("<section>", "</section>"),
                ("<main><section>", "</section></main>"),
                ("<article><section>", "</section></article>"),
                (f'<div class="{r.choice(NEUTRAL)}"><section class="{r.choice(NEUTRAL)}">', "</section></div>"),
                (f'<div id="{r.choice(NEUTRAL)}"><div class="{r.choice(NEUTRAL)} {word()}">', "</div></div>"),
                ('<div class="content">', "</div>"),
                ('<div id="content"><div class="post">', "</div></div>"),
                ('<div class="entry-content">', "</div>"),
                ('<div class="article-body">', "</div>"),
                ("<table><tr><td>", "</td></tr></table>"),
                ("<div>", "</div>"),
                ("<div>", "</div>"),
                ("<div><div>", "</div></div>"),
                ("<section>", "</section>"),
                ("", ""),
            )
        )
        single = r.random() < 0.35
        titled = r.random() < (0.3 if single else 0.85)
        out = block(r.choice(("h1", "h1", "h2")), r.choice((words(2, 12), sentence(2, 14)))) if titled else ""
        if single:
            return a + out + block("p", prose(1, 12)) + b
        for _ in range(r.randint(1, 14)):
            kind = r.random()
            if kind < 0.75:
                out += block("p", r.choice((prose(1, 2), prose(1, 9), prose(3, 20), sentence(1, 4))))
            elif kind < 0.84:
                out += block(r.choice(("h2", "h3")), words(1, 8))
            elif kind < 0.9:
                out += "<ul>" + "".join(block("li", r.choice((words(1, 8), sentence()))) for _ in range(r.randint(2, 6))) + "</ul>"
            elif kind < 0.94:
                out += block("blockquote", prose(1, 3))
            elif kind < 0.96:
                out += "<table><tr>" + "".join(block("td", words(1, 3)) for _ in range(r.randint(2, 6))) + "</tr></table>"
            elif kind < 0.98:
                out += advert()
            else:
                out += form()
        return a + out + b

    def some(*makers, chance: float = 0.5) -> str:
        return "".join(make() for make in r.sample(makers, len(makers)) if r.random() < chance)

    body = some(header, menu, notice, advert) + article() + some(sidebar, comments, advert, form, notice, chance=0.35)
    body += some(footer, chance=0.8)
    return f"<html><head><title>{words(2, 6)}</title><style>p{{}}</style></head><body>{body}</body></html>", "\n".join(main)


def labelled_pages(spark: SparkSession, pages: int = PAGES) -> DataFrame:
    """Made-up pages with their main text: html, main_text."""
    r = random.Random(11)
    return spark.createDataFrame([page_pair(r) for _ in range(pages)], "html string, main_text string")
