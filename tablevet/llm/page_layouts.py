"""Synthetic labelled pages in common layouts, to augment training data beyond the sampled sites.

Each page combines typical article page sections in one of three markup styles: landmark elements,
class names, or no semantic markup. The text consists of placeholder words, since no block feature
depends on the words themselves.
"""

from collections.abc import Callable
from random import Random

# Maps each page section to its landmark element and commonly used class names.
_PARTS = {
    "advert": ("div", "ad advert ad-slot promo sponsored"),
    "article": ("article", "article content entry post story"),
    "body": ("div", "article-body entry-content post-body text"),
    "byline": ("div", "author byline post-meta"),
    "comment": ("article", "comment reply item"),
    "comments": ("section", "comments comment-list discussion responses"),
    "footer": ("footer", "colophon footer site-footer"),
    "header": ("header", "header masthead site-header topbar"),
    "main": ("main", "container main page with-sidebar wrapper"),
    "menu": ("nav", "breadcrumbs menu nav navbar"),
    "notice": ("div", "alert consent cookie-banner newsletter notice"),
    "page": ("form", "layout site"),
    "section": ("section", "block part"),
    "sidebar": ("aside", "related share sidebar widget"),
    "teaser": ("article", "card post teaser"),
}


class SyntheticPageGenerator:
    """Generates random HTML pages with their ground-truth main text."""

    def __init__(self, seed: int) -> None:
        self._random = Random(seed)
        self._style = ""
        self._lines = []

    def page(self) -> tuple[str, str]:
        """Generate a page and return its HTML and main text."""
        self._style, self._lines = (
            self._random.choice(["landmarks", "classes", "bare"]),
            [],
        )
        top = self._some(
            (0.3, self._notice),
            (0.7, self._header),
            (0.6, self._menu),
            (0.4, self._advert),
        )
        middle = self._article() + self._some(
            (0.5, self._comments), (0.3, self._sidebar)
        )
        bottom = self._some(
            (0.4, self._sidebar),
            (0.2, self._form),
            (0.8, self._footer),
            (0.2, self._notice),
        )
        if self._random.random() < 0.1:
            cells = self._random.sample(
                [middle, self._links(3) + self._paragraph(25)], 2
            )
            body = f"<table><tr><td>{top}<tr><td>{'<td>'.join(cells)}<tr><td>{bottom}</table>"
        else:
            middle = self._some((0.2, self._sidebar)) + middle
            body = top + self._maybe(0.6, "main", middle) + bottom
        return f"<html><body>{self._maybe(0.2, 'page', body)}</body></html>", "\n".join(
            self._lines
        )

    def _article(self) -> str:
        title_tag = self._random.choice(["h1"] * 5 + ["h2"])
        title = self._some((0.9, lambda: self._main(title_tag, self._phrase(1, 12))))
        title = self._maybe(0.25, "header", title + self._some((0.25, self._byline)))
        tag = self._random.choice(["p"] * 6 + ["div", "br"])
        n_sections = self._random.randint(2, 5)
        if self._random.random() < 0.2:
            body = "".join(
                self._part("section", self._passage(tag, 3)) for _ in range(n_sections)
            )
        else:
            body = self._passage(tag, self._random.choice([2, 6, 14]))
        closing = self._some(
            (0.2, self._sidebar),
            (0.1, self._footer),
            (0.1, self._form),
            (0.15, self._comments),
        )
        opening = self._some((0.1, self._menu)) + title
        return self._part("article", opening + self._maybe(0.3, "body", body) + closing)

    def _passage(self, paragraph_tag: str, max_paragraphs: int) -> str:
        return "".join(
            self._main(
                paragraph_tag, self._prose(self._random.choice([3, 20, 60, 150]))
            )
            + self._some(
                (
                    0.15,
                    lambda: self._main(
                        self._random.choice(["h2", "h3"]), self._phrase(1, 8)
                    ),
                ),
                (0.06, self._main_list),
                (0.04, self._main_table),
                (
                    0.04,
                    lambda: f"<blockquote>{self._main('p', self._prose(40))}</blockquote>",
                ),
                (
                    0.03,
                    lambda: f"<figure>{self._main('figcaption', self._prose(15))}</figure>",
                ),
                (0.03, lambda: self._main("pre", self._phrase(3, 30))),
                (0.08, self._advert),
                (0.03, self._sidebar),
                (0.02, self._notice),
            )
            for _ in range(self._random.randint(1, max_paragraphs))
        )

    def _main(self, tag: str, text: str) -> str:
        self._lines.append(text)
        words = text.split(" ")
        if len(words) > 4 and self._random.random() < 0.25:
            n_link_words = self._random.randrange(1, len(words) // 2)
            words[:n_link_words] = [f"<a href='/'>{' '.join(words[:n_link_words])}</a>"]
        return (
            f"{' '.join(words)}<br>"
            if tag == "br"
            else f"<{tag}>{' '.join(words)}</{tag}>"
        )

    def _main_list(self) -> str:
        items = [
            self._main("li", self._phrase(1, 20))
            for _ in range(self._random.randint(2, 5))
        ]
        return "<{0}>{1}</{0}>".format(
            self._random.choice(["ul", "ol"]), "".join(items)
        )

    def _main_table(self) -> str:
        cells = [self._main("td", self._phrase(1, 6)) for _ in range(4)]
        return "<table><tr>{}{}</tr><tr>{}{}</tr></table>".format(*cells)

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "h1", "p"])
        site_name = self._link(3) if self._random.random() < 0.6 else self._phrase(1, 8)
        return self._part(
            "header", f"<{tag}>{site_name}</{tag}>{self._some((0.5, self._menu))}"
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _sidebar(self) -> str:
        content = self._some(
            (0.6, self._heading),
            (0.4, lambda: self._paragraph(40)),
            (0.7, lambda: self._links(9)),
            (0.2, lambda: self._teaser() + self._teaser()),
        )
        return self._part("sidebar", content)

    def _teaser(self) -> str:
        return self._part("teaser", f"<h3>{self._link(9)}</h3>{self._paragraph(30)}")

    def _comments(self) -> str:
        comments = [self._comment() for _ in range(self._random.randint(1, 6))]
        heading = self._some((0.7, self._heading))
        form = self._some((0.3, self._form))
        return self._part("comments", heading + "".join(comments) + form)

    def _comment(self) -> str:
        text = "".join(
            self._paragraph(70) for _ in range(self._random.choice([1, 1, 1, 3]))
        )
        byline = self._some((0.7, self._byline))
        return self._part("comment", byline + self._maybe(0.5, "body", text))

    def _footer(self) -> str:
        small_print = self._random.choice(["&copy; ", ""]) + self._prose(25)
        small_print = self._random.choice(["{}", "<p>{}</p>"]).format(small_print)
        return self._part(
            "footer", self._some((0.4, lambda: self._links(2))) + small_print
        )

    def _form(self) -> str:
        label = f"<label>{self._phrase(1, 4)}</label><input>"
        return f"<form>{self._some((0.5, lambda: self._paragraph(25)))}{label}</form>"

    def _advert(self) -> str:
        choices = [self._link(12), self._prose(25), self._paragraph(40)]
        return self._part("advert", self._random.choice(choices))

    def _notice(self) -> str:
        return self._part(
            "notice", self._paragraph(40) + self._some((0.5, lambda: self._link(2)))
        )

    def _byline(self) -> str:
        link = self._some((0.6, lambda: self._link(2)))
        return self._part("byline", f"{self._phrase(1, 4)} {link}")

    def _heading(self) -> str:
        return f"<h3>{self._phrase(1, 3)}</h3>"

    def _paragraph(self, max_words: int) -> str:
        return f"<p>{self._prose(max_words)}</p>"

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(2, 7))]
        if self._random.random() < 0.3:
            return " | ".join(links)
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def _link(self, max_words: int) -> str:
        return f"<a href='/'>{self._phrase(1, max_words)}</a>"

    def _prose(self, max_words: int) -> str:
        return self._phrase(1, max_words) + self._random.choice(["."] * 9 + [""])

    def _phrase(self, min_words: int, max_words: int) -> str:
        n_words = self._random.randint(min_words, max_words)
        return f"w{self._random.randrange(100_000)}" + " word" * (n_words - 1)

    def _part(self, part: str, content: str) -> str:
        landmark, class_names = _PARTS[part]
        tag = landmark if self._style == "landmarks" else "div"
        needs_class = self._style != "bare" and tag in ("div", "section")
        class_name = self._random.choice(class_names.split()) if needs_class else ""
        return f"<{tag} class='{class_name}'>{content}</{tag}>"

    def _maybe(self, probability: float, part: str, content: str) -> str:
        """Wrap ``content`` in the element for ``part`` with the given probability."""
        return (
            self._part(part, content)
            if self._random.random() < probability
            else content
        )

    def _some(self, *options: tuple[float, Callable[[], str]]) -> str:
        """Render each option independently with its probability and concatenate the results."""
        return "".join(
            render()
            for probability, render in options
            if self._random.random() < probability
        )
