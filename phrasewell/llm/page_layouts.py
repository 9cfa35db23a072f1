"""Synthetic pages with known main text, in common website layouts.

They give the extractor training cases that a corpus's own well-annotated pages lack: articles
surrounded by comments and sidebars, in semantic, class-only or unlabelled markup, and articles
whose own elements have boilerplate-like names. The text is random, since no feature uses the words.
"""

import random
from string import ascii_lowercase

from phrasewell.llm.dom import CUE_WORDS, LAYOUT_WORDS

_SEMANTIC_TAGS = {
    "article": "article",
    "main": "main",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_MISLEADING_CUES = [cue for cue in CUE_WORDS if cue not in ("article", "main")]


def made_up_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page's HTML and main text deterministically from ``seed``."""
    page = _SyntheticPage(seed)
    return page.html(), "\n".join(page.main_texts)


class _SyntheticPage:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._style = self._random.choice(
            ["semantic", "semantic", "named", "named", "bare"]
        )
        self._misleading = self._random.choice([0, 0.15, 0.5])
        self._n_boxes = (
            0 if self._style == "bare" else self._random.choice([0] * 9 + [1, 2, 3])
        )
        self.main_texts: list[str] = []

    def html(self) -> str:
        column = self._some(self._menu, self._advert) + self._article()
        column += self._teasers() * self._chance(0.25)
        column += self._some(self._comments, self._links, self._advert, self._form)
        if self._chance(0.6):
            column = self._part("main", column)
        columns = [column, self._some(self._sidebar)]
        self._random.shuffle(columns)
        top = self._some(self._notice, self._header, self._menu, self._advert)
        bottom = self._some(self._links, self._footer, self._footer, self._notice)
        return self._wrapped(top + self._wrapped("".join(columns)) + bottom)

    def _article(self) -> str:
        title = self._title() if self._chance(0.9) else ""
        body = self._boxed(self._kept("p", 1 if self._style != "bare" else 20, 120))
        for _ in range(self._random.choice([0, 1, 2, 2, 4, 6, 9])):
            is_citation = self._style != "bare" and self._chance(0.1)
            body += self._boxed(self._sources() if is_citation else self._passage())
            if self._style != "bare" and self._chance(0.2):
                body += self._inset()
        if self._chance(0.2):
            body += self._kept("h2", 1, 6) if self._chance(0.3) else ""
            body += self._for_subscribers()
            body += self._kept("p", 1, 60) if self._chance(0.3) else ""
        if self._chance(0.3):
            body = f"<div class='{self._name('main')} {self._topic()}'>{body}</div>"
        if self._style != "bare" and self._chance(0.5):
            body += self._some(self._inset, self._footer, self._comments)
        return self._part("article" if self._chance(0.7) else "main", title + body)

    def _title(self) -> str:
        is_link = self._style != "bare" and self._chance(0.1)
        title = self._kept_link("h1") if is_link else self._kept("h1", 1, 12)
        return self._part("header", title) if self._chance(0.25) else self._boxed(title)

    def _boxed(self, inner_html: str) -> str:
        """Wrap a block in its own nested divs, as page builders do."""
        return "<div>" * self._n_boxes + inner_html + "</div>" * self._n_boxes

    def _sources(self) -> str:
        """Generate links that belong to the article, in a paragraph, a list or a table."""
        tag = self._random.choice(["p", "ol", "table"])
        repeats = range(self._random.randint(1, 5))
        if tag == "p":
            return self._kept_link(tag)
        if tag == "ol":
            return f"<ol>{''.join(self._kept_link('li') for _ in repeats)}</ol>"
        rows = (
            f"<tr>{self._kept('th', 1, 4)}{self._kept_link('td')}</tr>" for _ in repeats
        )
        return f"<table>{''.join(rows)}</table>"

    def _inset(self) -> str:
        if self._chance(0.35):
            cue = self._random.choice(
                ["advert", "advert", "footer", "form", "links", "notice"]
            )
            tag, random_suffix_prob = self._random.choice([("p", 0), ("div", 1)])
            class_name = self._name(cue, random_suffix_prob)
            return f"<{tag} class='{class_name}'>{self._prose(1, 16)}</{tag}>"
        builders = [
            self._advert,
            self._links,
            self._form,
            self._sidebar,
            self._notice,
            self._offer,
        ]
        return self._random.choices(builders, [3, 2, 1, 1, 1, 2])[0]()

    def _for_subscribers(self) -> str:
        """Generate the rest of an article, marked as paywalled."""
        class_name = self._name("paywall")
        repeats = range(self._random.randint(1, 5))
        if len(repeats) == 1 or self._chance(0.6):
            return "".join(self._kept("p", 5, 80, class_name) for _ in repeats)
        return f"<div class='{class_name}'>{''.join(self._kept('p', 10, 80) for _ in repeats)}</div>"

    def _section(self) -> str:
        tag = self._random.choice(["section", "section", "div"])
        has_heading = tag == "div" or self._chance(0.8)
        section_id = self._topic()
        inner_html = self._kept("h2", 1, 6, "") if has_heading else ""
        for _ in range(self._random.randint(1, 3)):
            inner_html += self._kept("p", 6, 90)
        if self._chance(0.25):
            inner_html += self._definitions()
        if has_heading and tag == "section" and self._chance(0.25):
            # A section whose id is just "comments" counts as main text only if more sections follow.
            cue = self._random.choice(["discussion"] * 3 + _MISLEADING_CUES)
            next_sections = (
                self._section()
                if cue in ("advert", "comments") or self._chance(0.5)
                else ""
            )
            return (
                f"<{tag} id='{self._name(cue, 0)}'>{inner_html}</{tag}>{next_sections}"
            )
        return f"<{tag} id='{section_id}'>{inner_html}</{tag}>"

    def _definitions(self) -> str:
        repeats = range(self._random.randint(1, 2))
        entries = (
            f"{self._kept('dt', 1, 4)}<dd>{self._kept('p', 3, 60)}</dd>"
            for _ in repeats
        )
        return f"<dl>{''.join(entries)}</dl>"

    def _passage(self) -> str:
        kinds = [
            "p",
            "h2",
            "ul",
            "table",
            "blockquote",
            "pre",
            "section",
            "div",
            "linked",
        ]
        kind = self._random.choices(kinds, [10, 3, 1, 1, 1, 1, 6, 1, 2])[0]
        repeats = range(self._random.randint(1, 4))
        if kind == "ul":
            items = (self._kept("li", 1, 25, "") for _ in repeats)
            return f"<ul class='{self._topic()}'>{''.join(items)}</ul>"
        if kind == "table":
            rows = (
                f"<tr>{self._kept('td', 1, 4)}{self._kept('td', 1, 8)}</tr>"
                for _ in repeats
            )
            return f"<table class='{self._topic()}'>{''.join(rows)}</table>"
        if kind == "section":
            return self._section()
        if kind == "h2":
            class_name = self._name(
                self._random.choice(_MISLEADING_CUES), 0.6
            ) * self._chance(0.5)
            return self._kept("h2", 1, 10, class_name) + self._kept("p", 1, 120)
        if kind == "linked":
            before = self._words(2, 40)
            link = self._words(1, 6)
            after = self._prose(2, 40)
            self.main_texts.append(f"{before} {link} {after}")
            return f"<p>{before} <a href='/'>{link}</a> <em>{after}</em></p>"
        return self._kept(kind, 1, 200, "" if kind == "div" else None)

    def _menu(self) -> str:
        return self._part("menu", self._link_list(2))

    def _links(self) -> str:
        return self._part("links", self._caption() + self._link_list(9))

    def _teasers(self) -> str:
        tag = "article" if self._style == "semantic" and self._chance(0.6) else "div"
        class_name = self._name(self._random.choice(["", "", "article"]))
        cards = "".join(
            f"<{tag} class='{class_name}'><h3>{self._link(9)}</h3>{self._blurb()}</{tag}>"
            for _ in range(self._random.randint(2, 5))
        )
        return self._part(
            self._random.choice(["", "", "links"]), self._caption() + cards
        )

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "h2", "h1"])
        site_name = (
            self._link(3) if tag == "h1" or self._chance(0.5) else self._words(1, 4)
        )
        return self._part(
            "header", f"<{tag}>{site_name}</{tag}>{self._some(self._blurb, self._menu)}"
        )

    def _footer(self) -> str:
        return self._part("footer", self._some(self._menu) + self._blurb())

    def _sidebar(self) -> str:
        widgets = self._some(
            self._blurb, self._advert, self._form, lambda: self._link_list(8)
        )
        return self._part("sidebar", self._caption() + widgets)

    def _notice(self) -> str:
        return self._part("notice", self._blurb() + self._some(lambda: self._link(2)))

    def _advert(self) -> str:
        return self._part(
            "advert", self._link(12) if self._chance(0.3) else self._blurb()
        )

    def _offer(self) -> str:
        cue = self._random.choice(["form", "links", "paywall"])
        return self._part(
            cue, self._blurb(14) + self._random.choice([self._link(3), "<input>"])
        )

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 3)}</label><input>"
        return f"<form>{self._caption()}{self._some(self._blurb)}{fields}</form>"

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "li", "article" if self._style == "semantic" else "div"]
        )
        comment_class = self._name(self._random.choice(["comments", ""]))
        text_class = self._name("main")
        has_byline = self._style == "bare" or self._chance(0.6)
        author = self._link(2) if self._style == "bare" or self._chance(0.7) else ""
        entries = (
            (
                f"<{tag} class='{comment_class}'><div>{author} {self._words(1, 3)}</div>"
                f"<div class='{text_class}'>{self._blurb(90)}</div></{tag}>"
                if has_byline
                else f"<p>{self._prose(3, 120)}</p>"
            )
            for _ in range(self._random.randint(1, 6))
        )
        cue = "comments" if not has_byline or self._chance(0.7) else "discussion"
        return self._part(cue, self._caption() + "".join(entries))

    def _part(self, cue: str, inner_html: str) -> str:
        if self._style == "semantic" and cue in _SEMANTIC_TAGS and self._chance(0.85):
            return f"<{_SEMANTIC_TAGS[cue]}>{inner_html}</{_SEMANTIC_TAGS[cue]}>"
        omit_class = cue in ("article", "main", "menu", "header") and self._chance(0.2)
        tag = "section" if self._style != "bare" and self._chance(0.25) else "div"
        return f"<{tag} class='{self._name('' if omit_class else cue)}'>{inner_html}</{tag}>"

    def _name(self, cue: str, random_suffix_prob: float = 0.2) -> str:
        if not cue or self._style == "bare":
            return ""
        word = self._random.choice(CUE_WORDS[cue].split())
        if self._chance(random_suffix_prob):
            return f"{word}-{self._words(1, 1)}"
        return (
            f"{word}-{self._random.choice(LAYOUT_WORDS)}" if self._chance(0.3) else word
        )

    def _topic(self) -> str:
        """Sometimes return a misleading name for article content, e.g. related-work or binary-search."""
        return self._name(self._random.choice(_MISLEADING_CUES), 1) * self._chance(
            self._misleading
        )

    def _wrapped(self, inner_html: str) -> str:
        while self._chance(0.35):
            cue = self._random.choices(["", "main", "sidebar"], [8, 3, 1])[0]
            inner_html = f"<div class='{self._name(cue)}'>{inner_html}</div>"
        return inner_html

    def _link_list(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(1, 6))]
        if self._chance(0.3):
            return " | ".join(links)
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def _link(self, max_words: int) -> str:
        return f"<a href='/'>{self._words(1, max_words)}</a>"

    def _caption(self) -> str:
        return f"<h3>{self._words(1, 3)}</h3>" if self._chance(0.5) else ""

    def _blurb(self, max_words: int = 35) -> str:
        text = self._prose(2, max_words)
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _kept(
        self, tag: str, min_words: int, max_words: int, class_name: str | None = None
    ) -> str:
        if class_name is None:
            class_name = self._topic() * self._chance(0.25)
        self.main_texts.append(
            (self._prose if self._chance(0.8) else self._words)(min_words, max_words)
        )
        return f"<{tag} class='{class_name}'>{self.main_texts[-1]}</{tag}>"

    def _kept_link(self, tag: str) -> str:
        self.main_texts.append(self._words(1, 12))
        return f"<{tag}><a href='/'>{self.main_texts[-1]}</a></{tag}>"

    def _prose(self, min_words: int, max_words: int) -> str:
        words = self._words(min_words, max_words).split()
        return " ".join(word + "," * self._chance(0.12) for word in words) + "."

    def _words(self, min_words: int, max_words: int) -> str:
        n_words = round(
            min_words + (max_words - min_words) * self._random.random() ** 2
        )
        lengths = self._random.choices(range(3, 9), k=n_words)
        return " ".join(
            "".join(self._random.choices(ascii_lowercase, k=length))
            for length in lengths
        )

    def _some(self, *builders) -> str:
        return "".join(build() for build in builders if self._chance(0.45))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
