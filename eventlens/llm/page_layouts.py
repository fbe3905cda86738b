"""Generate synthetic pages with common web layouts as a prior for the article extractor.

A corpus may lack pages with explicit article markup, comments, sidebars or notices. The synthetic
pages are used only for training. Their text is filler, since only lengths are measured.
"""

import re
from random import Random
from string import ascii_lowercase

_FILLER_WORDS = ["word"] * 5 + ["longer"] * 4 + ["word,", "stop."]

# Wrapper templates for the page, site name and article title, mapped to their sampling weights.
_PAGE_TEMPLATES = {
    "{}": 12,
    "<div>{}</div>": 6,
    "<form>{}</form>": 2,
    '<div class="sidebar">{}</div>': 2,
}
_SITE_NAME_TEMPLATES = {
    "<div>{}</div>": 4,
    "<h1>{}</h1>": 2,
    "<div><h1>{}</h1><p>word word</p></div>": 1,
}
_TITLE_TEMPLATES = {
    "<h1>{}</h1>": 6,
    "<h2>{}</h2>": 2,
    "<header><h1>{}</h1></header>": 2,
    '<div class="entry-header"><h1>{}</h1></div>': 1,
}
# Wrapper templates for each block of an article.
_BLOCK_TEMPLATES = {"{}": 15, "<div>{}</div>": 4, "<div><div>{}</div></div>": 1}


def generate_synthetic_pages(n_pages: int, seed: int) -> list[str]:
    """Generate ``n_pages`` HTML pages with unambiguous markup."""
    return [
        _LayoutGenerator(Random(f"{seed}-{index}")).page() for index in range(n_pages)
    ]


class _LayoutGenerator:
    def __init__(self, rng: Random) -> None:
        self._random = rng

    def page(self) -> str:
        main_column = self._article() + self._some(
            0.35, self._related(), self._comments(), self._form()
        )
        if self._random.random() < 0.5:
            main_column = f"<div>{main_column}</div>"
        columns = [main_column, self._some(0.5, self._sidebar())]
        self._random.shuffle(columns)
        header = f"<header>{self._in_one_of(_SITE_NAME_TEMPLATES, self._text(1, 5))}{self._menu()}</header>"
        top = self._some(0.5, self._notice(), header, self._menu(), self._advert())
        footer_text = self._random.choice(["<p>{}</p>", "{}"]).format(self._text(3, 25))
        footer = f"<footer>{footer_text}{self._some(0.4, self._links())}</footer>"
        bottom = self._some(0.2, self._advert(), self._notice()) + self._some(
            0.8, footer
        )
        body = (
            top
            + self._random.choice(["{}", "<div>{}</div>"]).format("".join(columns))
            + bottom
        )
        variants = [
            self._in_one_of(_PAGE_TEMPLATES, body),
            self._article(),
            top + bottom,
        ]
        return self._with_idle_names(self._random.choices(variants, [17, 2, 1])[0])

    def _article(self) -> str:
        blocks = [
            self._block() for _ in range(self._random.choice([0, 0, 1, 2, 4, 8, 16]))
        ]
        blocks.insert(self._random.choice([0, 0, 1]), f"<p>{self._text(2, 150)}</p>")
        blocks = list(map(self._in_one_of(_BLOCK_TEMPLATES, "{}").format, blocks))
        body_variants = [
            blocks,
            [f"<div>{''.join(blocks)}</div>"],
            [self._text(2, 300)],
        ]
        title = self._some(0.85, self._in_one_of(_TITLE_TEMPLATES, self._text(2, 12)))
        parts = [title, *self._random.choices(body_variants, [14, 5, 1])[0]]
        wrapper = self._random.choice(
            ["<article>{}</article>", "<main>{}</main>", '<div class="post">{}</div>']
        )
        return wrapper.format(
            self._in_sections(parts) + self._some(0.1, self._comments())
        )

    def _in_sections(self, parts: list[str]) -> str:
        """Wrap random ranges of ``parts`` in sections, which may nest or include the title."""
        for _ in range(self._random.choice([0, 0, 1, 2, 4, 6])):
            start, end = sorted(self._random.sample(range(len(parts) + 1), 2))
            heading = self._some(0.5 if start else 0, f"<h2>{self._text(1, 8)}</h2>")
            parts[start:end] = [
                f"<section>{heading}{''.join(parts[start:end])}</section>"
            ]
        return "".join(parts)

    def _block(self) -> str:
        weights = {
            f"<p>{self._text(1, 150)}</p>": 20,
            f"<p>{self._text(3, 60)} <a>{self._text(1, 5)}</a> {self._text(1, 40)}</p>": 4,
            f"<h2>{self._text(1, 8)}</h2>": 2,
            f"<blockquote><p>{self._text(5, 60)}</p></blockquote>": 1,
            f"<div>{self._text(2, 100)}</div>": 1,
            f"<figure><figcaption>{self._text(2, 30)}</figcaption></figure>": 0.5,
            f"<ul>{self._repeated('<li>{}</li>', 2, 25)}</ul>": 1,
            f"<table><tr>{self._repeated('<td>{}</td>', 1, 8)}</tr></table>": 0.5,
            self._advert(): 1,
            self._related(): 0.5,
        }
        return self._random.choices(list(weights), list(weights.values()))[0]

    def _sidebar(self) -> str:
        about = f"<div><h3>{self._text(1, 3)}</h3><p>{self._text(8, 50)}</p></div>"
        return (
            f"<aside>{self._some(0.7, about, self._related(), self._advert())}</aside>"
        )

    def _comments(self) -> str:
        author = self._random.choice(["<div><a>name</a></div>", "<b>name</b>", ""])
        tag = self._random.choice(["div", "article"])
        template = f"<{tag}>{author}<p>{{}}</p></{tag}>"
        thread = self._repeated(template, 3, 80)
        long_comment = template.format(self._text(20, 600))
        entries = self._random.choices([thread, long_comment], [3, 1])[0]
        return (
            f'<div id="comments">{self._some(0.7, "<h3>word word</h3>")}{entries}</div>'
        )

    def _related(self) -> str:
        links = f"<ul>{self._repeated('<li><a>{}</a></li>', 2, 10)}</ul>"
        teaser = f"<article><h3><a>{self._text(2, 8)}</a></h3><p>{{}}</p></article>"
        entries = self._random.choices([links, self._repeated(teaser, 2, 30)], [3, 1])[
            0
        ]
        return f'<div class="related"><h3>{self._text(1, 3)}</h3>{entries}</div>'

    def _menu(self) -> str:
        return f"<nav>{self._links()}</nav>"

    def _links(self) -> str:
        items = f"<ul>{self._repeated('<li><a>{}</a></li>', 1, 2)}</ul>"
        return self._random.choice([items, self._repeated("<a>{}</a> | ", 1, 2)])

    def _form(self) -> str:
        return f"<form><p>{self._text(2, 15)}</p></form>"

    def _notice(self) -> str:
        return f'<div class="notice"><p>{self._text(8, 35)} <a>word</a></p></div>'

    def _advert(self) -> str:
        return f'<div class="advert">{self._text(2, 20)}</div>'

    def _with_idle_names(self, page: str) -> str:
        """Add random class names as noise.

        Most real class names carry no signal, so the model must not overfit to their hashes.
        """
        probability = self._random.choice([0, 0.2, 0.8])

        def add_random_class(tag_match: re.Match) -> str:
            class_name = "".join(self._random.choices(ascii_lowercase, k=8))
            return f"<{tag_match[1]}{self._some(probability, f' class={class_name}')}>"

        return re.sub(r"<(\w+)>", add_random_class, page)

    def _in_one_of(self, templates: dict[str, int], content: str) -> str:
        return self._random.choices(list(templates), list(templates.values()))[
            0
        ].format(content)

    def _some(self, probability: float, *parts: str) -> str:
        return "".join(part for part in parts if self._random.random() < probability)

    def _repeated(self, template: str, min_words: int, max_words: int) -> str:
        count = self._random.randint(2, 6)
        return "".join(
            template.format(self._text(min_words, max_words)) for _ in range(count)
        )

    def _text(self, min_words: int, max_words: int) -> str:
        n_words = round(
            min_words * (max_words / min_words) ** self._random.random() ** 0.7
        )
        return " ".join(self._random.choices(_FILLER_WORDS, k=n_words))
