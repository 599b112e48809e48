"""Generate synthetic web pages in varied layouts, each paired with its expected article text."""

import random

from tests.llm.corpus import prose

NAMING_STYLES = ("elements", "classes", "meaningless", "none")

_SEMANTIC_TAGS = {
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "post": "article",
    "comment": "article",
}


class _HtmlGenerator:
    def __init__(self, seed: int, naming_style: str):
        self.draw = random.Random(seed)
        self._seed = seed
        self._naming = naming_style

    def words(self, min_count: int, max_count: int) -> str:
        return prose(self.draw.random(), self.draw.randint(min_count, max_count))

    def sentences(self, min_count: int, max_count: int) -> str:
        return " ".join(
            f"{self.words(3, 8)}, {self.words(3, 8)}."
            for _ in range(self.draw.randint(min_count, max_count))
        )

    def links(self) -> str:
        return (
            "<ul>"
            + "".join(
                f'<li><a href="/{n}">{self.words(1, 4)}</a></li>' for n in range(6)
            )
            + "</ul>"
        )

    def box(self, role: str, content: str) -> str:
        """Wrap content in an element whose tag or class indicates its role, if the naming style allows."""
        if self._naming == "elements":
            tag = _SEMANTIC_TAGS.get(role, "div")
            return f"<{tag}>{content}</{tag}>"
        class_names = {
            "classes": role,
            "meaningless": prose(f"{self._seed}{role}", 2).replace(" ", ""),
            "none": "",
        }
        return f'<div class="{class_names[self._naming]}">{content}</div>'

    def comment(self) -> str:
        author = self.words(1, 2)
        body = f"<p>{self.sentences(1, 5)}</p>"
        variants = [
            f"<b>{author}</b>{body}",
            self.box("meta", f"{author} says:") + body,
            f"{body}<cite>{author}</cite>",
        ]
        return self.box("comment", variants[self._seed % len(variants)])

    def teaser(self) -> str:
        return self.box(
            "card",
            f'<h3><a href="/more">{self.words(3, 6)}</a></h3><p>{self.sentences(1, 2)}</p>',
        )

    def several(self, generate_fragment, max_count: int) -> str:
        return "".join(
            generate_fragment()
            for _ in range(self.draw.choice([0, *range(2, max_count + 1)]))
        )


def generate_article_page(seed: int, naming_style: str) -> tuple[str, str]:
    """Return the page HTML and article text for an article of one to eight paragraphs.

    The article is surrounded by boilerplate: menus, a notice, a sidebar, teasers and reader comments.
    """
    generator = _HtmlGenerator(seed, naming_style)
    rng, wrap = generator.draw, generator.box
    blocks = [("h1", generator.words(3, 8))]
    for i in range(rng.randint(1, 8)):
        blocks += [("h2", generator.words(2, 5))] * (i > 0 and rng.random() < 0.3) + [
            ("p", generator.sentences(3, 6))
        ]
    headline, *body_blocks = (f"<{tag}>{text}</{tag}>" for tag, text in blocks)
    article = wrap(
        "post",
        headline
        + rng.choice(["".join(body_blocks), wrap("text", "".join(body_blocks))]),
    )

    after_article = wrap("related", generator.several(generator.teaser, 5)) + wrap(
        "comments", generator.several(generator.comment, 12)
    )
    columns = [
        rng.choice([article + after_article, wrap("column", article + after_article)])
    ]
    columns.insert(
        rng.randint(0, 1),
        wrap("sidebar", f"<p>{generator.sentences(1, 2)}</p>{generator.links()}"),
    )
    header = wrap("notice", f"<p>{generator.sentences(1, 3)}</p>") + wrap(
        "menu", generator.links()
    )
    body = (
        header
        + "".join(columns)
        + wrap("footer", f"<p>{generator.sentences(1, 2)}</p>")
    )
    return (
        f"<html><body>{rng.choice([body, wrap('page', body)])}</body></html>",
        " ".join(text for _, text in blocks),
    )
