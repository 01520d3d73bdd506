"""Build labelled training pages, either from the markup of real pages or from synthetic layouts."""

from collections.abc import Iterator, Sequence
from html import escape
from random import Random

from oilwake.llm.html_blocks import AD_OR_HIDDEN_CLASSES, Block, extract_leaf_blocks

LabelledPage = tuple[list[Block], list[bool]]

# Maps each page section to its semantic tag and commonly used class names.
_PAGE_SECTIONS = {
    "article": ("article", "article content post entry story main text body"),
    "menu": (
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination tags",
    ),
    "header": ("header", "header masthead topbar banner logo"),
    "footer": ("footer", "footer foot copyright legal contentinfo"),
    "sidebar": (
        "aside",
        "sidebar side aside widget related popular share social complementary",
    ),
    "notice": ("dialog", "cookie cookies consent notice alert modal popup gdpr hidden"),
    "advert": ("aside", "ad ads advert advertisement sponsor sponsored promo"),
    "form": ("form", "form search login newsletter subscribe signup"),
    "comments": (
        "section",
        "comments comment commentlist replies reply discussion responses",
    ),
}
# Class names that describe layout rather than content.
_NEUTRAL_CLASSES = "container wrapper wrap page row col inner box block grid layout site section".split()
# Common phrases for each boilerplate section.
_PHRASES = {
    "menu": ("Home", "News", "About us", "Contact", "Next page"),
    "header": ("Skip to content", "Sign in"),
    "footer": ("© All rights reserved.", "Privacy policy", "Terms of use", "Copyright"),
    "sidebar": ("Related articles", "Most read", "Share this", "Follow us"),
    "notice": (
        "We use cookies to improve your experience.",
        "This site uses cookies.",
        "Accept",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now"),
    "form": ("Subscribe to our newsletter", "Your email", "Search", "Send"),
    "comments": ("Comments", "Leave a reply", "Reply", "wrote:", "says:"),
}
_BOILERPLATE = frozenset(
    {"nav", "header", "footer", "aside", "dialog", "form", "button", "label"}
    | {
        f".{name}"
        for section in _PHRASES
        for name in _PAGE_SECTIONS[section][1].split()
    }
)
_FILLER_WORDS = "a report on the year shows how prices and trade in oil have moved since spring".split()


def label_by_markup(blocks: list[Block]) -> list[bool]:
    """Label blocks inside ``article`` or ``main`` and outside any boilerplate as main text.

    Within an article's header, only the title counts as main text. Pages without this markup get
    no positive labels and should be excluded from training.
    """
    return [
        not path.isdisjoint({"article", "main"})
        and path & _BOILERPLATE <= ({"header", ".header"} if "h1" in path else set())
        for _, path, *_ in blocks
    ]


def generate_synthetic_pages(
    texts: Sequence[str], count: int, seed: int = 0
) -> Iterator[LabelledPage]:
    """Generate labelled pages with random layouts, filling all sections with words from ``texts``.

    Sections are marked by semantic tags, by descriptive class names, or not at all. Unmarked pages
    force the model to rely on block shape and order. Articles also quote whole texts and
    boilerplate phrases, so that wording alone never identifies a block as boilerplate.
    """
    rng = Random(seed)
    words = [*" ".join(texts).split(), *_FILLER_WORDS]
    quotes = [*texts, *(phrase for phrases in _PHRASES.values() for phrase in phrases)]
    for _ in range(count):
        builder = _SyntheticPageBuilder(rng, words, quotes)
        blocks = extract_leaf_blocks(builder.html())
        labels = [block.text.startswith(_SyntheticPageBuilder.MAIN) for block in blocks]
        yield [
            block._replace(text=block.text.lstrip(_SyntheticPageBuilder.MAIN))
            for block in blocks
        ], labels


class _SyntheticPageBuilder:
    # A private-use character that marks main text until the page has been flattened.
    MAIN = "\ue000"

    def __init__(self, rng: Random, words: Sequence[str], quotes: Sequence[str]):
        self._random = rng
        self._words = words
        self._quotable = quotes
        self._styles = rng.choices(
            [["tag"], ["name"], ["tag", "name"], ["none"]], weights=[2, 3, 3, 3]
        )[0]
        self._marked = self._styles != ["none"]

    def html(self) -> str:
        before = self._some(
            notice=0.3, header=0.6, menu=0.8, advert=0.4, sidebar=0.2, form=0.1
        )
        after = self._some(advert=0.2, comments=0.4, form=0.2, sidebar=0.4)
        article = self._article() if self._chance(0.96) else ""
        content = self._random.choice(
            ["{}{}", "<main>{}</main>{}", "<main>{}{}</main>"]
        )
        content = (content if "tag" in self._styles else "{}{}").format(article, after)
        return self._boxed(
            before + self._boxed(content) + self._some(footer=0.85, notice=0.2)
        )

    def _article(self) -> str:
        rng = self._random
        paragraph_template = rng.choice(
            ["<p>{}</p>"] * 7 + ["<p>{}", "<div>{}</div>", "{}<br>"]
        )
        parts = []
        for _ in range(rng.choice([1, 2, 3, 5, 8, 12])):
            main_text = self._prose(rng.choice([4, 30, 60, 60, 120]))
            parts.append(paragraph_template.format(main_text + self._interruption()))
            if self._chance(0.25):
                outer_tag, inner_tag = rng.choice(
                    [
                        ("div", "h2"),
                        ("div", "h3"),
                        ("ul", "li"),
                        ("ol", "li"),
                        ("table", "td"),
                    ]
                    + [
                        ("blockquote", "p"),
                        ("div", "pre"),
                        ("dl", "dd"),
                        ("section", "p"),
                    ]
                )
                num_items = 1 if outer_tag == "div" else rng.randint(1, 4)
                body = "".join(
                    f"<{inner_tag}>{self._prose(14)}</{inner_tag}>"
                    for _ in range(num_items)
                )
                parts.append(
                    body if outer_tag == "div" else f"<{outer_tag}>{body}</{outer_tag}>"
                )
            if self._marked:
                parts.append(
                    self._some(advert=0.12, sidebar=0.06, form=0.03, notice=0.04)
                )
        title = f"<h1>{self._prose(12)}</h1>" if self._chance(0.85) else ""
        if title and "tag" in self._styles and self._chance(0.2):
            title = f"<header>{title}<p>{self._text(5)}</p></header>"
        trailing_sections = (
            self._some(footer=0.1, comments=0.15) if self._marked else ""
        )
        return self._part(
            "article", title + self._boxed("".join(parts)) + trailing_sections
        )

    def _interruption(self) -> str:
        """Now and then, an advert or a hidden note within a paragraph, which may go on after it."""
        if not (self._marked and self._chance(0.08)):
            return ""
        css_class = self._random.choice(sorted(AD_OR_HIDDEN_CLASSES)).lstrip(".")
        return f'<span class="{css_class}">{self._text(8)}</span>' + self._prose(
            30
        ) * self._chance(0.5)

    def _some(self, **probabilities: float) -> str:
        return "".join(
            self._boilerplate(section)
            for section, p in probabilities.items()
            if self._chance(p)
        )

    def _boilerplate(self, section: str) -> str:
        rng = self._random
        phrase = rng.choice(_PHRASES[section]) if self._chance(0.5) else self._text(3)
        link_template = rng.choice(
            ["<li><a>{}</a></li>", "<li><a>{}</a></li>", "<a>{}</a> "]
        )
        max_words = 7 if section == "sidebar" else 2
        links = "".join(
            link_template.format(self._text(max_words))
            for _ in range(rng.randint(2, 6))
        )
        links = f"<ul>{links}</ul>" if "li" in link_template else f"<div>{links}</div>"
        line = (
            f"{phrase} {self._text(rng.choice([10, 10, 60]) if self._marked else 10)}"
        )
        if section == "comments":
            tag = rng.choice(
                ["div", "li", "article" if "tag" in self._styles else "div"]
            )
            author = f"<div><a>{self._text(2)}</a></div>" * (
                self._chance(0.5) or not self._marked
            )
            posts = (
                f"<{tag}>{author}<p>{self._text(60)}</p></{tag}>" for _ in range(4)
            )
            heading = f"<h3>{phrase}</h3>" * (self._chance(0.6) or not self._marked)
            options = [heading + "".join(list(posts)[: rng.randint(1, 4)])]
        elif section == "form":
            fields = f"<label>{phrase}</label><input><button>{self._text(2)}</button>"
            options = [fields, f"<p>{line}</p>{fields}"]
        elif section == "menu":
            options = [links]
        else:
            heading = (
                "h1"
                if section == "header" and self._marked
                else rng.choice(["h2", "h3"])
            )
            title = f"<{heading}>{phrase}</{heading}>"
            options = [
                line,
                line,
                f"<p>{line}</p>",
                f"<p>{line}</p>{links}",
                title + links,
            ]
            options += [f"{title}<p>{line}</p>"] * self._marked
        return self._part(section, rng.choice(options))

    def _part(self, section: str, body: str) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        style = self._random.choice(self._styles)
        css_class = self._random.choice(_NEUTRAL_CLASSES) if self._chance(0.3) else ""
        if (
            style == "name"
            or style == "tag"
            and (section == "comments" or self._chance(0.2))
        ):
            count = self._random.choice([1, 2, 4]) if section == "article" else 1
            css_class += " " + "-".join(self._random.sample(class_names.split(), count))
        tag = tag if style == "tag" else "div"
        return f'<{tag} class="{css_class}">{body}</{tag}>'

    def _boxed(self, body: str) -> str:
        css_class = self._random.choice([*_NEUTRAL_CLASSES, "content", "main"])
        return f'<div class="{css_class}">{body}</div>' if self._chance(0.3) else body

    def _prose(self, max_words: int) -> str:
        """Generate main text with occasional inline formatting or links."""
        inline_tag = self._random.choice(["b", "em", "span", "strong", "code", "a"])
        if self._marked and self._chance(0.3):
            return self.MAIN + escape(self._random.choice(self._quotable))
        if self._chance(0.1) and inline_tag != "a":
            return f"<{inline_tag}>{self.MAIN}{self._text(max_words)}</{inline_tag}>"
        return (
            self.MAIN
            + self._text(max_words)
            + (
                f" <{inline_tag}>{self._text(3)}</{inline_tag}>"
                if self._chance(0.2)
                else ""
            )
        )

    def _text(self, max_words: int) -> str:
        count = self._random.randint(1, max_words)
        return escape(" ".join(self._random.choices(self._words, k=count)))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
