"""Infer the semantic role of an HTML element from its tag, ARIA role, classes and id."""

import re
from enum import Enum, auto
from functools import lru_cache

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
# Embedded graphics and media. Any text inside is a label or fallback content for old browsers.
EMBEDDED_TAGS = frozenset("audio canvas object svg video".split())
_BOILERPLATE_TAGS = EMBEDDED_TAGS | frozenset(
    "aside button datalist dialog footer menu nav select template".split()
)

# Words in class names and ids that indicate boilerplate and rarely describe a page's topic.
_STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs comments footer "
    "masthead nav navbar popup promo replies sidebar sponsored topbar widget".split()
)
# These also indicate boilerplate, except in compound names like "market-share" or "side-effects".
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | frozenset(
    "advertising alert alertdialog aside banner comment complementary consent contentinfo cookie "
    "cookies copyright dialog foot gdpr menu modal navigation newsletter notice pagination "
    "related reply search share sharing side social sponsor subscribe".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_BODY_WORDS = frozenset("body content text".split())
# These describe only an element's position or layout.
_LAYOUT_WORDS = _ARTICLE_WORDS | frozenset(
    "area articles bar block bottom box button buttons container form global inline inner item "
    "left links list main page panel posts primary reader right secondary section signup site "
    "slot top unit user wrap wrapper".split()
)

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" or "tag-social" describe an element's contents, not its role.
_QUALIFIER_PATTERN = re.compile(
    r"(?<![\w-])(?:category|has|is|no|tag|with|without)[_-]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Role(Enum):
    """The semantic role of an element.

    ``FURNITURE`` is boilerplate identified by its tag or by being hidden, and ``NAMED_FURNITURE``
    by a whole name, such as a class or id. A ``SLOT`` only has a boilerplate word within a longer
    name, which is inconclusive on its own.
    """

    FURNITURE = auto()
    NAMED_FURNITURE = auto()
    SLOT = auto()
    HEADER = auto()
    MAIN = auto()
    ARTICLE = auto()
    ARTICLE_BODY = auto()


@lru_cache(maxsize=256)
def role_of(tag: str, attributes: str) -> Role | None:
    """Return the role indicated by an opening tag, if any."""
    if tag in ("html", "body"):
        return None
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "")
    )
    if tag in _BOILERPLATE_TAGS or is_hidden:
        return Role.FURNITURE
    if "main" in (tag, attrs.get("role")):
        return Role.MAIN

    names = _names(tag, attrs)
    semantic_names = [words - _LAYOUT_WORDS for words in names]
    if tag == "form" or any(
        words and words <= _BOILERPLATE_WORDS for words in semantic_names
    ):
        return Role.NAMED_FURNITURE
    if tag == "header" or {"header"} in semantic_names:
        return Role.HEADER
    article_names = [words - _LAYOUT_WORDS for words in names if words & _ARTICLE_WORDS]
    if any(words and words <= _BODY_WORDS for words in article_names):
        return Role.ARTICLE_BODY
    if tag == "article" or (
        tag not in PROSE_TAGS and any(words <= _ARTICLE_WORDS for words in names)
    ):
        return Role.ARTICLE
    return (
        Role.SLOT
        if tag != "section"
        and any(words & _STRONG_BOILERPLATE_WORDS for words in names)
        else None
    )


def _names(tag: str, attrs: dict[str, str]) -> list[set[str]]:
    """Tokenize each role, class, itemprop and id name of an element into a set of words."""

    def tokenize_attribute(attribute: str) -> list[set[str]]:
        names = _QUALIFIER_PATTERN.sub("", attrs.get(attribute, "")).split()
        return [set(map(str.lower, _NAME_WORD_PATTERN.findall(name))) for name in names]

    # The id of a heading or section usually repeats its title, so it names a topic, not a role.
    ids = [] if tag in HEADING_TAGS else tokenize_attribute("id")
    if tag == "section":
        ids = [words for words in ids if words & _STRONG_BOILERPLATE_WORDS]
    return list(
        filter(
            None,
            tokenize_attribute("role")
            + tokenize_attribute("class")
            + tokenize_attribute("itemprop")
            + ids,
        )
    )
