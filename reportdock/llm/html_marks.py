"""Heuristics for classifying HTML elements by tag, attribute keywords and heading text."""

import re

BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Keywords in class names, ids, roles and labels: English first, then German, French and Spanish.
_COMMENT_WORDS = (
    "comment comments discussion disqus replies reply respond responses "
    "kommentar kommentare commentaire commentaires comentario comentarios"
)
_BOILERPLATE_WORDS = (
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related share sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget anzeige seitenleiste werbung publicite anuncio publicidad"
)
# Affixes joined to those keywords without a separator, as in `sitefooter` and `adbox`.
_NAME_PREFIXES = "bottom left main page reader right site sub top user"
_NAME_SUFFIXES = (
    "area bar block box container form item links list section slot unit wrap wrapper"
)

# Modifier classes such as `has-sidebar` and `comments-open` describe state, not the element's type.
_MODIFIER_PATTERN = re.compile(
    r"(?<![a-z])(?:and|has|with|no|tag|category)[-_]\S*"
    r"|(?<![a-z])[a-z]+[-_](?:closed|disabled|enabled|free)(?![a-z])|comments[-_]open"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ARTICLE_BODY = re.compile(r"\b(?:article|entry|post|story) ?(?:body|content|text)\b")
_COMMENT_HEADING = re.compile(
    r"(?:\d+ )?(?:reader'?s?'? |user )?(?:comments?|replies|kommentare?|commentaires?|comentarios?)"
    r"(?: ?\(\d+\))?:?|\d+ responses?|(?:add|leave|post) a (?:comment|reply)",
    re.IGNORECASE,
)


def _compile_keyword_pattern(keywords: str) -> re.Pattern:
    prefix, keyword, suffix = (
        "|".join(part.split()) for part in (_NAME_PREFIXES, keywords, _NAME_SUFFIXES)
    )
    return re.compile(rf"\b(?:{prefix})?(?:{keyword})(?:{suffix})?\b")


_CATEGORY_PATTERNS = {
    "comments": _compile_keyword_pattern(_COMMENT_WORDS),
    "furniture": _compile_keyword_pattern(_BOILERPLATE_WORDS),
    "header": _compile_keyword_pattern("header"),
    "body": _ARTICLE_BODY,
}


def classify_element(attribute_text: str) -> str:
    """Classify attribute text as "comments", "furniture" (boilerplate), "header", "body" or ""."""
    words = " ".join(
        _NAME_WORD.findall(_MODIFIER_PATTERN.sub("", attribute_text))
    ).lower()
    return next(
        (
            category
            for category, pattern in _CATEGORY_PATTERNS.items()
            if pattern.search(words)
        ),
        "",
    )


def is_comment_heading(heading: str) -> bool:
    """Return whether the text is a typical comment section heading."""
    return bool(_COMMENT_HEADING.fullmatch(heading))
