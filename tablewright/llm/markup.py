"""A linear-time HTML tokenizer that tolerates any malformed input."""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""
      <!-- (?: -?> | .*? (?: --!?> | \Z ) )
    | < (?P<slash> /? ) (?P<name> [a-zA-Z] [^\s/>]*+ )
        (?P<attributes> (?: [^>=]++ | = \s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+ ) >?
    | < [!?/] [^>]*+ >?
    """,
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
# End tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}


class Tag(NamedTuple):
    """A start tag, or an end tag if ``attributes`` is None. Names are lowercase."""

    name: str
    attributes: dict[str, str] | None = None


def tokenize_markup(html: str) -> Iterator[Tag | str]:
    """Yield tags and decoded text in document order, skipping comments, declarations and raw text.

    As in a browser, an unclosed construct extends to the end of the page.
    """
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield _decode(html[position : match.start()])
        position = match.end()
        if not match["name"]:
            continue
        name = match["name"].lower()
        if not match["slash"]:
            attributes = _ATTRIBUTE.findall(match["attributes"])
            yield Tag(
                name, {key.lower(): value.strip("\"'") for key, value in attributes}
            )
        if match["slash"] or _SELF_CLOSING.search(match["attributes"][-2:]):
            yield Tag(name)
        elif name in _RAW_TEXT_ENDS:
            position = _RAW_TEXT_ENDS[name].search(html, position).start()
    if position < len(html):
        yield _decode(html[position:])


def _decode(text: str) -> str:
    return unescape(_OVERSIZED_CHAR_REF.sub("�", text)) if "&" in text else text
