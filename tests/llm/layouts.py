"""Synthetic web pages in several layouts, each paired with its expected main text."""

from random import Random

from tests.llm.support import generate_text

# Labelled layouts use an <article> tag. The others have only descriptive class names, or no hints.
LABELLED_LAYOUTS = ("semantic", "marked")
UNLABELLED_LAYOUTS = ("named", "opaque", "split", "sections", "table", "flat")


def make_page(layout: str, seed: int) -> tuple[str, str]:
    rng = Random(seed)

    def make_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.getrandbits(32), rng.randint(min_words, max_words))

    def make_element(tag: str, css_class: str, inner_html: str) -> str:
        if layout == "semantic":
            return f"<{tag} class={css_class}>{inner_html}</{tag}>"
        return f"<div class={css_class if layout == 'named' else rng.getrandbits(24)}>{inner_html}</div>"

    def make_links() -> str:
        return (
            "<ul>"
            + "".join(f"<li><a href=/x>{make_text(1, 4)}</a>" for _ in range(5))
            + "</ul>"
        )

    title = make_text(2, 9)
    paragraphs = [
        (make_text(15, 50), make_text(1, 3)) for _ in range(rng.choice([2, 3, 5, 12]))
    ]
    first, *others = (
        f"<p>{text} <a href=/y>{link}</a></p>\n" for text, link in paragraphs
    )
    headline = f"<h1>{title}</h1>"
    rest = "".join(others)
    content_by_layout = {
        "semantic": f"<article>{headline}{first}{make_element('div', 'ad', make_text(5, 15))}{rest}</article>",
        "marked": f"<article>{headline}{first}{rest}</article>",
        "split": headline + make_element("div", "body", first + rest),
        "sections": f"<div>{headline}<section>{first}</section><section>{rest}</section></div>",
        "table": f"<table><tr><td>{make_links()}<td>{headline}{first}{rest}</table>",
        "flat": headline + first + rest,
    }
    comments = (
        make_element("div", "comment", f"<p>{make_text(5, 60)}</p>")
        for _ in range(rng.randint(0, 5))
    )
    sections = [
        make_element("div", "cookie-notice", f"<p>{make_text(15, 35)}</p>"),
        make_element("header", "header", make_element("nav", "menu", make_links())),
        content_by_layout.get(layout)
        or make_element("div", "body", headline + first + rest),
        make_element("section", "comments", "".join(comments)),
        make_element(
            "aside",
            "sidebar",
            f"<h3>{make_text(1, 3)}</h3>{make_links()}<p>{make_text(10, 40)}</p>",
        ),
        make_element("footer", "footer", f"<p>{make_text(5, 25)}</p>{make_links()}"),
    ]
    return f"<body>{''.join(sections)}</body>", "\n".join(
        [title, *map(" ".join, paragraphs)]
    )
