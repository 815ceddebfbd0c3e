"""Article extraction from pages made up for the test."""
import random

import numpy as np
import pytest

from gridframes.llm import main_text as M


def page(rng, marked=True):
    words = lambda n: " ".join(rng.choice("alpha beta gamma delta omega sigma".split()) for _ in range(n))
    body = [words(4), *[words(rng.randint(10, 40)) + "." for _ in range(rng.randint(2, 6))]]
    tag = "article" if marked else "div"
    html = (f"<html><head><title>{words(3)}</title><script>var t='</p>';</script></head><body><nav><ul><li><a href=x>{words(1)}</a><li>{words(1)}</ul></nav>"
            f"<div class='ad'>{words(5)}</div><{tag}><h1>{body[0]}</h1>" + "".join(f"<p><b>{p}</b>" for p in body[1:])
            + f"<div id=comments><p>{words(6)}</p></div></{tag}><footer>&copy; {words(4)}</footer></body></html>")
    return html, "\n\n".join(body)


@pytest.fixture(scope="module")
def model():
    rng = random.Random(2)
    return M.train([M.page_blocks(page(rng)[0]) for _ in range(120)])


def test_articles_with_and_without_marks(spark, model):
    rng = random.Random(9)
    made = [page(rng, i % 2 == 0) for i in range(60)]
    rows = [(i, None, html, i) for i, (html, _) in enumerate(made)] + [(90, "u", None, 0), (91, "u", "", 0), (92, "u", "<", 0)]
    got = {r.page_id: r.text for r in M.extract(spark.createDataFrame(rows, "page_id long, url string, html string, n_chars long"), model).collect()}
    assert all(got[i] == made[i][1] for i in range(0, 60, 2))
    assert np.mean([got[i] == made[i][1] for i in range(1, 60, 2)]) > 0.8
    assert got[90] == got[91] == ""


def test_blocks_decode_and_join():
    blocks = M.page_blocks("<p>a &amp; b<br>c <i>d</i>e\n  f<p>g&nbsp;h<!-- x<p> --><td>&#233;<div data-x='>'>last")
    assert [b[0] for b in blocks] == ["a & b c de f", "g h", "é", "last"]


@pytest.mark.parametrize("before", [
    "<svg class='icon' viewBox='0 0 1 1'/>", "<button class=menu>", "<button><button>Menu</button>", "<iframe src='x'/>", "<select>",
    "<svg><svg><text>no</text></svg><text>no</text></svg>", "<svg><title/><path d='M0'/></svg>", "<svg>", "<template><template>no</template>no</template>",
    "<button>no<script>'</button>'</script>no</button>", "<title>no</title>", "<noscript>no</noscript>"])
def test_skipped_elements_leave_the_article(before):
    blocks = M.page_blocks(f"<nav>{before}</nav><article><p>One.</p><button>no</button><svg/><p>Two.</p></article>")
    assert [b[0] for b in blocks if b[0] != "Menu"] == ["One.", "Two."]
    assert all(M.in_article(path) for content, path in blocks if content != "Menu")


def test_custom_tags_are_no_skipped_elements():
    blocks = M.page_blocks("<button-group><p>One.</p></button-group><select-box>Two.</select-box><title-bar>Three.</title-bar>")
    assert [b[0] for b in blocks] == ["One.", "Two.", "Three."]


def test_gradient_matches_differences():
    rng = np.random.default_rng(0)
    x, real = rng.standard_normal((2, 4, M.INPUTS)), np.array([[1, 1, 1, 1], [1, 1, 0, 0]], bool)
    y = rng.integers(0, 2, (2, 4))
    p = {"in": rng.standard_normal((2, M.INPUTS, 4 * M.STATES)) * 0.1, "back": rng.standard_normal((2, M.STATES, 4 * M.STATES)) * 0.3,
         "bias": np.zeros((2, 4 * M.STATES)), "out": rng.standard_normal(2 * M.STATES), "level": np.zeros(1)}

    def loss():
        found = M.forward(p, x, real)[0]
        return -(np.where(y, np.log(found), np.log(1 - found)) * real).sum() / real.sum()
    g = M.gradient(p, x, real, y)
    for name, at in (("in", (0, 3, 5)), ("in", (1, 2, 40)), ("back", (0, 1, 20)), ("back", (1, 4, 2)), ("bias", (0, 13)), ("out", (3,))):
        before = p[name][at]
        p[name][at] = before + 1e-3
        high = loss()
        p[name][at] = before - 1e-3
        slope = (high - loss()) / 2e-3
        p[name][at] = before
        assert abs(slope - g[name][at]) < 1e-3 + 0.02 * abs(slope)
