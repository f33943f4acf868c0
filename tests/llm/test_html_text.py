"""Main text of small pages. All pages are made up for this test."""

import time

import pytest

from balancete.llm.html_text import main_text, run_main_text

PROSE = "The river was high that year and the people of the town went up to the hills with all they had, for it was not safe to stay."
MORE = "It was in the spring that they came back, and what they found of their homes was not much more than the walls and a few trees."

RUSSIAN = "Весной люди вернулись в город и нашли на месте своих домов только стены и несколько старых деревьев у реки."


@pytest.mark.parametrize(
    "html, expected",
    [
        (None, ""),
        ("", ""),
        ("no markup", "no markup"),
        ("<nav>Menu</nav><p>Moved to the hills.</p><footer>Foot</footer>", "Moved to the hills."),
        (f"<form id='page'><nav>Menu</nav><article><p>{PROSE}</p></article><input></form>", PROSE),
        (f"<form id='page'><nav>Menu</nav><div><p>{PROSE}</p></div><footer>Foot</footer></form>", PROSE),
        ("<nav>Menu</nav><form><p>Your name</p><p>Your address</p></form>", ""),
        (f"<p>{PROSE}</p><form><p>{MORE}</p></form>", PROSE),
        (f"<svg-icon name='x'></svg-icon><article><video-card></video-card><p>{PROSE}</p></article>", PROSE),
        (f"<div><p>{PROSE}</p><p>{MORE}</p></div><article><h3>One</h3><p>The next story.</p></article><article><h3>Two</h3><p>And one more.</p></article>", f"{PROSE}\n\n{MORE}"),
        (f"<article><p>{PROSE}</p></article><article><p>{MORE}</p></article>", f"{PROSE}\n\n{MORE}"),
        (f"<p>{PROSE}", PROSE),
        (f"<nav><ul><li><a href='/a'>Home</a><li>{PROSE}</ul></nav><article><h1>High  water</h1><p>{PROSE}<p>Short.</article><footer>{PROSE}</footer>", f"High water\n\n{PROSE}\n\nShort."),
        (f"<article><p>a &amp; b&nbsp;&#x41;&eacute;<br>c\n\td</p><!-- <p>x</p> --><script>var t='</p><p>';</script></article>", "a & b Aé c d"),
        (f"<div class='post'><h2>Title</h2><p>{PROSE}</p><p>Yes.</p><p>{MORE}</p></div><div id='comments'><p>{PROSE}</p></div>", f"Title\n\n{PROSE}\n\nYes.\n\n{MORE}"),
        (f"<div><p><a href='x'>{PROSE}</a></p><p>{MORE}</p></div>", MORE),
        (f"<article><p>{PROSE}</p><div class='ad-box'>Buy this now</div><aside>{MORE}</aside><p>{MORE}</p></article>", f"{PROSE}\n\n{MORE}"),
        (f"<article><p title='a > b'>x <b>y</b>z 1 < 2</p></article>", "x yz 1 < 2"),
        (f"<article><header><h1>T</h1></header><table><tr><td>a<td>b<tr><td>c</table></article>", "T\n\na b\n\nc"),
        (f"<nav>Menu</nav><p>{RUSSIAN}</p><footer>Foot</footer>", RUSSIAN),
        (f"<p>{PROSE}</p><nav>Menu</nav><p>{RUSSIAN}</p><footer>Foot</footer>", f"{PROSE}\n\n{RUSSIAN}"),
        ("<nav>Menu</nav>" + "<p>He went home at last.</p>" * 4 + "<footer>Foot</footer>", "\n\n".join(["He went home at last."] * 4)),
        (f"<div class='layout has-sidebar'><div><article><p>{PROSE}</p></article></div><div class='comments'><article>{MORE}</article></div></div>", PROSE),
        (f"<article><div class='entry-header'><h1>Title</h1></div><p>{PROSE}</p></article>", f"Title\n\n{PROSE}"),
        (f"<article><p>{PROSE}</p></article><div class='comments'><article>{MORE}</article></div>", PROSE),
        ("<article>" + "<div>" * 5000 + "deep", "deep"),
        (f"<article><p>{'long ' * 50000}</p></article>", ("long " * 50000).strip()),
    ],
)
def test_main_text(html, expected):
    assert main_text(html) == expected


@pytest.mark.parametrize("piece", ["<a ", "<svg ", "</a ", "<a href='x' ", "<! "])
def test_unclosed_tags_take_linear_time(piece):
    start = time.perf_counter()
    main_text(piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - start < 10


def test_every_page_of_the_table(spark, tmp_path):
    rows = [(1, "u", f"<p>{PROSE}é", "x"), (1, "u", f"<p>{PROSE}é", "x"), (None, None, None, None)]
    spark.createDataFrame(rows, "page_id bigint, url string, html string, text string").write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted(map(tuple, run_main_text(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted([(1, "u", PROSE + "é", len(PROSE) + 1)] * 2 + [(None, None, "", 0)], key=str)
