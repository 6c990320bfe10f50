"""Made-up pages and the text a reader sees."""

import pytest

from ticketyard.llm.html_text import page_texts, visible_text

PAGES = {
    "<p>One<p>Two <b>bold</b>\n text": "One\n\nTwo bold text",
    "<head><title>t</title><style>p{}</style><body>a<script>var x='</p>'</script>b": "ab",
    "<ul><li>a<li>b<ol><li>x<li>y</ol></ul>after": "- a\n- b\n  1. x\n  2. y\n\nafter",
    "<table><tr><th>Name<th>No<tr><td>Anna-Lena<td>7<tr><td>Bo<td>12</table>": "Name       No\nAnna-Lena  7\nBo         12",
    "<div hidden>no</div><div style='display: none'>no<p>no</div><span>yes</span>": "yes",
    "a<br>b &amp; c&nbsp;d": "a\nb & c\xa0d",
    "<pre>x\n  y</pre>z": "x\n  y\n\nz",
    "</div></p>stray": "stray", "": "", "<td>lone cell": "lone cell",
    "<dl><dt>k<dd>v</dl>": "k\n  v",
    "<ol start=5><li>a<li>b</ol>": "5. a\n6. b",
    "<math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math>": "x=1",
    "<svg><desc>no</desc><text>Axis</text></svg>": "Axis",
}


@pytest.mark.parametrize("html", PAGES)
def test_layout(html):
    assert visible_text(html) == PAGES[html]


def test_deep_and_long_pages():
    for tag in ("div", "span"):
        assert visible_text(f"<{tag}>" * 200_000 + "deep") == "deep"
    assert visible_text("<b>x</b> " * 50_000).count("x") == 50_000
    assert visible_text(None) is None


def test_every_page_is_rendered(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    out = page_texts(spark, small_dir)
    assert out.count() == pages.count() and out.filter("length(text) > 100").count() > 0.9 * pages.count()
