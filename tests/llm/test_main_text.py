"""The pages below are synthetic test data and are not used for training."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest

from hoistway.llm import main_text, queries
from hoistway.llm.arrays import Ragged
from hoistway.llm.html_blocks import extract_leaf_blocks
from hoistway.llm.lstm import BiLstm
from tests.llm.corpus import (
    make_df,
    get_sample_dir,
    read_sample_rows,
    with_conflicting_columns,
)

TITLE = "The harbour gets a new crane"
STORY = [
    "After two winters of delay the port authority has put up a crane that can lift a loaded barge clear of the "
    "water, and the yard expects to repair twice as many hulls next year as it did in the last one.",
    "Not all are pleased.",
    "People who live along the quay say that the warning horn wakes them before dawn, and they have asked the "
    "council to keep the work to daylight hours until a quieter signal can be fitted to the machine.",
]
PARTS = {
    "story": f"<h1>{TITLE}</h1>" + "".join(f"<p>{text}</p>" for text in STORY),
    "links": "<ul><li><a href=/>Home</a><li><a href=/n>Local news</a><li><a href=/s>Sport</a><li><a>Weather</a></ul>",
    "remark": "<p>I have lived by the quay for thirty years and never heard such a noise, so thanks for writing.</p>",
}
LAYOUTS = [
    "<header><h1>Coast Courier</h1><nav>{links}</nav></header><main><article>{story}<div class=share-bar>Share it"
    "</div></article><section id=comments><h2>2 comments</h2><article>{remark}</article><article>{remark}</article>"
    "</section></main><aside><h3>About us</h3>{remark}</aside><footer>© Coast Courier</footer>",
    "<div class=cookieNotice>We store cookies. <button>OK</button></div><div id=top-menu>{links}</div>"
    "<div class='post-body'>{story}<div class=ad>Cheap rope, today only.</div></div><div class=comment-list>"
    "<div class=comment>{remark}</div></div><div class=sidebar>{remark}</div><div id=footer>Imprint</div>",
    "<div>{links}</div><div>{story}</div><div><h3>More</h3>{links}</div>"
    "<div>© Coast Courier. All rights reserved.</div>",
    "<table><tr><td>{links}<td>{story}<tr><td><a>Contact</a> | <a>Privacy</a></table>",
    "<nav>{links}</nav><article>{story}<form><label>Your mail</label><button>Send</button></form>"
    "<div class=comments>{remark}{remark}</div></article>",
    "<div class=k1>Our offices are closed on Monday.</div><div class=k2>{links}</div><article>{story}</article>"
    "<div class=k3><div class=k4>{remark}</div><div class=k4>{remark}</div></div>",
    "{story}",
]


@pytest.fixture(scope="module")
def labeller(spark):
    return main_text.fit_labeller(
        queries.read_table(spark, get_sample_dir(), "pages").filter("page_id % 2 = 0")
    )


def make_tiny_network():
    rng = np.random.default_rng(1)
    network = BiLstm(
        {
            name: weight.astype(float)
            for name, weight in BiLstm.untrained(3, 2, rng).weights.items()
        }
    )
    return network, Ragged(rng.standard_normal((9, 3)), np.array([0, 2, 2, 8, 9]))


def test_gradients_match_finite_differences():
    (network, sequences), labels = make_tiny_network(), np.arange(9) % 2

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.predict(sequences))).mean()

    for name, gradient in network.gradients(sequences, labels).items():
        for idx in np.ndindex(gradient.shape):
            baseline = compute_loss()
            network.weights[name][idx] += 1e-7
            assert (compute_loss() - baseline) / 1e-7 == pytest.approx(
                gradient[idx], abs=1e-5
            )


def test_context_is_bidirectional_and_does_not_leak_across_pages():
    network, sequences = make_tiny_network()
    baseline = network.predict(sequences)
    sequences.values[4] += 1
    assert np.flatnonzero(network.predict(sequences) != baseline).tolist() == [
        2,
        3,
        4,
        5,
        6,
        7,
    ]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p> a &amp;\n b&#33; <i>c</i>d<br>e&nbsp;f</p>", ["a & b! cd e f"]),
        (
            "<title>t</title><script>x='</p><p>y'</script><style>p{}</style><!-- <p>z -->a",
            ["a"],
        ),
        ("<div>a<p><b>b<p>c</div>d</span></p>e", ["a", "b", "c", "de"]),
        ("<p hidden>a<p style='DISPLAY: none'>b<p>c<svg><text>d</text></svg>e", ["ce"]),
        ("<![odd[ a ]]><p class>1 < 2 &lt;b&gt;", ["1 < 2 <b>"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=range(6),
)
def test_extracts_blocks_from_edge_case_html(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_main_text_from_unseen_layouts(labeller, layout):
    page = f"<html><body>{layout.format(**PARTS)}</body></html>"
    assert main_text.predict_main_texts([page], labeller)[0].split("\n\n") == [
        TITLE,
        *STORY,
    ]


def test_boilerplate_keywords_in_wrapper_classes_do_not_drop_main_text(spark, tmp_path):
    wrappers = [
        *(
            ("article", classes)
            for classes in (
                "",
                "post tag-social",
                "post has-comments",
                "category-legal",
            )
        ),
        *(
            ("div", classes)
            for classes in (
                "content with-sidebar",
                "sidebar-left entry-content",
                "story commentsOpen",
            )
        ),
        ("section", "main ad-free share-enabled"),
    ]
    layout = "<nav>{links}</nav><{0} class='{1}'>{story}</{0}><div class='post-comments'>{remark}</div>"
    rows = [
        (-i, "u", layout.format(*wrapper, **PARTS))
        for i, wrapper in enumerate(wrappers, 1)
    ]
    rows += read_sample_rows("pages", "page_id", "url", "html")
    pages_df = make_df(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    actual = queries.page_texts(spark, str(tmp_path)).filter("page_id < 0").collect()
    assert [row.text.split("\n\n") for row in actual] == [[TITLE, *STORY]] * len(
        wrappers
    )


def test_extracts_exact_article_text_from_held_out_pages(spark, labeller):
    def extract_article(page):
        blocks = re.split(
            "<p>|</p>|</h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages_df = queries.read_table(spark, get_sample_dir(), "pages").filter(
        "page_id % 2 = 1"
    )
    actual = {
        row.page_id: row.text
        for row in main_text.extract_main_text(pages_df, labeller).collect()
    }
    assert actual == {
        key: extract_article(page)
        for key, page in read_sample_rows("pages", "page_id", "html")
        if key % 2
    }


def test_handles_edge_case_long_and_duplicate_rows(spark, labeller):
    short_page = "<article><p>Größe 🙂 it is.</p></article>"
    long_page = f"<article>{f'<p>{STORY[0]}' * 5000}</article>"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{PARTS['links']}</nav>"),
        (4, "u", long_page),
    ]
    rows += [(5, "u", short_page), (5, "u", short_page), (None, "u", short_page)]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()),
        "text",
        "n_chars",
    )
    texts = ["", "", "", "\n\n".join([STORY[0]] * 5000), *["Größe 🙂 it is."] * 3]
    expected = [
        (*row[:2], text, len(text)) for row, text in zip(rows, texts, strict=True)
    ]
    assert main_text.extract_main_text(pages_df, labeller).collect() == expected


def test_empty_table(spark):
    pages_df = make_df(spark, [], page_id=pa.int64(), url=pa.string(), html=pa.string())
    labeller = main_text.fit_labeller(
        pages_df, main_text.TrainingConfig(layouts=10, steps=2)
    )
    assert main_text.extract_main_text(pages_df, labeller).count() == 0
