"""Token counts, likelihoods and page texts, on small made-up inputs."""

from __future__ import annotations

import math
import os
from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from listinglens.llm.importance import resample
from listinglens.llm.html_text import extract_text, main_text
from listinglens.llm.subword_likelihood import Lattice, score_documents
from listinglens.llm.token_counts import count_tokens

TEXTS = [
    None, "", "  ", "The cat's HAT, it'll do", "<|endoftext|> x <|ENDOFTEXT|>", "ΑΣ ΟΔΟΣ", "İstanbul ½ ² ١٢", "日本語 한국어 😀👍🏽", "a\xa0b c\x85d\x1ce", "x" * 5000,
    "é café ẞ", "unhappinesses antidisestablish 1234",
]


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    for row in count_tokens(docs, path).collect():
        text = TEXTS[row["doc_id"]] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids)), text
    assert count_tokens(docs.limit(0), path).count() == 0


def test_lattice_sums_over_all_segmentations():
    p = {"▁": 0.1, "▁a": 0.2, "a": 0.3, "b": 0.15, "ab": 0.25}
    lattice = Lattice({piece: math.log(x) for piece, x in p.items()}, math.log(0.001))
    assert math.isclose(lattice.log_probability("ab"), math.log(0.1 * 0.25 + 0.1 * 0.3 * 0.15 + 0.2 * 0.15))
    assert math.isclose(lattice.log_probability("é"), math.log(0.1 * 0.001**2))


def test_base_score_counts_words_and_ends(spark):
    texts = {0: "a b a", 1: "A c", 2: "zebra a", 3: None, 4: "q" * 300}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    scored = score_documents(docs, F.col("doc_id") < 2, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counts = Counter({"a": 3, "b": 1, "c": 1, None: 2})
    for row in scored.collect():
        tokens = [*(texts[row["doc_id"]] or "").lower().split(), None]
        assert row["n_tokens"] == len(tokens) and row["n_known"] == sum(t in counts for t in tokens) and row["train_tokens"] == 7
        assert math.isclose(row["base_score"], sum(math.log10((counts[t] + 1) / (7 + 4 + 1)) for t in tokens))
        assert row["score"] < 0


def test_article_without_its_frame(spark):
    html = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><header>Site</header><nav><a href=x>Home</a></nav>"
        "<div class='wrap with-sidebar'><h2>Head &amp; line</h2><p>First  long <b>paragraph<br>of text, which goes on.<p>Second one with a <a href=y>link</a> in it."
        "<form>Sign up</form><div id='comments'><p>Nice post, thank you for it!</p></div></div><aside>More</aside><footer>&copy;</footer></body></html>"
    )
    expected = "Head & line\nFirst long paragraph of text, which goes on.\nSecond one with a link in it."
    assert main_text(html) == expected
    assert main_text("<body><nav>x</nav></body>") == main_text("") == ""
    assert main_text("<article><p>Cut off in a ta<b cla") == "Cut off in a ta"
    assert main_text("<div>" * 3000 + "deep text") == "deep text"
    pages = spark.createDataFrame([(1, html, "old"), (2, None, "old"), (2, None, "old")], "page_id bigint, html string, text string")
    assert sorted(tuple(row) for row in extract_text(pages).collect()) == [(1, expected), (2, ""), (2, "")]


def test_text_beside_the_densest_element_stays():
    long, short = "A long paragraph that goes on and on about its subject. " * 6, "A short paragraph."
    menu = "<div><ul><li><a href=a>Home</a><li><a href=b>All of our many articles</a></ul></div>"
    inner = f"<div><p>{long}<p>{long}<p>{long}</div>"
    flat = f"<body>{menu}<h1>The title</h1><div><p>{long}</p><p>{long}</p></div></body>"
    assert main_text(flat).split("\n") == ["The title", long.strip(), long.strip()]
    nested = f"<body>{menu}<div><h1>The title</h1><p>{short}</p><p>{long}</p>{inner}<blockquote>{short}</blockquote><div><h2>More</h2><p>{short}</div></div></body>"
    assert main_text(nested).split("\n") == ["The title", short, *[long.strip()] * 4, short, "More", short]
    listed = f"<body>{menu}<div><p>{short}</p><ul><li>{long}<li>{long}<li>{long}</ul><p>{long}</p></div></body>"
    assert main_text(listed).split("\n") == [short, *[long.strip()] * 4]
    bare = f"<body>{menu}<div><div>The title</div>{short}{inner}{short}<div>{menu}<div>{short}</div></div></div></body>"
    assert main_text(bare).split("\n") == ["The title", short, *[long.strip()] * 3, short, short]


def test_sections_named_after_their_headings_stay():
    long = "A long paragraph that goes on and on about its subject. " * 6
    sections = (
        "<h2 id='search'>Search</h2><p>How it finds things.</p><section id='social-history'><h2>Social history</h2><p>How people lived.</p></section>"
        "<section id='comments'><h2>Comments</h2><p>How to write them.</p></section><div class='related-work'><p>What others did.</p></div>"
    )
    frame = (
        "<div class='ad'>Buy this</div><div class='ad-slot-2'>Buy that</div><div class='post social-share'>Tell others</div>"
        "<div id='related-reading'><a href=a>Another article</a></div><p hidden>Not shown</p>"
    )
    expected = [long.strip(), "Search", "How it finds things.", "Social history", "How people lived.", "Comments", "How to write them.", "What others did."]
    assert main_text(f"<body><article><p>{long}</p>{sections}{frame}</article></body>").split("\n") == expected
    anchored = "<h2 id='search'>Search</h2><section id='related-work'><p>What others did.</p></section><div id='comments'><p>Nice post!</p></div>"
    assert main_text(f"<body><div><p>{long}</p><p>{long}</p>{anchored}</div></body>").split("\n")[2:] == ["Search", "What others did."]


def test_readers_comments_go_however_long_they_are():
    # Made-up comments, longer together than the article.
    short, comment = "A short article about a small matter.", "I have read this and would like to say a great deal about it. " * 5
    threads = (
        "<div class='comments'>{}</div>", "<div id='comments'>{}</div>", "<ol class='comment-list'>{}</ol>", "<section class='comment-thread'>{}</section>",
        "<div id='comments'><div class='box'>{}</div></div>",
    )
    for thread in threads:
        thread = thread.format(f"<div><p>{comment}</p></div>" * 6)
        for page in (
            f"<article><h1>Title</h1><p>{short}</p>{thread}</article>", f"<article><h1>Title</h1><p>{short}</p></article>{thread}",
            f"<div><h1>Title</h1><p>{short}</p></div>{thread}", f"<div><h1>Title</h1><p>{short}</p>{thread}</div>",
        ):
            assert main_text(f"<body>{page}</body>") == f"Title\n{short}", page


def test_wrappers_named_after_a_frame_part_keep_the_article():
    text = "<h1>Title</h1><p>What the article says.</p>"
    for page in (
        f"<div class='content-sidebar-wrap'><main>{text}</main><div class='sidebar'><p>Other things</p></div></div><p>Since 1900</p>",
        f"<div class='sidebar-right'><article>{text}</article></div>", f"<article class='sidebar-right'>{text}</article>",
        f"<div class='with-sidebar'>{text}</div>", f"<div class='page-header'><div class='search'>{text}</div></div>",
    ):
        assert main_text(f"<body class='content-sidebar'>{page}</body>") == "Title\nWhat the article says.", page


def test_head_without_an_end_and_formulas():
    assert main_text("<html><head><title>T</title><meta charset=utf-8><style>p{}</style><h1>Title</h1><p>Text</p>") == "Title\nText"
    assert main_text("<head><title>T</title>\n Bare text") == "Bare text"
    formula = "<math><mi>x</mi><mo>=</mo><mn>1</mn><annotation encoding='application/x-tex'>x=1</annotation></math>"
    assert main_text(f"<article><p>Here {formula} holds; press <button>Go</button> now.</p><button>Share</button></article>") == "Here x=1 holds; press Go now."


def test_density_selects_inside_an_article_too():
    long = "A long paragraph that goes on and on about its subject. " * 6
    links = "<ul>" + "".join(f"<li><a href={i}>Item {i}</a>" for i in range(9)) + "</ul>"
    body = f"<h2><a href=#a>Linked heading</a></h2><div><p>{long}</p><p>{long}</p><p>{long}</p></div>"
    for tag in ("article", "main"):
        assert main_text(f"<body><{tag}><div>{links}</div>{body}</{tag}></body>").split("\n") == ["Linked heading", *[long.strip()] * 3]


def test_texts_without_words_are_never_sampled(spark):
    rows = [(i, text) for i, text in enumerate(["good words here", None, "", " \n", "x", "bad bad bad"] * 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    sampled = {row["doc_id"] for row in resample(docs, docs.where("text LIKE 'good%'").select("doc_id")).collect()}
    assert sampled == {i for i, text in rows if (text or "").strip()}
