"""Operators that look at one text at a time. All texts here are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowaudit.llm import byte_bpe, language_id, page_text, personal_data, queries, token_counts
from tests.conftest import data_folder

ODD_TEXTS = [None, "", " \n ", "a", "é中🙂", "word " * 30_000, "x" * 100_000, "A\x00\x1c\x85b"]


def odd_frame(spark, **extra):
    rows = [(i, text, None, "clash") for i, text in enumerate(ODD_TEXTS)] + [(0, None, None, "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n string")


@pytest.mark.parametrize("more", [(), ("▁",), ("▁", "中", "▁中中")])
def test_piece_counts_match_a_greedy_search(more):
    pieces = ("▁un", "▁u", "▁aff", "a", "aff", "able", "ab", "le", "ffa", "f", "x", *more)
    counter = token_counts.PieceCounter(pieces)

    def greedy(word):
        word, count, at = "▁" + word, 0, 0
        while at < len(word):
            ends = [end for end in range(len(word), at, -1) if word[at:end] in pieces]
            # Without a piece, the bytes of one character are counted.
            count, at = (count + 1, ends[0]) if ends else (count + len(word[at].encode()), at + 1)
        return count

    rng = random.Random(3)
    words = ["unaffable", "unaffabl"] + ["".join(rng.choice("unaffblexé中") for _ in range(rng.randint(1, 9))) for _ in range(5000)]
    assert [counter[w] for w in words] == [greedy(w) for w in words]


def test_token_counts_of_odd_texts(spark):
    df = odd_frame(spark)
    out = df.select("doc_id", token_counts.token_count(spark, "text", ("▁", "▁a", "▁word")).alias("n")).select("doc_id", "n.*").collect()
    assert [(r.n_words, r.n_tokens) for r in out][:6] == [(0, 0), (0, 0), (0, 0), (1, 1), (1, 10), (30_000, 30_000)]
    assert token_counts.token_count(spark, "text", ("▁a",)) is not None and df.limit(0).select(token_counts.token_count(spark, "text", ("▁a",))).count() == 0


@pytest.fixture(scope="module")
def coder():
    return byte_bpe.ByteBpe(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


@pytest.fixture(scope="module")
def reference(coder):
    import tiktoken

    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=coder._ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=80) | st.text(alphabet="aathe \n\t'sé12!\x1c\x85　", max_size=120))
def test_bpe_ids_equal_the_merges_and_decode_exactly(coder, reference, text):
    ids = coder.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
    assert coder.decode(ids) == text.encode()


def test_bpe_of_odd_texts(spark, coder):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    out = odd_frame(spark).withColumn("ids", byte_bpe.encode(spark, "text", ranks)).withColumn("back", byte_bpe.decode(spark, "ids", ranks))
    assert [bytes(row.back) for row in out.collect()][:8] == [(text or "").encode() for text in ODD_TEXTS]


def test_personal_data_spans():
    text = (
        "Mail a.b@x.org_c@y.de or 10.0.0.255, not 10.0.0.256. Card 4111 1111 1111 1111 0 no, 4111-1111-1111-1111 yes. "
        "+1 (389) 555-5010 and +12 34. IBAN GB82 WEST 1234 5698 7654 32. phone: 030 1234 5678"
    )
    found = [(span.kind, text[span.start : span.end]) for span in personal_data.find_spans(text)]
    assert ("email", "a.b@x.org") in found and ("email", "_c@y.de") in found
    assert ("ip", "10.0.0.255") in found and not any("256" in value for _, value in found)
    assert ("card", "4111-1111-1111-1111") in found and len([k for k, _ in found if k == "card"]) == 1
    assert ("phone", "+1 (389) 555-5010") in found and ("iban", "GB82 WEST 1234 5698 7654 32") in found
    assert ("local_phone", "030 1234 5678") in found
    assert personal_data.find_spans(None) == [] == personal_data.find_spans("a" * 200_000 + "1" * 200_000)


def test_account_numbers_end_where_their_country_says():
    # Example numbers from the public description of the format.
    for number in ("ES91 2100 0418 4502 0005 1332", "GB82WEST12345698765432", "NO93 8601 1117 947", "DE89 3704 0044 0532 0130 00"):
        for text in (number, f"{number} OK", f"NR {number} AB12 AND MORE", f"({number})"):
            assert [text[span.start : span.end] for span in personal_data.find_spans(text) if span.kind == "iban"] == [number]
    assert personal_data.find_spans("ES92 2100 0418 4502 0005 1332 or XX91 2100 0418 4502") == []


def test_spans_of_a_context_kind_go_where_a_base_kind_overlaps():
    text = "phone +49 30 1234 5678, 030 1234 5678, 4111 1111 1111 1111, 10.0.0.25 " * 40
    base = [span for span in personal_data.find_spans(text) if span.kind in personal_data.BASE_KINDS]
    others = [span for span in personal_data.find_spans(text) if span.kind not in personal_data.BASE_KINDS]
    proposed = [span for span, score in personal_data._scored(text) if score >= personal_data.MIN_SCORE and span.kind not in personal_data.BASE_KINDS]
    assert others == [s for s in proposed if not any(s.start < b.end and b.start < s.end for b in base)]
    assert len(others) == 40 and len(proposed) > 40


def test_telling_words_on_either_side_and_before_lists():
    # All numbers are made up for the test.
    def found(text):
        return [(span.kind, text[span.start : span.end]) for span in personal_data.find_spans(text)]

    listed = [f"{100 + i}-45-6789" for i in range(9)]
    assert found("SSN: " + ", ".join(listed)) == [("national_id", value) for value in listed]
    assert found("123-45-6789 is my SSN") == [("national_id", "123-45-6789")]
    assert found("030 1234 5678 is my phone") == [("local_phone", "030 1234 5678")]
    assert found("SSN 123-45-6789, phone 030 1234 5678") == [("local_phone", "030 1234 5678"), ("national_id", "123-45-6789")]
    assert found("Part 123-45-6789 is sold out") == []


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet="a1@.-+ ()_%", max_size=60))
def test_emails_and_addresses_match_the_plain_patterns(text):
    spans = personal_data.find_spans(text)
    emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert [(s.start, s.end) for s in spans if s.kind == "email"] == emails
    parts = [m for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)]
    assert [(s.start, s.end) for s in spans if s.kind == "ip"] == [m.span() for m in parts if max(map(int, m[0].split("."))) <= 255]


def test_personal_data_of_a_table(spark):
    rows = {row.doc_id: row for row in queries.document_personal_data(spark, data_folder("odd")).collect()}
    assert all(row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest() for row in rows.values() if "local" not in row.spans)
    assert sum(row.n_email for row in rows.values()) > 0


def test_languages_of_held_out_documents_and_odd_texts(spark):
    folder = data_folder("sf0.01")
    predicted = queries.document_languages(spark, folder)
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = predicted.where("held_out").join(truth, "doc_id").where("lang is not null").collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.97 * len(rows) > 0
    model = language_id.train([b"abc", b"xyz"] * 50, ["one", "two"] * 50)
    answers = language_id.Labeller(model).predict(["abc abc", "XYZ", None, "", "123 !", "z" * 1000])
    assert [label for label, _ in answers] == ["one", "two", "und", "und", "und", "two"]
    assert all(0 <= score <= 1 for _, score in answers)


def test_languages_without_letters_or_labels(spark):
    model = language_id.train([b"abc", b"xyz"] * 50, ["one", "two"] * 50)
    answers = language_id.Labeller(model).predict(["\xbd \xb2 \u2460", "\xbdabc", "\u2160"])
    assert [language for language, _ in answers] == ["und", "one", "und"]
    assert language_id.letter_runs("Ab\xbdC d_e \u4f60\u597d") == ["ab", "c", "d", "e", "\u4f60\u597d"]
    texts = spark.createDataFrame([("some words", None), (None, "en")], "text string, lang string")
    assert language_id.fit(texts) is None
    assert [row[0] for row in texts.select(language_id.language(spark, "text", None).alias("p")).select("p.lang_pred").collect()] == ["und", "und"]


def test_page_text_leaves_out_everything_but_the_article(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><header>Site</header><nav><a>Home</a></nav>"
        "<div class='post-12'><h1>Head &amp; line</h1><p>First  <b>bold</b>\n text<p>Second<br>line"
        "<div class='comments'><p>Nice!</p></div><form>Join</form></div><aside>More</aside><div id='cookie-notice'>OK?</div></body>"
    )
    rows = [(1, "http://A.example/1", page), (2, "http://a.example/2", page.replace("12", "13")), (3, None, None), (4, "x", "<"), (5, "", "plain")]
    df = spark.createDataFrame(rows, "page_id int, url string, html string")
    out = {row.page_id: row.text for row in page_text.main_text(df).collect()}
    assert out == {1: "Head & line\nFirst bold text\nSecond line", 2: "Head & line\nFirst bold text\nSecond line", 3: "", 4: "<", 5: "plain"}
    assert [row.path for row in page_text.winning_paths(df).where("host = 'a.example'").collect()] == ["/html/body/div.post-#"]
    assert page_text.main_text(df.limit(0)).count() == 0


def test_page_text_of_several_containers_without_an_article_element():
    intro, body = "An intro of some words. " * 4, "The body says a little more. " * 5
    page = f"<body><nav>Home</nav><div class='page'><div class='intro'>{intro}</div><div class='wrap'><div class='body'>{body}</div></div></div></body>"
    read = page_text.Page(page)
    assert read.best_container() == "/body/div.page"
    assert read.text_at("/body/div.page") == f"{intro.strip()}\n{body.strip()}"


def test_page_text_keeps_articles_whatever_their_class_says():
    body = "<p>The article has some words to say.</p>" * 3
    around = "<nav>Home</nav>%s<div class='comment-list'><p>Nice!</p></div><div class='site-footer'>Imprint</div><ul id='top-menu'><li>Shop</li></ul>"
    openings = [
        "<div class='content has-sidebar'>", "<article class='post comments-open'>", "<article class='post tag-menu'>", "<section id='notice-of-meeting'>",
        "<div class='widget'>", "<div class='w-1/2'>", "<main>",
    ]
    for opening in openings:
        page = around % f"{opening}{body}<div class='comments'>{body * 2}</div></{opening[1:].split()[0].strip('>')}>"
        assert page_text.extract(page, None) == "\n".join(["The article has some words to say."] * 3), opening


def test_page_text_of_deep_and_unclosed_tags():
    for tag in ("font", "div", "b><i", "li"):
        page = f"<{tag}>word " * 50_000 + "</i>" * 50_000 + "<nav>Home</nav>"
        assert page_text.extract(page, None).split() == ["word"] * 50_000


def test_a_round_trip_encodes_once_and_agrees_with_encoding_alone(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = odd_frame(spark).select("text", byte_bpe.round_trip(spark, "text", ranks).alias("coded"))
    both = coded.select("text", "coded.ids", "coded.decoded")
    plan = both._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and len(re.findall(r"coded\(text#\d+\)", plan)) == 1, plan
    alone = [r[0] for r in odd_frame(spark).select(byte_bpe.encode(spark, "text", ranks)).collect()]
    rows = both.collect()
    assert [r["ids"] for r in rows] == alone
    assert [bytes(r["decoded"]) for r in rows] == [(r["text"] or "").encode() for r in rows]
