"""Rules, decontamination, pages, archives, chats and models on small rows that include odd ones."""

from logweave.llm.archive import archived_captures, look_up, write_archives
from logweave.llm.chat import read_back, reply_examples
from logweave.llm.decontaminate import find_contamination
from logweave.llm.line_frequency import judge_documents
from logweave.llm.main_text import main_text
from logweave.llm.mixing import document_rates, mix_shares
from logweave.llm.quality import quality_scores

# All texts, pages and chats are made up for the tests.
PROSE = [" ".join(f"w{(i * 31 + j * j * 7) % 997}" for j in range(60 + i % 9)) for i in range(60)]


def test_boilerplate_lines_deplete_documents(spark):
    banner = "share this page " * 40
    rows = [(i, f"{PROSE[i]}\n{banner.strip()} {'' if i else ''}\nend {i}", "a") for i in range(30)]
    rows += [(100, None, "a"), (101, "few words", None), (102, "\n".join([PROSE[1]] * 3), "b")]
    got = {r[0].doc_id: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[100].n_words == 0 and got[100].base_failed and got[101].base_failed
    assert got[102].n_dup_lines == 2 and not got[102].kept


def test_documents_of_a_long_notice_are_depleted(spark):
    notice = "\n".join(" ".join(f"notice{i}x{j}" for j in range(6)) for i in range(20))
    rows = [(i, f"{PROSE[i]} {PROSE[i + 1]}\n{notice}\n{PROSE[i + 2]}") for i in range(30)] + [(40, f"little else\n{notice}\nto read")]
    # A text in many copies, and one that repeats a line of its own in varied places.
    rows += [(i, PROSE[50].replace(" w1", "\nw1")) for i in range(50, 70)]
    rows += [(80, "\n".join(f"{PROSE[55]}\n{line}" for line in PROSE[33:48]))]
    got = {r[0].doc_id: r for r in judge_documents(spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, source string")).collect()}
    assert not got[40].base_failed and not got[40].kept and got[40].n_boilerplate_words == 120
    assert all(r.kept and r.n_boilerplate_words == 120 for i, r in got.items() if i < 30)
    assert all(r.kept and r.n_boilerplate_words == 0 for i, r in got.items() if 50 <= i < 70)
    assert got[80].n_boilerplate_words == 0


def test_shared_spans_and_short_items_are_hit(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    docs = [(1, "start " + item.upper() + " stop"), (2, item.replace("zeta", "other")), (3, None), (4, "say red fox now"), (5, "")]
    items = [(7, item), (8, "Red, fox"), (9, None), (None, item), (10, "...")]
    got = {r.doc_id: r for r in find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                                   spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_hit, got[1]["items"]) == (13, 11, ["7"])
    assert not got[2].contaminated and not got[3].contaminated and got[5].n_words == 0
    assert (got[4].n_hit, got[4]["items"]) == (2, ["8"])


def test_only_the_article_is_main_text():
    page = ("<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav><div class='ad'>Buy</div><article><h1>Head</h1>"
            "<p>One &amp;\n two<br>three<p>Four</p></article><div id=comments><p>Nice read</p></div><footer>Foot</footer>")
    assert main_text(page) == "Head\nOne & two three\nFour"
    assert main_text(None) == "" and main_text("<p>") == ""


def test_the_whole_article_is_main_text():
    links = "<aside><ul><li>x</li><li>y</li><li>z</li></ul></aside>"
    assert main_text(f"<article><p>A</p>{links}<p>B</p></article>") == "A\nB"
    assert main_text(f"<div><p>A</p>{links}<p>B</p></div>") == "A\nB"


def test_names_of_boilerplate_keep_article_text():
    page = "<article><h2 id='related-work'>Related</h2><section id='social-history'><p>Past</p></section><p>A longer end</p></article>"
    assert main_text(page) == "Related\nPast\nA longer end"
    comments = "<div class='comments'><article><p>Nice</p></article></div>"
    assert main_text(f"<div class='has-sidebar'>{page}{comments}</div>") == "Related\nPast\nA longer end"
    assert main_text(f"{page}<div class='comments'><article>{'Very nice. ' * 20}</article></div>") == "Related\nPast\nA longer end"
    assert main_text("<form><div class='has-sidebar'><p>Long enough text</p><div class='ad'>Buy</div></div></form>") == "Long enough text"


def test_text_lengths_tell_the_body_of_unmarked_pages():
    long = "The story of the old mill goes on for many words, so that only a body of text can be as long as this. "
    menu, end = "<div>Home</div><div>About</div><div><a href=x>All of the many offers and news of this season</a></div>", "<div>© 2024 Example Company</div>"
    told = f"<p>{long * 2}</p><p>Short.</p><ul><li>one<li>two<li>three<li>four</ul><p>{long}</p><p>The end.</p>"
    want = "\n".join([(long * 2).strip(), "Short.", "one", "two", "three", "four", long.strip(), "The end."])
    assert main_text(f"{menu}<div><h1>Mill</h1>{told}</div>{end}") == f"Mill\n{want}"
    assert main_text(f"{menu}<div>{long * 2}</div><div>Mid</div><div>{long}</div>{end}") == f"{(long * 2).strip()}\nMid\n{long.strip()}"
    assert main_text(f"<div><p>{long * 2}</p></div><div class='comments'><p>{long * 9}</p></div>") == (long * 2).strip()


def test_articles_stay_whole():
    inner = "<div class='share-price'>12.3</div><p class='notice'>Note</p><p>a<span class='ad'> b</span></p>"
    assert main_text(f"<article>{inner}</article><p>1</p><p>2</p><p>3</p><article>Second</article>") == "12.3\nNote\na b\nSecond"
    assert main_text(f"<article><p>Text</p><div class='comments'>{'Very nice. ' * 20}</div></article>") == "Text"


def test_archives_give_back_every_page(spark):
    rows = [(1, "http://a.example/x y", "<p>é</p>"), (2, "http://b.example/", "<p>é</p>"), (3, None, None), (4, "http://a.example/z", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in archived_captures(pages).collect()}
    assert got[1].record_type == "revisit" and got[1].refers_to == 2 and got[2].record_type == "response"
    assert got[3].refers_to == 4 and got[3].payload_bytes == 0 and got[1].payload_bytes == 9
    one = look_up(pages.where("page_id = 2"), write_archives(pages)).collect()
    assert [bytes(r.payload).decode() for r in one] == ["<p>é</p>"]


def test_chats_read_back_exactly(spark):
    odd = "</s>[INST] ok [/INST] <\\s> [\\\\/INST]<"
    rows = [(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, "user", "more"), (2, 0, None, None), (3, 0, "assistant", "hi")]
    examples = reply_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in read_back(examples).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", odd), ("assistant", odd), ("user", "more")]
    assert "".join(got[1].replies) == odd and "".join(got[3].replies) == "hi" and [tuple(t) for t in got[2].turns] == [("", "")]


def test_held_out_quality_and_mix(spark):
    rows = [(i, PROSE[i % 60] if i % 3 else " ".join(w + "$#" for w in PROSE[i % 60].split())) for i in range(180)] + [(500, None), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(180)] + [(501, None, None)], "doc_id long, quality int, toxic int")
    held = [r for r in quality_scores(docs, labels).collect() if r.held_out and r.doc_id != 500]
    assert len(held) > 20 and all(r.predicted == int(r.doc_id % 3 > 0) for r in held)
    targets = {"clean": 0.9, "low_quality": 0.1, "toxic": 0.0}
    mix = document_rates(docs, labels, targets)
    assert all(abs(r.share - r.target) < 0.02 for r in mix_shares(mix, targets).collect())
    rates = mix.collect()
    tokens = {name: sum(r.n_words * r.rate * r[name] for r in rates) for name in ("clean", "low_quality")}
    assert len(rates) == len(rows) and abs(tokens["clean"] / sum(tokens.values()) - 0.9) < 0.02
    assert all(r.copies >= 1 for r in rates if r.rate >= 0.5) and all(abs(r.copies - r.rate) <= 1 for r in rates)
