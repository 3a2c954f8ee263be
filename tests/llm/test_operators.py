"""The text operators on small made-up rows, against plain statements of what they should find."""

from __future__ import annotations

import base64
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from studytally.llm import byte_bpe, html_text, packing, quality_model, quality_rules, suffix_dedup, toxicity, url_rules, vector_dedup
from studytally.llm.components import components

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", "  \n ", "one", "a b c", "don't  stop\x1c\x85 \n\n x", "é 日本 😀 " * 3, "x" * 3000, "<|endoftext|> <|endoftext|>"]


def _texts(seed: int, n: int) -> list[str]:
    """Made-up prose with copies, near copies and shared passages."""
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("aeionrst"), rng.integers(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choice(words, rng.integers(5, 80))) for _ in range(n)]
    passage = " ".join(rng.choice(words, 40))
    for k in range(0, n, 5):
        texts[k] = texts[k // 2]
        texts[k + 1] = f"{texts[k + 1]} {passage[k % 7:]} {texts[k + 2]}"
        changed = texts[k + 3].split()
        changed[len(changed) // 2] = "other"
        texts[k + 4] = " ".join(changed)
    return texts


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return list(enumerate([*ODD, *ODD, *_texts(5, 60)]))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Besides id and text, columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "k", 1) for i, t in rows], "doc_id long, text string, key string, node int").repartition(4)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


def _groups(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    root = {n: n for n in nodes}
    before = None
    while before != root:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_matches_library_and_decodes(docs, rows, none):
    path = _file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()}
    for i, text in rows:
        assert got[i].token_ids == library.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()
    assert byte_bpe.encode(none, path).count() == 0


def test_packing_keeps_every_id_once(docs, rows, none):
    path = _file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, path, size=64).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.token_ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert [x for _, part, _ in sorted(pieces[i]) for x in part] == ids
        assert {n for *_, n in pieces[i]} == {len(ids)}
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))]).tolist()
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] in (1, 2, 4, 8, 16, 32, 64)
    assert packing.pack(none, path).count() == 0


def test_quality_rules_count_right(docs, rows, none):
    got = {r.doc_id: r for r in quality_rules.judge(docs.union(docs.where("doc_id = 3"))).collect()}
    for i, text in rows:
        words = WORD.findall(text or "")
        seen = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        held = {k + j for k in range(len(words) - 4) if seen[tuple(words[k : k + 5])] > 1 for j in range(5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(held))
        assert got[i].base_failed == (len(words) < 10 or 5 * len(held) > len(words))
    assert quality_rules.judge(none).count() == 0


def test_stop_words_reject_no_other_language(spark):
    rng = np.random.default_rng(4)
    words = {
        "Russian": "река ночью поднялась унесла старый мост деревня проснулась разделённой надвое утром люди искали лодку",
        "Greek": "ποτάμι νύχτα φούσκωσε πήρε παλιά γέφυρα χωριό ξύπνησε κομμένο πρωί άνθρωποι έψαχναν βάρκα",
        "Arabic": "ارتفع النهر ليلا وأخذ الجسر القديم فاستيقظت القرية مقسومة صباحا بحث الناس قارب",
        "Polish": "rzeka nocą wezbrała zabrała stary most wieś obudziła się nie jest na ludzie szukali łodzi",
        "no language": "qarto vimple dosk ranturi belk ostrime fandol grusk teplin warbo zintar molkep",
    }
    texts = [(name, " ".join(rng.choice(found.split(), 150))) for name, found in words.items()]
    got = quality_rules.judge(spark.createDataFrame(texts, "doc_id string, text string")).collect()
    assert {r.doc_id for r in got if not r.kept} == {"no language"}


def test_repeated_passages_are_cut_to_the_byte(docs, rows, none):
    got, seen = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs).collect()}, set()
    for i, text in rows:
        raw = (text or "").encode()
        cut = set()
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                cut.update(range(k, k + 100))
            seen.add(raw[k : k + 100])
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(raw) if k not in cut)
        assert sum(s.end - s.start for s in got[i].spans or ()) == len(cut)
    assert suffix_dedup.remove_repeats(none).count() == 0


def test_blind_trie_finds_equal_texts():
    texts = [t.encode() for t in ("aaab", "aaaa", "abaa", "aaab", "baaa", "abab", "abaa", "aaaa", "bbbb")]
    trie = suffix_dedup.BlindTrie()
    assert [trie.add(t) for t in texts] == [t not in texts[:k] for k, t in enumerate(texts)]


def test_close_vectors_are_linked(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    data = [(k, int(k % 2), (centres[k % 12] + rng.normal(scale=0.25, size=8)).tolist()) for k in range(300)]
    data += [(300, 1, None), (301, 1, [0.0] * 8), (302, None, data[0][2]), (303, 1, [float("nan")] * 8), (304, 0, [None] * 8), (305, 0, [])]
    links = []
    for i, a, v in data[:300]:
        for j, b, w in data[:300]:
            if i < j and a == b and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                links.append((i, j))
    count, want = Counter(x for link in links for x in link), _groups(links, [r[0] for r in data])
    frame = spark.createDataFrame(data, "vec_id long, label int, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.link_vectors(frame).collect()}
    assert links and got == {i: (count[i], want[i]) for i, *_ in data}
    assert vector_dedup.link_vectors(frame.where("vec_id < 0")).count() == 0


def test_many_equal_vectors_count_all_their_links(spark):
    rng = np.random.default_rng(4)
    kinds = rng.normal(size=(40, 6))
    kinds[1] = kinds[0] + 0.05
    kinds[2] = kinds[0] * 2
    # Most rows are copies of one vector; the last ones repeat ids of rows before them.
    chosen = np.where(rng.random(4000) < 0.8, 0, rng.integers(0, 40, 4000))
    ids = [*rng.permutation(3990).tolist(), *range(10)]
    unit = kinds / np.linalg.norm(kinds, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    rows_of = np.bincount(chosen, minlength=40)
    count = Counter()
    for i, c in zip(ids, chosen, strict=True):
        count[i] += int(near[c] @ rows_of) - 1
    first = {c: ids[k] for k, c in reversed(list(enumerate(chosen)))}
    links = [(i, first[d]) for i, c in zip(ids, chosen, strict=True) for d in np.flatnonzero(near[c]) if d in first]
    want = _groups([link for link in links if link[0] != link[1]], ids)
    frame = spark.createDataFrame([(i, 1, kinds[c].tolist()) for i, c in zip(ids, chosen, strict=True)], "vec_id long, label int, embedding array<double>")
    got = vector_dedup.link_vectors(frame).collect()
    assert len(got) == 4000 and {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (count[i], want[i]) for i in ids}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 99), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def test_url_rules_pick_the_longest(spark):
    rules = [("org", "/", "allow"), ("Example.org", "/es/", "block"), ("example.org", "", "block"), ("a.example.org", "/", "allow")]
    urls = ["http://example.org/es/1", "https://A.example.ORG/x?q", "http://b.example.org", "http://example-x.org/es/", "ftp://org.com/", "no url", None, "http://x.a.example.org/#f"]
    want = [("example.org/es/", "block"), ("a.example.org/", "allow"), ("example.org", "block"), ("org/", "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("a.example.org/", "allow")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    frame = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, frame).collect()}
    assert got == dict(enumerate(want))
    assert url_rules.judge_urls(pages.where("page_id < 0"), frame).count() == 0


def test_main_text_without_furniture(spark):
    # A made-up page with unclosed tags.
    page = """<body><nav><a href=1>Home</a></nav><div class="cookie-notice">We use cookies on this site, please agree.</div>
    <article><header><h1>Title &amp; more</h1></header><p>First   paragraph,\nwith <b>bold</b> words.<p>Short.<script>x("</p>")</script>
    <div class="comments"><p>I disagree with all of this, said a reader at length.</p></div></article><footer>Imprint</footer>"""
    assert html_text.main_text(page) == "Title & more\nFirst paragraph, with bold words.\nShort."
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", page)], "page_id long, url string, html string")
    assert [len(r.text) for r in html_text.extract(pages).orderBy("page_id").collect()] == [0, 0, 53]


def test_left_out_tags_and_rules():
    text = "A whole sentence of the article, which goes on for a while. " * 4
    for head in ("<head><title>T</title>", "<head><meta charset=utf-8><title>T</title></head>", "<title>T</title>"):
        assert html_text.main_text(f"<html>{head}<body><p>{text}<hr>{text}</html>") == f"{text.strip()}\n{text.strip()}"
        assert html_text.main_text(f"<html>{head}<p>{text}<p>{text}") == f"{text.strip()}\n{text.strip()}"


@pytest.mark.parametrize(
    "page",
    [
        "<article class='post category-reviews'>{}</article>",
        "<div class='has-sidebar'><article>{}</article></div>",
        "<div class='right-sidebar-layout'><article>{}</article><div class='related'><article><p>Another story.</p></article></div></div>",
        "<div class='sidebar-right'><h1></h1><div class='content'>{}</div></div>",
        "<form action='/'><nav><a href='/'>Home</a></nav><article>{}</article><footer>Imprint.</footer></form>",
        "<form><nav><a href='/'>Home</a></nav><div>{}</div></form>",
        "<article>{}</article><div id='comments'><article class='comment-body'><p>" + "I liked it a lot. " * 40 + "</p></article></div>",
        "<article>{}</article><aside><article><p>" + "Read this story next. " * 40 + "</p></article></aside>",
    ],
)
def test_furniture_words_around_an_article_do_not_lose_it(page):
    text = "The river rose in the night and took the old bridge with it, so the village woke up cut in two. " * 2
    assert html_text.main_text(f"<body>{page.format(f'<p>{text}</p><p>{text}</p>')}</body>") == f"{text.strip()}\n{text.strip()}"


MENU = "<div><ul>" + "<li><a href='/'>Some page</a></li>" * 30 + "</ul></div>"


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        ("<article><h1><a href='/1'>My first post</a></h1><p>{}</p></article>", ["My first post", "{}"]),
        ("<article><h1><a href='/1'>My first post</a></h1></article>", ["My first post"]),
        ("<article><p>{}</p><ul><li><a href='/a'>Bridges</a></li><li><a href='/b'>Old ferries</a></li></ul></article>", ["{}", "Bridges", "Old ferries"]),
        ("<div><h1>My post</h1><p>{}</p><h2>Later</h2><p>{}</p><ul><li>Rope</li><li>Planks</li></ul><p>{}</p></div>", ["My post", "{}", "Later", "{}", "Rope", "Planks", "{}"]),
        ("<h1>My post</h1><p>{}</p><p>{}</p>", ["My post", "{}", "{}"]),
        ("<div><h2><a href='/1'>My post</a></h2><p>{}</p><p>{}</p></div>", ["My post", "{}", "{}"]),
    ],
)
@pytest.mark.parametrize("menu", ["", MENU, f"<nav>{MENU}</nav>"])
def test_short_blocks_stay_with_the_text_around_them(page, lines, menu):
    text = "The river rose in the night and took the old bridge with it, so the village woke up cut in two."
    page = f"<body>{menu}{page}<div><a href='/imprint'>Imprint</a></div></body>"
    assert html_text.main_text(page.replace("{}", text)).split("\n") == [line.replace("{}", text) for line in lines]


def test_cut_is_the_cheapest_of_all():
    rng = np.random.default_rng(3)
    for _ in range(200):
        n = int(rng.integers(1, 8))
        gain = rng.normal(size=n).tolist()
        ties = {(a, b): float(rng.random()) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.6}

        def cost(side, gain=gain, ties=ties):
            return sum(abs(g) for g, s in zip(gain, side, strict=True) if (g > 0) != s) + sum(t for (a, b), t in ties.items() if side[a] != side[b])

        least = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
        assert cost(html_text.minimum_cut(gain, ties)) == pytest.approx(least)


def test_classifiers_hold_on_unseen_documents(spark):
    rng = np.random.default_rng(9)
    clean = _texts(7, 200)
    # Made-up junk and insults.
    data = [(k, t if k % 4 else " | ".join(t.split())) for k, t in enumerate(clean)]
    data = [(k, f"{t} you idiot {rng.choice(['scum', 'zorgling'])} " if k % 5 == 1 else t) for k, t in data] + [(900, None), (901, "")]
    frame = spark.createDataFrame(data, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0), int(k % 5 == 1)) for k in range(200)], "doc_id long, quality int, toxic int")
    for module, label, want in ((quality_model, "quality", lambda k: k % 4 > 0), (toxicity, "toxic", lambda k: k % 5 == 1)):
        got = {r.doc_id: r.score for r in module.score(frame, module.train(frame, labels, label)).collect()}
        assert len(got) == 202 and all(0 <= s <= 1 for s in got.values())
        assert np.mean([(got[k] >= 0.5) == want(k) for k in range(200)]) > 0.95
        assert module.score(frame, module.train(frame, labels.where("doc_id < 0"), label)).count() == 202
