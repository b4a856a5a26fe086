"""The text operators against plain Python on small rows, odd ones included. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cashcycle.llm import contamination, languages, lines, main_text, mixing, near_duplicates, quality, url_rules

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _row string, key string"


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n)) + "."


def documents(spark, texts, sources=("a",), langs=("en",)):
    rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def odd(spark):
    """NULLs in every column, empty and blank texts, one word, a repeated row, a very long text."""
    rows = [(None,) * 7, (1, "", None, None, 0, None, None), (2, " \n\t ", "en", "a", 4, "x", "y"), (3, "one", None, "b", 3, "x", "y")]
    return spark.createDataFrame(rows + [(4, prose(4, 80), "en", "a", 1, "x", "y")] * 2 + [(5, prose(5, 30_000), "de", "b", 1, "x", "y")], DOCS)


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(1)
    texts = []
    for k in range(12):
        base = prose(k, 60 + 10 * k).split()
        texts.append(" ".join(base))
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(99)}"
            texts.append(" ".join(copy))
    texts += ["", None, "two words", "Two  words", texts[0].upper()]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = documents(spark, texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert {r.doc_id for r in near_duplicates.keep_one_of_each(docs).collect()} == set(group)


def test_linked_sets_share_a_part_and_unrelated_texts_do_not():
    draw = np.random.default_rng(1)
    for n in (4, 5, 6, 8, 9, 10, 16, 17, 20, 33, 64, 80, 129, 160, 257, 320, 1025, 1280):
        for _ in range(60):
            whole = np.unique(draw.integers(-2 ** 63, 2 ** 63 - 1, n))
            fewer = np.sort(draw.permutation(whole)[:-(-n * 4 // 5)])  # four fifths of it
            swapped = np.unique(np.append(draw.permutation(whole)[n // 9:], draw.integers(-2 ** 63, 2 ** 63 - 1, n // 9)))
            for other in (fewer, swapped):
                linked = 100 * len(np.intersect1d(whole, other)) >= 80 * len(np.union1d(whole, other))
                assert linked and (len(other) == n == len(np.intersect1d(whole, other)) or np.intersect1d(
                    near_duplicates.signatures(whole), near_duplicates.signatures(other)).size)
    # Every text shares a tenth of its shingles with others, as in a large collection.
    common = draw.integers(-2 ** 63, 2 ** 63 - 1, 1000)
    sets = [np.unique(np.append(draw.choice(common, 40), draw.integers(-2 ** 63, 2 ** 63 - 1, 360))) for _ in range(500)]
    parts = np.concatenate([np.unique(near_duplicates.signatures(own)) for own in sets])
    assert len(parts) - len(np.unique(parts)) < 5


def test_a_set_is_listed_under_few_parts():
    draw = np.random.default_rng(2)
    # Sets of 1,000 that link differ in 250 shingles at most, so 251 parts are enough to find a common one.
    sets = [np.unique(draw.integers(-2 ** 63, 2 ** 63 - 1, 1000)) for _ in range(20)]
    assert all(len(near_duplicates.signatures(own)) <= 251 for own in sets)


def test_search_across_blocks_finds_the_links_between_them():
    sets = sorted((near_duplicates.shingle_set(prose(k // 3, 100).replace("w7 ", f"y{k} ").encode()) for k in range(12)), key=len)
    linked = lambda a, b: 100 * len(set(a) & set(b)) >= 80 * len(set(a) | set(b))
    found = list(near_duplicates.occurrence_search(sets, 5))
    assert found and all(q >= 5 > other and linked(sets[q], sets[other]) for q, other in found)
    assert {q for q, _ in found} == {q for q in range(5, 12) if any(linked(sets[q], s) for s in sets[:5])}


def test_contamination_matches_brute_force(spark):
    items = [(1, prose(101, 25)), (2, "Short item, three"), (3, None), (4, "!!"), (5, prose(101, 25))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    passage = items[0][1].split()
    texts = [prose(1, 50), prose(2, 20) + " " + " ".join(passage[3:16]).upper() + " end", "a SHORT-item; three b", " ".join(passage[:9]), None, ""]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    want = {}
    for i, text in enumerate(texts):
        w, hit, found = word.findall((text or "").lower()), set(), set()
        for item, other in items:
            v = word.findall((other or "").lower())
            for k in range(max(1, len(v) - 9)) if v else ():
                part = v[k:k + 10]
                at = [p for p in range(len(w) - len(part) + 1) if w[p:p + len(part)] == part]
                found |= {item} if at else set()
                hit |= {p + x for p in at for x in range(len(part))}
        want[i] = (len(w), len(hit), found)
    docs = documents(spark, texts)
    got = {r.doc_id: (r.n_words, r.n_hit, set(r["items"])) for r in contamination.find_passages(docs, bench).collect()}
    assert got == want and want[1][1] == 13
    assert {r.doc_id for r in contamination.drop_contaminated(docs, bench).collect()} == {i for i, x in want.items() if not x[1]}


def test_lines_of_many_sites_go_and_copies_stay(spark):
    notice = "this notice stands on every single site"
    texts = [f"{prose(k, 40)}\n{notice}\n{prose(k + 50, 30)}" for k in range(8)] + [notice] + [prose(99, 60)] * 8
    out = {r.doc_id: r.cleaned for r in lines.remove_spread_lines(documents(spark, texts, sources="abcdefgh")).collect()}
    assert all(notice not in out[i].text and out[i].removed == 1 for i in range(8))
    assert (out[8].text, out[8].removed) == ("", 1)
    assert all(out[i].text == texts[i] and out[i].removed == 0 for i in range(9, 17))


def test_short_pages_lose_boilerplate_and_near_copies_stay(spark):
    notices = [prose(200 + k, 30) for k in range(3)]
    article = [prose(300 + k, 40) for k in range(5)]
    page = f"{notices[0]}\n{notices[1]}\nown words of page 0"
    copies = ["\n".join([*article, f"seen on site {k}"]) for k in range(6)]
    out = {r.doc_id: r.cleaned for r in lines.remove_spread_lines(documents(spark, [page] + copies + [
        f"{n}\n{prose(400 + 9 * i + k, 90)}" for i, n in enumerate(notices) for k in range(6)], sources="abcdef")).collect()}
    assert (out[0].text, out[0].removed) == ("own words of page 0", 2)
    assert all(out[k + 1].text == copies[k] and out[k + 1].removed == 0 for k in range(6))


def test_mix_meets_its_targets(spark):
    texts = [prose(k, 20 + k % 30) for k in range(600)]
    docs = documents(spark, texts, sources=("a", "b", "b", "b", "b", None))
    rows = mixing.mix_sources(docs).toPandas()
    by = rows.fillna({"source": "-"}).groupby("source").apply(lambda x: (x["size"].sum(), x.target.iloc[0], (x["size"] * x.times).sum()), include_groups=False)
    total = rows["size"].sum()
    assert by["-"][1] == pytest.approx(min(3 * by["-"][0], total * 3 / 6), rel=1e-9)
    assert sum(t for _, t, _ in by) == pytest.approx(total)
    assert all(abs(taken - target) < 60 for _, target, taken in by) and rows.times.max() <= 3
    again = mixing.mix_sources(docs.repartition(5)).toPandas()
    assert dict(zip(rows.doc_id, rows.times)) == dict(zip(again.doc_id, again.times))


def test_languages_are_told_apart_and_mixtures_found(spark):
    stems = {"en": "the and ing tion with", "de": "der und ung keit schl", "fr": "les eau que ment aux"}
    say = lambda lang, seed, n: " ".join(random.Random(seed).choices([a + b for a in stems[lang].split() for b in stems[lang].split()], k=n))
    train = documents(spark, [say(x, k, 50) for k in range(20) for x in stems], langs=tuple(stems))
    model = languages.fit_languages(train)
    texts = [say("de", 500, 30), say("en", 501, 60) + " " + say("fr", 502, 30), "12 34 !!", "", None]
    out = [r.language for r in languages.identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()]
    assert [r.lang for r in out] == ["de", "en", "und", "und", "und"]
    assert set(out[1].languages) == {"en", "fr"} and 0.5 < out[1].score < 0.8
    nothing = languages.fit_languages(train.limit(0))
    assert {r.language.lang for r in languages.identify_languages(train, nothing).collect()} == {"und"}


def test_line_cleaning(spark):
    good = "\n".join(prose(k, 12) for k in range(8))
    texts = [good, good + "\nHome | About | Contact us.\n" + prose(1, 12), "\n".join(["a b c d e f g."] * 20), "W!! X!! Y!! " * 30 + good[:50]]
    out = [r.quality for r in quality.clean_lines(documents(spark, texts)).orderBy("doc_id").collect()]
    assert [q.kept for q in out] == [True, True, False, False]
    assert "Home" not in out[1].cleaned and out[1].n_dup_lines == 1 and out[2].n_repeat_words == 140


def test_sentences_of_other_scripts_are_prose(spark):
    chinese = "\n".join(" ".join(f"词{k * 12 + i}" for i in range(12)) + "。" for k in range(8))
    arabic = "\n".join(" ".join(f"كلمة{k * 12 + i}" for i in range(12)) + "؟" for k in range(8))
    out = quality.clean_lines(documents(spark, [chinese, arabic, chinese.replace("。", " ")])).orderBy("doc_id").collect()
    assert [r.quality.kept for r in out] == [True, True, False]


def test_headings_and_leads_outside_the_densest_container_stay(spark):
    body = "<div class=body>" + "<p>Much longer text of the story.</p>" * 9 + "</div>"
    story = " ".join(["Much longer text of the story."] * 9)
    rows = [(1, "http://a.b/1", f"<body><div class=post><h1>Title</h1><p>The<br>lead.</p>{body}</div></body>"),
            (2, "http://c.d/1", f"<body><p>Our site.</p><article>{body}</article></body>"),
            (3, "http://e.f/1", f"<body><div class=links><p>Home</p></div><div class=post>{body}</div></body>")]
    out = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id")
    assert [r.main_text for r in out.collect()] == [f"Title The lead. {story}", story, story]


def test_main_text_follows_the_host(spark):
    page = lambda body: f"<html><head><title>t</title></head><body><nav>menu</nav><div class='post-7'>{body}</div><div id=comments>no</div></body>"
    rows = [(1, "http://a.b/1", page("<h1>One</h1><p>x &amp;  y<br>z</p>")), (2, "http://a.b/2", page("<p>long text <b>in</b>side</p>")),
            (3, None, None), (4, "http://a.b/3", "<p>cut &am"), (5, "http://a.b/4", "")]
    out = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id")
    assert [r.main_text for r in out.collect()] == ["One x & y z", "long text inside", "", "cut &am", ""]


def test_longest_url_rule_decides(spark):
    urls = ["https://x.Example.net/en/1?q", "http://example.net/fr", "http://badexample.com/de/", "u://example.com/de/a", "x", None, "http://a.net"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = [r.judged for r in url_rules.judge_urls(rows, url_rules.rule_table(spark, url_rules.RULES)).orderBy("page_id").collect()]
    assert [r.rule for r in out] == ["example.net/en/", "net/", None, "example.com/de/", None, None, None]
    assert [r.verdict for r in out] == ["allow", "block", "allow", "block", "allow", "allow", "allow"] and out[0].host == "x.example.net"
