"""Every corpus operator on small tables with nulls, empty texts, repeats and clashing columns.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from croppanel.llm import collocations as collocation_steps
from croppanel.llm import language, main_text, mixing, private_data, repeated_passages, toxicity
from croppanel.llm.collocations import collocations, strongest
from croppanel.llm.contamination import contaminated_documents
from croppanel.llm.divergence import source_divergence
from croppanel.llm.exact_duplicates import exact_duplicates
from croppanel.llm.near_duplicates import near_duplicates
from croppanel.llm.repeated_lines import remove_repeated_lines, repeated_lines

LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id long, first long, score double"


def words(seed: int, n: int, pool: int = 5000) -> str:
    chosen = random.Random(seed)
    return " ".join(f"w{chosen.randrange(pool)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """A table builder; the extra columns clash with names that the operators use."""

    def build(*texts, lang=None, source=None):
        rows = [(i, t, lang[i] if lang else None, source[i] if source else None, None, -7, -7, -7.0) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return build


def test_empty_tables_give_empty_results(docs, spark):
    none = docs()
    assert near_duplicates(none).count() == 0
    assert exact_duplicates(none).count() == 0
    assert repeated_lines(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert private_data.private_data(none).count() == 0
    assert language.predict(none, language.train(none)).count() == 0
    assert contaminated_documents(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.predict(none, toxicity.train(none, labels)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.main_text(pages, main_text.train(pages)).count() == 0


def shingle_set(text):
    found = (text or "").lower().split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_match_all_pairs(docs):
    texts = [None, "", " \n", "one two", "ONE two", "one two three"]
    for family in range(12):
        base = words(family, 120).split()
        texts.append(" ".join(base))
        for copy in range(6):
            changed = list(base)
            for k in range(copy):
                changed[(k * 29 + copy * 7) % 120] = f"x{copy}{k}"
            texts.append(" ".join(changed))
    texts.append(words(99, 60_000))
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs(*texts)).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def test_near_duplicates_find_links_among_form_letters_that_just_miss_the_limit(docs):
    form, chosen = words(7, 1200).split(), random.Random(3)
    texts = []
    for letter in range(300):
        filled = list(form)
        own, shared = chosen.sample(range(199), 21), 7 if letter < 60 else 0
        if letter % 2 and shared:
            own[:shared] = before[:shared]
        for k, slot in enumerate(own):
            filled[6 * slot + 2] = f"x{letter // 2 if k < shared else letter}y{k}" if shared else f"z{letter}y{k}"
        before = own
        texts.append(" ".join(filled))
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 200 < len(set(group)) < 280
    assert {r.doc_id: r.component_id for r in near_duplicates(docs(*texts)).collect()} == dict(enumerate(group))


@pytest.mark.parametrize("bits", [64, 2])
def test_exact_duplicates_group_equal_texts(docs, bits):
    long = ". ".join(words(s, 40) for s in range(60))
    texts = [None, "", "A b", "a B", "É", "é", long, long.upper(), long + " ", "😀a" * 20_000, "😀A" * 20_000, "a b "]
    key = [(t or "").translate({c: c + 32 for c in range(65, 91)}) for t in texts]
    last = {k: i for i, k in enumerate(key)}
    found = {tuple(r) for r in exact_duplicates(docs(*texts), identifier_bits=bits).collect()}
    assert found == {
        (i, last[k], Counter(key)[k], last[k] == i, hashlib.sha256(k.encode()).hexdigest()) for i, k in enumerate(key)
    }


def test_repeated_lines_keep_the_earliest(docs):
    line = "the quick brown fox jumps over the lazy dog today"
    texts = [
        f"{line}\n\nshort one",
        line.replace("fox", "cat"),
        f"short two\nshort one\n{line} again",
        line.replace("quick ", ""),
        line.replace("quick", "slow").replace("lazy", "old"),
        None,
        "",
        f"  {line}\t\n{line}",
    ]
    found = {r.doc_id: (r.n_lines, r.repeated) for r in repeated_lines(docs(*texts)).collect()}
    assert found == {0: (2, []), 1: (1, [0]), 2: (3, [1, 2]), 3: (1, [0]), 4: (1, []), 5: (0, []), 6: (0, []), 7: (2, [0, 1])}
    cleaned = {r.doc_id: r.text for r in remove_repeated_lines(docs(*texts)).collect()}
    assert cleaned[0] == texts[0] and cleaned[2] == "short two" and cleaned[5] is None and cleaned[7] == ""


def test_repeated_passages_match_all_windows(docs):
    shared, other = words(1, 90), words(2, 50)
    texts = [None, "", "x" * 199, "y" * 700, shared + words(3, 40), words(4, 33) + shared, other[:200], "é" + other[:200], words(5, 500), shared[7:330]]
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[k : k + 200] for b in data for k in range(len(b) - 199))
    expected = {}
    for i, b in enumerate(data):
        covered = bytearray(len(b))
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                covered[k : k + 200] = b"\1" * 200
        kept = bytes(x for x, c in zip(b, covered, strict=True) if not c)
        runs = len([part for part in bytes(covered).split(b"\0") if part])
        expected[i] = (len(b), sum(covered), runs, hashlib.sha256(kept).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in repeated_passages.remove_repeated_passages(docs(*texts)).collect()} == expected


def test_contamination_finds_copied_and_changed_questions(docs, spark):
    item = "A train leaves Paris at 9 and travels 120 km in 3 hours before it meets Tom who has walked 120 steps from the old station in the north"
    changed = item.replace("120", "75").replace("Tom", "Ann")
    inconsistent = item.replace("travels 120", "travels 5").replace("walked 120", "walked 6").replace("9", "6").replace("3", "6")
    texts = [None, "", words(1, 300), f"{words(2, 50)}. {item}. {words(3, 50)}", f"{words(4, 9)}. {changed} {words(5, 9)}", item[:60], item.replace("train leaves", "bus left").replace("meets", "x")]
    bench = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.exact for r in contaminated_documents(docs(*texts, inconsistent), bench).collect()}
    assert found[3, 1] is True and found[4, 1] is False
    assert {d for d, _ in found} <= {3, 4, 6, 7}


def test_contamination_ignores_case_and_finds_short_items(docs, spark):
    item = "Yesterday the merchant Omar sold nine baskets of figs to his neighbour Lena and then walked home along the river before the evening market closed its gates again"
    bench = spark.createDataFrame([(1, item), (2, "Name the tallest mountain")], "item_id long, text string")
    texts = [f"{words(1, 20)}. {t}. {words(2, 20)}" for t in (item, item.lower(), item.upper(), "name the tallest mountain", "name the tallest tree")]
    found = {(r.doc_id, r.item_id) for r in contaminated_documents(docs(*texts), bench).collect()}
    assert found == {(0, 1), (1, 1), (2, 1), (3, 2)}


def test_toxicity_separates_held_out_documents(docs, spark):
    texts = [words(i, 80, 300) + (" you idiotic fool " + words(i, 5) if i % 3 == 0 else "") for i in range(600)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int")
    table = docs(*texts)
    scores = {r.doc_id: r.score for r in toxicity.predict(table, toxicity.train(table, labels)).collect()}
    assert sum((scores[i] >= toxicity.THRESHOLD) == (i % 3 == 0) for i in range(400, 600)) >= 196
    assert all(0 <= s <= 1 for s in scores.values()) and scores[600] == scores[601]


def test_language_is_learned_from_labels(docs):
    pools = {"en": "the and of with from there were house".split(), "fr": "le les une dans être avec château été".split()}
    languages = [("en", "fr")[i % 2] for i in range(300)]
    texts = [" ".join(random.Random(i).choices(pools[lang], k=30)) for i, lang in enumerate(languages)]
    table = docs(*texts, None, "", "123 !?", lang=[*languages[:200], *([None] * 103)])
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.predict(table, language.train(table)).collect()}
    assert sum(found[i][0] == languages[i] for i in range(200, 300)) >= 98
    assert [found[i] for i in (300, 301, 302)] == [("und", 0.0)] * 3


def test_private_data_spans():
    text = "a@b.co%x@y.org ip 10.0.0.255 10.0.0.256 card 4111-1111 1111 1111 tel +1 (555) 010-9999 iban GB82 WEST 1234 5698 7654 32"
    found = [(s.kind, text[s.start : s.end]) for s in private_data.find_spans(text)]
    assert found == [
        ("email", "a@b.co"), ("email", "%x@y.org"), ("ip", "10.0.0.255"), ("card", "4111-1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert private_data.find_spans(None) == [] and private_data.find_spans("a" * 200_000 + "1" * 200_000) == []


def test_account_numbers_end_where_their_country_says():
    # Published sample numbers, not real accounts.
    text = "IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX, GB82 WEST 1234 5698 7654 32 12 March, XX12 DE89370400440532013000 GB82WEST12345698765432"
    found = [text[s.start : s.end] for s in private_data.find_spans(text) if s.kind == "iban"]
    assert found == ["DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "GB82WEST12345698765432"]
    assert not [s for s in private_data.find_spans("DE89 3704 0044 0532 0130 01 and DE89370400440532013000X") if s.kind == "iban"]


def test_main_text_leaves_page_furniture_out(spark):
    page = (
        "<html><body><nav><ul><li><a href=/>Home</a></ul></nav><div id=cookie-notice>We use cookies</div><article><h1>A &amp; B</h1>"
        "<p>First <b>long</b> paragraph of\n the article text.<p>Second one.<script>var x='</p>'</script><div class=comments><p>Nice!</p></div>"
        "</article><footer>About us</footer>"
    )
    pages = spark.createDataFrame([(i, None, page) for i in range(50)] + [(50, "u", None), (51, "u", "")], "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in main_text.main_text(pages, main_text.train(pages)).collect()}
    expected = "A & B First long paragraph of the article text. Second one."
    assert found == {i: (expected, len(expected)) for i in range(50)} | {50: ("", 0), 51: ("", 0)}


def article_page(i: int, article: str = "<article>", body: str = "<body>") -> str:
    """A page with named parts around an article of two paragraphs."""
    links = "".join(f"<li><a href=/{k}>{words(i + k, 2)}</a></li>" for k in range(8))
    return f"{body}<nav><ul>{links}</ul></nav>{article}<p>{words(i, 60)}</p><p>{words(i + 1, 50)}</p></{article[1:].split()[0].strip('>')}><footer><a href=/>{words(i, 4)}</a></footer></body>"


def test_main_text_learns_structure_and_reads_names_in_context(spark):
    plain = article_page(900, "<div>").replace("<nav>", "<div>").replace("</nav>", "</div>").replace("footer", "div")
    odd = [article_page(900, '<article class="post comments-open">', '<body class="single has-sidebar">'), plain]
    pages = spark.createDataFrame([(i, None, html) for i, html in enumerate([*odd, *map(article_page, range(100))])], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.main_text(pages, main_text.train(pages)).collect()}
    assert found[0] == found[1] == f"{words(900, 60)} {words(901, 50)}"


def test_main_text_keeps_text_directly_in_the_body(spark):
    long = f"{words(901, 60)} <b>{words(902, 3)}</b> {words(903, 50)}"
    bare = {
        "<body>First part<br>second part</body>": "First part second part",
        "one <b>two</b> three": "one two three",
        "<b>one</b> two": "one two",
        "only text": "only text",
        article_page(900, "<article>").replace("<article>", f"{long}<article>"): f"{long} {words(900, 60)} {words(901, 50)}".replace("<b>", "").replace("</b>", ""),
        "<body><nav><a href=/>Home</a></nav></body>": "",
    }
    pages = spark.createDataFrame([(i, None, html) for i, html in enumerate([*bare, *map(article_page, range(100))])], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.main_text(pages, main_text.train(pages)).collect()}
    assert [found[i] for i in range(len(bare))] == list(bare.values())


def test_mixing_reads_every_document_and_limits_repeats(docs):
    sources = ["big"] * 800 + ["small"] * 40 + [None] * 20
    table = docs(*(words(i, 50) for i in range(859)), None, source=sources)
    mix = mixing.mix_sources(table, max_repeats=3, block_tokens=5000).toPandas()
    assert mix.doc_id.nunique() == 860 and mix.groupby("doc_id").size().max() <= 3
    assert (mix[mix.source == "big"].groupby("doc_id").size() == 1).all()
    assert mix.groupby("block").n_tokens.sum().std() < 1500
    tokens = mixing.mix_sources(table, min_entropy=0.9).toPandas().groupby("source", dropna=False).weight.first()
    assert len(tokens) == 3 and abs(tokens.sum() - 1) < 1e-9


def _pieces(text):
    return [re.findall("[^\x20\x09]+", p) for p in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER))]


def test_collocations_match_counting_all_phrases(docs):
    chosen = random.Random(5)
    texts = [None, "", " .,"]
    for _ in range(400):
        words_of = [chosen.choice(["red", "green", "blue", "É", "tall"]) for _ in range(12)]
        at = chosen.randrange(10)
        words_of[at : at + 2] = ["New", "York", "city"][: chosen.choice([2, 3, 3, 3])]
        texts.append(chosen.choice([" ", "  ", "\t"]).join(words_of) + chosen.choice([".", "\n", "!"]) + " end of it")
    langs = [None if k % 3 else "en" for k in range(len(texts))]
    count, total = Counter(), Counter()
    for lang, text in zip(langs, texts, strict=True):
        for piece in _pieces(text):
            total[lang or "und"] += len(piece)
            count.update((lang or "und", *piece[i : i + k]) for k in range(1, 5) for i in range(len(piece) - k + 1))
    candidates = {p: a for p, a in count.items() if len(p) > 2 and a >= 30}
    expected = set()
    for (lang, *own), a in candidates.items():
        inside = [b for (other, *longer), b in candidates.items() if other == lang and len(longer) > len(own) and own in [longer[i : i + len(own)] for i in range(len(longer))]]
        if 100 * max(inside, default=0) < 80 * a:
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k in range(1, len(own)) for x, y in [(count[(lang, *own[:k])], count[(lang, *own[k:])])])
            expected.add((lang, " ".join(own), a, left, right, total[lang], score))
    found = collocations(docs(*texts, lang=langs)).collect()
    assert {(r.lang, r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found} == expected and expected
    for lang in ("en", "und"):
        order = [(-r.score, -r.a, r.phrase.encode()) for r in sorted(found, key=lambda r: r["rank"]) if r.lang == lang]
        assert order == sorted(order)


def test_collocations_count_only_phrases_that_can_be_among_the_strongest(docs, monkeypatch):
    chosen, texts = random.Random(8), []
    common, rare = [f"c{k}" for k in range(12)], [f"r{k} s{k} t{k}".split()[: 2 + k % 2] for k in range(20)]
    for _ in range(3000):
        text = chosen.choices(common, k=8)
        text[4:4] = chosen.choice(rare)
        texts.append(" ".join(text))
    # The third language has no phrase with a high score.
    langs = [("de", "en")[k % 2] for k in range(len(texts))] + ["fr"] * 1000
    table = docs(*texts, *(" ".join(chosen.choices(common, k=8)) for _ in range(1000)), lang=langs)
    counted, phrases = [], collocation_steps._phrases

    def counting(*args):
        counted.append(phrases(*args).checkpoint())
        return counted[-1]

    monkeypatch.setattr(collocation_steps, "_phrases", counting)
    every = [tuple(r) for r in collocations(table).collect()]
    monkeypatch.setattr(collocation_steps, "FEW_PHRASES", 0)
    monkeypatch.setattr(collocation_steps, "TOP_PHRASES", 8)
    assert sorted(map(tuple, collocations(table).collect())) == sorted(r for r in every if r[1] <= 8)
    whole, first, *rest = (x.count() for x in counted)
    assert 0 < first < whole / 4 and rest and max(rest) < whole


def test_strongest_phrases_of_parts_are_those_of_the_language(spark):
    chosen = random.Random(3)
    rows = [(lang, chosen.randrange(40), chosen.randrange(4), k) for k in range(3000) for lang in ("de", "en")]
    found = strongest(spark.createDataFrame(rows, "lang string, score long, a long, id long"), 50, F.col("id")).collect()
    expected = []
    for lang in ("de", "en"):
        own = sorted((r for r in rows if r[0] == lang), key=lambda r: (-r[1], -r[2]))
        expected += [r for r in own if r[1:3] >= own[49][1:3]]
    assert sorted(map(tuple, found)) == sorted(expected) and len(expected) > 100


@pytest.mark.parametrize("bits", [64, 6])
def test_source_divergence_matches_exact_counts_even_if_digests_collide(docs, bits):
    texts = [words(k, 40, 25).replace("w", "wort ")[:200] + f" x{chr(97 + k % 5) * 3} É Ab" for k in range(30)] + [None, "", "123", texts_twice := "same same", texts_twice]
    langs = [("en", "de", None)[k % 3] for k in range(len(texts))]
    sources = [("a", "b", None, "d")[k // 3 % 4] for k in range(len(texts))]
    used, held = {}, {}
    for lang, source, text in zip(langs, sources, texts, strict=True):
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        used.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        held.setdefault(lang or "", Counter()).update(set(terms))
    expected = []
    for lang, groups in used.items():
        kept = [t for t, n in held[lang].items() if n >= 3]

        def share(counts, kept=kept):
            return {t: 1 + 10**9 * (counts[t] + 1) // (sum(counts[x] for x in kept) + len(kept)) for t in kept}

        own, whole = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        for source, p in own.items():
            pairs = sorted((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other) for other, q in own.items() if other != source)
            terms = sorted((-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if groups[source][t] and p[t] > whole[t])[:200]
            expected += [(lang, source, "pair", item, -value, k + 1) for k, (value, item) in enumerate(pairs)]
            expected += [(lang, source, "term", item.decode(), -value, k + 1) for k, (value, item) in enumerate(terms)]
    assert sorted(map(tuple, source_divergence(docs(*texts, lang=langs, source=sources), bits).collect())) == sorted(expected)


def test_language_model_ignores_held_out_texts(docs):
    texts = [words(k, 30) for k in range(40)]
    changed = [t if k % 4 else "ganz anders" for k, t in enumerate(texts)]
    models = [language.train(docs(*t, lang=["en", "de"] * 20), F.col("doc_id") % 4 != 0) for t in (texts, changed)]
    assert (models[0].idf == models[1].idf).all() and (models[0].weights == models[1].weights).all()


def test_an_item_with_another_last_number_is_no_exact_copy(docs, spark):
    item = "A farmer plants maize on a field by the river and sells the whole harvest for 12"
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = contaminated_documents(docs("Before. " + item, "Before. " + item[:-2] + "99"), bench).collect()
    assert {r.doc_id: r.exact for r in found} == {0: True, 1: False}


@pytest.mark.parametrize("tag", ["del", "ins", "dfn", "samp", "var", "label", "big", "tt"])
def test_inline_tags_do_not_part_words(tag):
    _, pieces = main_text.parse(f"<p>a<{tag}>b</{tag}>c<img src=x>d</p>")
    inner = [text for _, text in pieces][1:-1]
    assert inner == ["a", "b", "c", "d"]
