"""The text operators against brute force and exact round trips. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import regex
import tiktoken
import xxhash
from pyspark.sql import functions as F

from loomledger.llm import bpe, chat, decontaminate, lines, pages, pii, rules, simhash, substrings

WORDS = "the of and river stone green walks under seven lamps near old quiet harbour market bread".split()


def words(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, odd characters, repeats, a long text, empty and missing ones."""
    base, passage = words(120, 1), words(60, 2)
    return {1: base, 2: base, 3: base.replace("river", "canal", 1), 4: words(40, 3) + "\n" + passage + "\n" + words(40, 4),
            5: words(30, 5) + "\n" + passage, 6: None, 7: "", 8: " \t\n ", 9: "é😀 " * 30, 10: "a" * 500, 11: "a" * 300,
            12: words(20_000, 6), 13: "x y", 14: "It's  10 o'clock\r\n\r\n\tNow!   ", 15: "\0<|endoftext|>"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "made up", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string").repartition(3)


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def test_bpe_gives_the_ids_of_a_rank_based_encoder(spark, docs, texts):
    tokens = bpe.read_ranks(bpe.rank_file())
    encoding = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                 mergeable_ranks={t: i for i, t in enumerate(tokens)})
    coder = bpe.ByteBpe(spark, bpe.rank_file())
    rows = bpe.encode_documents(docs, coder).withColumn("back", coder.decode(F.col("token_ids"))).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(row.back).decode() == text


def merged_by_rank(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token: the pair of lowest rank is merged, leftmost first, until no pair is a token."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
        at = min(pairs)[1]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[p] for p in parts]


@pytest.mark.parametrize("long_text", [bpe.LONG_TEXT, 0])
def test_bpe_merges_each_pretoken_by_rank(monkeypatch, texts, long_text):
    monkeypatch.setattr(bpe, "LONG_TEXT", long_text)
    tokens = bpe.read_ranks(bpe.rank_file())
    ranks, encoder, draw = {t: i for i, t in enumerate(tokens)}, bpe._Encoder(tokens, bpe.SPLIT_PATTERN), random.Random(3)
    # Made-up strings of letters, digits, signs and white space.
    odd = ["".join(draw.choices("abtheing'sréß漢😀019.,- \t\n\u00a0\u3000", k=200)) for _ in range(100)]
    for text in [*odd, *(t or "" for i, t in texts.items() if i != 12)]:
        want = [i for piece in regex.findall(bpe.SPLIT_PATTERN, text) for i in merged_by_rank(piece.encode(), ranks)]
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want


def test_bpe_takes_a_text_with_millions_of_spaces():
    encoder = bpe._Encoder(bpe.read_ranks(bpe.rank_file()), bpe.SPLIT_PATTERN)
    text = "a" + " " * 3_000_000 + "b"
    assert encoder.decode(encoder.encode(text)).decode() == text


def test_formatted_conversations_read_back_exactly(spark):
    turns = [(1, 0, "user", "a <|end|> b"), (1, 1, "user", "<\\|next|>"), (1, 2, "assistant", "ends with <"),
             (1, 2, "assistant", "ends with <"), (1, 3, "assistant", "|> starts"), (2, None, None, None),
             (2, 5, "assistant", None), (None, 1, "tool", "x\ny")]
    rows = chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert len(rows) == 3
    for row in rows:
        own = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in turns if c == row.conv_id))
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == sha("".join(f"{r}\n{x}\n" for _, r, x in own))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))


def test_fingerprints_follow_their_definition(texts):
    for text in texts.values():
        own = (text or "").encode().lower().split()
        shingles = [b" ".join(own[i:i + 4]) for i in range(max(1, len(own) - 3))] if own else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 4) & (1 << 64) - 1 == want


@pytest.mark.parametrize("large", [5, 1_000])
def test_near_fingerprints_are_linked_like_by_brute_force(spark, monkeypatch, large):
    monkeypatch.setattr(simhash, "LARGE_GROUP", large)
    draw = random.Random(7)
    codes = {0}
    for _ in range(40):
        code = draw.getrandbits(64)
        for _ in range(12):
            codes.add(code)
            code ^= sum(1 << b for b in draw.sample(range(64), draw.choice((1, 3, 4, 6))))
    codes = sorted(codes)
    root = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= 4 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = spark.createDataFrame([(i, c - (c >> 63 << 64)) for i, c in enumerate(codes)], "id long, code long")
    found = dict(simhash.connected_components(simhash.near_links(rows, 4)).collect())
    assert [found.get(i, i) for i in range(len(codes))] == root


def test_copies_and_empty_texts_form_groups(spark, docs):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found[2] == found[1] == 1 and found[7] == found[8] == found[6] == 6 and found[12] == 12
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_measures_match_a_plain_count(texts):
    for text in texts.values():
        text = text or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(own[i:i + 8]) for i in range(len(own) - 7)]
        often = Counter(runs)
        inside = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(8)}
        n_words, chars, symbols, _, _, repeated, _ = rules._measure(text)
        assert (n_words, chars, symbols, repeated) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(inside))


def test_allowed_rejections_keep_the_risk():
    from math import comb

    for n in (10, 300, 1500):
        k = rules.allowed_rejections(n, 0.02, 0.05)
        tail = [sum(comb(n, i) * 0.02 ** i * 0.98 ** (n - i) for i in range(top + 1)) for top in (k, k + 1)]
        assert tail[0] <= 0.05 < tail[1]


def test_shared_lines_go_from_the_later_document(docs, texts):
    left = {r.doc_id: r for r in lines.remove_shared_lines(docs).collect()}
    assert left[1].text == texts[1] and left[2].text == "" and left[4].text == texts[4]
    assert left[5].text == words(30, 5) and left[5].n_removed_lines == 1
    assert all(left[i].text == texts[i] for i in (3, 6, 7, 8, 9, 12, 14)) and left[1].size == "clash"


def test_patience_aligns_in_order():
    assert lines.patience_matches([1, 2, 3, 9, 4], [0, 2, 3, 4, 1]) == [(1, 1), (2, 2), (4, 3)]


@pytest.mark.parametrize("common", [substrings.COMMON, 2, 0])
def test_repeated_strings_match_brute_force(spark, docs, texts, common):
    rows = {r.doc_id: r for r in substrings.remove_repeated_strings(docs, common).collect()}
    seen: dict[bytes, int] = {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if seen.setdefault(data[k:k + 50], i) < i:
                gone[k:k + 50] = b"\1" * 50
        assert bytes(rows[i].kept) == bytes(b for b, g in zip(data, gone) if not g)
        assert rows[i].n_spans == (b"\0" + bytes(gone)).count(b"\0\1")
    assert substrings.remove_repeated_strings(empty(spark)).count() == 0


def test_host_paths_find_short_articles(spark):
    def page(article: str, side: str) -> str:
        return (f"<html><head><title>t</title></head><body><nav>menu</nav><div class='text7'><h1>Head</h1><p>{article}<p>a &lt; b"
                f"<br></div><div class='more'>{side}</div><div id=comments>me too</div><footer>f</footer></body></html>")

    rows = [(i, f"https://a.example/{i}", page(words(60, i), "s")) for i in range(3)]
    rows += [(3, "https://A.example/x", page("Short.", words(90, 9))), (4, None, None), (5, "no host", "<p>only  text")]
    got = {r.page_id: r.text for r in pages.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == f"Head\n{words(60, 0)}\na < b" and got[3] == "Head\nShort.\na < b"
    assert got[4] == "" and got[5] == "only text"


@pytest.mark.parametrize("start", ["<div class='content has-sidebar'>", "<article class='post category-social'>",
                                   "<main id=search>", "<div class='social'>"])
def test_names_do_not_drop_the_article(start):
    page = f"<body>{start}<p>{words(60, 1)}</p><div class='share-buttons'>Share</div></div></article></main><div class=sidebar>More</div>"
    assert pages.article_text(page, None) == words(60, 1)


def test_whole_articles_without_article_elements():
    page = f"<body><div class=post><h1>Head</h1><div class=lead>Lead</div><div class=text>{words(60, 1)}</div></div><footer>f</footer></body>"
    assert pages.article_text(page, None) == f"Head\nLead\n{words(60, 1)}"
    story = f"<body><div class=search-story>{words(80, 2)}</div><div class=comment-list>{words(9, 4)}</div><div>{words(15, 3)}</div></body>"
    assert words(80, 2) in pages.article_text(story, None) and words(9, 4) not in pages.article_text(story, None)


def test_a_second_template_of_a_host_gives_its_articles(spark):
    usual = [f"<body><div class=text><h1>Head</h1>{words(60, i)}</div></body>" for i in range(4)]
    other = f"<body><div class=text>Read more soon</div><div class=report><h1>Report</h1>{words(60, 9)}</div></body>"
    rows = [(i, f"https://a.example/{i}", page) for i, page in enumerate([*usual, other])]
    got = {r.page_id: r.text for r in pages.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Head\n{words(60, i)}" for i in range(4)}, 4: f"Report\n{words(60, 9)}"}


def _repeated_lines(texts: dict[int, str]) -> dict[int, set[int]]:
    """Lines of each text, blank ones aside, in a run of 100 characters or more that an earlier text has too."""
    held = {i: [(n, line.strip(" ")) for n, line in enumerate(text.split("\n")) if line.strip(" ")] for i, text in texts.items()}
    found = {i: set() for i in texts}
    for later in texts:
        for earlier in (i for i in texts if i < later):
            a, b = held[later], held[earlier]
            for i in range(len(a)):
                for j in range(len(b)):
                    size = 0
                    while i + size < len(a) and j + size < len(b) and a[i + size][1] == b[j + size][1]:
                        size += 1
                    if sum(len(line) for _, line in a[i:i + size]) >= 100:
                        found[later].update(n for n, _ in a[i:i + size])
    return found


def test_every_passage_of_an_earlier_document_is_cut(spark):
    long, other = words(12, 1), words(11, 2)
    texts = {1: f"{long}\nmine", 2: f"{other}\nalso mine", 3: f"{long}\n\n{other}", 4: f"x\n{long}\n{other}\ny",
             5: f"{words(25, 5)}\nz\n{words(25, 5)}", 6: f"{words(25, 5)}\nq", 7: f"{words(25, 6)}\n{words(25, 7)}", 8: f"{words(25, 7)}\n{words(25, 6)}"}
    rnd = random.Random(8)
    pool = [words(n, 50 + n) for n in range(1, 12)] + ["", "  "]
    texts |= {i: "\n".join(rnd.choices(pool, k=rnd.randint(1, 25))) for i in range(9, 60)}
    table = spark.createDataFrame([*texts.items()], "doc_id long, text string").withColumns({"blocks": F.lit(1), "_before": F.lit(2)})
    rows = {r.doc_id: r for r in lines.remove_shared_lines(table).collect()}
    gone = _repeated_lines(texts)
    assert gone[4] == {1, 2} and gone[6] == {0}
    for i, text in texts.items():
        want = [line for n, line in enumerate(text.split("\n")) if n not in gone[i] and line.strip(" ")]
        assert [line for line in rows[i].text.split("\n") if line.strip(" ")] == want, i
        assert (rows[i].blocks, rows[i]["_before"]) == (1, 2)


def test_languages_with_few_labels_are_judged_together(spark):
    rnd = random.Random(4)

    def text(i: int) -> str:
        junk = "".join(f"#{rnd.randrange(10**4)}$% " for _ in range(rnd.randint(40, 60))) if i % 10 == 0 else ""
        return f"{junk}{' '.join(f'w{rnd.randrange(10**6):06}' for _ in range(60))}"

    table = spark.createDataFrame([(i, text(i), ("en", "de", "fr")[min(i % 8, 2)]) for i in range(900)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(0, 900, 2)], "doc_id long, quality int")
    rejected = {r.doc_id for r in rules.judge(table, labels).where("not kept and not base_failed").collect()}
    assert rejected >= {i for i in range(0, 900, 10)} and len(rejected) < 110


def test_personal_data_is_proposed_checked_and_scored(spark):
    text = ("😀 mail a.b@c.example, ip 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111 not 4111 1111 1111 1112, "
            "call +49 (30) 123-4567; IBAN DE89 3704 0044 0532 0130 00 not DE88 3704 0044 0532 0130 00")
    rows = spark.createDataFrame([(1, text), (2, None), (3, "1 " * 20_000)], "doc_id long, text string")
    found = {r.doc_id: [(f.kind, text[f.start:f.end]) for f in r.findings] for r in pii.find_personal_data(rows).collect()}
    assert found == {1: [("email", "a.b@c.example"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
                         ("phone", "+49 (30) 123-4567"), ("iban", "DE89 3704 0044 0532 0130 00")], 2: [], 3: []}


def _digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_addresses_cards_and_phones_match_plain_patterns(spark):
    # Random strings of the characters that the patterns are made of, and one text with thousands of made-up addresses.
    draw = random.Random(3)
    texts = ["".join(draw.choices("0123456789.@+- ()a\n", weights=[3] * 10 + [6, 2, 3, 2, 4, 1, 1, 3, 1], k=draw.randrange(400)))
             for _ in range(400)]
    texts += ["4111 1111-1111 1111 " * 3, " ".join(f"user{i}@mail{i}.example or 10.0.{i % 300}.7" for i in range(20_000))]
    kinds = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15))
    names = [name for name, _, _ in kinds]
    rows = pii.find_personal_data(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    for row in rows:
        want = [(name, m.start(), m.end()) for name, pattern, valid in kinds
                for m in re.finditer(pattern, texts[row.doc_id]) if valid(m.group())]
        assert [(f.kind, f.start, f.end) for f in row.findings if f.kind in names] == want


def test_account_numbers_end_where_their_country_says(spark):
    # Published sample numbers in a made-up text.
    text = "IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFF, account GB82WEST12345698765432 2024, bank NO93 8601 1117 947 OSLO"
    found = pii.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().findings
    assert [text[f.start:f.end] for f in found if f.kind == "iban"] == [
        "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947"]


def test_benchmark_items_are_found_whole_and_nearly_whole(spark):
    def unlike(n: int, seed: int) -> str:
        return " ".join(f"w{random.Random(seed * 1000 + i).randrange(10**6)}" for i in range(n))

    item, other = unlike(60, 1), unlike(25, 2)
    changed = item.split()
    changed[30] = "changed"
    table = [(1, f"{unlike(50, 3)}\n{item.upper()} {unlike(9, 4)}"), (2, " ".join(changed)), (3, " ".join(item.split()[:30])),
             (4, None), (5, unlike(300, 5)), (6, f"{other} {other}"),
             (7, "This is TOO\nshort, not too short"), (8, "too shorter")]
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "Too  short"), (5, " "), (6, "one")], "item_id long, text string")
    found = decontaminate.find_items(spark.createDataFrame(table, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1), (6, 2), (7, 4)}
    assert next(r for r in found if r.doc_id == 1).start_word == 50
    assert next((r.start_word, r.n_words, r.similarity) for r in found if r.doc_id == 7) == (5, 2, 1.0)
