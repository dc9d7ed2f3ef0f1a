"""Personal data, main text and web archives against brute force, labelled pages and round trips."""

import hashlib
import random
import re

import pytest

from eventide.llm import html_text, pii, warc


def luhn(digits):
    total = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
    return total % 10 == 0


def slow_spans(text):
    patterns = (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    )
    checks = (
        lambda m, d: True,
        lambda m, d: all(int(part) <= 255 for part in m.split(".")),
        lambda m, d: 14 <= len(d) <= 19 and luhn(d),
        lambda m, d: 10 <= len(d) <= 15,
    )
    found = [
        (*m.span(), kind)
        for kind, (pattern, check) in enumerate(zip(patterns, checks))
        for m in re.finditer(pattern, text)
        if check(m[0], re.sub("[^0-9]", "", m[0]))
    ]
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_fixed_rules_equal_plain_patterns():
    # Made-up fragments of addresses and numbers, put together at random.
    draw = random.Random(2)
    fragments = [*"01234567890123456789@..--  ()++ab_x\né", "1.2.3.4", "4111111111111111", "+1 (212) 555-0147", "a@b.co"]
    for _ in range(20_000):
        text = "".join(draw.choices(fragments, k=draw.randint(0, 40)))
        assert pii.pattern_spans(text) == slow_spans(text), text


def test_random_field_finds_held_out_forms_and_leaves_other_numbers():
    model, right, wrong, missed = pii.trained_model(), 0, 0, 0
    for text, truth in pii.training_texts(300, seed=99):
        fixed, spans = pii.personal_spans(text, model)
        assert set(fixed) <= set(spans)
        right += len(set(spans) & set(truth))
        wrong += len(set(spans) - set(truth))
        missed += len(set(truth) - set(spans))
    assert right > 10 * (wrong + missed)


def test_ordinary_sentences_with_at_are_not_addresses():
    # Made-up addresses.
    model = pii.trained_model()
    for text, found in {
        "look at the dot on the map": [],
        "he looked at example.com for hours": [],
        "meet me at noon. Then we go home": [],
        "jane at example.com": ["jane at example.com"],
        "mail jane.doe at example.com please": ["jane.doe at example.com"],
    }.items():
        assert [text[a:b] for a, b, _ in pii.personal_spans(text, model)[1]] == found


def test_written_addresses_in_any_case_and_white_space():
    # Made-up addresses in a German sentence, which has no other "at".
    model = pii.trained_model()
    address = "jane AT example DOT com"
    spaced = [address.replace(" ", space) for space in ("\u00a0", "\t", "  ")]
    broken = [address.replace(f" {word}", f"\n{word}") for word in ("AT", "example", "DOT", "com")]
    for written in (address, address.lower(), address.upper(), *spaced, *broken):
        text = f"Bitte schreiben Sie an {written} wenn Sie Fragen haben."
        assert pii.personal_spans(text, model) == ([], [(23, 23 + len(written), 0)]), text
        assert pii.redacted(text, model) == "Bitte schreiben Sie an [EMAIL] wenn Sie Fragen haben."
    apart = "Bitte schreiben Sie an jane\n\nat example dot com"
    assert not [s for s in pii.personal_spans(apart, model)[1] if s[0] < apart.index("\n")]


def test_redact_keeps_everything_else(spark):
    text = "Mail jo@example.org or +1 (212) 555-0147, order 12."
    df = spark.createDataFrame([(1, text, 0), (2, None, 0), (3, "", 0), (4, "plain " * 30_000, 0)], "id int, text string, spans int")
    out = pii.redact(df).orderBy("id").collect()
    assert [r.text for r in out] == ["Mail [EMAIL] or [PHONE], order 12.", None, "", "plain " * 30_000]
    assert pii.find_personal_data(df).where("id = 2").first().spans == []


def test_main_text_of_held_out_pages():
    model, wrong, blocks = html_text.trained_model(), 0, 0
    for page in html_text.training_pages(150, seed=77):
        nodes, texts = html_text.parse(page)
        found, _ = model.marginals(nodes, [html_text.node_features(n) for n in nodes])
        wrong += sum((found[i] > 0.5) != (nodes[i].label == "content") for i, _ in texts)
        blocks += len(texts)
    assert wrong < 0.02 * blocks


def test_marginals_equal_enumeration():
    model = html_text.trained_model()
    nodes, _ = html_text.parse("<div class=menu><p>a</p></div><article><p>b c d</p><p>e</p></article>")
    features = [html_text.node_features(n) for n in nodes]
    weights, sums, total = [sum(model.weights.get(f, 0) for f in fs) for fs in features], [0.0] * len(nodes), 0.0
    for state in range(2 ** len(nodes)):
        bits = [state >> i & 1 for i in range(len(nodes))]
        pairs = sum(model.pairs[bits[n.parent]][bits[i]] for i, n in enumerate(nodes) if i)
        mass = 2.718281828459045 ** (sum(w * b for w, b in zip(weights, bits)) + pairs)
        total += mass
        sums = [s + mass * b for s, b in zip(sums, bits)]
    found, _ = model.marginals(nodes, features)
    assert all(abs(f - s / total) < 1e-9 for f, s in zip(found, sums))


def test_blocks_entities_and_odd_pages(spark):
    page = "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>one\n <b>two</b><br>three<p>four &lt;x&gt;</article><script>var a='<p>no</p>'</script>"
    df = spark.createDataFrame([(1, page, 0), (2, None, 0), (3, "", 0), (4, "<div" * 9000, 0)], "id int, html string, text int")
    out = [r.text for r in html_text.extract_main_text(df).orderBy("id").collect()]
    assert out == ["A & B\n\none two three\n\nfour <x>", "", "", out[3]]


def test_archives_round_trip_with_misleading_payloads(spark, workdir):
    # Made-up payloads that contain record starts, whole records and broken headers.
    magic = warc.MAGIC
    record = f"{magic}WARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    draw = random.Random(1)
    choices = [None, "", "é" * 700, "x" * 1500, "y" * 1000, record * 3, f"a{magic}b{magic}{magic}", record + "tail" * 50]
    rows = [(i, f"http://x/{i}", draw.choice(choices)) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    warc.write_archives(pages, f"{workdir}/archives")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)  # splits in the middle of records
    try:
        out = {int(r.id): r for r in warc.archived_pages(warc.read_archives(spark, f"{workdir}/archives")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    last = {html or "": i for i, _, html in rows}
    assert len(out) == len(rows)
    for i, url, html in rows:
        payload, row = (html or "").encode(), out[i]
        revisit = len(payload) >= 1000 and last[html] != i
        assert (row.url, row.payload_digest, row.payload_bytes) == (url, hashlib.sha1(payload).hexdigest(), len(payload))
        assert (row.record_type, row.refers_to) == (("revisit", str(last[html])) if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == payload


def test_archives_keep_pages_after_a_long_url(spark, workdir):
    rows = [(1, "http://x/1", "one"), (2, "data:text/html," + "a" * 100_000, "two"), (3, "http://x/3", "three"), (4, None, "four")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{workdir}/archives")
    found = warc.archived_pages(warc.read_archives(spark, f"{workdir}/archives")).collect()
    assert sorted((int(r.id), r.url, bytes(r.payload).decode()) for r in found) == rows


def test_archives_keep_pages_without_an_id(spark, workdir):
    same = "x" * 1500
    rows = [(1, "http://x/1", "one"), (None, "http://x/2", "two"), (None, "http://x/3", same), (4, "http://x/4", same), (5, "http://x/5", "five")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{workdir}/archives")
    found = warc.archived_pages(warc.read_archives(spark, f"{workdir}/archives")).collect()
    read = [(r.id and int(r.id), r.url, bytes(r.payload).decode()) for r in found]
    assert sorted(read, key=lambda r: r[1]) == rows


def test_formulas_and_fallback_text_are_kept():
    formula = "<math><mi>E</mi><mo>=</mo><mrow><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow></math>"
    attached = "<object data=a.pdf><param name=page value=1>the printed report</object>"
    page = f"<article><h1>On energy</h1><p>It is {formula} at rest.</p><p>See {attached} for more.</p></article>"
    assert html_text.trained_model().main_text(page) == "On energy\n\nIt is E=mc2 at rest.\n\nSee the printed report for more."


PROSE = "Made up for the test: a paragraph of ordinary prose that goes on for a while, with many words in it. " * 3


@pytest.mark.parametrize(
    "article, blocks",
    [
        (f'<article class="post"><h2>Title</h2><p>{PROSE}</p><p>{PROSE}</p></article>', 3),
        (f'<div class="content">{f"<p>{PROSE}</p>" * 5}</div>', 5),
        (f"<article><p>{PROSE}</p></article>", 1),
        (f"<div><p>{PROSE}</p><p>{PROSE}</p><p>{PROSE}</p></div>", 3),
        (f"<div id=main><div class=entry-content><p>{PROSE}</p><p>{PROSE}</p></div></div>", 2),
    ],
)
def test_articles_without_a_main_heading_are_found(article, blocks):
    page = f"<body><nav><ul><li><a href=/>Home</a></li><li><a href=/a>About</a></li></ul></nav>{article}<footer><p>Copyright</p></footer></body>"
    text = html_text.trained_model().main_text(page)
    assert len(text.split("\n\n")) == blocks and "Home" not in text and "Copyright" not in text


def test_attributes_are_read_as_browsers_do():
    many = " ".join(f'a{i}="x>y"' for i in range(3000))
    page = f"""<article><h1>T</h1><p class="a"">First</p><p title=it's>Second</p><p {many}>Third</p><p>a < b</p>
        <noscript><p>Enable scripts</p></noscript></article> <p class="cut"""
    assert html_text.trained_model().main_text(page) == "T\n\nFirst\n\nSecond\n\nThird\n\na < b"


def test_repeated_fields_are_joined_and_cut_off_records_left_out(spark, workdir):
    record = lambda fields, length, block: f"{warc.MAGIC}WARC-Type: resource\r\n{fields}Content-Length: {length}\r\n\r\n{block}"
    several = "WARC-Concurrent-To: <urn:a>\r\nWARC-Concurrent-To: <urn:b>\r\n"
    text = record(several, 3, "abc") + "\r\n\r\n" + record("", 0, "") + "\r\n\r\n" + record("", 50, "x")
    with open(f"{workdir}/one.warc", "w", newline="") as file:
        file.write(text)
    found = warc.read_archives(spark, workdir).collect()
    assert sorted(bytes(r.block) for r in found) == [b"", b"abc"]
    assert {r.headers.get("warc-concurrent-to") for r in found} == {None, "<urn:a>, <urn:b>"}
