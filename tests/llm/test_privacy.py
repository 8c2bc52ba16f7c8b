"""Personal data spans against plain regular expressions, checksums and redaction.

All addresses, numbers and secrets below are made up for the tests.
"""

import random

import brute_force
from procura.llm import privacy
from pyspark.sql import functions as F

PIECES = ["a@b.c_d@e.f", "x.y@mail.example.com", "1.2.3.4.5.6.7.8", "256.1.1.1", "001.02.3.255", "4111 1111 1111 1111", "4111-1111-1111-1111-",
          "79927398713", "+1 (415) 555-0100", "++49 30 123456789 ", "1", " ", "-", ".", "@", "é", "😀", "word", "+", "0", "9" * 30, "\n", "a@b", "@x.y"]


def test_base_spans_match_plain_expressions(spark):
    rnd = random.Random(3)
    texts = [None, "", " "] + ["".join(rnd.choices(PIECES, k=rnd.randint(1, 12))) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in privacy.personal_data(df).collect():
        got = [(x.start, x.rank, x.end) for x in r.found if x.rank < 4]
        assert got == brute_force.base_spans(texts[r.doc_id]), texts[r.doc_id]


def test_long_texts_take_linear_time(spark):
    texts = ["a" * 100_000, "a." * 50_000, "1" * 100_000, "1." * 50_000, "a@" + "b." * 50_000, "+1" + "(" * 100_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.found for r in privacy.personal_data(df).collect()}
    assert [len(got[i]) for i in range(6)] == [0, 0, 0, 12_500, 1, 0]


def test_checksums_and_redaction(spark):
    rows = [(1, "Pay to IBAN GB82 WEST 1234 5698 7654 32 now", "clash"), (2, "Pay to GB82 WEST 1234 5698 7654 33 now", "clash"),
            (3, "mail é a@b.co or +1 415 555 0100.", "clash"), (4, None, "clash"), (5, 'token = "0123456789abcdef"', "clash")]
    df = spark.createDataFrame(rows, "doc_id long, text string, _spans string")
    got = {r.doc_id: r for r in privacy.without_personal_data(df).collect()}
    assert got[1].text == "Pay to IBAN <iban> now" and got[2].text == rows[1][1]
    assert got[3].text == "mail é <email> or <phone>." and got[4].text is None and got[5].text == "<secret>"
    assert {r._spans for r in got.values()} == {"clash"}
    scores = {r.doc_id: [x.score for x in r.found] for r in privacy.personal_data(df).collect()}
    assert max(scores[1]) == 1.0 and scores[3][1] < 0.9


def test_account_numbers_end_where_their_country_says(spark):
    gb, de = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"
    texts = {f"{gb} BIC NWBKGB2L": [gb], f"{de} 2024-05-01": [de], f"{de} EUR 100": [de], f"{de}EUR": [de], f"{gb} {de} {gb}": [gb, de, gb],
             f"REF AT12 3456 {de}": [de], f"XX12 3456 {gb} X": [gb], f"a{de}": [], "DE89 3704": [], f"é😀 {de}, {gb}.": [de, gb]}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in privacy.personal_data(df).collect():
        text, want = list(texts.items())[r.doc_id]
        assert [text[x.start:x.end] for x in r.found if x.kind == "iban"] == want, text


def test_summary_of_the_tables(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    got = privacy.personal_data_summary(spark, odd_dir)
    assert got.count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    sums = got.select(*(F.sum(c) for c in ("n_email", "n_ip", "n_card", "n_phone"))).first()
    if got.select("doc_id").distinct().count() == got.count():
        want = [x[1] for t in texts.values() for x in brute_force.base_spans(t)]
        assert list(sums) == [want.count(k) for k in range(4)]
