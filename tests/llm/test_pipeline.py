"""Pipeline stages on rows whose ids repeat or are missing (all texts and labels are made up)."""

import itertools
import os

import corpus_pipeline
import pytest
from tokenizers import Tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(name, n=80):
    return " ".join(f"{name}{i}" for i in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA).repartition(3)


def left(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


@pytest.fixture()
def labelled(spark, scratch_dir):
    spark.createDataFrame([(i, int(i < 40)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir


def test_toxic_rows_go_by_their_own_text(spark, labelled):
    toxic, clean = "you grobnak vexil today", "a calm walk today"
    rows = [(i, f"{toxic if i < 40 else clean} {i}") for i in range(200)]
    more = [(None, toxic), (None, clean), (500, toxic), (500, clean), (500, clean)]
    got = left(corpus_pipeline.drop_toxic(spark, documents(spark, rows + more), labelled))
    assert got == sorted(rows[40:] + [more[1], more[3], more[4]], key=str)


def test_one_of_several_copies_stays(spark, scratch_dir):
    a, b, c = words("a"), words("b"), words("c")
    docs = documents(spark, [(7, a), (7, a), (9, a), (None, a), (None, b), (None, b), (7, c), (3, None), (3, None)])
    assert left(corpus_pipeline.keep_one_of_similar(spark, docs, scratch_dir)) == sorted([(7, a), (None, b), (7, c), (3, None), (3, None)], key=str)


def test_passages_of_rows_with_one_id_or_none(spark, scratch_dir):
    a, b = words("a"), words("b")
    docs = documents(spark, [(7, a), (7, f"{a} x"), (None, f"y {a}"), (None, b), (None, b)])
    got = left(corpus_pipeline.drop_repeated_passages(spark, docs, scratch_dir))
    assert len(got) == 3 and sum(t.count("a0 ") for _, t in got) == 1 and (None, b) in got and (None, "y") in got


def test_personal_data_goes_from_every_row(spark, scratch_dir):
    docs = documents(spark, [(7, "to a@b.co"), (7, "to a@b.co"), (None, "to a@b.co")])
    assert [t for _, t in left(corpus_pipeline.replace_personal_data(spark, docs, scratch_dir))] == ["to <email>"] * 3


def check_sequences(pieces):
    sequences = {}
    for p in pieces:
        assert len(p.ids) == p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(places))]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048


def texts_of(pieces):
    """The text of every row, decoded from its pieces, which all end with token 0."""
    rows = {}
    for p in sorted(pieces, key=lambda p: (p.row_id, p.piece)):
        rows.setdefault(p.row_id, [p.doc_id, []])[1].extend(p.ids)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert all(ids[-1] == 0 for _, ids in rows.values())
    return sorted(((doc, tokenizer.decode(ids[:-1], skip_special_tokens=False)) for doc, ids in rows.values()), key=str)


def test_pieces_of_a_row_give_its_text(spark, scratch_dir):
    rows = [(1, words("long", 3000)), (1, words("long", 3000)), (1, "other"), (None, "no id"), (None, None), (2, "")]
    pieces = corpus_pipeline.pack(spark, documents(spark, rows), scratch_dir).collect()
    check_sequences(pieces)
    assert texts_of(pieces) == sorted(((i, t or "") for i, t in rows), key=str)
    assert corpus_pipeline.pack(spark, documents(spark, rows).limit(0), scratch_dir).count() == 0


def test_whole_run(spark, labelled):
    """Toxic rows, copies, a repeated passage and an address, all made up, leave what is worth training on."""
    toxic, passage = "you grobnak vexil today", words("p", 60)
    rows = [(i, f"{toxic if i < 40 else 'a calm walk today'} {words(f'n{i}x', 9)}") for i in range(200)]
    more = [(300, f"{words('a')} {passage}"), (301, f"{words('b')} {passage}"), (302, words("c")), (302, words("c")), (None, "mail me@example.org now")]
    documents(spark, rows + more).write.parquet(f"{labelled}/documents.parquet")
    pieces = corpus_pipeline.run(spark, labelled).collect()
    check_sequences(pieces)
    assert texts_of(pieces) == sorted(rows[40:] + [more[0], (301, words("b")), more[2], (None, "mail <email> now")], key=str)
