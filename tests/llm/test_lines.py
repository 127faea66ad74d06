"""Line deduplication against a plain Python version on small tables with odd rows."""

import hashlib
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm import line_dedup
from tests.oracle import assert_same

WHITE_SPACE = " \t\n\x0b\x0c\r"
LONG = "\n".join(f"line number {i % 700}" for i in range(5000))
# Made-up texts: nulls, empty ones, repeated rows, lines that repeat inside one document, one long text.
ROWS = [
    (7, "A shared line\nown words of seven\n\nA shared line"), (3, "  a SHARED line\t\nshort\nshort"), (9, "a shared line\r\nlast"),
    (1, None), (2, ""), (4, "only here, only here\nonly here, only here"), (4, "only here, only here\nonly here, only here"),
    (5, "\n\n"), (6, LONG), (8, LONG + "\nend of the eighth"), (10, "ÉCOLE fermée\nx"), (11, "école fermée\nÉCOLE fermée"),
]


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(WHITE_SPACE))


def plain(rows):
    """Every document's kept text, lines, and dropped lines, by the rule itself."""
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string").withColumns({"hash": F.lit("x"), "lines": F.lit(1)})


def test_lines_go_as_in_the_plain_version(docs):
    got = line_dedup.with_kept_lines(docs).select("row.doc_id", "n_lines", "n_dropped", F.coalesce("kept", F.lit("")).alias("kept")).collect()
    assert len(got) == len(ROWS)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in got} == plain(ROWS)


def test_other_columns_stay(docs):
    out = line_dedup.without_repeated_lines(docs)
    assert out.columns == docs.columns and out.schema == docs.schema
    assert {(r.hash, r.lines) for r in out.collect()} == {("x", 1)}
    assert out.where("doc_id = 1").first().text is None


def test_documents_needed_and_missing_ids(spark):
    rows = [(i, "a line of many texts") for i in (5, 6, 7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert texts == {5: rows[0][1], 6: "", 7: "", None: ""}
    assert {r.text for r in line_dedup.without_repeated_lines(docs, min_documents=5).collect()} == {rows[0][1]}


def test_empty_table(docs):
    assert line_dedup.without_repeated_lines(docs.where("false")).count() == 0


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_digests_equal_sql(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    assert_same(line_dedup.document_lines(spark, folder), folder, line_dedup.DOCUMENT_LINES_SQL)


def test_digest_of_a_text(spark, tmp_path):
    spark.createDataFrame([(1, "One line only")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    row = line_dedup.document_lines(spark, str(tmp_path)).first()
    assert row.kept_sha256 == hashlib.sha256(b"One line only").hexdigest()
