"""Text files come in whole, and records that don't fit are set apart."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from loanlens.sources import imports

SCHEMA = StructType().add("id", "long").add("amount", "double").add("note", "string")
#: A file made up for the test: other column order, padded header, text over two lines, and four records that don't fit.
TEXT = '''note , amount, id
 padded ,1.5,1
"with ""quotes"", commas
and lines",,2
Ünï,NaN,3
bad amount,12x,4
bad key,1,4.5
too few,1
too many,1,7,8
,-1e3,9
'''


def test_records_are_typed_or_rejected(spark, tmp_path):
    (tmp_path / "in.csv").write_text(TEXT)
    done, = imports.import_files(spark, {"things": str(tmp_path / "in.csv")}, {"things": SCHEMA}, str(tmp_path / "out"))
    rows = {r.id: (str(r.amount), r.note) for r in spark.read.parquet(done.rows).collect()}
    assert rows == {1: ("1.5", " padded "), 2: ("None", 'with "quotes", commas\nand lines'), 3: ("nan", "Ünï"), 9: ("-1000.0", None)}
    assert (done.n_rows, done.n_rejected) == (4, 4)
    assert {r.note for r in spark.read.parquet(done.rejected).collect()} == {"bad amount", "bad key", "too few", "too many"}
    assert spark.read.parquet(done.rows).schema.simpleString() == SCHEMA.simpleString()


def test_text_is_parsed_once(spark, tmp_path, monkeypatch):
    (tmp_path / "in.csv").write_text(TEXT)
    parsed, read = spark.sparkContext.accumulator(0), imports.read_records

    def counted(session, path):
        def count(batches):
            for batch in batches:
                parsed.add(batch.num_rows)
                yield batch
        records = read(session, path)
        return records.mapInArrow(count, records.schema)

    monkeypatch.setattr(imports, "read_records", counted)
    done, = imports.import_files(spark, {"things": str(tmp_path / "in.csv")}, {"things": SCHEMA}, str(tmp_path / "out"))
    assert (done.n_rows, done.n_rejected, parsed.value) == (4, 4, 8)


def test_files_without_records_over_lines_can_be_cut(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id\n"x, ""y"""\n')
    (tmp_path / "b.csv").write_text('id\n"x\ny"\n')
    assert not imports.spans_lines(spark, str(tmp_path / "a.csv"))
    assert imports.spans_lines(spark, str(tmp_path / "b.csv"))


def test_missing_columns_are_named(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\n1\n")
    with pytest.raises(ValueError, match="amount, note"):
        imports.import_files(spark, {"a": str(tmp_path / "a.csv")}, {"a": SCHEMA}, str(tmp_path / "out"))


def test_only_the_wanted_columns_are_read(spark, tmp_path):
    (tmp_path / "in.csv").write_text(TEXT)
    schema = StructType().add("id", "long").add("amount", "double")
    found = imports.read_columns(spark, str(tmp_path / "in.csv"), schema)
    rows = {r.id: str(r.amount) for r in found.collect()}
    assert (rows[1], rows[2], rows[3], rows[4], rows[9]) == ("1.5", "None", "nan", "None", "-1000.0")
    assert found.schema.simpleString() == schema.simpleString()
    with pytest.raises(ValueError, match="score"):
        imports.read_columns(spark, str(tmp_path / "in.csv"), schema.add("score", "double"))


def test_models_are_compared_on_common_clients(spark):
    from loanlens.operators.evaluation import compare_scores
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (3, 1), (4, 1)], "SK_ID_CURR long, TARGET int")
    a = spark.createDataFrame([(1, 0.1), (2, 0.6), (3, 0.9), (4, None)], "SK_ID_CURR long, score double")
    b = spark.createDataFrame([(1, 0.5), (2, 0.2), (3, 0.3), (4, 0.9)], "SK_ID_CURR long, score double")
    rows = [tuple(r) for r in compare_scores({"a": a, "b": b}, labels).collect()]
    assert rows == [("a", 3, 3, 1.0, 0.1267, 1.0), ("b", 4, 3, 0.5, 0.26, 0.0)]
    none = compare_scores({"a": a.limit(0), "b": b}, labels).collect()
    assert [(r.scored, r.compared, r.auc, r.brier) for r in none] == [(0, 0, None, None), (4, 0, None, None)]
