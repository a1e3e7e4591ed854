"""Tables with declared types and text lengths."""

import pytest
from pyspark.sql import functions as F

from conftest import ODD, SF
from oracle import assert_same_rows, canonical, duck
from spendlab.plans import loads
from spendlab.sources import declared

NOTES = declared.Declaration("notes", {"n": "BIGINT", "text": "VARCHAR(4)"}, "It's made up")
ROWS = [(1, "abcd"), (2, "é🙂漢x"), (3, None), (3, None), (4, "ab  "), (5, "")]


def test_long_texts_fail_and_change_nothing(spark, root):
    good = spark.createDataFrame(ROWS, "n long, text string")
    table = declared.replace_table(good, root, NOTES, "declared_test")
    assert canonical(table.collect()) == canonical(ROWS)
    assert declared.table_comment(spark, "declared_test.notes") == "It's made up"
    assert declared.declared_types(spark, "declared_test.notes") == {"n": "bigint", "text": "varchar(4)"}
    for text in ("abcde", "abcd "):
        bad = good.union(spark.createDataFrame([(9, text)], good.schema))
        with pytest.raises(Exception, match="notes.text is too long"):
            declared.replace_table(bad, root, NOTES, "declared_test")
        fits, too_long = declared.split_by_length(bad, NOTES)
        assert canonical(fits.collect()) == canonical(ROWS)
        assert [tuple(r) for r in too_long.collect()] == [(9, text)]
    with pytest.raises(Exception):
        spark.sql("INSERT INTO declared_test.notes VALUES (9, 'abcde')")
    assert canonical(spark.table("declared_test.notes").collect()) == canonical(ROWS)
    declared.replace_table(good.limit(0), root, NOTES, "declared_test")
    assert spark.table("declared_test.notes").count() == 0


@pytest.mark.parametrize("folder", [SF, ODD])
def test_base_tables_hold_their_source(spark, root, folder):
    counts = loads.create_base_tables(spark, folder, root)
    assert_same_rows(counts, duck(folder), loads.CREATE_BASE_TABLES_SQL)
    source = spark.read.parquet(f"{folder}/campaign_spend.parquet").drop("loaded_at")
    kept = source.where(~(F.char_length("campaign") > 60) | F.col("campaign").isNull())
    stored = spark.table("spendlab_base.campaign_spend")
    assert stored.exceptAll(kept).isEmpty() and kept.exceptAll(stored).isEmpty()
