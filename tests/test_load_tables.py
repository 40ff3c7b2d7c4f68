"""The typed load: schema checks, exact copies, overwrite on re-run."""

import pytest
from pyspark.sql import functions as F

from oracle import compare, rows_of
from basketlens.sources import tables as src


def test_load_round_trip_and_rerun(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    counts = {r["table_name"]: r["row_count"] for r in src.load_tables(spark, root, scratch).collect()}
    again = {r["table_name"]: r["row_count"] for r in src.load_tables(spark, root, scratch).collect()}
    assert counts == again
    for name in ("households", "products", "transactions"):
        original = src.read_table(spark, root, name)
        written = src.read_table(spark, scratch, name)
        assert counts[name] == original.count()
        compare(rows_of(written), rows_of(original))


def test_type_mismatch_fails(spark, data_dir, scratch):
    bad = f"{scratch}/bad"
    t = src.read_table(spark, f"{data_dir}/sf0.001", "transactions").withColumn("units", F.col("units").cast("double"))
    t.write.parquet(f"{bad}/transactions.parquet")
    for name in ("households", "products"):
        src.read_table(spark, f"{data_dir}/sf0.001", name).write.parquet(f"{bad}/{name}.parquet")
    with pytest.raises(src.SchemaMismatch, match="units"):
        src.load_tables(spark, bad, f"{scratch}/out")


def test_missing_column_fails(spark, data_dir, scratch):
    bad = f"{scratch}/bad"
    src.read_table(spark, f"{data_dir}/sf0.001", "households").drop("children").write.parquet(f"{bad}/households.parquet")
    with pytest.raises(src.SchemaMismatch, match="children"):
        src.load_tables(spark, bad, f"{scratch}/out")


def test_column_missing_in_one_of_several_files_fails(spark, data_dir, scratch):
    whole = src.read_table(spark, f"{data_dir}/sf0.001", "households")
    whole.write.parquet(f"{scratch}/bad/households.parquet")
    whole.drop("children").write.mode("append").parquet(f"{scratch}/bad/households.parquet")
    with pytest.raises(Exception, match="children"):
        src.load_tables(spark, f"{scratch}/bad", f"{scratch}/out")


def test_json_lines_keep_nulls(spark, scratch):
    import json

    from basketlens.sources.sinks import write_json_lines

    rows = [{"a": 1, "b": None}, {"a": None, "b": "é\n"}]
    write_json_lines(spark.createDataFrame([tuple(r.values()) for r in rows], "a int, b string"), f"{scratch}/out")
    found = [json.loads(r["value"]) for r in spark.read.text(f"{scratch}/out").collect()]
    assert sorted(found, key=str) == sorted(rows, key=str)
